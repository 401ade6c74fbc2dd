"""Queries for monitoring the fetcher's API requests, tokens and sync runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfsync.jobs.bookkeeping import TOKEN_STATE, store_token_state
from shelfsync.monitoring import requests, runs, tokens
from shelfsync.plans._datasets import empty_dataset
from shelfsync.schemas import ACCOUNT_KEY
from shelfsync.sources.tables import read_table, read_tables

# The default reporting period, in UTC.
PERIOD_START = datetime(2025, 3, 1)
PERIOD_END = datetime(2025, 3, 15)


def url_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the API path and decoded parameters of each request."""
    return requests.request_parameters(read_table(spark, data_dir, "api_requests"))


def sign_requests(
    spark: SparkSession, data_dir: str, secret: str = "fake-secret"
) -> DataFrame:
    """Compute each request's signature using `secret`. The default is a placeholder that no marketplace accepts."""
    return requests.request_signatures(
        read_table(spark, data_dir, "api_requests"), secret
    )


def lookup_requested_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the catalog record for each id in a Shopee detail request."""
    return requests.requested_products(
        *read_tables(spark, data_dir, "api_requests", "products")
    )


def request_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's peak requests per minute and throttled request count."""
    return requests.peak_request_rates(read_table(spark, data_dir, "api_requests"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per feed and day."""
    return requests.latency_quantiles(read_table(spark, data_dir, "api_requests"))


def latest_token_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each account's current tokens to the token state table and read it back."""
    dataset = empty_dataset(spark)
    store_token_state(dataset, read_table(spark, data_dir, "token_saves"))
    return dataset.read(TOKEN_STATE)


def expiring_tokens(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 3, 15, 1, 58)
) -> DataFrame:
    """Classify each account's access token at `as_of` as usable, due for refresh, or not refreshable."""
    actions_df = tokens.token_actions(read_table(spark, data_dir, "token_saves"), as_of)
    return actions_df.select(*ACCOUNT_KEY, "save_id", "expires_at", "expired", "action")


def refresh_token_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Find accounts that their owner must reauthorize now or within a week."""
    return tokens.authorization_alerts(
        *read_tables(spark, data_dir, "shop_accounts", "token_saves"), as_of
    )


def requests_with_stale_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests sent with a token that was due for refresh, which indicates a failed refresh."""
    return tokens.stale_token_calls(
        *read_tables(spark, data_dir, "api_requests", "token_saves")
    )


def missed_schedule_ticks(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Find syncs scheduled between `start` and `end` that never ran or never succeeded."""
    return runs.missed_ticks(
        *read_tables(spark, data_dir, "shop_accounts", "sync_schedules", "sync_runs"),
        start,
        end,
    )


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent runs for the same shop."""
    return runs.concurrent_runs(read_table(spark, data_dir, "sync_runs"))


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run's retry chain back to the first attempt."""
    return runs.trace_retries(read_table(spark, data_dir, "sync_runs"))


def account_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Return each account's last successful sync time and whether it is more than a day before `as_of`."""
    return runs.sync_freshness(
        *read_tables(spark, data_dir, "shop_accounts", "sync_runs"), as_of
    )
