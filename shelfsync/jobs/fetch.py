"""Jobs that call the marketplace APIs: catalog fetches, order listings and generic requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from shelfsync.functions.times import timestamp_literal
from shelfsync.ingest.envelopes import OK, parse_pages
from shelfsync.ingest.feeds import PRODUCT_FEEDS, REDMART, in_feeds
from shelfsync.jobs.credentials import AuthorizedCaller
from shelfsync.monitoring.tokens import EXPIRY_BUFFER
from shelfsync.operators.frames import union_all
from shelfsync.operators.ordered import OrderedGroups, row_index
from shelfsync.schemas import ACCOUNT_KEY, PAGE_KEY, TABLE_SCHEMAS
from shelfsync.session import run_concurrently
from shelfsync.sinks.dataset import Dataset, Table
from shelfsync.sinks.landing import land_pages
from shelfsync.sources import calls
from shelfsync.sources.api import ApiClient
from shelfsync.sources.order_calls import parse_order_responses, build_order_calls
from shelfsync.storage import materialize, scratch_scope

REQUESTS = Table("api_requests", TABLE_SCHEMAS["api_requests"])
RUNS = Table(
    "sync_runs",
    f"{TABLE_SCHEMAS['sync_runs']}, requests bigint, retries bigint, pages bigint, bad_pages bigint, records bigint",
)

_PAGES = Table("api_pages", TABLE_SCHEMAS["api_pages"])

# A run ID is the job's start time in seconds multiplied by this value, plus the account's index.
_RUNS_PER_SECOND = 10**9


@scratch_scope()
def fetch(
    dataset: Dataset,
    client: ApiClient,
    accounts: DataFrame,
    saves: DataFrame,
    archive: str,
    schedule_name: str | None = None,
    token_margin: timedelta = EXPIRY_BUFFER,
) -> DataFrame:
    """Fetch the catalog of each account on the client's marketplaces and write the raw pages to `archive`.

    If `schedule_name` is given, only accounts with that schedule enabled are fetched. Refreshed tokens, the request
    log and one row per run are written to `dataset` in the format `shelfsync.monitoring` expects. Returns the runs.
    A run's status is `success` only if all its pages are valid and pagination completed.
    """
    runs = _start_runs(accounts, client, schedule_name)
    caller = AuthorizedCaller(dataset, client, runs, saves, token_margin)
    responses, stalled_runs = _fetch_pages(caller, runs)
    landing_columns = {
        "page_offset": when(col("feed") != REDMART.name, col("page_offset")),
        "landed_at": timestamp_literal(client.now()),
    }
    pages = materialize(responses.withColumns(landing_columns).select(*_PAGES.columns))
    request_id = shiftrightunsigned(xxhash64(*PAGE_KEY, "wave", "attempt"), 1)
    attempts = caller.attempts().withColumn("request_id", request_id)
    with dataset.commit() as commit:
        summary, *_ = run_concurrently(
            dataset.spark,
            lambda: commit.append(
                RUNS, _summarize_fetch(runs, attempts, pages, stalled_runs)
            ),
            lambda: commit.append(REQUESTS, attempts.select(*REQUESTS.columns)),
            lambda: land_pages(pages, archive),
        )
    return summary


def _start_runs(
    accounts: DataFrame, client: ApiClient, schedule_name: str | None
) -> DataFrame:
    now = timestamp_literal(client.now())
    due = accounts.filter(col("platform").isin(*client.apps))
    if schedule_name is not None:
        is_disabled = (now < col("enabled_at")) | (now >= col("disabled_at"))
        due = due.filter(
            (col("schedule_name") == schedule_name) & ~is_disabled.eqNullSafe(True)
        )
    due = due.select(
        *ACCOUNT_KEY,
        lit(schedule_name).cast("string").alias("schedule_name"),
        now.alias("started_at"),
    )
    numbered = OrderedGroups(["started_at"], ACCOUNT_KEY, like=due).scan(
        due, number=row_index()
    )
    run_id = col("number") + int(client.clock()) * _RUNS_PER_SECOND
    return materialize(numbered.select(run_id.alias("run_id"), *due.columns))


def _fetch_pages(
    caller: AuthorizedCaller, runs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Paginate through all feeds in batches, then fetch the details of the IDs that Shopee listed.

    Returns the responses and the runs whose pagination `stalled`.
    """
    batches = []
    pagination_states = []
    pending_calls = calls.build_first_page_calls(runs)
    while not batches or not pending_calls.isEmpty():
        responses = caller.answers(pending_calls)
        pagination_states.append(materialize(calls.get_pagination_state(responses)))
        batches.append(calls.drop_overfetched_pages(responses, pagination_states[-1]))
        pending_calls = calls.build_next_page_calls(pagination_states[-1])
    details = caller.answers(calls.build_detail_calls(union_all(batches), runs))
    return union_all([*batches, details]), union_all(pagination_states).filter(
        "stalled"
    ).select("run_id", "stalled")


def _summarize_fetch(
    runs: DataFrame, attempts: DataFrame, pages: DataFrame, stalled_runs: DataFrame
) -> DataFrame:
    page_results = parse_pages(pages).select(
        "run_id", "feed", "verdict", "record_count"
    )
    request_count = count("attempt")
    bad_page_count = count_if(col("verdict") != OK)
    failed = (bad_page_count > 0) | (count("stalled") > 0)
    return (
        union_all(
            [
                runs,
                attempts.select("run_id", "attempt", "fetched_at"),
                page_results,
                stalled_runs,
            ]
        )
        .groupBy("run_id")
        .agg(
            *(F.min(name).alias(name) for name in (*ACCOUNT_KEY, "schedule_name")),
            lit(None).cast("bigint").alias("retry_of"),
            F.min("started_at").alias("started_at"),
            F.max(coalesce("fetched_at", "started_at")).alias("ended_at"),
            when(request_count == 0, "no_token")
            .when(failed, "failure")
            .otherwise("success")
            .alias("status"),
            request_count.alias("requests"),
            count_if(col("attempt") > 0).alias("retries"),
            count("verdict").alias("pages"),
            bad_page_count.alias("bad_pages"),
            F.sum(
                when(in_feeds(PRODUCT_FEEDS), col("record_count")).otherwise(0)
            ).alias("records"),
        )
    )


def call_api(
    dataset: Dataset, client: ApiClient, api_calls: DataFrame, saves: DataFrame
) -> DataFrame:
    """Send arbitrary signed API calls and return them with the `http_status` and `body` of their final response.

    Each call has `shop_id`, `platform`, `path`, a `params` map and an optional `method`, which defaults to GET.
    """
    return AuthorizedCaller(dataset, client, api_calls, saves).answers(api_calls)


def fetch_orders(
    dataset: Dataset,
    client: ApiClient,
    accounts: DataFrame,
    saves: DataFrame,
    status: str,
    time_from: int,
    time_to: int,
) -> DataFrame:
    """Fetch each shop's first page of Shopee orders in `status` that were created within a Unix time range."""
    return parse_order_responses(
        call_api(
            dataset,
            client,
            build_order_calls(accounts, status, time_from, time_to),
            saves,
        )
    )
