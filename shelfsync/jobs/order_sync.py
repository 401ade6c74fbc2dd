"""Maintain each order's current status from landed Shopee order list responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, struct

from shelfsync.catalog.orders import ORDER_KEY, get_latest_states
from shelfsync.functions.times import to_unix_time
from shelfsync.ingest.chain import drop_ok_bodies
from shelfsync.ingest.envelopes import OK
from shelfsync.ingest.order_pages import parse_order_pages
from shelfsync.operators.keyed import latest_per_key, lookup_join
from shelfsync.session import run_concurrently
from shelfsync.sinks.dataset import Dataset, Table
from shelfsync.storage import materialize, scratch_scope

# `_sighting` records where the status was observed, which makes the result independent of batching and load order.
ORDER_STATUSES = Table(
    "order_statuses",
    "shop_id bigint, order_sn string, order_status string, create_time bigint, status_time bigint, call_id bigint, "
    "_sighting struct<fetched_at timestamp_ntz, call_id bigint, pos int>",
    key=ORDER_KEY,
)
FAILED_CALLS = Table(
    "failed_order_calls",
    "call_id bigint, shop_id bigint, asked_status string, time_from bigint, time_to bigint, "
    "fetched_at timestamp_ntz, verdict string, body string",
    key=["call_id"],
)


def install_orders(dataset: Dataset, states: DataFrame) -> None:
    """Initialize the status table with the latest record for each order in `states`, replacing any existing rows."""
    current = get_latest_states(states).withColumnRenamed("update_time", "status_time")
    with dataset.commit() as commit:
        commit.replace(
            ORDER_STATUSES,
            commit.read(ORDER_STATUSES).limit(0).unionByName(current, True),
        )


@scratch_scope()
def sync_order_statuses(dataset: Dataset, pages: DataFrame) -> None:
    """Upsert each order's latest observed status and quarantine the failed calls in a single commit.

    A status from `install_orders` is only overwritten by an observation from a later second. The job is idempotent.
    """
    parsed = materialize(drop_ok_bodies(parse_order_pages(pages)))
    failed_calls = (
        parsed.filter(col("verdict") != OK).select(*FAILED_CALLS.columns).distinct()
    )
    with dataset.commit() as commit:
        run_concurrently(
            dataset.spark,
            lambda: commit.upsert(
                ORDER_STATUSES, _get_newer_statuses(parsed, commit.read(ORDER_STATUSES))
            ),
            lambda: commit.upsert(FAILED_CALLS, failed_calls),
        )


def read_order_statuses(dataset: Dataset) -> DataFrame:
    """Return the status of every known order, without the internal `_sighting` column."""
    return dataset.read(ORDER_STATUSES).drop("_sighting")


def _get_newer_statuses(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    entries = parsed.select(
        "shop_id", "call_id", "fetched_at", posexplode("orders").alias("pos", "order")
    )
    observations = entries.select(
        "shop_id",
        "order.*",
        to_unix_time(col("fetched_at")).alias("status_time"),
        "call_id",
        struct("fetched_at", "call_id", "pos").alias("_sighting"),
    ).filter("order_sn != '' and order_status != ''")
    existing = stored.select(
        *ORDER_KEY, "create_time", struct("status_time", "_sighting").alias("held")
    )
    joined = lookup_join(
        latest_per_key(observations, ORDER_KEY, ["_sighting"]), existing, ORDER_KEY
    )
    updates = joined.filter(
        "held is null or status_time > held.status_time or _sighting > held._sighting"
    )
    return updates.select(*ORDER_STATUSES.columns)
