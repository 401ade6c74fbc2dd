"""Maintain order counts by current status from updates that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from shelfsync.catalog.orders import ORDER_KEY, STATE_ORDER
from shelfsync.functions.times import unix_time_to_date
from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import semi_join, latest_with_aggregates
from shelfsync.schemas import TABLE_SCHEMAS
from shelfsync.session import run_concurrently
from shelfsync.sinks.dataset import Commit, Dataset, Table
from shelfsync.storage import materialize
from shelfsync.streaming.runner import process_available_batches

_COUNT_KEY = ["shop_id", "created_on", "order_status"]

ORDERS = Table("orders", TABLE_SCHEMAS["shop_orders"], key=ORDER_KEY)
ORDER_COUNTS = Table(
    "order_counts",
    "shop_id bigint, created_on date, order_status string, order_count bigint",
    key=_COUNT_KEY,
)


def track_order_status(dataset: Dataset, states: DataFrame) -> None:
    """Maintain each order's latest state and the order counts by shop, creation date and status.

    For each order in a batch, the count of its previous group is decremented and that of its current group incremented.
    """
    process_available_batches(states, dataset, "order_status", _apply_batch)


def _count_group() -> Column:
    return struct(
        unix_time_to_date(col("create_time")).alias("created_on"),
        coalesce("order_status", lit("UNKNOWN")).alias("order_status"),
    )


def _apply_batch(commit: Commit, batch: DataFrame) -> None:
    existing_orders = semi_join(commit.read(ORDERS), batch, ORDER_KEY).withColumn(
        "was", _count_group()
    )
    orders = materialize(
        latest_with_aggregates(
            union_all([batch, existing_orders]),
            ORDER_KEY,
            STATE_ORDER,
            left=F.max("was"),
        ).drop("was")
    )
    run_concurrently(
        commit.spark,
        lambda: commit.upsert(ORDERS, orders.drop("left")),
        lambda: _update_order_counts(commit, orders),
    )


def _update_order_counts(commit: Commit, orders: DataFrame) -> None:
    decrement = col("left").withField("order_count", lit(-1))
    increment = _count_group().withField("order_count", lit(1))
    deltas = orders.select("shop_id", inline(array(decrement, increment))).filter(
        col("created_on").isNotNull()
    )
    existing_counts = semi_join(commit.read(ORDER_COUNTS), deltas, _COUNT_KEY)
    counts = (
        union_all([existing_counts, deltas])
        .groupBy(*_COUNT_KEY)
        .agg(F.sum("order_count").alias("order_count"))
    )
    commit.upsert(
        ORDER_COUNTS,
        counts.filter("order_count > 0"),
        clear=counts.filter("order_count = 0"),
    )
