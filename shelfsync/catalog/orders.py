"""Queries over orders, which the marketplace reports as a sequence of state updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from shelfsync.operators.keyed import latest_per_key

ORDER_KEY = ["shop_id", "order_sn"]

# Two states can share an update time, so the other columns break the tie.
STATE_ORDER = ["update_time", "order_status", "create_time"]


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each order."""
    return latest_per_key(states, ORDER_KEY, STATE_ORDER)


def get_first_order_page(
    states: DataFrame, status: str, time_from: int, time_to: int, page_size: int = 100
) -> DataFrame:
    """Return each shop's first page of orders currently in `status` and created within the inclusive time range.

    One extra order is fetched to compute the `more` flag. Spark applies the rank limit in each task
    before the shuffle, so a large shop's full set of orders is never shuffled to one partition.
    """
    matching_orders = get_latest_states(states).filter(
        (col("order_status") == status) & col("create_time").between(time_from, time_to)
    )
    shop_window = Window.partitionBy("shop_id")
    return (
        matching_orders.withColumn(
            "position",
            row_number().over(shop_window.orderBy("create_time", "order_sn")),
        )
        .filter(col("position") <= page_size + 1)
        .withColumn("more", F.max("position").over(shop_window) > page_size)
        .filter(col("position") <= page_size)
        .select(*ORDER_KEY, "order_status", "create_time", "position", "more")
    )
