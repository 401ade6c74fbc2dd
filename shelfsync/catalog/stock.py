"""Stock history: stockout periods and daily stock levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from shelfsync.catalog.history import build_product_timelines, get_observations
from shelfsync.operators.frames import union_all
from shelfsync.operators.ordered import collapse_consecutive_rows
from shelfsync.schemas import EXTRACTION_ORDER, PRODUCT_KEY


def get_stock_observations(staged_df: DataFrame) -> DataFrame:
    """Return the product observations that have a non-null stock value."""
    return get_observations(staged_df, "extracted_at", "stock").filter(
        col("stock").isNotNull()
    )


def find_stockout_periods(staged_df: DataFrame) -> DataFrame:
    """Return each period of consecutive out-of-stock observations and the restock that ended it, if any."""
    observations_df = get_stock_observations(staged_df).withColumn(
        "sold_out", col("stock") <= 0
    )
    periods_df = collapse_consecutive_rows(
        observations_df,
        build_product_timelines(staged_df),
        ["sold_out"],
        from_next=["extracted_at", "stock"],
    )
    return periods_df.filter("sold_out").select(
        "platform_id",
        "store_id",
        col("run_id").alias("first_run_id"),
        col("extracted_at").alias("started_at"),
        col("length").alias("sightings"),
        col("next.extracted_at").alias("restocked_at"),
        col("next.stock").alias("restocked_to"),
    )


def _contribution(state: Column) -> dict[str, Column]:
    """Return a product state's contribution to each store-level metric. A null state contributes zero."""
    stock = state["stock"]
    return {
        "product_count": when(state.isNotNull(), 1).otherwise(0),
        "in_stock": when(stock > 0, 1).otherwise(0),
        "out_of_stock": when(stock <= 0, 1).otherwise(0),
        "unknown_stock": when(state.isNotNull() & stock.isNull(), 1).otherwise(0),
        "units": when(stock > 0, stock).otherwise(0),
    }


def compute_daily_stock(products_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Compute each store's end-of-day product count and stock metrics from the first extraction date to the last.

    To avoid forward-filling every product, each one contributes a delta on the days it was observed, and the
    metrics are running totals of those deltas. Both windows hold at most one row per day in each partition.
    """
    day = col("extracted_at").cast("date")
    first_day, last_day = (
        lit(bound).cast("date")
        for bound in staged_df.agg(F.min(day), F.max(day)).first()
    )
    records_df = union_all(
        [staged_df.withColumn("day", day), products_df.withColumn("day", first_day)]
    )
    daily_df = records_df.groupBy(*PRODUCT_KEY, "day").agg(
        F.max(struct(*EXTRACTION_ORDER, "stock")).alias("seen")
    )

    prior_days_window = (
        Window.partitionBy(*PRODUCT_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    states_df = daily_df.withColumn("before", F.max("seen").over(prior_days_window))
    old_metrics = _contribution(col("before"))
    new_metrics = _contribution(greatest("before", "seen"))
    deltas_df = states_df.groupBy("store_id", "day").agg(
        *(
            F.sum(new_metrics[name] - old_metrics[name]).alias(name)
            for name in new_metrics
        )
    )

    store_window = Window.partitionBy("store_id").orderBy("day")
    running_totals_df = deltas_df.withColumns(
        {
            **{name: F.sum(name).over(store_window) for name in new_metrics},
            "until": coalesce(date_sub(lead("day").over(store_window), 1), last_day),
        }
    )
    return running_totals_df.select(
        explode(sequence("day", "until")).alias("day"), "store_id", *new_metrics
    )
