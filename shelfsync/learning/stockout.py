"""Predict which products will be out of stock at their next sync, based on their stock history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log,
    min_by,
    sqrt,
    try_divide,
    when,
)

from shelfsync.catalog.history import build_product_timelines
from shelfsync.catalog.stock import get_stock_observations
from shelfsync.functions.times import timestamp_literal
from shelfsync.learning.classifier import Prediction, fit_probability, evaluate_model
from shelfsync.operators.ordered import max_before, next_row, previous_row, sum_before
from shelfsync.schemas import PRODUCT_KEY
from shelfsync.storage import materialize


def _with_sales_history(staged: DataFrame) -> DataFrame:
    """Return each stock observation with units `sold` since the previous one, prior sales totals and the `next` stock.

    Sales are only known between consecutive observations where the product was in stock and was not restocked.
    """
    timelines = build_product_timelines(staged)
    stock = col("stock").cast("double")
    previous_stock = col("before.stock")
    sold = col("sold")
    observations = timelines.scan(
        get_stock_observations(staged),
        before=previous_row("stock"),
        next=next_row("stock"),
    )
    return timelines.scan(
        observations.withColumn(
            "sold",
            when(
                (previous_stock > 0) & (stock <= previous_stock), previous_stock - stock
            ),
        ),
        sold_earlier=sum_before(sold),
        steps_earlier=sum_before(sold.isNotNull().cast("int")),
        most_sold_earlier=max_before(sold),
        most_stock_earlier=max_before(stock),
    )


def _build_features() -> dict[str, Column]:
    stock = col("stock").cast("double")
    sold = col("sold")
    num_intervals = col("steps_earlier") + sold.isNotNull().cast("int")
    mean_sales = try_divide(col("sold_earlier") + coalesce(sold, lit(0)), num_intervals)

    def compute_sell_through(sales: Column) -> Column:
        return sales / (sales + stock)

    features = {
        "log_stock": log(stock),
        "usual_pressure": compute_sell_through(mean_sales),
        "recent_pressure": compute_sell_through(coalesce(sold, mean_sales)),
        "peak_pressure": compute_sell_through(greatest(sold, col("most_sold_earlier"))),
        "share_left": stock / greatest(stock, col("most_stock_earlier")),
        "no_history": num_intervals == 0,
        "scarcity_without_history": when(num_intervals == 0, 1 / sqrt(stock)),
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


def predict_stockout_risk(staged: DataFrame, cutoff: datetime) -> Prediction:
    """Predict the stockout `risk` at the next observation for each product in stock when last seen before `cutoff`.

    Records at or after the cutoff are used only to evaluate the model.
    """
    is_before_cutoff = col("extracted_at") < timestamp_literal(cutoff)
    features = _build_features()
    examples = materialize(
        _with_sales_history(staged.filter(is_before_cutoff))
        .filter("stock > 0")
        .withColumns({**features, "label": col("next.stock") <= 0})
        .select(
            "platform_id",
            "store_id",
            col("stock").alias("last_stock"),
            "label",
            *features,
        )
    )
    risk = fit_probability(examples.filter(col("label").isNotNull()), list(features))
    risks = examples.filter(col("label").isNull()).select(
        "platform_id", "store_id", "last_stock", risk.alias("risk")
    )

    sold_out = (min_by("stock", "run_id") <= 0).alias("label")
    outcomes = (
        get_stock_observations(staged.filter(~is_before_cutoff))
        .groupBy(*PRODUCT_KEY)
        .agg(sold_out)
    )
    held_out = materialize(
        risks.join(outcomes, PRODUCT_KEY).select(col("risk").alias("score"), "label")
    )
    return Prediction(risks, evaluate_model(held_out))
