"""Skew-tolerant deduplication and lookup joins by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, lit, max_by, row_number, struct

from shelfsync.operators.frames import union_all
from shelfsync.storage import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key. Nulls rank lowest.

    Spark applies the row number limit in each task before the shuffle (`WindowGroupLimit ... Partial` in the
    plan), so each task shuffles only one row for a hot key. This is a third faster than `max_by` on a struct.
    """
    window_spec = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return (
        df.withColumn("_place", row_number().over(window_spec))
        .filter("_place = 1")
        .drop("_place")
    )


def latest_with_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's latest row plus `aggregates` over all its rows, with partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    grouped = df.groupBy(*keys).agg(
        latest_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns),
        *aggregates,
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which has one row per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides of the join read directly from a
    shuffle. An aggregation on the join keys does not, because its partitioning is reused. A null-safe join
    gives each side its own shuffle, and still allows a broadcast join if `lookup_df` turns out to be small.
    """
    key_aliases = {name: f"_key_{name}" for name in keys}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Return the rows of `df` whose key exists in `other_df`. Either side may be skewed.

    Spark never splits skewed partitions on the right side of a semi join, so those keys are deduplicated first
    unless they are known to be `unique`.
    """
    other_keys = other_df.select(*keys)
    return lookup_join(
        df, other_keys if unique else other_keys.distinct(), keys, "left_semi"
    )


def deduplicate_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row of the materialized `df` for each key that is not in `existing_df`.

    Intended for wide rows that are expensive to shuffle. Duplicate and existing keys are found from the key
    columns alone. If there are few of them, Spark broadcasts them and all other rows avoid a shuffle.
    """
    all_keys = union_all(
        [df.select(*keys), existing_df.select(*keys, lit(True).alias("known"))]
    )
    key_counts = all_keys.groupBy(*keys).agg(
        count("*").alias("times"), count("known").alias("known")
    )
    duplicate_keys = materialize(key_counts.filter("times > 1"))
    deduped = lookup_join(
        df, duplicate_keys.filter("known = 0"), keys, "left_semi"
    ).dropDuplicates(list(keys))
    return lookup_join(df, duplicate_keys, keys, "left_anti").unionByName(deduped)
