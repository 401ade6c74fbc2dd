"""Small helpers for building DataFrame query plans."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def constant_rows(
    spark: SparkSession, col_name: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame from a small list of literals, with one row per value."""
    return spark.range(0, 1, 1, 1).select(explode(lit(list(values))).alias(col_name))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_expensive_column(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it. Wrapping the
    expression in a generator prevents this.
    """
    return df.select("*", explode(array(expr)).alias(col_name))
