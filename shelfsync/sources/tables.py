"""Read input tables with explicit schemas. Each table is a Parquet file or folder named `NAME.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync.schemas import TABLE_SCHEMAS
from shelfsync.storage import Location

# Spark's minimum input split size. It applies even though response text compresses tenfold and is slow to parse.
_MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from `data_dir`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def ensure_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` if its source at `path` is too small to give every core an input split.

    Large tables keep their scan partitioning to avoid shuffling their text columns.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if Location(df.sparkSession, path).size() < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def read_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `api_pages` table with enough partitions to parse it on all cores."""
    return ensure_parallelism(
        read_table(spark, data_dir, "api_pages"), table_path(data_dir, "api_pages")
    )
