"""Read the raw response archive: JSON Lines files partitioned by marketplace and fetch date.

Bodies are stored as opaque text, so malformed JSON and HTML are preserved byte for byte.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfsync.operators.frames import empty_frame
from shelfsync.operators.keyed import lookup_join
from shelfsync.schemas import PAGE_KEY, TABLE_SCHEMAS
from shelfsync.storage import Location, materialize

_SCHEMA = f"{TABLE_SCHEMAS['api_pages']}, fetch_date date"

# By default, Spark's JSON source truncates timestamps to milliseconds and reads a corrupt line as a row of nulls.
FILE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


def read_page_files(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archived pages. Filters on `platform` or `fetch_date` enable partition pruning."""
    return spark.read.schema(_SCHEMA).options(**FILE_OPTIONS).json(archive_path)


def stream_page_files(
    spark: SparkSession, archive_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the archived pages as a stream for the jobs in `shelfsync.streaming`."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return (
        spark.readStream.schema(_SCHEMA)
        .options(**FILE_OPTIONS, **rate_limit_options)
        .json(archive_path)
        .drop("fetch_date")
    )


def read_bodies(spark: SparkSession, file_uris: Sequence[str]) -> DataFrame:
    """Read the page key and `body` from landed JSON or Parquet files, skipping files that no longer exist."""
    paths = [path for path in map(unquote, file_uris) if Location(spark, path).exists()]
    if not paths:
        return empty_frame(spark, _SCHEMA).select(*PAGE_KEY, "body")
    file_format = "json" if ".json" in paths[0].rpartition("/")[2] else "parquet"
    return spark.read.load(paths, file_format, _SCHEMA, **FILE_OPTIONS).select(
        *PAGE_KEY, "body"
    )


def filter_runs_by_start_date(
    pages: DataFrame,
    start_date: date,
    end_date: date,
    max_run_duration: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return all pages of runs that started between `start_date` and `end_date`, inclusive.

    Only dates within `max_run_duration` of that range are scanned.
    """
    fetch_date = (
        col("fetch_date")
        if "fetch_date" in pages.columns
        else col("fetched_at").cast("date")
    )
    candidate_pages = pages.filter(
        fetch_date.between(start_date - max_run_duration, end_date + max_run_duration)
    )
    runs = candidate_pages.groupBy("run_id").agg(
        F.min(fetch_date).between(start_date, end_date).alias("wanted")
    )
    return lookup_join(
        candidate_pages, materialize(runs.filter("wanted")), ["run_id"], "left_semi"
    )
