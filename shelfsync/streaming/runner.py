"""Shared utilities for streaming jobs.

Each job invocation processes the data that has arrived since the previous one and returns, so any scheduler can
run it. Every micro-batch is a single, idempotent commit to the dataset, so a job can safely restart at any point.

No job uses a watermark, because rows may arrive days late and must still be counted. Unbounded state, such as the
set of pages already processed, is therefore kept in tables rather than in the state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfsync.schemas import TABLE_SCHEMAS
from shelfsync.sinks.dataset import Commit, Dataset
from shelfsync.storage import scratch_scope


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under `folder` using the schema of the input table `table_name`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(str(folder))


def process_available_batches(
    stream: DataFrame,
    dataset: Dataset,
    job_name: str,
    apply_batch: Callable[[Commit, DataFrame], None],
) -> Commit | None:
    """Commit each available micro-batch of `stream` and return the last commit, or None if there was no new data.

    The streaming checkpoint is stored in the dataset under `job_name`.
    """
    last_commit = None

    def commit_batch(batch: DataFrame, _batch_id: int) -> None:
        nonlocal last_commit
        with scratch_scope(), Dataset(
            batch.sparkSession, dataset.root.uri
        ).commit() as commit:
            apply_batch(commit, batch)
        last_commit = commit

    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{dataset.root.uri}/_streams/{job_name}"
    ).start().awaitTermination()
    return last_commit


def run_id_range_filter(batch: DataFrame) -> Column:
    """Build a filter for the run ID range in `batch`. IDs increase over time, so it lets scans skip older files."""
    min_run_id, max_run_id = batch.agg(F.min("run_id"), F.max("run_id")).first()
    return col("run_id").between(min_run_id, max_run_id)
