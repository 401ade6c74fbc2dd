"""Backfill by replaying stored tables through a streaming job as a series of file batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when

from shelfsync.session import run_concurrently
from shelfsync.sinks.dataset import Dataset
from shelfsync.sources.tables import read_table
from shelfsync.storage import ScratchFolder, scratch_scope
from shelfsync.streaming.runner import stream_table

# The column that best approximates a row's arrival time in each table.
_ARRIVAL_TIME_COLUMNS = {
    "api_pages": "landed_at",
    "api_requests": "sent_at",
    "staged_products": "extracted_at",
    "shop_orders": "update_time",
}


@scratch_scope()
def replay(
    job: Callable[..., object],
    dataset: Dataset,
    data_dir: str,
    names: Sequence[str],
    deliveries: int = 3,
) -> None:
    """Replay the tables in `names` as `deliveries` batches, oldest first.

    `job(dataset, *streams)` is called after each batch lands, and restarts from its checkpoint each time.
    """
    spark = dataset.spark
    folder = ScratchFolder(spark)

    def stage_batches(name: str) -> None:
        df = read_table(spark, data_dir, name)
        batched_df = df.withColumn(
            "delivery",
            _assign_batch_number(df, _ARRIVAL_TIME_COLUMNS[name], deliveries),
        )
        batched_df.write.partitionBy("delivery").parquet(
            (folder / f"waiting/{name}").uri
        )
        (folder / f"landed/{name}").make_folder()

    run_concurrently(spark, *(partial(stage_batches, name) for name in names))
    for batch_number in range(deliveries):
        for name in names:
            batch_folder = folder / f"waiting/{name}/delivery={batch_number}"
            if batch_folder.exists() and not batch_folder.rename(
                folder / f"landed/{name}/{batch_number}"
            ):
                raise OSError(f"Could not deliver {batch_folder.uri}.")
        job(
            dataset,
            *(
                stream_table(spark, (folder / f"landed/{name}").uri, name)
                for name in names
            ),
        )


def _assign_batch_number(
    df: DataFrame, arrival_column: str, num_batches: int
) -> Column:
    """Bucket rows into batches of roughly equal size by arrival time quantile."""
    boundaries = df.agg(
        percentile_approx(arrival_column, [i / num_batches for i in range(num_batches)])
    ).scalar()
    boundary_flags = (
        when(col(arrival_column) > boundaries[i], 1).otherwise(0)
        for i in range(1, num_batches)
    )
    return sum(boundary_flags, lit(0))
