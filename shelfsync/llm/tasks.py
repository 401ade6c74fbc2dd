"""Helpers for running Python in Spark tasks, reading size-bounded batches and producing columns or files."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from shelfsync.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_ROWS = 256
_MAX_BATCH_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless the session already sets it.

    Several copies of each batch are held off-heap, and text data fills Spark's default batch size of 64 MiB.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_MAX_BATCH_BYTES))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition. `func` must yield columns in `schema` order."""
    _prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Row-wise `map_batches` for functions vectorized within a text. Holds only a few rows as Python objects."""

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        buffer, buffer_bytes = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row))
            if len(buffer) == _MAX_BATCH_ROWS or buffer_bytes > _MAX_BATCH_BYTES:
                yield zip(*buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield zip(*buffer)

    return map_batches(df, process_partition, schema)


def make_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[[Column], Column]:
    """Wrap the scalar function `func` in an Arrow UDF, so that a row's other columns stay in the JVM."""
    _prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def run(column: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in _iter_values(column)], arrow_type)

    return run


def iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(_iter_values, batch.columns))


def _iter_values(column: pa.Array) -> Iterator:
    for start in range(0, len(column), _MAX_BATCH_ROWS):
        yield from column.slice(start, _MAX_BATCH_ROWS).to_pylist()


def task_attempt_filename() -> str:
    """Return a file name unique to the current task attempt."""
    return f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file on shared storage and rename it to `uri` once the write succeeds."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    folder, _, name = path.rpartition("/")
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_{name}.unfinished"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def commit_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that write `files` and commit their manifest to `folder`, which must not already have one.

    Spark commits the rows of only one attempt per task, so the manifest covers every record exactly once, even if
    lost executors left orphaned files behind.
    """
    files.write.parquet(_manifest_path(folder))
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of files committed to `folder`."""
    return spark.read.parquet(_manifest_path(folder))


def _manifest_path(folder: str) -> str:
    return f"{str(folder).rstrip('/')}/manifest.parquet"


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition into as many partitions as files, since the list is tiny relative to the work it represents."""
    return files.repartition(max(1, files.count()))
