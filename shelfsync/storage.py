"""Shared storage utilities: cluster file system paths and intermediate results that survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfsync.session import run_concurrently

_scoped_scratch_folders: ContextVar[list[ScratchFolder]] = ContextVar("made_in_scope")


class Location:
    """A file or folder on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, including scheme and host, which resolves identically on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file. An existing file is never overwritten."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def rename(self, target: Location) -> bool:
        return self._files.rename(self._path, target._path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as named by `spark.checkpoint.dir`.

    A local session without that setting gets a folder of its own in the SQL warehouse, which goes when it ends.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    session_folder = SessionFolder(
        spark, spark.conf.get("spark.sql.warehouse.dir"), "session"
    )
    context.setCheckpointDir(session_folder.uri)
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/shelfsync/{label}-{uuid.uuid4().hex}"


class OwnedFolder(Location):
    """A new, uniquely named folder under `parent`. It is private to its creator, who can safely delete it."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.make_folder()

    def discard(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class SessionFolder(OwnedFolder):
    """A temporary folder that is deleted when the session ends."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/shelfsync", label)
        self._files.deleteOnExit(self._path)


class ScratchFolder(SessionFolder):
    """A temporary folder for intermediate results, deleted when the enclosing `scratch_scope` or session ends."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, get_shared_folder(spark), "scratch")
        _scoped_scratch_folders.get([]).append(self)

    def store(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write `rows` to this folder as Parquet and read them back.

        The data outlives any scope opened after this folder was created.
        """
        folder = f"{self.uri}/rows"
        # Dictionary encoding takes a fifth of the write time and makes Spark underestimate the broadcast size.
        rows.write.option("parquet.enable.dictionary", False).parquet(
            folder, partitionBy=partition_by
        )
        return self.spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this scope on exit. Returned results must not depend on them."""
    scratch_folders: list[ScratchFolder] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scratch_folders:
            folder.discard()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute `rows` once, write them to the shared folder, and read them back.

    This truncates the lineage, tolerates executor loss, enables column pruning downstream, and gives the optimizer
    accurate size statistics, so it broadcasts the result only if it is small.
    """
    return ScratchFolder(rows.sparkSession).store(rows, partition_by)


def materialize_all(
    *dfs: DataFrame, partition_by: str | None = None
) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df, partition_by) for df in dfs)
    )
