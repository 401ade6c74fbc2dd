"""A folder of Parquet tables with atomic multi-table commits.

Spark cannot merge into Parquet, and overwriting a folder breaks concurrent readers. Every write therefore goes to
a new folder, and a commit publishes a versioned manifest of the folders that make up each table::

    ROOT/products/<commit id>-<n>/part=shopee/*.parquet
    ROOT/_commits/0000000007/tables.json

Readers use the latest manifest, so they never see uncommitted writes, and earlier versions stay readable.
If two concurrent writers conflict on a table, the second to commit fails and the first's changes are preserved.
This relies on an atomic folder rename; on an object store without one, run a single writer per dataset.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfsync.operators.frames import empty_frame, union_all
from shelfsync.operators.keyed import lookup_join
from shelfsync.storage import Location

_COMMITS_DIR = "_commits"
_MANIFEST_FILE = "tables.json"

# Upserts are stored as deltas. Compact a partition at this many deltas, or above this fraction of its base size.
_MAX_DELTAS = 16
_MAX_DELTA_RATIO = 0.25

# Appends below this size are compacted into one folder once a partition has this many of them.
_SMALL_APPEND_BYTES = 32 << 20
_MAX_SMALL_APPENDS = 16


class ConcurrentCommitError(RuntimeError):
    """Another job modified a table this commit read or wrote. Nothing was published, so it is safe to retry."""


@dataclass(frozen=True)
class Table:
    """A table definition: name, initial schema, key columns and partition column."""

    name: str
    schema: str
    key: Sequence[str] = ()
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


@dataclass(frozen=True)
class _TableSchema:
    """The key columns and column types of a stored table."""

    key: list[str]
    columns: dict[str, str]


@dataclass(frozen=True)
class _DataFolder:
    """The files from one write. `change` is 0 for base data; deltas since the last rewrite are numbered from 1."""

    path: str
    partition: str | None
    change: int
    size: int


class Snapshot:
    """The tables of a dataset at a specific version."""

    def __init__(
        self,
        root: Location,
        version: int,
        schemas: dict[str, _TableSchema],
        folders: dict[str, list[_DataFolder]],
    ):
        self.root = root
        self.spark = root.spark
        self.version = version
        self._layouts = schemas
        self._folders = folders

    def tables(self) -> list[str]:
        return sorted(self._layouts)

    def location(self, table: Table) -> str:
        return f"{self.root.uri}/{table.name}"

    def size(self, table: Table, partitions: Sequence[str] | None = None) -> int:
        """Return the size in bytes of a table, or of the given partitions."""
        return sum(folder.size for folder in self._folders_of(table, partitions))

    def revision(self, table: Table) -> str:
        """Return a fingerprint of the table's state that changes with every write."""
        return uuid.uuid5(
            uuid.NAMESPACE_URL,
            " ".join(folder.path for folder in self._folders_of(table)),
        ).hex

    def read(self, table: Table, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read a table or the given partitions, merging deltas on read. A table that was never written is empty."""
        folders = self._folders_of(table, partitions)
        base_df = self._scan(table, [folder for folder in folders if not folder.change])
        delta_folders = [folder for folder in folders if folder.change]
        if not delta_folders:
            return base_df
        delta_df = self._scan(table, delta_folders, "_change int", "_cleared boolean")
        latest_change_df = delta_df.groupBy(*table.key).agg(
            F.max("_change").alias("_change")
        )
        unchanged_df = lookup_join(base_df, latest_change_df, table.key, "left_anti")
        if len({folder.change for folder in delta_folders}) > 1:
            delta_df = lookup_join(
                delta_df, latest_change_df, [*table.key, "_change"], "left_semi"
            )
        return unchanged_df.unionByName(
            delta_df.filter(col("_cleared").isNull()).select(*base_df.columns)
        )

    def read_by_name(self, name: str) -> DataFrame:
        """Read a table listed in `tables()`, dropping its internal metadata columns."""
        df = self.read(Table(name, schema="", key=self._layouts[name].key))
        return df.drop(*(column for column in df.columns if column.startswith("_")))

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name for use in `spark.sql`."""
        for name in self.tables():
            self.read_by_name(name).createOrReplaceTempView(name)

    def _stored_columns(self, table: Table) -> dict[str, str]:
        return (
            dict(self._layouts[table.name].columns)
            if table.name in self._layouts
            else {}
        )

    def _folders_of(
        self, table: Table, partitions: Sequence[str] | None = None
    ) -> list[_DataFolder]:
        folders = self._folders.get(table.name, [])
        return [
            folder
            for folder in folders
            if partitions is None or folder.partition in partitions
        ]

    def _scan(
        self, table: Table, folders: list[_DataFolder], *extra_columns: str
    ) -> DataFrame:
        stored_fields = [
            f"`{name}` {dtype}" for name, dtype in self._stored_columns(table).items()
        ]
        schema = ", ".join([*(stored_fields or [table.schema]), *extra_columns])
        if not folders:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root.uri}/{folder.path}" for folder in folders)
        )


class Commit(Snapshot):
    """An open transaction that builds the next dataset version. Only it can read its uncommitted writes.

    Different tables may be written concurrently from different threads.
    """

    def __init__(self, base: Snapshot):
        super().__init__(
            base.root, base.version + 1, dict(base._layouts), dict(base._folders)
        )
        self.started_at = datetime.now(timezone.utc)
        self.id = f"{self.started_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        self._writes = count(1)
        self._base = base
        self._used: set[str] = set()

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to a table and return the rows as stored. Use only on tables that are never upserted."""
        small_folders = [
            folder
            for folder in self._folders_of(table)
            if folder.size < _SMALL_APPEND_BYTES
        ]
        counts = Counter(folder.partition for folder in small_folders)
        if small_folders := [
            folder
            for folder in small_folders
            if counts[folder.partition] >= _MAX_SMALL_APPENDS
        ]:
            self._write(
                table,
                self._scan(table, small_folders).hint("rebalance"),
                instead_of=small_folders,
            )
        return self._scan(table, self._write(table, df))

    def replace(
        self, table: Table, df: DataFrame, partitions: Sequence[str] | None = None
    ) -> None:
        """Overwrite a table or the given partitions with `df`. All rows must belong to those partitions."""
        self._write(table, df, instead_of=self._folders_of(table, partitions))

    def upsert(
        self, table: Table, df: DataFrame, clear: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key. Existing rows for the keys in `clear` are deleted even if `df` has no replacement.

        Only a delta is written, so a small upsert into a large table stays cheap.
        """
        existing_folders = self._folders_of(table)
        if not existing_folders:
            self.replace(table, df)
            return
        if clear is not None:
            df = union_all([df, clear.select(*table.key, lit(True).alias("_cleared"))])
        change = max(folder.change for folder in existing_folders) + 1
        deltas = self._write(
            table, df.withColumn("_change", lit(change)), change=change
        )
        if to_compact := [
            delta.partition
            for delta in deltas
            if _needs_compaction(self._folders_of(table, [delta.partition]))
        ]:
            self.replace(table, self.read(table, to_compact), to_compact)

    def _folders_of(
        self, table: Table, partitions: Sequence[str] | None = None
    ) -> list[_DataFolder]:
        self._used.add(table.name)
        return super()._folders_of(table, partitions)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        instead_of: Sequence[_DataFolder] = (),
        change: int = 0,
    ) -> list[_DataFolder]:
        schema = self._widened(table, df)
        path = f"{table.name}/{self.id}-{next(self._writes)}"
        target = self.root / path
        if table.partition_by:
            df.withColumn("part", col(table.partition_by)).write.partitionBy(
                "part"
            ).parquet(target.uri)
            partition_dirs = [
                name for name in target.names() if name.startswith("part=")
            ]
            partitions = {
                f"{path}/{name}": name.removeprefix("part=") for name in partition_dirs
            }
        else:
            df.write.parquet(target.uri)
            partitions = {path: None}
        new_folders = [
            _DataFolder(subdir, value, change, (self.root / subdir).size())
            for subdir, value in partitions.items()
        ]
        self._layouts[table.name] = schema
        self._folders[table.name] = [
            folder for folder in self._folders_of(table) if folder not in instead_of
        ] + new_folders
        return new_folders

    def _widened(self, table: Table, df: DataFrame) -> _TableSchema:
        """Return the table schema merged with any new columns in `df`. New columns read as null in older files."""
        columns = self._stored_columns(table)
        for name, dtype in df.dtypes:
            if (
                name not in ("_change", "_cleared")
                and columns.setdefault(name, dtype) != dtype
            ):
                raise TypeError(
                    f"{table.name}.{name} is stored as {columns[name]}, not as {dtype}"
                )
        return _TableSchema(list(table.key), columns)

    def _publish(self) -> None:
        """Commit at the next available version, rebasing onto concurrent commits that changed only unrelated tables."""
        while not self._claim_version():
            current = Dataset(self.spark, self.root.uri).snapshot(self.version)
            changed_tables = {
                name
                for name, folders in current._folders.items()
                if folders != self._base._folders.get(name)
            }
            if conflicts := sorted(changed_tables & self._used):
                raise ConcurrentCommitError(
                    f"Another job has changed {', '.join(conflicts)} in {self.root.uri}."
                )
            for name in changed_tables:
                self._layouts[name], self._folders[name] = (
                    current._layouts[name],
                    current._folders[name],
                )
            self.version += 1

    def _claim_version(self) -> bool:
        commit_dir = _commit_folder(self.root, self.version)
        if commit_dir.exists():
            return False
        manifest = json.dumps(
            {"id": self.id, "tables": self._layouts, "folders": self._folders},
            default=asdict,
        )
        staging_dir = self.root / f"{_COMMITS_DIR}/draft-{self.id}-{self.version}"
        (staging_dir / _MANIFEST_FILE).write_text(manifest)
        staging_dir.rename(commit_dir)
        # Renaming onto an existing folder nests the source inside it, so read the manifest back to see who won the race.
        return (commit_dir / _MANIFEST_FILE).read_text() == manifest


class Dataset:
    """A versioned dataset stored under `root`. Nothing is created there until the first commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, or the latest by default. Version 0 is the empty dataset."""
        if version is None:
            version = max(
                (
                    int(name)
                    for name in (self.root / _COMMITS_DIR).names()
                    if name.isdigit()
                ),
                default=0,
            )
        if version == 0:
            return Snapshot(self.root, 0, {}, {})
        manifest = json.loads(
            (_commit_folder(self.root, version) / _MANIFEST_FILE).read_text()
        )
        schemas = {
            name: _TableSchema(**schema) for name, schema in manifest["tables"].items()
        }
        folders = {
            name: [_DataFolder(**entry) for entry in entries]
            for name, entries in manifest["folders"].items()
        }
        return Snapshot(self.root, version, schemas, folders)

    def read(self, table: Table, partitions: Sequence[str] | None = None) -> DataFrame:
        return self.snapshot().read(table, partitions)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Open a transaction and publish its writes atomically if the block exits without an exception."""
        commit = Commit(self.snapshot())
        yield commit
        commit._publish()

    def unused_folders(self, kept_versions: int = 1) -> list[str]:
        """List data folders not referenced by the last `kept_versions` versions, for a retention job to delete.

        The dataset never deletes data itself. Call this only when no job is writing, as it also lists uncommitted writes.
        """
        if kept_versions < 1:
            raise ValueError("The current version must be kept.")
        current = self.snapshot()
        versions = range(current.version, max(current.version - kept_versions, 0), -1)
        table_folders = [
            folders
            for version in versions
            for folders in self.snapshot(version)._folders.values()
        ]
        referenced_paths = {
            folder.path.partition("/part=")[0]
            for folders in table_folders
            for folder in folders
        }
        existing_paths = (
            f"{table}/{name}"
            for table in current.tables()
            for name in (self.root / table).names()
        )
        return [
            f"{self.root.uri}/{path}"
            for path in existing_paths
            if path not in referenced_paths
        ]


def _needs_compaction(folders: list[_DataFolder]) -> bool:
    delta_sizes = [folder.size for folder in folders if folder.change]
    base_size = sum(folder.size for folder in folders if not folder.change)
    return (
        len(delta_sizes) >= _MAX_DELTAS
        or sum(delta_sizes) > base_size * _MAX_DELTA_RATIO
    )


def _commit_folder(root: Location, version: int) -> Location:
    return root / f"{_COMMITS_DIR}/{version:010d}"
