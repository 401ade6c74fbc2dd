"""Append pages to the page file archive, with support for concurrent writers.

Each writer stages its files in its own hidden folder, commits their keys to the archive's index, and then moves
the files into place. The index is a dataset, so if two writers stage the same page, only one can commit its key. If
a writer stops after committing its keys, the next writer finishes moving its files.
"""

from __future__ import annotations

from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from shelfsync.operators.frames import constant_rows, union_all
from shelfsync.operators.keyed import semi_join, deduplicate_new_rows
from shelfsync.schemas import PAGE_KEY
from shelfsync.session import run_concurrently
from shelfsync.sinks.dataset import ConcurrentCommitError, Dataset, Snapshot, Table
from shelfsync.sources.page_files import FILE_OPTIONS
from shelfsync.storage import Location, OwnedFolder, scratch_scope

_INDEX, _STAGING = "_index", "_staging"

_PAGE_KEYS = Table(
    "page_keys",
    "run_id bigint, feed string, page_no bigint, day string",
    partition_by="day",
)
_LANDINGS = Table("landings", "folder string")


class _PageKeyConflictError(Exception):
    """Another landing has entered some of the same pages."""


@scratch_scope()
def land_pages(pages: DataFrame, archive: str) -> None:
    """Append pages not yet in the archive. Only the index partitions for their platforms and fetch dates are read."""
    root = Location(pages.sparkSession, archive)
    index = Dataset(root.spark, (root / _INDEX).uri)
    _finalize_pending_landings(root, index)
    dated_pages = pages.withColumn("fetch_date", col("fetched_at").cast("date"))
    partitions = (
        dated_pages.select(_day_partition(), "platform", "fetch_date")
        .distinct()
        .collect()
    )
    folders = {
        day: root / f"platform={platform}/fetch_date={fetch_date}"
        for day, platform, fetch_date in partitions
    }
    while True:
        staging = OwnedFolder(root.spark, (root / _STAGING).uri, "landing")
        try:
            _stage_and_commit_keys(dated_pages, folders, staging, index)
        except _PageKeyConflictError:
            staging.discard()
        else:
            _publish(staging, root)
            staging.discard()
            return


def _day_partition() -> Column:
    return concat_ws("_", "platform", "fetch_date").alias("day")


def _stage_and_commit_keys(
    dated_pages: DataFrame,
    folders: dict[str, Location],
    staging: OwnedFolder,
    index: Dataset,
) -> None:
    snapshot = index.snapshot()
    indexed_keys = snapshot.read(_PAGE_KEYS, list(folders))
    unindexed_keys = _read_unindexed_keys(snapshot, folders)
    existing_keys = union_all([indexed_keys, *unindexed_keys])
    new_pages = deduplicate_new_rows(dated_pages, existing_keys, PAGE_KEY)
    new_pages.write.mode("append").options(**FILE_OPTIONS).partitionBy(
        "platform", "fetch_date"
    ).json(staging.uri)
    new_keys = new_pages.select(*PAGE_KEY, _day_partition())
    landing_df = constant_rows(index.spark, "folder", [staging.name])
    while True:
        with suppress(ConcurrentCommitError), index.commit() as commit:
            is_stale = commit.version > snapshot.version + 1
            if (
                is_stale
                and not semi_join(
                    new_keys, commit.read(_PAGE_KEYS, list(folders)), PAGE_KEY
                ).isEmpty()
            ):
                raise _PageKeyConflictError
            keys_to_index = union_all([new_keys, *unindexed_keys])
            run_concurrently(
                index.spark,
                lambda: commit.append(_PAGE_KEYS, keys_to_index),
                lambda: commit.append(_LANDINGS, landing_df),
            )
            return


def _read_unindexed_keys(
    index: Snapshot, folders: dict[str, Location]
) -> list[DataFrame]:
    """Read page keys from archive partitions that are missing from the index, for a one-time backfill."""
    reader = index.spark.read.schema(_PAGE_KEYS.schema).options(**FILE_OPTIONS)
    unindexed_days = (
        day
        for day, folder in folders.items()
        if not index.size(_PAGE_KEYS, [day]) and folder.exists()
    )
    return [
        reader.json(folders[day].uri).withColumn("day", lit(day))
        for day in unindexed_days
    ]


def _finalize_pending_landings(root: Location, index: Dataset) -> None:
    """Publish files left in staging whose keys are already committed to the index."""
    if staged_folders := (root / _STAGING).names():
        for (folder,) in (
            index.read(_LANDINGS).filter(col("folder").isin(staged_folders)).collect()
        ):
            _publish(root / f"{_STAGING}/{folder}", root)


def _publish(source: Location, target: Location, depth: int = 3) -> None:
    """Recursively move staged files into their platform and date partitions. Another job may be moving them too."""
    try:
        if depth:
            target.make_folder()
            for name in source.names():
                if not name.startswith(("_", ".")):
                    _publish(source / name, target / name, depth - 1)
        elif not source.rename(target):
            raise OSError(f"Could not move {source.uri} to {target.uri}.")
    except (OSError, Py4JJavaError):
        if source.exists():
            raise
