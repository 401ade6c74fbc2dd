"""Incremental refresh: merge newly landed pages to produce the same catalog as a full sync.

A run's pages may arrive days apart, so each page is parsed once into `parsed_pages`, and every batch revalidates
the affected runs using all their pages received so far. That table stores flat records, omits the bodies of valid
pages, and is partitioned by fetch date. A batch reads only the partitions that the `run_days` index lists for its runs.

A late page that stops its feed retracts the records of subsequent pages; see `shelfsync.catalog.provisional`.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, input_file_name, lit, when

from shelfsync.catalog.merge import from_page_records
from shelfsync.catalog.provisional import merge_runs
from shelfsync.ingest.chain import (
    first_stop_page,
    has_gap,
    is_after_stop,
    mark_accepted,
    get_rejected_pages,
    drop_ok_bodies,
)
from shelfsync.ingest.envelopes import OK
from shelfsync.ingest.normalize import parse_flat_pages, product_records
from shelfsync.jobs.sync import CHECKS, QUARANTINE, Load, check_load
from shelfsync.operators.frames import constant_rows, union_all
from shelfsync.operators.keyed import semi_join, latest_per_key, lookup_join
from shelfsync.schemas import PAGE_KEY, PLATFORMS, TABLE_SCHEMAS
from shelfsync.session import run_concurrently
from shelfsync.sinks.dataset import Commit, Dataset, Table
from shelfsync.sources.page_files import read_bodies
from shelfsync.storage import materialize
from shelfsync.streaming.runner import process_available_batches, run_id_range_filter

PARSED_PAGES = Table(
    "parsed_pages", TABLE_SCHEMAS["api_pages"], partition_by="fetch_date"
)
RUN_DAYS = Table("run_days", "run_id bigint, fetch_date date")
LAST_REFRESH = Table("last_refresh", "load_id string")


def refresh(dataset: Dataset, pages: DataFrame) -> Load | None:
    """Merge the page files that have arrived since the last call and run data quality checks on the catalog.

    Returns the latest load after checking it, even if an earlier call committed it and stopped before the checks.
    If there are no new pages and no unchecked load, returns None and writes nothing.
    """
    commit = process_available_batches(
        pages.withColumn("file", input_file_name()), dataset, "refresh", _apply_batch
    )
    load = (
        Load(commit.id, commit.version, PLATFORMS)
        if commit
        else _get_unchecked_load(dataset)
    )
    if load:
        check_load(dataset, load)
    return load


def _get_unchecked_load(dataset: Dataset) -> Load | None:
    """Return the latest load if it has no check results. It will be checked against the current catalog version."""
    snapshot = dataset.snapshot()
    unchecked = (
        snapshot.read(LAST_REFRESH)
        .join(snapshot.read(CHECKS), "load_id", "left_anti")
        .first()
    )
    return unchecked and Load(unchecked.load_id, snapshot.version, PLATFORMS)


def _apply_batch(commit: Commit, batch: DataFrame) -> None:
    load_marker = constant_rows(commit.spark, "load_id", [commit.id])
    run_concurrently(
        commit.spark,
        lambda: commit.replace(LAST_REFRESH, load_marker),
        lambda: _load_batch(commit, batch),
    )


def _load_batch(commit: Commit, batch: DataFrame) -> None:
    """Parse and store a batch of pages, then update the catalog and quarantine for the affected runs.

    Duplicate pages are stored as is, since neither the merge nor the quarantine double-counts them.
    """
    metadata_columns = {
        "version": lit(commit.version),
        "fetch_date": col("fetched_at").cast("date"),
    }
    new_pages = commit.append(
        PARSED_PAGES,
        drop_ok_bodies(parse_flat_pages(batch)).withColumns(metadata_columns),
    )
    affected_days = _get_affected_days(commit, new_pages)
    if not affected_days:
        return
    pages = commit.read(PARSED_PAGES, [str(day) for day, *_ in affected_days]).filter(
        _in_run_ranges(affected_days)
    )
    classified_pages = materialize(_classify_pages(pages, commit.version))
    record_counts, file_uris = _summarize_pages(classified_pages)
    flagged_pages = lookup_join(
        pages,
        classified_pages.select(*PAGE_KEY, "version", "accepted"),
        [*PAGE_KEY, "version"],
        "inner",
    )
    run_concurrently(
        commit.spark,
        lambda: _merge_records(commit, flagged_pages, classified_pages, record_counts),
        lambda: _quarantine_pages(commit, new_pages, classified_pages, file_uris),
    )


def _get_affected_days(commit: Commit, new_pages: DataFrame) -> list[tuple]:
    """Add `new_pages` to the `run_days` index and find every date on which their runs have pages.

    Returns one (fetch date, min affected run ID, max affected run ID) row per date.
    """
    new_run_days = commit.append(
        RUN_DAYS, new_pages.select(*RUN_DAYS.columns).distinct()
    )
    affected_run_days = semi_join(
        commit.read(RUN_DAYS).filter(run_id_range_filter(new_run_days)),
        new_run_days,
        ["run_id"],
    )
    return (
        affected_run_days.groupBy("fetch_date")
        .agg(F.min("run_id"), F.max("run_id"))
        .collect()
    )


def _in_run_ranges(ranges: list[tuple]) -> Column:
    """Build a predicate matching the affected run ID range of any date, which lets the scan skip files."""
    if len(ranges) == 1:
        return col("run_id").between(*ranges[0][1:])
    return _in_run_ranges(ranges[::2]) | _in_run_ranges(ranges[1::2])


def _classify_pages(pages: DataFrame, version: int) -> DataFrame:
    """Classify the latest copy of each page for the runs that received a page in `version`.

    Returns page metadata without records, flagging whether the page is `accepted`, whether its run is `provisional`,
    and whether it may be newly rejected for following a stop page (`newly_cut`).
    """
    columns = [
        "version",
        "file",
        "shop_id",
        "platform",
        "fetched_at",
        "verdict",
        "stops",
        "record_count",
    ]
    page_metadata = latest_per_key(
        pages.select(*PAGE_KEY, *columns), PAGE_KEY, ["version", "file"]
    )
    is_new = col("version") == version
    runs = page_metadata.groupBy("run_id").agg(
        first_stop_page(),
        has_gap(),
        bool_or(is_new).alias("touched"),
        bool_or(is_new & col("stops")).alias("newly_cut"),
    )
    classified_pages = mark_accepted(
        lookup_join(page_metadata, runs.filter("touched"), ["run_id"], "inner")
    )
    return classified_pages.withColumn(
        "newly_cut", is_after_stop() & (is_new | col("newly_cut"))
    )


def _summarize_pages(classified_pages: DataFrame) -> tuple[dict[str, int], list[str]]:
    """Return the record count per store and the files containing `newly_cut` pages, using a single scan."""
    totals = (
        classified_pages.groupBy("platform", when(col("newly_cut"), col("file")))
        .sum("record_count")
        .collect()
    )
    record_counts = Counter()
    for store, _, count in totals:
        record_counts[store] += count
    return record_counts, sorted(
        {file_uri for _, file_uri, _ in totals if file_uri is not None}
    )


def _quarantine_pages(
    commit: Commit,
    new_pages: DataFrame,
    classified_pages: DataFrame,
    file_uris: list[str],
) -> None:
    """Upsert rejected pages into the quarantine table.

    Invalid pages were stored with their bodies. Bodies of pages after a stop page are reread from the source files.
    """
    rejected_dfs = [
        new_pages.filter(col("verdict") != OK).withColumn("accepted", lit(False))
    ]
    pages_after_stop = classified_pages.filter("newly_cut")
    if file_uris:
        bodies = semi_join(
            read_bodies(commit.spark, file_uris), pages_after_stop, PAGE_KEY
        ).dropDuplicates(PAGE_KEY)
        rejected_dfs.append(lookup_join(pages_after_stop, bodies, PAGE_KEY))
    commit.upsert(QUARANTINE, get_rejected_pages(union_all(rejected_dfs)))


def _merge_records(
    commit: Commit,
    flagged_pages: DataFrame,
    classified_pages: DataFrame,
    record_counts: dict[str, int],
) -> None:
    """Replace the existing records of the runs in `classified_pages` with the records from `flagged_pages`."""
    runs = classified_pages.select("run_id", "provisional").distinct()
    merge_runs(
        commit, from_page_records(product_records(flagged_pages)), record_counts, runs
    )
