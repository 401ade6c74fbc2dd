"""Process a backlog of landed runs as daily loads that can safely resume after any interruption."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
)

from shelfsync.catalog.merge import CATALOG
from shelfsync.catalog.provisional import merge_runs
from shelfsync.ingest.chain import has_gap
from shelfsync.jobs.sync import ExtractResult, extract, write_load
from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import semi_join, lookup_join
from shelfsync.schemas import PAGE_KEY, PRODUCT_KEY
from shelfsync.session import run_concurrently
from shelfsync.sinks.dataset import Commit, Dataset, Table
from shelfsync.storage import materialize, materialize_all, scratch_scope

log = logging.getLogger(__name__)

LEDGER = Table(
    "daily_loads",
    "load_date date, runs bigint, records bigint, keys_written bigint, table_rows bigint",
)
# Each day's runs at load time, and the products that may have first appeared on that day.
DAILY_RUNS = Table(
    "daily_runs",
    "run_id bigint, load_date date, pages bigint",
    partition_by="load_date",
)
DAILY_INSERTS = Table(
    "daily_inserts",
    "store_id string, platform_id string, provisional boolean, load_date date",
    partition_by="load_date",
)

# Number of days processed per scan of the raw pages. A crash loses at most one batch of parsing work.
_DAYS_PER_BATCH = 7


@scratch_scope()
def load_backlog(
    dataset: Dataset, pages: DataFrame, max_loads: int | None = None
) -> list[date]:
    """Load the days with unprocessed runs or pages, oldest first, and return their dates.

    A run belongs to the day of its first page, and `pages` must contain all landed pages for each day it covers. A
    day's load and its ledger row are committed atomically. A day with a late-arriving run or page is reloaded, leaving
    the ledger and the catalog as if the data had arrived on time. This includes a late error page, which retracts
    the records that follow it.
    """
    load_date = F.min("fetched_at").cast("date").alias("load_date")
    first_fetches = pages.groupBy(*PAGE_KEY).agg(
        F.min("fetched_at").alias("fetched_at")
    )
    runs = first_fetches.groupBy("run_id").agg(
        load_date, count("*").alias("pages"), has_gap()
    )
    runs = materialize(runs, partition_by="load_date")
    pending_days = sorted(_find_changed_days(runs, dataset.read(DAILY_RUNS)).collect())[
        :max_loads
    ]
    for start in range(0, len(pending_days), _DAYS_PER_BATCH):
        _load_days(dataset, pages, runs, pending_days[start : start + _DAYS_PER_BATCH])
    return [day.load_date for day in pending_days]


def _find_changed_days(runs: DataFrame, loaded_runs: DataFrame) -> DataFrame:
    """Find the days whose runs differ from those loaded. A late first page can move a run, which changes two days."""
    all_runs = union_all(
        [
            runs.withColumn("landed", col("run_id")),
            loaded_runs.join(runs, "run_id", "left_semi"),
        ]
    )
    compared = all_runs.groupBy(*DAILY_RUNS.columns).agg(
        count("*").alias("times"), F.max("landed").alias("landed")
    )
    days = compared.groupBy("load_date").agg(
        count("landed").alias("runs"),
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        (F.min("times") == 1).alias("changed"),
    )
    return days.filter("changed")


@scratch_scope()
def _load_days(
    dataset: Dataset, pages: DataFrame, runs: DataFrame, days: list[Row]
) -> None:
    """Extract the runs of `days`, materialize the results partitioned by day, then commit each day separately."""
    batch_runs = runs.filter(
        col("load_date").isin([day.load_date for day in days])
    ).select("run_id", "load_date")
    # The range filter lets the scan skip other days' files; the join then keeps only this batch's runs.
    in_run_range = col("run_id").between(
        min(day.first_run for day in days), max(day.last_run for day in days)
    )
    with_load_date = (
        df.join(batch_runs, "run_id") for df in extract(pages.filter(in_run_range))
    )
    materialized = materialize_all(*with_load_date, partition_by="load_date")
    (latest_date,) = dataset.read(LEDGER).agg(F.max("load_date")).first()
    for day in days:
        day_filter = col("load_date") == day.load_date
        extracted = ExtractResult(
            *(df.filter(day_filter).drop("load_date") for df in materialized)
        )
        _load_day(
            dataset,
            extracted,
            runs.filter(day_filter),
            day,
            is_late=day.load_date <= (latest_date or date.min),
        )


def _load_day(
    dataset: Dataset, extracted: ExtractResult, runs: DataFrame, day: Row, is_late: bool
) -> None:
    def merge_rows(
        commit: Commit, incoming: DataFrame, record_counts: Mapping[str, int]
    ) -> None:
        inserted = merge_runs(commit, incoming, record_counts, runs)
        _record_inserts(
            commit,
            inserted,
            lookup_join(extracted.records, runs, ["run_id"]),
            day.load_date,
        )

    with dataset.commit() as commit:
        run_concurrently(
            commit.spark,
            lambda: write_load(commit, extracted, merge_rows=merge_rows),
            lambda: commit.replace(
                DAILY_RUNS, runs.select(*DAILY_RUNS.columns), [str(day.load_date)]
            ),
        )
        _write_ledger_entry(commit, extracted.records, day, is_late)
    log.info("Loaded the %d runs of %s", day.runs, day.load_date)


def _record_inserts(
    commit: Commit, inserted: DataFrame, records: DataFrame, load_date: date
) -> None:
    """Store the product keys in a day's `records` that were `inserted` into the catalog or may not predate that day."""
    keys = records.groupBy(*PRODUCT_KEY, "load_date").agg(
        bool_and("provisional").alias("provisional")
    )
    candidates = commit.read(DAILY_INSERTS).filter(
        col("provisional") | (col("load_date") >= load_date)
    )
    commit.replace(
        DAILY_INSERTS,
        semi_join(keys, union_all([inserted, candidates]), PRODUCT_KEY),
        [str(load_date)],
    )


def _write_ledger_entry(
    commit: Commit, records: DataFrame, day: Row, is_late: bool
) -> None:
    """Write a day's ledger row after merging its `records`. `is_late` means this or a later day was already loaded."""
    load_date = lit(day.load_date)
    catalog_row_count = lit(commit.read(CATALOG).count()).cast("bigint")
    entry = records.agg(
        load_date.alias("load_date"),
        lit(day.runs).cast("bigint").alias("runs"),
        count("*").alias("records"),
        count_distinct(*PRODUCT_KEY).alias("keys_written"),
        catalog_row_count.alias("table_rows"),
    )
    ledger = (
        commit.read(LEDGER)
        .filter(col("load_date") != load_date)
        .unionByName(entry.filter("runs > 0"))
    )
    if is_late:
        ledger = _recompute_table_rows(
            ledger, commit.read(DAILY_INSERTS), catalog_row_count
        )
    commit.replace(LEDGER, ledger.coalesce(1))


def _recompute_table_rows(
    ledger: DataFrame, inserts: DataFrame, catalog_row_count: Column
) -> DataFrame:
    """Recompute each day's `table_rows` as the catalog row count minus the products first seen on later days."""
    insert_counts = (
        inserts.groupBy(*PRODUCT_KEY)
        .agg(F.min("load_date").alias("load_date"))
        .groupBy("load_date")
        .count()
    )
    # An unpartitioned window is safe here because there is only one row per day.
    later_days = Window.orderBy(desc("load_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    table_rows = catalog_row_count - coalesce(F.sum("count").over(later_days), lit(0))
    return (
        ledger.join(insert_counts, "load_date", "left")
        .withColumn("table_rows", table_rows)
        .drop("count")
    )
