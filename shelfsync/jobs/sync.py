"""The sync job: merge landed pages into the catalog, record load metadata and run data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from shelfsync.catalog.checks import CHECK_RESULT_SCHEMA, run_checks
from shelfsync.catalog.merge import (
    CATALOG,
    from_page_records,
    merge,
    classify_merge_outcomes,
)
from shelfsync.functions.times import timestamp_literal
from shelfsync.ingest.chain import rejected_pages, validate_parsed
from shelfsync.ingest.feeds import get_platform_feeds, in_feeds
from shelfsync.ingest.normalize import parse_flat_pages, product_records
from shelfsync.ingest.records import RECORD_KEY, summarize_runs
from shelfsync.operators.frames import constant_rows, union_all
from shelfsync.schemas import PAGE_KEY, PLATFORMS, PRODUCT_COLUMNS
from shelfsync.session import run_concurrently
from shelfsync.sinks.dataset import Commit, Dataset, Table
from shelfsync.storage import scratch_scope

log = logging.getLogger(__name__)

QUARANTINE = Table(
    "rejected_pages",
    "run_id bigint, feed string, page_no bigint, shop_id bigint, fetched_at timestamp_ntz, reason string, body string",
    key=PAGE_KEY,
)
LOADED_RUNS = Table(
    "loaded_runs",
    "run_id bigint, shop_id bigint, platform string, pages bigint, rejected_pages bigint, ids_found bigint, "
    "records_found bigint, load_id string",
)
LOADS = Table(
    "loads",
    "platform string, load_id string, loaded_at timestamp_ntz, table_location string, "
    "runs bigint, runs_without_ids bigint, pages bigint, rejected_pages bigint",
)
CHECKS = Table("checks", f"{CHECK_RESULT_SCHEMA}, load_id string")

Merge = Callable[[Commit, DataFrame, Mapping[str, int]], None]


class ExtractResult(NamedTuple):
    """Product records, rejected pages and run summaries from `extract`. Each DataFrame has a `run_id` column."""

    records: DataFrame
    rejected: DataFrame
    runs: DataFrame


@dataclass(frozen=True)
class Load:
    """A committed load and the dataset version it created."""

    id: str
    version: int
    platforms: Sequence[str]


@scratch_scope()
def sync(
    dataset: Dataset, pages: DataFrame, platforms: Sequence[str] = PLATFORMS
) -> Load:
    """Load the runs in `pages` that belong to `platforms`, then run data quality checks on those stores.

    The load is a single commit. The checks are committed separately, so neither a failed check nor an error while
    checking rolls it back. `pages` must contain all pages of each run; for pages that arrive incrementally, use
    `shelfsync.streaming.refresh`.
    """
    extracted = extract(pages, platforms)
    with dataset.commit() as commit:
        write_load(commit, extracted, platforms)
    load = Load(commit.id, commit.version, platforms)
    log.info(
        "Load %s of %s is committed to %s",
        load.id,
        ", ".join(platforms),
        commit.location(CATALOG),
    )
    check_load(dataset, load)
    return load


def extract(
    pages: DataFrame,
    platforms: Sequence[str] = PLATFORMS,
    columns: Sequence[str] = PRODUCT_COLUMNS,
) -> ExtractResult:
    """Validate the pages of `platforms` and convert the valid ones to product records with `columns`."""
    feeds = get_platform_feeds(platforms)
    # Filtering on platform enables partition pruning when the archive is partitioned.
    pages = pages.filter(col("platform").isin(*platforms) & in_feeds(feeds))
    validated = validate_parsed(parse_flat_pages(pages, feeds))
    records = product_records(validated, platforms)
    records = records.select(
        *RECORD_KEY, *(name for name in columns if name in records.columns)
    )
    return ExtractResult(
        records, rejected_pages(validated, pages), summarize_runs(validated)
    )


def write_load(
    commit: Commit,
    extracted: ExtractResult,
    platforms: Sequence[str] = PLATFORMS,
    merge_rows: Merge = merge,
) -> None:
    """Merge the records into the catalog, quarantine the rejected pages and record the load metadata."""
    run_concurrently(
        commit.spark,
        lambda: merge_rows(
            commit,
            from_page_records(extracted.records),
            _count_records_per_store(extracted.runs),
        ),
        lambda: commit.upsert(QUARANTINE, extracted.rejected),
        lambda: _record_load(commit, extracted.runs, platforms),
    )


def _count_records_per_store(runs: DataFrame) -> dict[str, int]:
    return dict(runs.groupBy("platform").sum("records_found").collect())


def _record_load(commit: Commit, runs: DataFrame, platforms: Sequence[str]) -> None:
    """Append one row per run to `LOADED_RUNS` and one per platform to `LOADS`, including platforms with no runs."""
    loaded_runs = commit.append(LOADED_RUNS, runs.withColumn("load_id", lit(commit.id)))
    by_platform = union_all(
        [loaded_runs, constant_rows(commit.spark, "platform", platforms)]
    ).groupBy("platform")
    totals = by_platform.agg(
        lit(commit.id).alias("load_id"),
        timestamp_literal(commit.started_at).alias("loaded_at"),
        lit(commit.location(CATALOG)).alias("table_location"),
        count("run_id").alias("runs"),
        count_if(col("ids_found") == 0).alias("runs_without_ids"),
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("pages", "rejected_pages")
        ),
    )
    for load in commit.append(LOADS, totals).collect():
        log.info(
            "%s: %d runs, %d of %d pages rejected",
            load.platform,
            load.runs,
            load.rejected_pages,
            load.pages,
        )
        if load.runs_without_ids:
            log.warning(
                "%s: %d runs listed no ids; see %s",
                load.platform,
                load.runs_without_ids,
                LOADED_RUNS.name,
            )


def check_load(dataset: Dataset, load: Load) -> None:
    """Run data quality checks on the load's catalog snapshot and store the results under the load ID."""
    catalog = dataset.snapshot(load.version).read(CATALOG, load.platforms)
    with dataset.commit() as commit:
        commit.append(
            CHECKS,
            run_checks(catalog, load.platforms).withColumn("load_id", lit(load.id)),
        )


def verdicts_of(dataset: Dataset, load: Load) -> DataFrame:
    """Return the stored data quality check results for a load."""
    return dataset.read(CHECKS).filter(col("load_id") == load.id).drop("load_id")


def find_empty_listings(dataset: Dataset, load: Load) -> DataFrame:
    """Return the Shopee runs in a load that listed no active IDs and therefore produced no product records."""
    runs = dataset.read(LOADED_RUNS).filter(col("load_id") == load.id)
    return runs.filter("ids_found = 0").select("run_id", "shop_id")


def summarize_load_changes(dataset: Dataset, load: Load) -> DataFrame:
    """Return each store's product count after a load, with the number of rows the load inserted and updated."""
    before = dataset.snapshot(load.version - 1)
    after = dataset.snapshot(load.version)
    loaded_products = classify_merge_outcomes(
        before.read(CATALOG, load.platforms), after.read(CATALOG, load.platforms)
    )
    other_products = after.read(
        CATALOG, [store for store in PLATFORMS if store not in load.platforms]
    )
    products = union_all(
        [
            loaded_products,
            other_products,
            constant_rows(dataset.spark, "store_id", PLATFORMS),
        ]
    )
    return products.groupBy("store_id").agg(
        count("platform_id").alias("product_count"),
        *(
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in ("inserted", "updated")
        ),
    )
