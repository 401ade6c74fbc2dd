"""Queries for validating landed API responses and their pagination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfsync.ingest import envelopes, paging
from shelfsync.ingest.chain import validate_pages
from shelfsync.ingest.feeds import CHAINED_FEEDS, FEEDS, LAZADA, SHOPEE_LIST, Feed
from shelfsync.jobs.bookkeeping import quarantine
from shelfsync.jobs.sync import QUARANTINE
from shelfsync.plans._datasets import empty_dataset
from shelfsync.schemas import PAGE_KEY
from shelfsync.sources.tables import read_landed_pages, read_table


def _read_page_envelopes(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> DataFrame:
    return validate_pages(read_landed_pages(spark, data_dir), feeds, with_records=False)


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's validation status and record count."""
    return envelopes.page_verdicts(read_landed_pages(spark, data_dir))


def page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each page ends its feed, is reached by pagination, and is accepted for loading."""
    return _read_page_envelopes(spark, data_dir, FEEDS).select(
        *PAGE_KEY, "stops", "reached", "accepted"
    )


def quarantine_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine pages that cannot be loaded and return them with their rejection reason and raw body."""
    dataset = empty_dataset(spark)
    quarantine(dataset, read_landed_pages(spark, data_dir))
    return dataset.read(QUARANTINE)


def api_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize marketplace API errors with their count, first occurrence and number of affected shops."""
    return envelopes.summarize_errors(read_landed_pages(spark, data_dir))


def unexpected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid JSON responses with an unrecognized schema, an early sign of an API change."""
    return envelopes.describe_unexpected(read_landed_pages(spark, data_dir))


def page_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages fetched at an offset that skips products or reads them twice."""
    return paging.find_offset_gaps(
        _read_page_envelopes(spark, data_dir, [SHOPEE_LIST, LAZADA])
    )


def page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's fetched record count with the total reported by its marketplace."""
    return paging.compute_coverage(_read_page_envelopes(spark, data_dir, CHAINED_FEEDS))


def silent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs logged as successful whose pages show that part of the catalog is missing."""
    return paging.find_false_successes(
        _read_page_envelopes(spark, data_dir, FEEDS),
        read_table(spark, data_dir, "sync_runs"),
    )


def list_page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-page statistics for each Shopee id listing, with a cumulative entry count."""
    return paging.trace_listings(
        validate_pages(read_landed_pages(spark, data_dir), [SHOPEE_LIST])
    )


def follow_next_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay Shopee pagination using each response's next offset and report how each listing ended."""
    return paging.replay_listings(
        envelopes.parse_pages(read_landed_pages(spark, data_dir), [SHOPEE_LIST])
    )
