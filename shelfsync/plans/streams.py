"""Streaming job plans. Each replays full input tables in several batches, restarting the job between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync.catalog.history import with_source_run
from shelfsync.catalog.merge import CATALOG, read_catalog
from shelfsync.plans._datasets import dataset_with_catalog, empty_dataset
from shelfsync.schemas import PAGE_KEY
from shelfsync.streaming import orders, pages, records
from shelfsync.streaming.refresh import refresh
from shelfsync.streaming.replay import replay


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after scheduled refreshes have ingested all pages, regardless of arrival order."""
    dataset = dataset_with_catalog(spark, data_dir)
    replay(refresh, dataset, data_dir, ["api_pages"])
    return read_catalog(dataset)


def stream_merge_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged records into the catalog and return it with each row's source run."""
    dataset = dataset_with_catalog(spark, data_dir)
    replay(records.merge_records, dataset, data_dir, ["staged_products"])
    return with_source_run(dataset.read(CATALOG))


def stream_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six quality check results published with the last batch of staged records."""
    dataset = dataset_with_catalog(spark, data_dir)
    replay(records.merge_and_check, dataset, data_dir, ["staged_products"])
    return records.read_current_verdicts(dataset)


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-stock alerts still open after streaming all staged records."""
    dataset = empty_dataset(spark)
    replay(records.track_stock_alerts, dataset, data_dir, ["staged_products"])
    return dataset.read(records.STOCK_ALERTS)


def stream_page_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated pages table, with late arrivals flagged."""
    dataset = empty_dataset(spark)
    replay(pages.take_in_pages, dataset, data_dir, ["api_pages"])
    return dataset.read(pages.PAGES).select(
        *PAGE_KEY, "shop_id", "fetched_at", "landed_at", "body_bytes", "late"
    )


def stream_page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of successful, failed and malformed responses per feed."""
    dataset = empty_dataset(spark)
    replay(pages.track_page_health, dataset, data_dir, ["api_pages"])
    return dataset.read(pages.PAGE_HEALTH)


def stream_unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both streams to completion and return the requests whose page did not land within an hour."""
    dataset = empty_dataset(spark)
    replay(pages.track_unanswered, dataset, data_dir, ["api_requests", "api_pages"])
    return dataset.read(pages.UNANSWERED_REQUESTS)


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts by shop, creation date and current status."""
    dataset = empty_dataset(spark)
    replay(orders.track_order_status, dataset, data_dir, ["shop_orders"])
    return dataset.read(orders.ORDER_COUNTS)
