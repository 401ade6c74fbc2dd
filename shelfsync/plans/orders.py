"""Queries over landed responses from Shopee's order list API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync.ingest.order_pages import (
    find_listing_gaps,
    explode_orders,
    parse_order_pages,
)
from shelfsync.jobs.order_sync import (
    install_orders,
    read_order_statuses,
    sync_order_statuses,
)
from shelfsync.plans._datasets import empty_dataset
from shelfsync.sources.tables import read_table


def normalize_order_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode responses into one row per order, keeping one row for each failed or empty response."""
    return explode_orders(parse_order_pages(read_table(spark, data_dir, "order_pages")))


def order_listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order creation time ranges that must be refetched because requests failed or results were truncated."""
    return find_listing_gaps(
        parse_order_pages(read_table(spark, data_dir, "order_pages"))
    )


def sync_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order listings into the reported orders table and return each order's current status."""
    dataset = empty_dataset(spark)
    install_orders(dataset, read_table(spark, data_dir, "shop_orders"))
    sync_order_statuses(dataset, read_table(spark, data_dir, "order_pages"))
    return read_order_statuses(dataset)
