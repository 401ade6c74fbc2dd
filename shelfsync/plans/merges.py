"""Queries for merging staged records into the catalog and deriving their change history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfsync.catalog import history, stock
from shelfsync.catalog.checks import describe_table
from shelfsync.catalog.merge import CATALOG, deduplicate_loads, read_catalog
from shelfsync.jobs import bookkeeping, flat_loads
from shelfsync.plans._datasets import dataset_with_catalog, empty_dataset
from shelfsync.schemas import PLATFORMS
from shelfsync.sources.tables import read_table, read_tables


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all staged records and return the catalog with each row's merge outcome."""
    dataset = dataset_with_catalog(spark, data_dir)
    return flat_loads.merge_staged(
        dataset, read_table(spark, data_dir, "staged_products")
    )


def dedup_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each run to its last record per product and report conflicting duplicates."""
    return deduplicate_loads(read_table(spark, data_dir, "staged_products"))


def replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after a full refresh from each account's last successful run."""
    dataset = dataset_with_catalog(spark, data_dir)
    flat_loads.refresh_in_full(
        dataset, *read_tables(spark, data_dir, "staged_products", "sync_runs")
    )
    return read_catalog(dataset)


def dataset_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the catalog schema after loading three stores with different columns."""
    dataset = empty_dataset(spark)
    for store in PLATFORMS:
        flat_loads.merge_store(
            dataset, read_table(spark, data_dir, "staged_products"), store
        )
    return describe_table(CATALOG.name, dataset.read(CATALOG))


def product_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates made by each run, excluding no-op updates."""
    return history.build_change_feed(
        *read_tables(spark, data_dir, "products", "staged_products")
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's name, barcode and image, with validity periods."""
    dataset = empty_dataset(spark)
    bookkeeping.store_history(dataset, read_table(spark, data_dir, "staged_products"))
    return dataset.read(bookkeeping.PRODUCT_HISTORY)


def catalog_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 3, 6)
) -> DataFrame:
    """Return a point-in-time snapshot of the catalog at `as_of`."""
    return history.get_catalog_as_of(
        *read_tables(spark, data_dir, "products", "staged_products"), as_of
    )


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product key collisions that cause data loss in a merge."""
    return history.find_key_collisions(read_table(spark, data_dir, "staged_products"))


def vanished_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that their marketplace no longer returns and that upserts would never delete."""
    return history.find_delisted_products(
        *read_tables(spark, data_dir, "staged_products", "sync_runs")
    )


def load_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with less than half the previous run's product count, e.g. when pagination stops silently."""
    return history.find_volume_drops(
        *read_tables(spark, data_dir, "staged_products", "sync_runs")
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's out-of-stock periods and subsequent restocks."""
    return stock.find_stockout_periods(read_table(spark, data_dir, "staged_products"))


def daily_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's end-of-day catalog size and stock level."""
    return stock.compute_daily_stock(
        *read_tables(spark, data_dir, "products", "staged_products")
    )
