"""Queries for validating, browsing and exporting the stored catalog, and for listing orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from shelfsync.catalog import browse, checks, orders, sketches
from shelfsync.catalog.merge import install_catalog, read_catalog
from shelfsync.plans._datasets import dataset_with_catalog, empty_dataset
from shelfsync.sinks.export import read_export, write_export
from shelfsync.sources.tables import read_table
from shelfsync.storage import new_folder_path


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six data quality checks on the catalog."""
    return checks.run_checks(read_table(spark, data_dir, "products"))


def check_missing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks on a new dataset, first with no catalog table, then with only Shopee products."""
    dataset = empty_dataset(spark)

    def run_stage_checks(stage: str) -> DataFrame:
        return checks.run_checks(read_catalog(dataset)).select(
            lit(stage).alias("stage"), "*"
        )

    no_table_results_df = run_stage_checks("no_table")
    install_catalog(
        dataset,
        read_table(spark, data_dir, "products").filter(col("store_id") == "shopee"),
    )
    return no_table_results_df.unionByName(run_stage_checks("shopee_only"))


def null_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each field per store."""
    return checks.profile_field_completeness(read_table(spark, data_dir, "products"))


def count_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per marketplace."""
    return (
        read_table(spark, data_dir, "products")
        .groupBy("store_id")
        .agg(count("*").alias("product_count"))
    )


def preview_products(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the first few products with truncated image URLs."""
    return browse.preview(read_table(spark, data_dir, "products"), rows)


def offset_limit_slice(
    spark: SparkSession,
    data_dir: str,
    store: str = "lazada",
    offset: int = 2,
    limit: int = 50,
) -> DataFrame:
    """Return a slice of a store's products by offset and limit."""
    return browse.get_store_slice(
        read_table(spark, data_dir, "products"), store, offset, limit
    )


def page_slice(
    spark: SparkSession,
    data_dir: str,
    store: str = "redmart",
    page_no: int = 1,
    page_size: int = 100,
) -> DataFrame:
    """Return a page of a store's products by page number and size."""
    return browse.get_store_page(
        read_table(spark, data_dir, "products"), store, page_no, page_size
    )


def paginate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each store's full catalog into numbered pages."""
    return browse.build_page_index(read_table(spark, data_dir, "products"))


def export_products(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Export the catalog partitioned by store and read it back."""
    export_path = new_folder_path(spark, "export")
    write_export(
        read_catalog(dataset_with_catalog(spark, data_dir)), export_path, file_format
    )
    return read_export(spark, export_path)


def orders_by_status_range(
    spark: SparkSession,
    data_dir: str,
    status: str = "COMPLETED",
    time_from: int = 1_740_787_200,
    time_to: int = 1_741_737_600,
    page_size: int = 100,
) -> DataFrame:
    """Return each shop's first page of orders, filtered by status and creation time range (Unix timestamps)."""
    return orders.get_first_order_page(
        read_table(spark, data_dir, "shop_orders"),
        status,
        time_from,
        time_to,
        page_size,
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product and barcode counts per store and day, with totals."""
    return sketches.estimate_distinct_counts(
        read_table(spark, data_dir, "staged_products")
    )


def approx_frequent_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find barcodes that are frequent enough within a store to be considered placeholders."""
    return sketches.find_frequent_barcodes(read_table(spark, data_dir, "products"))
