"""Queries for extracting raw and normalized records from landed API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfsync.catalog.checks import check_loads
from shelfsync.ingest import inspection, normalize, records
from shelfsync.ingest.chain import validate_pages
from shelfsync.ingest.feeds import (
    FEEDS,
    ID_FEEDS,
    SHOPEE_LIST,
    Feed,
    get_platform_feeds,
)
from shelfsync.sources.tables import read_landed_pages, read_table


def _read_validated_pages(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> DataFrame:
    return validate_pages(read_landed_pages(spark, data_dir), feeds)


def scan_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active item ids listed by each Shopee run."""
    return records.get_listed_ids(_read_validated_pages(spark, data_dir, [SHOPEE_LIST]))


def empty_id_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Shopee runs that load nothing because they listed no active ids, with their rejected page counts."""
    runs_df = records.summarize_runs(
        _read_validated_pages(spark, data_dir, get_platform_feeds(["shopee"], ID_FEEDS))
    )
    return runs_df.filter("ids_found = 0").select(
        "run_id", "shop_id", "pages", "rejected_pages"
    )


def scan_item_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Shopee detail records as typed columns, limited to ids listed in the same run."""
    return records.get_typed_details(
        _read_validated_pages(spark, data_dir, get_platform_feeds(["shopee"]))
    )


def detail_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each Shopee run's item ids into detail requests."""
    return records.plan_detail_batches(
        _read_validated_pages(spark, data_dir, [SHOPEE_LIST])
    )


def list_detail_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Shopee ids that appear in only one of the list and detail feeds."""
    return records.reconcile_details(
        _read_validated_pages(spark, data_dir, get_platform_feeds(["shopee"], ID_FEEDS))
    )


def refetch_detail_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the id batches needed to refetch each Shopee run's missing detail records."""
    return records.plan_missing_details(
        _read_validated_pages(spark, data_dir, get_platform_feeds(["shopee"], ID_FEEDS))
    )


def normalize_shopee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the detail records of listed Shopee items to the common product schema."""
    return normalize.shopee_products(
        _read_validated_pages(spark, data_dir, get_platform_feeds(["shopee"]))
    )


def normalize_redmart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize Redmart records to the common product schema."""
    return normalize.redmart_products(
        _read_validated_pages(spark, data_dir, get_platform_feeds(["redmart"]))
    )


def normalize_lazada(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize Lazada records to the common product schema."""
    return normalize.lazada_products(
        _read_validated_pages(spark, data_dir, get_platform_feeds(["lazada"]))
    )


def normalize_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize product records from all three marketplaces into one table in a single pass over the pages."""
    return normalize.product_records(_read_validated_pages(spark, data_dir, FEEDS))


def check_each_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's data quality in isolation, so that existing rows cannot mask missing data."""
    return check_loads(
        read_table(spark, data_dir, "api_pages"), normalize_all(spark, data_dir)
    )


def unreadable_stock_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose stock loads as null because the marketplace sent a non-integer value."""
    return inspection.find_unparseable_stock(
        _read_validated_pages(spark, data_dir, inspection.STOCK_FEEDS)
    )


def hidden_variant_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock that the catalog omits by keeping only a product's first variant or warehouse."""
    return inspection.find_uncounted_stock(
        _read_validated_pages(spark, data_dir, inspection.STOCK_FEEDS)
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift in raw product records: observed fields and types, with first and last seen times."""
    return inspection.profile_json_fields(read_landed_pages(spark, data_dir))


def raw_record_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw Shopee record per run as readable JSON."""
    return inspection.get_first_raw_records(read_landed_pages(spark, data_dir))
