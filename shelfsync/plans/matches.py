"""Queries for matching products across shops and marketplaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfsync.catalog import matching
from shelfsync.functions.text import fold_name
from shelfsync.operators.similarity import similar_names
from shelfsync.sources.tables import read_table, read_tables


def barcode_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each product's barcode as a GTIN and normalize it."""
    return matching.validate_barcodes(read_table(spark, data_dir, "products"))


def cross_platform_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find GTINs that are listed on multiple marketplaces."""
    return matching.find_cross_store_gtins(read_table(spark, data_dir, "products"))


def cross_platform_stock_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that a shop risks overselling because their stock differs between Shopee and Lazada."""
    return matching.find_stock_mismatches(
        read_table(spark, data_dir, "staged_products")
    )


def missing_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that a shop lists on one of its marketplaces but not on another."""
    return matching.find_missing_listings(
        *read_tables(spark, data_dir, "staged_products", "shop_accounts")
    )


def fill_redmart_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up images for Redmart products from other marketplaces by GTIN."""
    return matching.lookup_images_by_gtin(
        read_table(spark, data_dir, "products"), "redmart"
    )


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listing names within each shop and store."""
    return matching.find_duplicate_names(read_table(spark, data_dir, "staged_products"))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings into product families: connected components linked by shared GTINs and images."""
    return matching.group_product_families(read_table(spark, data_dir, "products"))


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of product names with a word-level Jaccard similarity of at least 0.8."""
    products_df = read_table(spark, data_dir, "products")
    return similar_names(
        products_df.select(fold_name(col("product_name")).alias("name"))
    )
