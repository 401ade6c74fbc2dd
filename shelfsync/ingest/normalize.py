"""Normalize each marketplace's records to the common product schema.

The fallback rules intentionally differ by marketplace. A missing field at any depth yields null and never drops
the record. Text values are never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, get, lit, struct, transform, when

from shelfsync.functions.json import json_integer
from shelfsync.functions.text import first_non_empty, to_platform_id
from shelfsync.ingest.envelopes import parse_pages
from shelfsync.ingest.feeds import FEEDS, LAZADA, REDMART, SHOPEE_DETAIL, Feed
from shelfsync.ingest.records import RECORD_KEY, explode_feed_records, filter_listed
from shelfsync.operators.frames import union_all
from shelfsync.schemas import LISTING_FIELDS, PLATFORMS

# Placeholder values that Shopee sends for products without a GTIN.
_GTIN_PLACEHOLDERS = ("", "00")


def has_warehouses(record: Column) -> Column:
    """Return whether a Shopee record lists its stock by warehouse."""
    return array_size(record["stock_info_v2"]["seller_stock"]) > 0


def shopee_stock_text(record: Column) -> Column:
    """Return the first warehouse's raw stock, even if null. Fall back to the total only if there are no warehouses."""
    stock = record["stock_info_v2"]
    return when(
        has_warehouses(record), get(stock["seller_stock"], 0)["stock"]
    ).otherwise(stock["total_available_stock"])


def _shopee_listing(record: Column) -> dict[str, Column]:
    """Map a Shopee record. A missing GTIN falls back to the SKU, and the first image is used even if empty."""
    return {
        "product_name": record["item_name"],
        "barcode": when(
            ~record["gtin_code"].isin(*_GTIN_PLACEHOLDERS), record["gtin_code"]
        ).otherwise(record["item_sku"]),
        "image_url": get(record["image"]["image_url_list"], 0),
        "stock": json_integer(shopee_stock_text(record)),
    }


def _redmart_listing(record: Column) -> dict[str, Column]:
    """Map a Redmart record, using the first barcode even if empty. Redmart provides no images or stock."""
    return {
        "product_name": record["title"],
        "barcode": get(record["barcodes"], 0),
        "image_url": lit(None).cast("string"),
        "stock": lit(None).cast("bigint"),
    }


def _lazada_listing(record: Column) -> dict[str, Column]:
    """Map a Lazada record, using the first variant's barcode, stock and first non-empty image."""
    variant = get(record["skus"], 0)
    return {
        "product_name": record["attributes"]["name"],
        "barcode": variant["SellerSku"],
        "image_url": first_non_empty(variant["Images"]),
        "stock": json_integer(variant["quantity"]),
    }


_LISTING_MAPPERS = {
    SHOPEE_DETAIL: _shopee_listing,
    REDMART: _redmart_listing,
    LAZADA: _lazada_listing,
}


def _flatten_record(feed: Feed, record: Column) -> Column:
    listing_columns = (
        value.alias(name) for name, value in _LISTING_MAPPERS[feed](record).items()
    )
    return struct(record[feed.id_field].alias(feed.id_field), *listing_columns)


def parse_flat_pages(pages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Run `parse_pages` and flatten each record within its page's array, so unused variants are never stored."""
    flattened = {
        feed.name: transform(feed.name, partial(_flatten_record, feed))
        for feed in feeds
        if feed in _LISTING_MAPPERS
    }
    return parse_pages(pages, feeds, with_records=True).withColumns(flattened)


def _extract_products(validated: DataFrame, feed: Feed) -> DataFrame:
    """Extract product records from a feed's accepted pages, whether nested or already flattened."""
    records = explode_feed_records(validated, feed)
    if records.schema["record"].dataType.names != [feed.id_field, *LISTING_FIELDS]:
        records = records.withColumn("record", _flatten_record(feed, col("record")))
    return records.select(
        *RECORD_KEY,
        to_platform_id(col(feed.id_field)).alias("platform_id"),
        *(f"record.{name}" for name in LISTING_FIELDS),
        lit(feed.platform).alias("store_id"),
        feed.id_field,
    )


def shopee_products(validated: DataFrame) -> DataFrame:
    """Return normalized Shopee product records, keeping only the ids listed in the same run."""
    return filter_listed(_extract_products(validated, SHOPEE_DETAIL), validated)


def redmart_products(validated: DataFrame) -> DataFrame:
    """Return normalized Redmart product records."""
    return _extract_products(validated, REDMART)


def lazada_products(validated: DataFrame) -> DataFrame:
    """Return normalized Lazada product records."""
    return _extract_products(validated, LAZADA)


_NORMALIZERS = {
    "shopee": shopee_products,
    "redmart": redmart_products,
    "lazada": lazada_products,
}


def product_records(
    validated: DataFrame, platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Union the product records of `platforms`. A raw id column is null for marketplaces that don't use it."""
    return union_all(_NORMALIZERS[platform](validated) for platform in platforms)
