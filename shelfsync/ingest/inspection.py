"""Reports on the raw marketplace payloads, including data that the catalog does not store."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    get,
    lit,
    pandas_udf,
    struct,
    when,
)

from shelfsync.functions.json import json_integer
from shelfsync.functions.text import has_id, to_platform_id
from shelfsync.ingest.envelopes import parse_pages
from shelfsync.ingest.feeds import (
    LAZADA,
    PRODUCT_FEEDS,
    SHOPEE_DETAIL,
    SHOPEE_LIST,
    in_feeds,
)
from shelfsync.ingest.normalize import has_warehouses, shopee_stock_text
from shelfsync.ingest.raw_json import count_paths, format_json, parse_raw_records
from shelfsync.ingest.records import RECORD_KEY, explode_feed_records, filter_listed
from shelfsync.operators.keyed import latest_per_key, deduplicate_new_rows
from shelfsync.schemas import PAGE_KEY, PRODUCT_KEY
from shelfsync.shipping import ship_package

# Pages passed to the stock reports must be validated with these feeds.
STOCK_FEEDS = (SHOPEE_LIST, SHOPEE_DETAIL.only("stock_info_v2"), LAZADA.only("skus"))

_PAGE_BATCH_SIZE = 500


def _get_stock_sources(validated: DataFrame) -> DataFrame:
    """Return the stock's source `field`, its `raw_value` and all `amounts` for each Shopee and Lazada record."""
    record = col("record")
    columns = [
        *RECORD_KEY,
        "item_id",
        to_platform_id(col("item_id")).alias("platform_id"),
    ]
    shopee = explode_feed_records(validated, SHOPEE_DETAIL).select(
        *columns,
        lit("shopee").alias("store_id"),
        when(has_warehouses(record), "stock")
        .otherwise("total_available_stock")
        .alias("field"),
        shopee_stock_text(record).alias("raw_value"),
        col("record.stock_info_v2.seller_stock.stock").alias("amounts"),
    )
    lazada = explode_feed_records(validated, LAZADA).select(
        *columns,
        lit("lazada").alias("store_id"),
        lit("quantity").alias("field"),
        get("record.skus.quantity", 0).alias("raw_value"),
        col("record.skus.quantity").alias("amounts"),
    )
    return filter_listed(shopee, validated).unionByName(lazada).drop("item_id")


def find_unparseable_stock(validated: DataFrame) -> DataFrame:
    """Return the records whose stock loads as null even though the marketplace sent a value."""
    value = col("raw_value")
    return (
        _get_stock_sources(validated)
        .where(value.isNotNull() & json_integer(value).isNull())
        .drop("amounts")
    )


def find_uncounted_stock(validated: DataFrame) -> DataFrame:
    """Report the stock outside the first variant or warehouse, for products that have several."""
    records = _get_stock_sources(validated).where(has_id()).drop("field", "raw_value")
    latest = latest_per_key(records, PRODUCT_KEY, RECORD_KEY).where(
        array_size("amounts") > 1
    )
    zero = lit(0).cast("bigint")
    loaded_stock = json_integer(get("amounts", 0))
    total_stock = aggregate(
        "amounts", zero, lambda acc, amount: acc + coalesce(json_integer(amount), zero)
    )
    return latest.select(
        "platform_id",
        "store_id",
        "run_id",
        array_size("amounts").cast("bigint").alias("entries"),
        loaded_stock.alias("loaded_stock"),
        (total_stock - coalesce(loaded_stock, zero)).alias("hidden_stock"),
        total_stock.alias("total_stock"),
    )


def profile_json_fields(pages: DataFrame) -> DataFrame:
    """Profile every path and JSON type in the product records, with counts and first and last seen times.

    A schema cannot describe unknown fields, so each body is parsed in Python only. That step pre-aggregates
    hundreds of pages into a few dozen counts, which Spark then sums.
    """
    feeds = {feed.name: feed for feed in PRODUCT_FEEDS}

    def profile_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (name, _), chunk in batch.groupby(
                ["feed", batch.index // _PAGE_BATCH_SIZE]
            ):
                records = [
                    parse_raw_records(feeds[name], body) for body in chunk["body"]
                ]
                if any(map(any, records)):
                    yield count_paths(records, chunk["fetched_at"].to_numpy()).assign(
                        feed=name
                    )

    ship_package(pages.sparkSession)
    product_pages = pages.where(in_feeds(PRODUCT_FEEDS))
    deduped = deduplicate_new_rows(
        product_pages, product_pages.limit(0), PAGE_KEY
    ).select("feed", "fetched_at", "body")
    partial_counts = deduped.mapInPandas(
        profile_batches,
        "feed string, path string, json_type string, occurrences bigint, records bigint, "
        "first_at timestamp_ntz, last_at timestamp_ntz",
    )
    return partial_counts.groupBy("feed", "path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("records").alias("records"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def get_first_raw_records(pages: DataFrame) -> DataFrame:
    """Return the first detail record of each Shopee run as indented JSON, including unknown fields.

    The record is read from the raw page body, so numbers keep their original formatting.
    """

    @pandas_udf("string")
    def format_first_record(bodies: pd.Series) -> pd.Series:
        return bodies.map(
            lambda body: format_json(parse_raw_records(SHOPEE_DETAIL, body)[0])
        )

    ship_package(pages.sparkSession)
    page = struct(
        "page_no",
        json_integer(get(SHOPEE_DETAIL.name, 0)["item_id"]).alias("item_id"),
        "body",
    )
    non_empty_pages = parse_pages(
        pages, [SHOPEE_DETAIL.only()], with_records=True
    ).where("record_count > 0")
    first_pages = non_empty_pages.groupBy("run_id").agg(F.min(page).alias("first"))
    return first_pages.select(
        "run_id",
        "first.page_no",
        "first.item_id",
        format_first_record("first.body").alias("record_json"),
    )
