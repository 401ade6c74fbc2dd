"""Catalog previews, lookups and pagination. Ids sort lexicographically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, when

from shelfsync.functions.numbers import int_divide
from shelfsync.functions.text import truncate_text
from shelfsync.operators.ordered import OrderedGroups, row_index, count_after
from shelfsync.schemas import LISTING_FIELDS, PRODUCT_KEY

# Page sizes used by the marketplace APIs.
SHOPEE_PAGE_SIZE = 50
DEFAULT_PAGE_SIZE = 100

_PREVIEW_LINK_LENGTH = 50

# Slices that end within this many rows use a top-k scan to avoid sorting the whole store.
_MAX_SHALLOW_ROWS = 1_000


def get_page_size(platform: Column) -> Column:
    """Return the number of records per page for a marketplace."""
    return (
        when(platform == "shopee", SHOPEE_PAGE_SIZE)
        .otherwise(DEFAULT_PAGE_SIZE)
        .cast("bigint")
    )


def preview(products: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first `num_rows` products in key order, with a truncated image URL."""
    first_rows = products.orderBy(*PRODUCT_KEY).limit(num_rows)
    return first_rows.withColumn(
        "image_preview", truncate_text(col("image_url"), _PREVIEW_LINK_LENGTH)
    )


def _with_position_and_total(products: DataFrame) -> DataFrame:
    store_groups = OrderedGroups(["store_id"], ["platform_id"], like=products)
    indexed = store_groups.scan(products, position=row_index(), later=count_after())
    return indexed.withColumn("total", col("position") + 1 + col("later"))


def get_store_slice(
    products: DataFrame, store: str, offset: int, limit: int
) -> DataFrame:
    """Return up to `limit` of a store's products starting at `offset`, with the row count in `returned`."""
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative.")
    end = offset + limit
    store_products = products.filter(col("store_id") == store)
    if end <= _MAX_SHALLOW_ROWS:
        store_products = store_products.orderBy("platform_id").limit(end)
    returned_count = (least("total", lit(end)) - offset).alias("returned")
    sliced = _with_position_and_total(store_products).filter(
        col("position").between(offset, end - 1)
    )
    return sliced.select("position", "platform_id", *LISTING_FIELDS, returned_count)


def get_store_page(
    products: DataFrame, store: str, page_no: int, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one page of a store's products. Page numbers start at 1."""
    if page_no < 1 or page_size < 1:
        raise ValueError("page_no and page_size must be positive.")
    return get_store_slice(products, store, (page_no - 1) * page_size, page_size)


def find_products(
    products: DataFrame, store: str, ids: Sequence[int | str]
) -> DataFrame:
    """Look up a store's products by id using a scan filter. Use a join instead for very large id lists."""
    return products.filter(
        (col("store_id") == store) & col("platform_id").isin([str(id_) for id_ in ids])
    )


def build_page_index(products: DataFrame) -> DataFrame:
    """Compute each product's page number and position on that page, per store."""
    page_size = get_page_size(col("store_id"))
    position = col("position")
    page_offset = position - position % page_size
    return _with_position_and_total(products.select(*PRODUCT_KEY)).select(
        *PRODUCT_KEY,
        (int_divide(position, page_size) + 1).alias("page_no"),
        (position % page_size).cast("int").alias("pos"),
        page_offset.alias("page_offset"),
        "total",
        (page_offset + page_size < col("total")).alias("has_next_page"),
    )
