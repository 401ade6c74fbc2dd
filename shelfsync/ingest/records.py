"""Extract records from validated pages and support Shopee's two-step fetch: list the ids, then get their details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from shelfsync.functions.json import json_integer
from shelfsync.functions.numbers import int_divide
from shelfsync.functions.text import to_platform_id
from shelfsync.ingest.feeds import (
    LAZADA,
    PRODUCT_FEEDS,
    REDMART,
    SHOPEE_DETAIL,
    SHOPEE_LIST,
    Feed,
    in_feeds,
)
from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import lookup_join
from shelfsync.operators.ordered import OrderedGroups, row_index, sum_before
from shelfsync.storage import materialize

RECORD_KEY = ["run_id", "page_no", "pos"]

ACTIVE_STATUS = "NORMAL"

# Maximum number of ids that Shopee supports per detail call.
DETAIL_BATCH_SIZE = 50


def get_accepted_pages(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's pages that were accepted for loading."""
    return validated.filter((col("feed") == feed.name) & col("accepted"))


def explode_feed_records(validated: DataFrame, feed: Feed) -> DataFrame:
    """Explode a feed's accepted pages into one row per `record`, with its id and zero-based `pos`."""
    records = posexplode(feed.name).alias("pos", "record")
    exploded = get_accepted_pages(validated, feed).select(
        "run_id", "page_no", "shop_id", records
    )
    return exploded.withColumn(
        feed.id_field, json_integer(col("record")[feed.id_field])
    )


def _active_ids() -> Column:
    """Map each list page entry to its id, or to null if it is inactive or has no id."""
    return transform(
        SHOPEE_LIST.name,
        lambda entry: when(
            entry["item_status"] == ACTIVE_STATUS, json_integer(entry["item_id"])
        ),
    )


def get_listed_ids(validated: DataFrame) -> DataFrame:
    """Return the active item ids listed by each Shopee run. Duplicates are preserved."""
    is_listed = (col("record.item_status") == ACTIVE_STATUS) & col(
        "item_id"
    ).isNotNull()
    return (
        explode_feed_records(validated, SHOPEE_LIST)
        .filter(is_listed)
        .select(*RECORD_KEY, "shop_id", "item_id")
    )


def summarize_runs(validated: DataFrame) -> DataFrame:
    """Count each run's pages, rejected pages, product records on accepted pages, and Shopee ids (see `get_listed_ids`)."""
    active_count = when(col("accepted"), array_size(array_compact(_active_ids())))
    id_count = (
        coalesce(active_count, lit(0))
        if SHOPEE_LIST.name in validated.columns
        else lit(0)
    )
    has_products = col("accepted") & in_feeds(PRODUCT_FEEDS)
    return validated.groupBy("run_id", "shop_id", "platform").agg(
        count("*").alias("pages"),
        count_if(~col("accepted")).alias("rejected_pages"),
        when(col("platform") == SHOPEE_LIST.platform, F.sum(id_count)).alias(
            "ids_found"
        ),
        F.sum(when(has_products, col("record_count")).otherwise(0)).alias(
            "records_found"
        ),
    )


def filter_listed(details: DataFrame, validated: DataFrame) -> DataFrame:
    """Keep the Shopee detail rows whose `item_id` was listed in the same run.

    A record with a null id cannot be matched. It is kept if the run listed any id, since otherwise no details
    would have been requested.
    """
    listed_keys = get_listed_ids(validated).select(
        "run_id", explode(array("item_id", lit(None))).alias("item_id")
    )
    # Avoid a semi join: the optimizer would push it below the flattening and shuffle the full nested records.
    return lookup_join(details, listed_keys.distinct(), ["run_id", "item_id"], "inner")


def get_loaded_ids(validated: DataFrame) -> DataFrame:
    """Return the `run_id` and `platform_id` of every record that a sync loads."""
    shopee = filter_listed(explode_feed_records(validated, SHOPEE_DETAIL), validated)
    records = {
        SHOPEE_DETAIL: shopee,
        **{feed: explode_feed_records(validated, feed) for feed in (REDMART, LAZADA)},
    }
    return union_all(
        df.select("run_id", to_platform_id(col(feed.id_field)).alias("platform_id"))
        for feed, df in records.items()
    )


def get_typed_details(validated: DataFrame) -> DataFrame:
    """Return the listed Shopee details as typed columns, without applying fallback rules."""
    details = explode_feed_records(validated, SHOPEE_DETAIL).select(
        *RECORD_KEY,
        "item_id",
        "record.item_name",
        "record.gtin_code",
        "record.item_sku",
        col("record.image.image_url_list").alias("image_urls"),
        transform("record.stock_info_v2.seller_stock.stock", json_integer).alias(
            "seller_stocks"
        ),
        json_integer(col("record.stock_info_v2.total_available_stock")).alias(
            "total_available_stock"
        ),
    )
    return filter_listed(details, validated)


def plan_detail_batches(
    validated: DataFrame, batch_size: Column | int = DETAIL_BATCH_SIZE
) -> DataFrame:
    """Split each run's listed ids into one batch per detail call, preserving listing order.

    Ids are indexed with a running sum over pages, so no aggregation group collects more than one batch.
    """
    active_ids = array_compact(_active_ids()).alias("ids")
    size_column = lit(batch_size).alias("batch_size")
    pages = materialize(
        get_accepted_pages(validated, SHOPEE_LIST).select(
            "run_id", "page_no", active_ids, size_column
        )
    )
    with_offsets = OrderedGroups(["run_id"], ["page_no"], like=pages).scan(
        pages, before=sum_before(array_size("ids"))
    )
    ids = with_offsets.select(
        "run_id", "before", "batch_size", posexplode("ids").alias("pos", "item_id")
    )
    return _batch_ids(
        ids.withColumn("place", col("before") + col("pos")), col("batch_size")
    )


def plan_missing_details(
    validated: DataFrame, batch_size: int = DETAIL_BATCH_SIZE
) -> DataFrame:
    """Plan retries for failed detail calls by batching each run's ids with missing details in ascending order."""
    missing = materialize(
        reconcile_details(validated)
        .filter("problem = 'missing_detail'")
        .select("run_id", "item_id")
    )
    return _batch_ids(
        OrderedGroups(["run_id"], ["item_id"], like=missing).scan(
            missing, place=row_index()
        ),
        batch_size,
    )


def _batch_ids(indexed_ids: DataFrame, batch_size: Column | int) -> DataFrame:
    ordered_ids = sort_array(collect_list(struct("place", "item_id")))["item_id"]
    return indexed_ids.groupBy(
        "run_id", int_divide(col("place"), batch_size).alias("batch_no")
    ).agg(
        count("*").alias("id_count"),
        array_join(ordered_ids.cast("array<string>"), ",").alias("item_id_list"),
    )


def reconcile_details(validated: DataFrame) -> DataFrame:
    """Find the ids in each Shopee run that were listed but have no details, or have details but were not listed."""
    listed_ids = get_listed_ids(validated).withColumn("listed", lit(True))
    detail_ids = (
        explode_feed_records(validated, SHOPEE_DETAIL)
        .drop("record")
        .withColumn("listed", lit(False))
    )
    problem = when(bool_and("listed"), "missing_detail").when(
        ~bool_or("listed"), "not_listed"
    )
    return (
        listed_ids.unionByName(detail_ids.filter(col("item_id").isNotNull()))
        .groupBy("run_id", "item_id")
        .agg(F.min("shop_id").alias("shop_id"), problem.alias("problem"))
        .filter(col("problem").isNotNull())
    )
