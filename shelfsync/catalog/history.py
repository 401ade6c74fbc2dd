"""Product history, rebuilt from the staged records of all runs because merges overwrite earlier versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
    when,
)

from shelfsync.catalog.merge import (
    ORIGIN,
    from_products,
    from_staged,
    get_successful_runs,
    get_latest_rows,
)
from shelfsync.functions.text import has_id
from shelfsync.functions.times import timestamp_literal
from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import latest_per_key, lookup_join
from shelfsync.operators.ordered import (
    OrderedGroups,
    previous_row,
    collapse_consecutive_rows,
    sum_after,
)
from shelfsync.schemas import (
    EXTRACTION_ORDER,
    LISTING_FIELDS,
    PRODUCT_COLUMNS,
    PRODUCT_KEY,
)
from shelfsync.storage import materialize

_ACCOUNT_KEY = ["shop_id", "store_id"]


def get_observations(staged: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record per product and run, excluding records without an id."""
    records = staged.filter(has_id()).select(
        "run_id", "platform_id", "store_id", "seq", *columns
    )
    return latest_per_key(records, [*PRODUCT_KEY, "run_id"], ["seq"]).drop("seq")


def build_product_timelines(staged: DataFrame) -> OrderedGroups:
    """Define groups of observations keyed by product and ordered by run."""
    return OrderedGroups(PRODUCT_KEY, ["run_id"], like=staged)


def with_source_run(catalog: DataFrame) -> DataFrame:
    """Replace each catalog row's lineage metadata with its source `run_id`."""
    return catalog.select(*PRODUCT_COLUMNS, f"{ORIGIN}.run_id")


def get_catalog_as_of(
    products: DataFrame, staged: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a point-in-time catalog by merging all records extracted at or before `as_of`."""
    staged_as_of = staged.filter(col("extracted_at") <= timestamp_literal(as_of))
    return with_source_run(
        get_latest_rows(from_products(products), from_staged(staged_as_of))
    )


def build_change_feed(products: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the observations that inserted or updated a product, along with the changed fields."""
    states = union_all(
        [
            get_observations(staged, *LISTING_FIELDS),
            products.select(*PRODUCT_KEY, *LISTING_FIELDS),
        ]
    )
    lagged = build_product_timelines(staged).scan(
        states, before=previous_row(*LISTING_FIELDS)
    )
    is_update = col("before").isNotNull()
    changed_fields = [
        when(is_update & ~col(name).eqNullSafe(col("before")[name]), name)
        for name in LISTING_FIELDS
    ]
    changes = lagged.filter(
        col("run_id").isNotNull() & ~col("before").eqNullSafe(struct(*LISTING_FIELDS))
    )
    return changes.select(
        "run_id",
        "platform_id",
        "store_id",
        when(is_update, "update").otherwise("insert").alias("change"),
        array_compact(array(*changed_fields)).alias("changed_fields"),
        col("before.stock").alias("old_stock"),
        *LISTING_FIELDS,
    )


def build_version_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of product name, barcode and image. The current version has a null `valid_to`."""
    tracked_columns = ["product_name", "barcode", "image_url"]
    observations = get_observations(staged, "extracted_at", *tracked_columns)
    return collapse_consecutive_rows(
        observations,
        build_product_timelines(staged),
        tracked_columns,
        from_next=["extracted_at"],
    ).select(
        "platform_id",
        "store_id",
        col("stretch_no").alias("version_no"),
        *tracked_columns,
        col("extracted_at").alias("valid_from"),
        col("next.extracted_at").alias("valid_to"),
        col("length").alias("sightings"),
    )


def find_key_collisions(staged: DataFrame) -> DataFrame:
    """Find product key collisions, caused by ids that are missing or shared across shops.

    The few colliding keys are identified first so that distinct counts are computed only for them.
    """
    keys = staged.groupBy(*PRODUCT_KEY).agg(
        (F.min("shop_id") != F.max("shop_id")).alias("shared")
    )
    colliding_keys = materialize(keys.filter(col("shared") | ~has_id()).drop("shared"))
    records = (
        lookup_join(staged, colliding_keys, PRODUCT_KEY, "left_semi")
        .select(*PRODUCT_KEY, *EXTRACTION_ORDER, "shop_id", "product_name")
        .distinct()
    )
    return records.groupBy("platform_id", "store_id").agg(
        when(has_id(), "shared_id").otherwise("missing_id").alias("cause"),
        count_distinct("shop_id").alias("shops"),
        count("*").alias("records"),
        count_distinct("product_name").alias("names"),
        max_by("shop_id", struct(*EXTRACTION_ORDER)).alias("winner_shop_id"),
    )


def find_delisted_products(staged: DataFrame, runs: DataFrame) -> DataFrame:
    """Find products missing from their account's later successful runs. Failed runs are not evidence of delisting."""
    successful_runs = get_successful_runs(runs).withColumn("good", lit(1))
    loads = materialize(
        staged.select(*_ACCOUNT_KEY, "run_id")
        .distinct()
        .join(successful_runs, "run_id", "left")
    )
    later_run_counts = OrderedGroups(_ACCOUNT_KEY, ["run_id"], like=loads).scan(
        loads, missed_runs=sum_after(col("good"))
    )
    records = staged.filter(has_id()).select(
        *_ACCOUNT_KEY, "platform_id", "product_name", "extracted_at", *EXTRACTION_ORDER
    )
    last_seen = latest_per_key(
        records, [*_ACCOUNT_KEY, "platform_id"], EXTRACTION_ORDER
    )
    return lookup_join(
        last_seen,
        later_run_counts.filter("missed_runs > 0"),
        [*_ACCOUNT_KEY, "run_id"],
        "inner",
    ).select(
        *_ACCOUNT_KEY,
        "platform_id",
        "product_name",
        col("run_id").alias("last_run_id"),
        col("extracted_at").alias("last_seen_at"),
        "missed_runs",
    )


def find_volume_drops(
    staged: DataFrame, runs: DataFrame, min_ratio: float = 0.5
) -> DataFrame:
    """Find runs whose product count is below `min_ratio` times that of the account's previous run."""
    product_count = count_distinct(when(has_id(), col("platform_id")))
    loads = materialize(
        staged.groupBy("run_id", *_ACCOUNT_KEY).agg(
            product_count.alias("product_count")
        )
    )
    lagged = OrderedGroups(_ACCOUNT_KEY, ["run_id"], like=loads).scan(
        loads, before=previous_row("run_id", "product_count")
    )
    drops = lagged.filter(
        col("product_count") < col("before.product_count") * min_ratio
    )
    return drops.join(runs.select("run_id", "status"), "run_id", "left").select(
        "run_id",
        *_ACCOUNT_KEY,
        "status",
        "product_count",
        col("before.run_id").alias("previous_run_id"),
        col("before.product_count").alias("previous_count"),
    )
