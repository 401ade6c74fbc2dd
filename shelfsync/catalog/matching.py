"""Match listings of the same product by GTIN, seller SKU, image and name.

Listings are grouped by match key rather than compared pairwise, so even a hot key that covers a third of the
catalog costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    to_json,
    trim,
    try_subtract,
    when,
)

from shelfsync.functions.barcodes import barcode_status, gtin
from shelfsync.functions.text import fold_name, has_id, null_if_empty
from shelfsync.operators.frames import union_all, with_expensive_column
from shelfsync.operators.graphs import connected_components
from shelfsync.operators.keyed import latest_per_key, lookup_join
from shelfsync.schemas import EXTRACTION_ORDER, PLATFORMS, PRODUCT_KEY
from shelfsync.storage import materialize

_NAME_KEY = ["shop_id", "store_id", "folded_name"]


def _in_store(store: str) -> Column:
    return col("store_id") == store


def _with_gtin(listings: DataFrame) -> DataFrame:
    return with_expensive_column(listings, "gtin", gtin(col("barcode")))


def _filter_valid_gtins(listings: DataFrame) -> DataFrame:
    """Keep listings that have an id and a valid GTIN."""
    return _with_gtin(listings.filter(has_id())).filter(col("gtin").isNotNull())


def get_latest_shop_listings(staged: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record per shop and product. Unlike the catalog, this includes `shop_id` in the key."""
    key = ["shop_id", *PRODUCT_KEY]
    records = staged.filter(has_id()).select(*key, *EXTRACTION_ORDER, *columns)
    return latest_per_key(records, key, EXTRACTION_ORDER).drop(*EXTRACTION_ORDER)


def validate_barcodes(products: DataFrame) -> DataFrame:
    """Return each product's barcode with its validation `status` and, if valid, its normalized `gtin`."""
    barcode = col("barcode")
    return products.select(
        "platform_id",
        "store_id",
        barcode,
        barcode_status(barcode).alias("status"),
        gtin(barcode).alias("gtin"),
    )


def find_cross_store_gtins(products: DataFrame) -> DataFrame:
    """Find GTINs listed in two or more stores, with listing counts, total stock and distinct name counts."""
    gtin_stats = (
        _filter_valid_gtins(products)
        .groupBy("gtin")
        .agg(
            *(
                count_if(_in_store(store)).alias(f"{store}_listings")
                for store in PLATFORMS
            ),
            F.sum("stock").alias("total_stock"),
            count_distinct("product_name").alias("names"),
        )
    )
    return gtin_stats.filter(
        sum((col(f"{store}_listings") > 0).cast("int") for store in PLATFORMS) > 1
    )


def find_stock_mismatches(staged: DataFrame) -> DataFrame:
    """Find barcodes that a shop lists exactly once on each of Shopee and Lazada, but with different stock."""
    stores = ("shopee", "lazada")
    listings = get_latest_shop_listings(
        staged.filter(col("store_id").isin(*stores)), "barcode", "stock"
    )

    def get_value_if_unique(store: str, column: str) -> Column:
        return when(
            count_if(_in_store(store)) == 1, F.max(when(_in_store(store), col(column)))
        )

    return (
        listings.withColumn("code", trim("barcode"))
        .filter(col("code") != "")
        .groupBy("shop_id", "code")
        .agg(
            *(
                get_value_if_unique(store, "platform_id").alias(f"{store}_id")
                for store in stores
            ),
            *(
                get_value_if_unique(store, "stock").alias(f"{store}_stock")
                for store in stores
            ),
        )
        .filter("shopee_stock != lazada_stock")
        .withColumn("gap", try_subtract("shopee_stock", "lazada_stock"))
    )


def find_missing_listings(staged: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each of a shop's GTINs, find the marketplaces where the shop has an account but does not list it."""
    shop_gtins = (
        _filter_valid_gtins(get_latest_shop_listings(staged, "barcode"))
        .groupBy("shop_id", "gtin")
        .agg(sort_array(collect_set("store_id")).alias("listed_on"))
    )
    shop_platforms = accounts.groupBy("shop_id").agg(
        collect_set("platform").alias("sells_on")
    )
    missing_on = explode(array_except("sells_on", "listed_on")).alias("missing_on")
    return lookup_join(shop_gtins, shop_platforms, ["shop_id"], "inner").select(
        "shop_id", "gtin", missing_on, "listed_on"
    )


def lookup_images_by_gtin(products: DataFrame, store: str = "redmart") -> DataFrame:
    """For each product in `store`, look up the image of the first listing in another store with the same GTIN."""
    image_lookup = (
        _filter_valid_gtins(
            products.filter(~_in_store(store) & (col("image_url") != ""))
        )
        .groupBy("gtin")
        .agg(
            F.min(struct(*PRODUCT_KEY, "image_url")).alias("donor"),
            count("*").alias("donors"),
        )
    )
    target_products = _with_gtin(products.filter(_in_store(store))).select(
        "platform_id", "gtin"
    )
    return lookup_join(target_products, image_lookup, ["gtin"]).select(
        "platform_id",
        "gtin",
        "donor.image_url",
        col("donor.store_id").alias("donor_store_id"),
        col("donor.platform_id").alias("donor_platform_id"),
        coalesce("donors", lit(0)).alias("donors"),
    )


def _get_named_listings(staged: DataFrame) -> DataFrame:
    normalized = with_expensive_column(
        get_latest_shop_listings(staged, "product_name", "barcode"),
        "folded_name",
        fold_name(col("product_name")),
    )
    return normalized.filter(col("folded_name") != "").select(
        *_NAME_KEY, "platform_id", "barcode"
    )


def find_duplicate_listings(staged: DataFrame) -> DataFrame:
    """Return one row per listing whose normalized name is duplicated within its shop and store.

    `listings` and `barcodes` hold the listing count and distinct barcode count for that name.
    """
    listings = materialize(_get_named_listings(staged))
    name_counts = listings.groupBy(*_NAME_KEY).agg(
        count("*").alias("listings"), count_distinct("barcode").alias("barcodes")
    )
    return lookup_join(listings, name_counts.filter("listings > 1"), _NAME_KEY, "inner")


def find_duplicate_names(staged: DataFrame) -> DataFrame:
    """Like `find_duplicate_listings`, but return one row per name with the ids collected into an array.

    All ids for a name must fit in one row. Use `find_duplicate_listings` if a shop may repeat a name millions of times.
    """
    name_groups = _get_named_listings(staged).groupBy(*_NAME_KEY)
    return name_groups.agg(
        count("*").alias("listings"),
        sort_array(collect_list("platform_id")).alias("platform_ids"),
        array_size(collect_set("barcode")).cast("bigint").alias("barcodes"),
    ).filter("listings > 1")


def group_product_families(products: DataFrame) -> DataFrame:
    """Group listings transitively linked by shared GTINs or images. Each group is identified by its smallest key."""
    members = materialize(_with_family(products))
    families = members.groupBy("family").agg(
        F.min(struct(*PRODUCT_KEY)).alias("first"),
        count("*").alias("group_size"),
        array_size(collect_set("store_id")).cast("bigint").alias("group_stores"),
    )
    return lookup_join(members, families, ["family"], "inner").select(
        "platform_id",
        "store_id",
        col("first.store_id").alias("group_store_id"),
        col("first.platform_id").alias("group_platform_id"),
        "group_size",
        "group_stores",
    )


def _with_family(products: DataFrame) -> DataFrame:
    """Label each listing with a string that identifies its product family.

    Connected components are computed over GTINs rather than listings, with an edge only where two different
    GTINs share an image. This keeps the graph to a small fraction of the catalog's size.
    """
    code = col("code")
    listings = materialize(
        products.filter(has_id()).select(
            *PRODUCT_KEY,
            gtin(col("barcode")).cast("bigint").alias("code"),
            null_if_empty(col("image_url")).alias("image"),
        )
    )
    with_image = listings.filter(col("image").isNotNull())
    image_codes = (
        with_image.filter(code.isNotNull())
        .groupBy("image")
        .agg(F.min(code).alias("image_code"))
    )
    with_image = materialize(lookup_join(with_image, image_codes, ["image"]))
    components = connected_components(
        with_image.select(code.alias("a"), col("image_code").alias("b"))
    )

    linked = union_all([with_image, listings.filter(col("image").isNull())])
    linked = linked.withColumn("code", coalesce(code, "image_code"))
    with_code = linked.filter(code.isNotNull()).join(
        components.withColumnRenamed("node", "code"), "code", "left"
    )
    family_id = coalesce(
        concat(lit("code "), coalesce("root", code).cast("string")),
        concat(lit("image "), "image"),
        to_json(array(*PRODUCT_KEY)),
    )
    return union_all([with_code, linked.filter(code.isNull())]).select(
        *PRODUCT_KEY, family_id.alias("family")
    )
