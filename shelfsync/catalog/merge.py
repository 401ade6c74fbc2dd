"""Catalog table and merge logic: for each product key, the latest record replaces the entire row.

Each row stores its lineage in the `_origin` metadata column, and a record never replaces a row with a higher origin.
This makes merges idempotent and independent of load order. A redelivered record has the same origin as the existing
row and replaces it, so corrections take effect. Rows seeded by `install_catalog` have a null origin and are treated
as older than any loaded record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import (
    semi_join,
    latest_per_key,
    latest_with_aggregates,
    lookup_join,
)
from shelfsync.schemas import (
    COMPACT_SCHEMA,
    LISTING_FIELDS,
    PRODUCT_COLUMNS,
    PRODUCT_KEY,
)
from shelfsync.sinks.dataset import Commit, Dataset, Table
from shelfsync.storage import materialize

ORIGIN = "_origin"
ORIGIN_TYPE = "struct<run_id bigint, page_no bigint, pos bigint>"
ARRIVAL = "_arrival"

# Canonical order for picking a product's latest row. Field values only break ties between conflicting rows in a load.
PRECEDENCE = [ORIGIN, ARRIVAL, *LISTING_FIELDS]

CATALOG = Table(
    "products",
    f"{COMPACT_SCHEMA}, {ORIGIN} {ORIGIN_TYPE}",
    key=PRODUCT_KEY,
    partition_by="store_id",
)

# A stored row takes about 50 bytes, so a load is large once it has roughly one record per five stored rows.
_STORED_BYTES_PER_RECORD = 250


def _as_catalog_rows(df: DataFrame, origin: Column) -> DataFrame:
    columns = [name for name in PRODUCT_COLUMNS if name in df.columns]
    return df.select(*columns, origin.cast(ORIGIN_TYPE).alias(ORIGIN))


def from_products(products: DataFrame) -> DataFrame:
    """Convert products that predate all runs to catalog rows with a null origin."""
    return _as_catalog_rows(products, lit(None))


def from_page_records(records: DataFrame) -> DataFrame:
    """Convert records from `shelfsync.ingest.normalize` to catalog rows."""
    return _as_catalog_rows(records, struct("run_id", "page_no", "pos"))


def from_staged(staged: DataFrame) -> DataFrame:
    """Convert staged records to catalog rows, treating each run as a single page."""
    return _as_catalog_rows(staged, struct("run_id", lit(0), "seq"))


def with_arrival_order(*dfs: DataFrame) -> DataFrame:
    """Union catalog rows and add the `ARRIVAL` column, so that later DataFrames win ties under `PRECEDENCE`."""
    return union_all(df.withColumn(ARRIVAL, lit(index)) for index, df in enumerate(dfs))


def get_latest_rows(*dfs: DataFrame) -> DataFrame:
    """Return the latest catalog row per product key. On equal origins, the later DataFrame takes precedence."""
    return latest_per_key(with_arrival_order(*dfs), PRODUCT_KEY, PRECEDENCE).drop(
        ARRIVAL
    )


def install_catalog(dataset: Dataset, products: DataFrame) -> None:
    """Overwrite the dataset's catalog with an existing products table."""
    with dataset.commit() as commit:
        commit.replace(CATALOG, from_products(products))


def read_catalog(dataset: Dataset) -> DataFrame:
    """Read the current catalog without its metadata columns."""
    catalog = dataset.read(CATALOG)
    return catalog.select(
        *(name for name in PRODUCT_COLUMNS if name in catalog.columns)
    )


def is_large_load(
    commit: Commit, records: int, stores: Sequence[str] | None = None
) -> bool:
    """Return whether rewriting the `stores` partitions is cheaper than upserting this many records."""
    return records * _STORED_BYTES_PER_RECORD >= commit.size(CATALOG, stores)


def merge(
    commit: Commit, incoming: DataFrame, records: Mapping[str, int] | None = None
) -> None:
    """Run a bulk or incremental merge for each store, depending on load size. Both produce the same catalog.

    `records` is an upper bound on each store's incoming row count, computed if omitted. Stores with no incoming
    rows are skipped.
    """
    if records is None:
        records = dict(incoming.groupBy("store_id").count().collect())
    affected_stores = [store for store, count in records.items() if count]
    bulk_stores = [
        store
        for store in affected_stores
        if is_large_load(commit, records[store], [store])
    ]
    incremental_stores = [
        store for store in affected_stores if store not in bulk_stores
    ]
    for merge_fn, stores in [
        (merge_bulk, bulk_stores),
        (merge_increment, incremental_stores),
    ]:
        if stores:
            merge_fn(commit, incoming.filter(col("store_id").isin(stores)), stores)


def merge_bulk(
    commit: Commit, incoming: DataFrame, stores: Sequence[str] | None = None
) -> None:
    """Merge a load comparable in size to the catalog, using one shuffle and no join.

    If the load covers only some stores, pass them as `stores` to leave the other partitions untouched.
    """
    commit.replace(
        CATALOG, get_latest_rows(commit.read(CATALOG, stores), incoming), stores
    )


def merge_increment(
    commit: Commit, incoming: DataFrame, stores: Sequence[str] | None = None
) -> None:
    """Merge a load that is small relative to the catalog. The catalog is only scanned, and only upserts are written."""
    commit.upsert(
        CATALOG, get_upserts(commit.read(CATALOG, stores), incoming).drop("replaced")
    )


def get_upserts(
    catalog: DataFrame, incoming: DataFrame, unique: bool = False
) -> DataFrame:
    """Return the latest incoming row per product, unless the catalog already has a newer one.

    `replaced` holds the existing catalog row, or null for a new product. Set `unique` if `incoming` has no
    duplicate product keys, which skips an aggregation.
    """
    existing = semi_join(catalog, incoming, PRODUCT_KEY, unique).select(
        *PRODUCT_KEY, struct("*").alias("replaced")
    )
    joined = get_latest_rows(incoming).join(existing, PRODUCT_KEY, "left")
    is_stale = col(ORIGIN) < col("replaced")[ORIGIN]
    return joined.filter(~is_stale.eqNullSafe(True)).select(
        *incoming.columns, "replaced"
    )


def classify_merge_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of the merged catalog `after` with its merge `outcome`.

    Outcomes are `inserted`, `updated`, `unchanged` (replaced with identical values) or `kept` (not replaced).
    """
    columns = [name for name in PRODUCT_COLUMNS if name in after.columns]
    values = struct(*(name for name in columns if name not in PRODUCT_KEY))
    old_rows = union_all([before, after.limit(0)]).select(
        *PRODUCT_KEY, values.alias("old_values"), col(ORIGIN).alias("old_origin")
    )
    outcome = (
        when(col("old_values").isNull(), "inserted")
        .when(col("old_values") != values, "updated")
        .when(col("old_origin").eqNullSafe(col(ORIGIN)), "kept")
        .otherwise("unchanged")
    )
    return after.join(old_rows, PRODUCT_KEY, "left").select(
        *columns, outcome.alias("outcome")
    )


def deduplicate_loads(staged: DataFrame) -> DataFrame:
    """Return the latest record per run and product, with an occurrence count and a flag for conflicting values.

    The few duplicate keys are found using only the key columns, and values are compared only for those keys.
    """
    key = ["run_id", *PRODUCT_KEY]
    records = staged.select("run_id", "platform_id", "store_id", "seq", *LISTING_FIELDS)
    duplicate_keys = materialize(
        records.groupBy(*key).count().filter("count > 1").drop("count")
    )
    unique_defaults = {"occurrences": lit(1), "conflicting": lit(False)}
    values = struct(*LISTING_FIELDS)
    duplicates = lookup_join(records, duplicate_keys, key, "left_semi").distinct()
    deduplicated = latest_with_aggregates(
        duplicates,
        key,
        ["seq"],
        occurrences=F.count("*"),
        conflicting=F.min(values) != F.max(values),
    )
    return deduplicated.unionByName(
        lookup_join(records, duplicate_keys, key, "left_anti").withColumns(
            unique_defaults
        )
    )


def get_successful_runs(runs: DataFrame) -> DataFrame:
    """Return the ids of successful runs."""
    return runs.filter(col("status") == "success").select("run_id")


def get_last_successful_loads(staged: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the staged records from each account's latest successful, non-empty run."""
    loads = (
        staged.select("shop_id", "store_id", "run_id")
        .distinct()
        .join(get_successful_runs(runs), "run_id", "left_semi")
    )
    latest_loads = loads.groupBy("shop_id", "store_id").agg(
        F.max("run_id").alias("run_id")
    )
    return lookup_join(
        staged, latest_loads, ["shop_id", "store_id", "run_id"], "left_semi"
    )
