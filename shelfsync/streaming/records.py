"""Streaming jobs over flat product records, which may arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, struct, when

from shelfsync.catalog.checks import (
    REQUIRED_FIELDS,
    CHECK_RESULT_SCHEMA,
    compute_counter_deltas,
    counters_from_results,
    evaluate_counters,
)
from shelfsync.catalog.merge import (
    ARRIVAL,
    CATALOG,
    ORIGIN,
    PRECEDENCE,
    from_staged,
    with_arrival_order,
    merge,
    get_upserts,
)
from shelfsync.functions.text import has_id
from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import latest_per_key
from shelfsync.schemas import EXTRACTION_ORDER, PRODUCT_KEY
from shelfsync.sinks.dataset import Commit, Dataset, Table
from shelfsync.storage import materialize
from shelfsync.streaming.runner import process_available_batches

CURRENT_CHECKS = Table(
    "current_checks", f"{CHECK_RESULT_SCHEMA}, _catalog_revision string"
)
STOCK_ALERTS = Table(
    "stock_alerts",
    "platform_id string, store_id string, shop_id bigint, stock bigint, "
    "last_seen_at timestamp_ntz, last_in_stock_at timestamp_ntz",
    key=PRODUCT_KEY,
)

_CHECKED_COLUMNS = ["store_id", *REQUIRED_FIELDS]


def merge_records(dataset: Dataset, staged: DataFrame) -> None:
    """Upsert incoming records into the catalog. A late-arriving older record never overwrites a newer one."""
    process_available_batches(from_staged(staged), dataset, "merge_records", merge)


def merge_and_check(dataset: Dataset, staged: DataFrame) -> None:
    """Upsert records like `merge_records` and publish the catalog's data quality check results with each batch.

    The check counters are updated incrementally from the rows that each batch writes and replaces. Until the first
    record arrives, the results describe the existing catalog.
    """

    def apply_batch(commit: Commit, batch: DataFrame) -> None:
        previous_counters = _get_current_counters(commit)
        existing_products = commit.read(CATALOG).select(*_CHECKED_COLUMNS, ORIGIN)
        upserts = materialize(
            get_upserts(existing_products, _get_latest_records(batch), unique=True)
        )
        commit.upsert(CATALOG, upserts.drop("replaced"))
        _publish_verdicts(
            commit, union_all([previous_counters, _compute_counter_deltas(upserts)])
        )

    process_available_batches(
        from_staged(staged), dataset, "merge_and_check", apply_batch
    )
    if CURRENT_CHECKS.name not in dataset.snapshot().tables():
        with dataset.commit() as commit:
            _publish_verdicts(commit, _get_current_counters(commit))


def read_current_verdicts(dataset: Dataset) -> DataFrame:
    """Read the latest check results published by `merge_and_check`."""
    return dataset.read(CURRENT_CHECKS).drop("_catalog_revision")


def _get_latest_records(batch: DataFrame) -> DataFrame:
    """Return the latest record for each product in a batch, using the raw IDs as the final tiebreaker.

    Ordering by every column lets the key lookup and the merge reuse one shuffle, so the batch is scanned only once.
    """
    raw_id_columns = [
        name for name in batch.columns if name not in (*PRODUCT_KEY, *PRECEDENCE)
    ]
    return latest_per_key(
        with_arrival_order(batch), PRODUCT_KEY, [*PRECEDENCE, *raw_id_columns]
    ).drop(ARRIVAL)


def _compute_counter_deltas(upserts: DataFrame) -> DataFrame:
    """Compute counter deltas in a single scan, adding the upserted rows and subtracting the `replaced` rows."""
    new_row = struct(*_CHECKED_COLUMNS, lit(1).alias("sign"))
    replaced_row = col("replaced").dropFields(ORIGIN).withField("sign", lit(-1))
    signed_rows = upserts.select(inline(array(new_row, replaced_row))).filter(
        "sign is not null"
    )
    return compute_counter_deltas(signed_rows, col("sign"))


def _get_current_counters(commit: Commit) -> DataFrame:
    """Return the check counters, scanning the catalog only on the first run or after another job has modified it."""
    check_results = commit.read(CURRENT_CHECKS)
    if any(
        row.asDict().get("_catalog_revision") == commit.revision(CATALOG)
        for row in check_results.take(1)
    ):
        return counters_from_results(check_results)
    return compute_counter_deltas(commit.read(CATALOG))


def _publish_verdicts(commit: Commit, counters: DataFrame) -> None:
    revision = lit(commit.revision(CATALOG))
    commit.replace(
        CURRENT_CHECKS,
        evaluate_counters(counters).withColumn("_catalog_revision", revision),
    )


def track_stock_alerts(dataset: Dataset, staged: DataFrame) -> None:
    """Maintain the table of products whose latest known stock is zero or less.

    A streaming aggregation keeps one small state entry per product and emits only the products in each batch.
    """

    def apply_batch(commit: Commit, batch: DataFrame) -> None:
        updated_products = materialize(batch)
        commit.upsert(
            STOCK_ALERTS, updated_products.filter("stock <= 0"), clear=updated_products
        )

    latest_record = max_by(
        struct("shop_id", "stock", col("extracted_at").alias("last_seen_at")),
        struct(*EXTRACTION_ORDER),
    )
    last_in_stock = F.max(when(col("stock") > 0, col("extracted_at")))
    products = (
        staged.filter(has_id() & col("stock").isNotNull())
        .groupBy("platform_id", "store_id")
        .agg(latest_record.alias("newest"), last_in_stock.alias("last_in_stock_at"))
        .select("platform_id", "store_id", "newest.*", "last_in_stock_at")
    )
    process_available_batches(products, dataset, "stock_alerts", apply_batch)
