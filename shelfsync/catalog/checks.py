"""Data quality checks. Failures are returned as result rows and never raised as exceptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    initcap,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from shelfsync.functions.text import has_id, is_blank
from shelfsync.operators.frames import constant_rows, union_all
from shelfsync.schemas import PLATFORMS

REQUIRED_FIELDS = ("platform_id", "product_name")

_COUNTERS = ["product_count", *(f"null_{name}" for name in REQUIRED_FIELDS)]

CHECK_RESULT_SCHEMA = (
    "check_name string, store_id string, passed boolean, severity string, product_count bigint, "
    "null_platform_id bigint, null_product_name bigint, skipped boolean, description string"
)


def run_checks(products: DataFrame, stores: Sequence[str] = PLATFORMS) -> DataFrame:
    """Check in a single scan that each of `stores` has products and that required fields are not null."""
    return evaluate_counters(compute_counter_deltas(products), stores)


def compute_counter_deltas(products: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Return each product's increments to its store's counters, or decrements if `sign` is negative."""
    null_deltas = (
        (isnull(name).cast("int") * sign).alias(f"null_{name}")
        for name in REQUIRED_FIELDS
    )
    return products.select("store_id", lit(sign).alias("product_count"), *null_deltas)


def counters_from_results(check_results: DataFrame) -> DataFrame:
    """Extract the per-store counters from `check_results`."""
    return check_results.select("store_id", *_COUNTERS).dropna()


def evaluate_counters(
    counters: DataFrame, stores: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Sum the counters per store and evaluate the checks against the totals."""
    # Add a placeholder row per store so that empty stores still get check results.
    all_stores = constant_rows(counters.sparkSession, "store_id", stores)
    combined = union_all([counters.filter(col("store_id").isin(*stores)), all_stores])
    totals = combined.groupBy("store_id").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNTERS)
    )
    return totals.select(inline(array(_check_not_empty(), _check_required_fields())))


def _build_check_result(
    check_name: str,
    passed: Column,
    severity: str,
    shows_nulls: bool,
    skipped: Column,
    description: Column,
) -> Column:
    return struct(
        concat("store_id", lit(f"_products_{check_name}")).alias("check_name"),
        "store_id",
        passed.alias("passed"),
        when(~passed, severity).alias("severity"),
        "product_count",
        *(
            when(lit(shows_nulls), col(f"null_{name}")).alias(f"null_{name}")
            for name in REQUIRED_FIELDS
        ),
        skipped.alias("skipped"),
        description.alias("description"),
    )


def _check_not_empty() -> Column:
    passed = col("product_count") > 0
    store = initcap("store_id")
    description = when(
        passed, format_string("Found %d %s products", "product_count", store)
    ).otherwise(format_string("No %s products found in database", store))
    return _build_check_result(
        "not_empty",
        passed,
        "ERROR",
        shows_nulls=False,
        skipped=lit(False),
        description=description,
    )


def _check_required_fields() -> Column:
    failure_messages = [
        when(
            col(f"null_{name}") > 0,
            format_string(f"%d products missing {name}", f"null_{name}"),
        )
        for name in REQUIRED_FIELDS
    ]
    passed = coalesce(*failure_messages).isNull()
    skipped = col("product_count") == 0
    description = (
        when(skipped, "No products to check")
        .when(passed, "All required fields are populated")
        .otherwise(concat_ws("; ", *failure_messages))
    )
    return _build_check_result(
        "have_required_fields",
        passed,
        "WARN",
        shows_nulls=True,
        skipped=skipped,
        description=description,
    )


def check_loads(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Check each run's product records: `ERROR` if there are none, `WARN` if ids or names are missing, else `PASS`."""
    combined = union_all(
        [
            pages.select("run_id", "shop_id", "platform"),
            records.select("run_id", "platform_id", "product_name"),
        ]
    )
    is_record = col("platform_id").isNotNull()
    run_stats = combined.groupBy("run_id").agg(
        F.min("shop_id").alias("shop_id"),
        F.min("platform").alias("platform"),
        count_if(is_record).alias("records"),
        count_if(~has_id()).alias("missing_id"),
        count_if(is_record & col("product_name").isNull()).alias("null_product_name"),
    )
    has_missing = col("missing_id") + col("null_product_name") > 0
    return run_stats.withColumn(
        "verdict",
        when(col("records") == 0, "ERROR").when(has_missing, "WARN").otherwise("PASS"),
    )


def profile_field_completeness(products: DataFrame) -> DataFrame:
    """Count null and blank values per store and field in a single scan."""
    field_stats = [
        struct(
            lit(name).alias("field"),
            count("*").alias("product_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_if(is_blank(col(name)) if dtype == "string" else lit(False)).alias(
                "blank_count"
            ),
        )
        for name, dtype in products.drop("store_id").dtypes
    ]
    profile = (
        products.groupBy("store_id")
        .agg(array(*field_stats).alias("fields"))
        .select("store_id", inline("fields"))
    )
    return profile.withColumn("null_share", col("null_count") / col("product_count"))


def describe_table(name: str, df: DataFrame) -> DataFrame:
    """Return each column's data type, row count and non-null count, excluding metadata columns."""
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            lit(dtype).alias("data_type"),
            count("*").alias("row_count"),
            count(column).alias("filled_count"),
        )
        for column, dtype in df.dtypes
        if not column.startswith("_")
    ]
    return df.agg(array(*column_stats).alias("columns")).select(
        lit(name).alias("table_name"), inline("columns")
    )
