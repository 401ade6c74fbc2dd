"""Approximate aggregates using mergeable sketches: a single scan, with a shuffle size independent of the data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    when,
    xxhash64,
)

from shelfsync.functions.text import has_id, null_if_empty
from shelfsync.operators.frames import constant_rows, union_all
from shelfsync.schemas import PRODUCT_KEY

_TOTAL_LABEL = "all"

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch with n counters overestimates by less than 4 / n of the input row count.
_COUNTERS_PER_FREQUENT_VALUE = 20


def estimate_distinct_counts(staged: DataFrame) -> DataFrame:
    """Estimate distinct product and barcode counts per store and day, with totals labeled `all`.

    Totals are computed by merging the daily sketches, so each record is sketched only once.
    """
    sketch_inputs = {
        "distinct_products": when(has_id(), xxhash64(*PRODUCT_KEY)),
        "distinct_barcodes": null_if_empty(col("barcode")),
    }
    daily_sketches = staged.groupBy(
        "store_id", col("extracted_at").cast("date").alias("day")
    ).agg(
        *(
            hll_sketch_agg(value, _REGISTER_BITS).alias(name)
            for name, value in sketch_inputs.items()
        )
    )
    # A placeholder row with null sketches guarantees a grand total on empty input without affecting the counts.
    sketches = union_all(
        [daily_sketches, constant_rows(staged.sparkSession, "store_id", [_TOTAL_LABEL])]
    )
    for name in ("store_id", "day"):
        group_label = coalesce(col(name).cast("string"), lit(_TOTAL_LABEL))
        sketches = sketches.withColumn(
            name, explode(array(group_label, lit(_TOTAL_LABEL)))
        )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_inputs
    )
    return sketches.groupBy("store_id", "day").agg(*estimates)


def find_frequent_barcodes(
    products: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find all barcodes that make up at least a `min_support` fraction of a store's non-null barcodes.

    The result may include false positives, but none below half that threshold.
    """
    max_items = math.ceil(1 / min_support)
    sketch = call_function(
        "approx_top_k",
        col("barcode"),
        lit(2 * max_items),
        lit(_COUNTERS_PER_FREQUENT_VALUE * max_items),
    )
    store_top_k = (
        products.filter(col("barcode").isNotNull())
        .groupBy("store_id")
        .agg(sketch.alias("top"), count("*").alias("store_rows"))
    )
    estimates = store_top_k.select(
        "store_id", inline("top").alias("barcode", "estimated_count"), "store_rows"
    )
    return estimates.filter(
        col("estimated_count") >= col("store_rows") * (0.75 * min_support)
    )
