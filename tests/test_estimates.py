"""Check that sketch estimates are within their stated error bounds of the exact results."""

import math

import pytest
from pyspark.sql.functions import col, concat, lit, when

from shelfsync.catalog.sketches import find_frequent_barcodes
from shelfsync.plans.catalog import approx_distinct_products, approx_frequent_barcodes
from shelfsync.plans.operations import approx_latency_quantiles
from tests.support import query_sql, collect_rows


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_products(spark, folder):
    _, exact_rows = query_sql(
        folder,
        """SELECT coalesce(store_id, 'all'), coalesce(day::VARCHAR, 'all'),
            count(DISTINCT (platform_id, store_id)) FILTER (platform_id <> 'None'), count(DISTINCT nullif(barcode, ''))
        FROM (SELECT *, extracted_at::DATE AS day FROM staged_products) GROUP BY CUBE (store_id, day) ORDER BY ALL""",
    )
    approx_rows = collect_rows(approx_distinct_products(spark, folder))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_latency_quantiles(spark, folder):
    _, exact_rows = query_sql(
        folder,
        """SELECT feed, sent_at::DATE, list(elapsed_ms ORDER BY elapsed_ms)
        FROM (SELECT DISTINCT * FROM api_requests) WHERE elapsed_ms IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    approx_rows = collect_rows(approx_latency_quantiles(spark, folder))
    exact_stats = [
        (feed, day, len(latencies), latencies[-1])
        for feed, day, latencies in exact_rows
    ]
    assert [(*row[:3], row[-1]) for row in approx_rows] == exact_stats
    for row, (_, _, latencies) in zip(approx_rows, exact_rows):
        for value, quantile in zip(row[3:6], (0.5, 0.95, 0.99)):
            min_rank = math.floor((quantile - 0.005) * len(latencies))
            max_rank = math.ceil((quantile + 0.005) * len(latencies))
            assert value in latencies[max(min_rank - 1, 0) : max_rank]


def test_frequent_barcodes(spark, folder):
    _, exact_rows = query_sql(
        folder,
        """SELECT store_id, barcode, count(*), sum(count(*)) OVER (PARTITION BY store_id)
        FROM products WHERE barcode IS NOT NULL GROUP BY store_id, barcode""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(approx_frequent_barcodes(spark, folder))
    }
    assert set(estimates) >= {row[:2] for row in exact_rows if row[2] >= 0.002 * row[3]}
    assert set(estimates) <= {row[:2] for row in exact_rows if row[2] >= 0.001 * row[3]}
    for store, barcode, count, total in exact_rows:
        estimated_count, store_total = estimates.get((store, barcode), (count, total))
        assert abs(estimated_count - count) <= 0.001 * total and store_total == total


def test_frequent_barcodes_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    barcode = when(row_id % 500 < 100, concat(lit("common "), row_id % 500)).when(
        row_id % 1_100 == 499, "rare"
    )
    products_df = spark.range(500_000).select(
        lit("shopee").alias("store_id"),
        barcode.otherwise(row_id.cast("string")).alias("barcode"),
    )
    estimates = dict(
        collect_rows(find_frequent_barcodes(products_df), "barcode", "estimated_count")
    )
    assert estimates == pytest.approx(
        {f"common {n}": 1_000 for n in range(100)}, abs=500
    )
