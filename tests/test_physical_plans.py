"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from shelfsync.ingest.envelopes import OK, parse_pages
from shelfsync.plans import catalog, merges, records
from shelfsync.sources.tables import read_table
from tests.support import executed_plan, settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "1000",
        },
    ):
        yield


def scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_body_is_parsed_once_when_filtering_on_verdict(spark, data_dir):
    parsed_df = parse_pages(read_table(spark, data_dir, "api_pages"), with_records=True)
    plan = executed_plan(
        parsed_df.filter(parsed_df.verdict == OK).select("record_count", "stops")
    )
    assert plan.count('{"entries":') == 1
    assert "Exchange" not in plan


def test_records_are_not_shuffled_when_few_pages_are_irregular(spark, data_dir):
    assert "Exchange hashpartitioning" not in executed_plan(
        records.normalize_lazada(spark, data_dir)
    )


def test_check_suite_reads_three_columns_in_single_scan(spark, data_dir):
    plan = executed_plan(catalog.check_suite(spark, data_dir))
    assert scanned_columns(plan) == [{"platform_id", "product_name", "store_id"}]


def test_catalog_as_of_pushes_down_timestamp_filter(spark, data_dir):
    plan = executed_plan(merges.catalog_as_of(spark, data_dir))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(extracted_at", plan)


def test_orders_are_limited_to_one_page_per_shop_before_shuffle(spark, data_dir):
    plan = executed_plan(catalog.orders_by_status_range(spark, data_dir))
    assert re.search(r"WindowGroupLimit \[shop_id#\w+\],.* 101, Partial", plan)
