"""Tests for catalog slicing, pagination and product lookups."""

import pytest

from shelfsync.catalog.browse import find_products, get_store_page, get_store_slice
from tests.support import make_input_df, make_product, collect_rows

IDS = sorted(str(i) for i in range(1_300))


@pytest.fixture(scope="module")
def products(spark):
    return make_input_df(
        spark,
        "products",
        [
            make_product(platform_id, store)
            for platform_id in IDS
            for store in ("shopee", "lazada")
        ],
    )


def test_pagination_has_no_gaps_or_overlaps(products, tiny_ranges):
    pages = [
        collect_rows(
            get_store_page(products, "lazada", page_no, 600), "position", "platform_id"
        )
        for page_no in (1, 2, 3, 4)
    ]
    assert [len(page) for page in pages] == [600, 600, 100, 0]
    assert [row for page in pages for row in page] == list(enumerate(IDS))


def test_rejects_invalid_offset_and_page_number(products):
    with pytest.raises(ValueError, match="negative"):
        get_store_slice(products, "lazada", -1, 5)
    with pytest.raises(ValueError, match="positive"):
        get_store_page(products, "lazada", 0)


def test_id_lookup_is_scoped_to_store(products):
    matched_df = find_products(products, "shopee", [7, "12", "012", 99_999])
    assert collect_rows(matched_df, "store_id", "platform_id") == [
        ("shopee", "12"),
        ("shopee", "7"),
    ]
