"""Test envelope, pagination and record field rules with one hand-written case each. Corrupted bodies are synthetic."""

import json
from random import Random

import pytest

from shelfsync.ingest import inspection, normalize, records
from shelfsync.ingest.chain import rejected_pages, validate_pages
from shelfsync.ingest.envelopes import describe_unexpected, page_verdicts
from shelfsync.ingest.feeds import get_platform_feeds
from shelfsync.plans.records import raw_record_dump
from shelfsync.plans.sql import statement
from tests.support import (
    NOON,
    details_body,
    make_input_df,
    lazada_body,
    listing_body,
    page,
    query_sql,
    redmart_body,
    collect_rows,
)


def make_validated_pages_df(spark, *pages):
    return validate_pages(make_input_df(spark, "api_pages", pages))


def test_page_verdicts(spark):
    cases = [
        ("lazada", None, "malformed", 0),
        ("lazada", '{"data": {"products": []}} trailing', "malformed", 0),
        ("lazada", "null", "not_object", 0),
        ("lazada", [lazada_body({})], "not_object", 0),
        ("lazada", lazada_body({}) | {"code": 0}, "error", 0),
        ("lazada", lazada_body({}) | {"code": None}, "error", 0),
        ("lazada", lazada_body({}) | {"code": "00"}, "error", 0),
        ("lazada", {"code": "0", "Data": {"products": []}}, "unexpected", 0),
        ("lazada", {"data": "down"}, "unexpected", 0),
        ("lazada", {"data": {"products": None}}, "unexpected", 0),
        ("lazada", {"data": {"products": {}}, "error": "not read here"}, "ok", 1),
        (
            "lazada",
            '{"\\u0063ode": "\\u0030", "data": {"products": [{}, {}]}}',
            "ok",
            2,
        ),
        ("redmart", {"result": {"data": {"rpc": 1}}, "code": "late"}, "error", 0),
        ("shopee_list", {"response": {}, "code": 5}, "ok", 0),
        ("shopee_list", listing_body(1) | {"error": "partial"}, "error", 0),
        ("shopee_detail", {"error": None, "response": {}}, "unexpected", 0),
    ]
    pages_df = make_input_df(
        spark,
        "api_pages",
        [page(feed, body, run_id) for run_id, (feed, body, *_) in enumerate(cases)] * 2,
    )
    assert [row[-2:] for row in collect_rows(page_verdicts(pages_df))] == [
        case[-2:] for case in cases
    ]


def test_malformed_verdict_matches_strict_parser_on_fuzzed_bodies(spark):
    def is_invalid_json(text):
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return True
        return False

    rng = Random(8)
    record = {
        "item_id": 10,
        "new": [1.5, None],
        "attributes": {"name": "a\\b"},
        "skus": [{"Images": ["x", None]}],
    }
    valid_bodies = [
        json.dumps({"code": "0", "data": {"products": payload}})
        for payload in (record, [record, record])
    ]
    fragments = ["", *'{}[]",:\\0\n-.', "NaN", "tru", '"a":', "}]", "[{"]
    bodies = []
    for body in rng.choices(valid_bodies, k=20_000):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(body))
            body = body[:pos] + rng.choice(fragments) + body[pos + rng.randint(0, 2) :]
        bodies.append(body)
    verdicts_df = page_verdicts(
        make_input_df(
            spark,
            "api_pages",
            [page("lazada", body, n) for n, body in enumerate(bodies)],
        )
    )
    actual = collect_rows(verdicts_df, "run_id", "verdict")
    assert [
        bodies[n]
        for n, verdict in actual
        if (verdict == "malformed") != is_invalid_json(bodies[n])
    ] == []


def test_unexpected_fields_are_listed_in_source_order(spark):
    pages_df = make_input_df(
        spark, "api_pages", [page("redmart", {"z": None, "A": {"b": 1}})]
    )
    assert collect_rows(describe_unexpected(pages_df), "json_type", "top_keys") == [
        ("object", ("z", "A"))
    ]


def test_pagination_stop_conditions(spark):
    valid_body = redmart_body({})
    feeds = {
        (1, "redmart"): [
            valid_body,
            {"moved": True},
            valid_body,
            "<html>",
            valid_body,
            {"code": "E"},
        ],
        (2, "shopee_list"): [
            listing_body(1, more=True),
            listing_body(2),
            listing_body(3),
        ],
        (2, "shopee_detail"): [{"error": "busy"}, details_body()],
    }
    pages = [
        page(feed, body, run_id, page_no)
        for (run_id, feed), bodies in feeds.items()
        for page_no, body in enumerate(bodies, 1)
    ]
    rejected_df = rejected_pages(
        make_validated_pages_df(spark, *pages), make_input_df(spark, "api_pages", pages)
    )
    assert collect_rows(rejected_df, "feed", "page_no", "reason") == [
        ("redmart", 2, "unexpected"),
        ("redmart", 4, "malformed"),
        ("redmart", 5, "after_stop"),
        ("redmart", 6, "error"),
        ("shopee_detail", 1, "error"),
        ("shopee_list", 3, "after_stop"),
    ]


def test_shopee_fallbacks(spark):
    def make_stock_info(warehouses):
        return {
            "stock_info_v2": {"seller_stock": warehouses, "total_available_stock": 9}
        }

    cases = [
        (
            {"gtin_code": "00", "item_sku": "SKU", **make_stock_info([])},
            ("SKU", None, 9),
        ),
        (
            {"gtin_code": "", "item_sku": "", **make_stock_info([{}, {"stock": 2}])},
            ("", None, None),
        ),
        (
            {"gtin_code": "0", "item_sku": "SKU", **make_stock_info([{"stock": "3"}])},
            ("0", None, 3),
        ),
        (
            {"image": {"image_url_list": ["", "b.jpg"]}, **make_stock_info([None])},
            (None, "", None),
        ),
        ({"image": None, "stock_info_v2": None, "item_sku": 17}, ("17", None, None)),
    ]
    details = details_body(*({"item_id": 1, **record} for record, _ in cases))
    pages_df = make_validated_pages_df(
        spark, page("shopee_list", listing_body("1")), page("shopee_detail", details)
    )
    products_df = normalize.shopee_products(pages_df)
    assert [
        row[1:]
        for row in collect_rows(products_df, "pos", "barcode", "image_url", "stock")
    ] == [case[1] for case in cases]


def test_details_require_matching_listing_in_same_run(spark):
    details = details_body({"item_id": 1}, {"item_id": 2}, {"item_name": "no id"})
    pages_df = make_validated_pages_df(
        spark,
        page("shopee_list", listing_body(1, 1), run_id=1),
        page("shopee_list", listing_body(None), run_id=2),
        *(page("shopee_detail", details, run_id) for run_id in (1, 2, 3)),
    )
    assert collect_rows(
        normalize.shopee_products(pages_df), "run_id", "platform_id"
    ) == [(1, "1"), (1, "None")]
    assert collect_rows(records.summarize_runs(pages_df), "run_id", "ids_found") == [
        (1, 2),
        (2, 0),
        (3, 0),
    ]


def test_lazada_and_redmart_fallbacks(spark):
    second_sku = {"SellerSku": "second", "quantity": 1, "Images": ["second.jpg"]}
    lazada = lazada_body(
        {
            "item_id": 1,
            "skus": [
                {"SellerSku": "S", "quantity": "n/a", "Images": [None, "", "a.jpg"]},
                second_sku,
            ],
        },
        {"item_id": 2, "skus": [None, second_sku]},
        {"skus": [{"images": ["lower-case.jpg"], "quantity": 0}]},
    )
    redmart = {"result": {"data": {"rpc": "3", "barcodes": ["", "second"]}}}
    products_df = normalize.product_records(
        make_validated_pages_df(
            spark, page("lazada", lazada), page("redmart", redmart, run_id=2)
        )
    )
    assert collect_rows(
        products_df, "platform_id", "barcode", "image_url", "stock", "item_id", "rpc"
    ) == [
        ("1", "S", "a.jpg", None, 1, None),
        ("2", None, None, None, 2, None),
        ("3", "", None, None, None, 3),
        ("None", None, None, 0, None, None),
    ]


def test_detail_batches_span_page_boundaries(spark, tiny_ranges):
    ids = [*range(130, 0, -1), 5]
    pages = [
        page(
            "shopee_list",
            listing_body(*ids[offset : offset + 7], more=True),
            1,
            offset + 1,
        )
        for offset in range(0, len(ids), 7)
    ]
    assert collect_rows(
        records.plan_detail_batches(make_validated_pages_df(spark, *pages)),
        "batch_no",
        "item_id_list",
    ) == [
        (offset // 50, ",".join(map(str, ids[offset : offset + 50])))
        for offset in (0, 50, 100)
    ]


def test_unknown_marketplaces_are_rejected():
    with pytest.raises(ValueError, match="bazaar"):
        get_platform_feeds(["shopee", "bazaar"])


def test_raw_record_is_indented_and_unescaped(spark):
    record = {"item_id": "7", "new": {"note": "trà 😀", "gone": None}}
    pages = [
        page("shopee_detail", details_body()),
        page("shopee_detail", details_body(record, {}), page_no=2),
    ]
    assert collect_rows(
        inspection.get_first_raw_records(make_input_df(spark, "api_pages", pages))
    ) == [
        (
            1,
            2,
            7,
            '{\n  "item_id": "7",\n  "new": {\n    "note": "trà 😀",\n    "gone": null\n  }\n}',
        )
    ]


def test_raw_record_preserves_lone_surrogates_and_numeric_precision(spark):
    record = r'{"item_name": "Tea \ud83d", "sizes": [1e400, 0.12345678901234567890123, [], {}]}'
    pages = [page("shopee_detail", '{"response": {"item_list": [%s]}}' % record)]
    size_lines = ["  1e400,", "  0.12345678901234567890123,", "  [],", "  {}"]
    expected = (
        "\n  ".join(
            ["{", r'"item_name": "Tea \ud83d",', '"sizes": [', *size_lines, "]"]
        )
        + "\n}"
    )
    assert collect_rows(
        inspection.get_first_raw_records(make_input_df(spark, "api_pages", pages)),
        "record_json",
    ) == [(expected,)]


def test_fields_are_counted_by_path_and_type_on_valid_pages_only(spark):
    later = NOON.replace(hour=13)
    first_page = page(
        "lazada",
        lazada_body(
            {"item_id": 1, "skus": [{"Images": ["a", "b", None]}, {}]}, {"item_id": "2"}
        ),
    )
    single_record_page = page(
        "lazada",
        {"data": {"products": {"item_id": 3.5, "\ud83d": True}}},
        page_no=2,
        fetched_at=later,
    )
    invalid_bodies = [
        {**lazada_body({"unseen": 1}), "code": 0},
        '{"data": {"products": [{"unseen": NaN}]}}',
        "[]",
        None,
    ]
    pages = [
        first_page,
        first_page,
        single_record_page,
        *(
            page("lazada", body, run_id)
            for run_id, body in enumerate(invalid_bodies, 2)
        ),
    ]
    assert collect_rows(
        inspection.profile_json_fields(make_input_df(spark, "api_pages", pages)).drop(
            "feed"
        )
    ) == [
        (r"\ud83d", "boolean", 1, 1, later, later),
        ("item_id", "number", 2, 2, NOON, later),
        ("item_id", "string", 1, 1, NOON, NOON),
        ("skus", "array", 1, 1, NOON, NOON),
        ("skus[]", "object", 2, 1, NOON, NOON),
        ("skus[].Images", "array", 1, 1, NOON, NOON),
        ("skus[].Images[]", "null", 1, 1, NOON, NOON),
        ("skus[].Images[]", "string", 2, 1, NOON, NOON),
    ]


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_raw_record_dump_round_trips(spark, request, tables):
    folder = request.getfixturevalue(tables)
    _, expected = query_sql(
        folder,
        f"SELECT run_id, page_no, id, record FROM ({statement('page_records')}) WHERE feed = 'shopee_detail' "
        "QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY page_no, pos) = 1 ORDER BY run_id",
    )
    actual = collect_rows(raw_record_dump(spark, folder))
    assert [(*row[:3], json.loads(row[3])) for row in actual] == [
        (*row[:3], json.loads(row[3])) for row in expected
    ]
