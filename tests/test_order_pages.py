"""Tests for order listing responses against hand-computed results. The malformed bodies are synthetic."""

import json
from datetime import datetime, timedelta

from shelfsync.ingest.order_pages import (
    find_listing_gaps,
    explode_orders,
    parse_order_pages,
)
from shelfsync.jobs.order_sync import (
    FAILED_CALLS,
    install_orders,
    read_order_statuses,
    sync_order_statuses,
)
from tests.support import make_input_df, collect_rows


def listing(*orders, **more):
    entries = [
        {"order_sn": order_sn, "order_status": status} for order_sn, status in orders
    ]
    return json.dumps({"error": "", "response": {"order_list": entries, **more}})


def make_call(call_id, body, time_range=(0, 9), second=0.0):
    fetched_at = datetime(1970, 1, 1) + timedelta(seconds=second)
    time_fields = {
        "time_from": time_range[0],
        "time_to": time_range[1],
        "fetched_at": fetched_at,
    }
    return {
        "call_id": call_id,
        "shop_id": 1,
        "asked_status": "SHIPPED",
        **time_fields,
        "body": body,
    }


def test_explode_orders_retains_failed_and_empty_calls(spark):
    error_response = {"error": "busy", "response": {"order_list": [{"order_sn": "A"}]}}
    bodies = [
        listing((7, ""), ("A", None), more=True),
        listing(),
        json.dumps(error_response),
        '{"response": {}}',
        "[]",
        "{",
    ]
    pages_df = make_input_df(
        spark, "order_pages", [make_call(*args) for args in enumerate(bodies)] * 2
    )
    assert collect_rows(
        explode_orders(parse_order_pages(pages_df)).drop(
            "shop_id", "asked_status", "fetched_at"
        )
    ) == [
        (0, 0, "ok", "7", "", True, None, None),
        (0, 1, "ok", "A", None, True, None, None),
        (1, -1, "ok", None, None, False, None, None),
        (2, -1, "error", None, None, None, "busy", "Unknown error"),
        (3, -1, "unexpected", None, None, None, None, None),
        (4, -1, "not_object", None, None, None, None, None),
        (5, -1, "malformed", None, None, None, None, None),
    ]


def test_adjacent_gaps_merge_and_complete_calls_split_or_close_them(spark):
    failed = None
    truncated = listing(more=True)
    complete = listing()
    calls = [
        (failed, (0, 9)),
        (truncated, (10, 19)),
        (complete, (15, 15)),
        (failed, (21, 21)),
        (failed, (25, 24)),
    ]
    calls += [
        (truncated, (30, 39)),
        (complete, (30, 34)),
        (complete, (35, 40)),
        (failed, (40, 2**63 - 1)),
    ]
    pages_df = make_input_df(
        spark,
        "order_pages",
        [make_call(call_id, *args) for call_id, args in enumerate(calls)] * 2,
    )
    assert collect_rows(
        find_listing_gaps(parse_order_pages(pages_df)),
        "gap_from",
        "gap_to",
        "failed_calls",
        "cut_calls",
    ) == [
        (0, 14, 1, 1),
        (16, 19, 0, 1),
        (21, 21, 1, 0),
        (41, 2**63 - 1, 1, 0),
    ]


def test_status_update_requires_later_epoch_second_regardless_of_batching(
    spark, dataset
):
    base_order = {
        "shop_id": 1,
        "order_status": "UNPAID",
        "create_time": 1,
        "update_time": 5,
    }
    install_orders(
        dataset,
        make_input_df(
            spark,
            "shop_orders",
            [{**base_order, "order_sn": order_sn} for order_sn in "AB"],
        ),
    )
    older_calls = [
        make_call(9, listing(("A", "same second"), ("B", "old")), second=5.9),
        make_call(8, listing(("B", "old")), second=6),
    ]
    newer_calls = [
        make_call(
            1,
            listing(("B", "first"), ("B", "last"), ("B", ""), ("C", "new")),
            second=6.5,
        ),
        make_call(2, "<html>"),
    ]
    for batch in (newer_calls, older_calls, older_calls + newer_calls):
        sync_order_statuses(dataset, make_input_df(spark, "order_pages", batch))
        assert collect_rows(read_order_statuses(dataset).drop("shop_id")) == [
            ("A", "UNPAID", 1, 5, None),
            ("B", "last", 1, 6, 1),
            ("C", "new", None, 6, 1),
        ]
    assert collect_rows(dataset.read(FAILED_CALLS), "call_id", "verdict", "body") == [
        (2, "malformed", "<html>")
    ]
