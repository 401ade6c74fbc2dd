"""Boundary-case tests for the reports, with hand-computed expected results. All tokens are fake."""

from datetime import timedelta

from shelfsync.catalog import history, matching, orders, stock
from shelfsync.ingest import paging
from shelfsync.ingest.chain import validate_pages
from shelfsync.ingest.envelopes import parse_pages
from shelfsync.monitoring import requests, runs, tokens
from tests.support import (
    NOON,
    make_input_df,
    lazada_body,
    listing_body,
    page,
    make_product,
    collect_rows,
    staged,
)

ACCOUNT = {"shop_id": 1, "platform": "shopee"}
ONE_MICROSECOND = timedelta(microseconds=1)
CODE, OTHER_CODE = "96385074", "4006381333931"
GTIN = CODE.zfill(14)


def after_noon(minutes: float = 0, days: int = 0):
    return NOON + timedelta(days=days, minutes=minutes)


def make_staged_record(run_id, platform_id, seq=0, **columns):
    """Build a staged record whose `extracted_at` defaults to `run_id` minutes after noon."""
    return staged(
        run_id, platform_id, seq, **{"extracted_at": after_noon(run_id), **columns}
    )


def records(spark, *rows):
    return make_input_df(spark, "staged_products", rows * 2)


def test_reverted_value_creates_new_version(spark):
    names = {1: "Tea", 2: "Tea", 3: None, 4: None, 6: "Tea"}
    staged_rows = [
        make_staged_record(run_id, "a", 1, product_name=name, stock=run_id)
        for run_id, name in names.items()
    ]
    result_df = history.build_version_history(
        records(
            spark,
            *staged_rows,
            make_staged_record(2, "a", product_name="earlier"),
            make_staged_record(5, "None"),
        )
    )
    assert collect_rows(
        result_df, "version_no", "product_name", "valid_from", "valid_to", "sightings"
    ) == [
        (1, "Tea", after_noon(1), after_noon(3), 2),
        (2, None, after_noon(3), after_noon(6), 2),
        (3, "Tea", after_noon(6), None, 1),
    ]


def test_change_feed_skips_unchanged_records(spark):
    products_df = make_input_df(spark, "products", [make_product("a", stock=1)])
    staged_df = records(
        spark,
        make_staged_record(1, "a", stock=1),
        make_staged_record(2, "a", product_name=""),
        make_staged_record(2, "b", 1),
        make_staged_record(3, "b"),
    )
    changes_df = history.build_change_feed(products_df, staged_df)
    assert collect_rows(
        changes_df, "run_id", "platform_id", "change", "changed_fields", "old_stock"
    ) == [
        (2, "a", "update", ("product_name", "stock"), 1),
        (2, "b", "insert", (), None),
    ]


def test_catalog_as_of_timestamp_is_inclusive(spark):
    staged_df = records(
        spark,
        make_staged_record(1, "a", stock=1),
        make_staged_record(2, "a", extracted_at=after_noon(1) + ONE_MICROSECOND),
        make_staged_record(3, "c"),
    )
    result_df = history.get_catalog_as_of(
        make_input_df(
            spark, "products", [make_product("a"), make_product("b", stock=9)]
        ),
        staged_df,
        after_noon(1),
    )
    assert collect_rows(result_df, "platform_id", "stock", "run_id") == [
        ("a", 1, 1),
        ("b", 9, None),
    ]


def test_ids_collide_across_shops_but_not_across_stores(spark):
    shared_id_rows = [
        make_staged_record(1, "a", product_name="x"),
        make_staged_record(2, "a", shop_id=2, product_name="X"),
    ]
    staged_df = records(
        spark,
        *shared_id_rows,
        make_staged_record(1, "b", 1),
        make_staged_record(3, "b", shop_id=2, store_id="lazada"),
        make_staged_record(1, "None", 2),
    )
    assert collect_rows(history.find_key_collisions(staged_df).drop("store_id")) == [
        ("None", "missing_id", 1, 1, 0, 1),
        ("a", "shared_id", 2, 2, 2, 2),
    ]


def test_only_successful_runs_mark_products_as_delisted(spark):
    statuses = {1: "success", 2: "success", 3: "failure", 4: None}
    runs_df = make_input_df(
        spark,
        "sync_runs",
        [{"run_id": run_id, "status": status} for run_id, status in statuses.items()],
    )
    staged_df = records(
        spark,
        make_staged_record(1, "gone"),
        make_staged_record(1, "back", 1),
        make_staged_record(2, "unproven"),
        make_staged_record(3, "back"),
        make_staged_record(4, "new"),
    )
    assert collect_rows(
        history.find_delisted_products(staged_df, runs_df),
        "platform_id",
        "last_run_id",
        "missed_runs",
    ) == [("gone", 1, 1)]


def test_volume_drop_of_exactly_half_is_not_flagged(spark):
    staged_rows = [
        make_staged_record(run_id, str(n), n)
        for run_id, size in {1: 10, 2: 5, 3: 2}.items()
        for n in range(size)
    ]
    runs_df = make_input_df(spark, "sync_runs", [{"run_id": 3, "status": "success"}])
    result_df = history.find_volume_drops(
        records(
            spark,
            *staged_rows,
            make_staged_record(3, "None", 9),
            make_staged_record(5, "None"),
        ),
        runs_df,
    )
    assert collect_rows(result_df.drop("shop_id", "store_id")) == [
        (3, "success", 2, 2, 5),
        (5, None, 0, 3, 2),
    ]


def test_null_stock_neither_starts_nor_ends_a_stockout(spark):
    staged_df = records(
        spark,
        *(
            make_staged_record(run_id, "a", stock=n)
            for run_id, n in enumerate([1, 0, None, -1, 1, None, 0])
        ),
    )
    assert collect_rows(
        stock.find_stockout_periods(staged_df).drop("platform_id", "store_id")
    ) == [
        (1, after_noon(1), 2, after_noon(4), 1),
        (6, after_noon(6), 1, None, None),
    ]


def test_stock_is_forward_filled_on_days_without_runs(spark):
    products_df = make_input_df(
        spark, "products", [make_product("a", stock=5), make_product("b", stock=-2)]
    )
    third_day = {"extracted_at": after_noon(days=2)}
    staged_df = records(
        spark,
        make_staged_record(1, "c", stock=0),
        make_staged_record(2, "a", **third_day),
        make_staged_record(2, "c", 1, stock=1, **third_day),
    )
    assert collect_rows(
        stock.compute_daily_stock(products_df, staged_df).drop("store_id")
    ) == [
        (after_noon().date(), 3, 1, 2, 0, 5),
        (after_noon(days=1).date(), 3, 1, 2, 0, 5),
        (after_noon(days=2).date(), 3, 1, 1, 1, 1),
    ]


def test_products_match_on_valid_gtin_and_lookup_returns_first_image(spark):
    products_df = make_input_df(
        spark,
        "products",
        [
            make_product("1", "redmart", barcode=f" 0000{CODE}", product_name="Tea"),
            make_product("2", "redmart", barcode="96385075"),
            make_product(
                "9",
                "lazada",
                barcode=CODE,
                image_url="nine",
                stock=-1,
                product_name="tea",
            ),
            make_product("10", "lazada", barcode=CODE, image_url="ten", stock=3),
            make_product("0", "lazada", barcode=CODE, image_url=""),
            make_product("None", "shopee", barcode=CODE, image_url="nameless"),
            make_product("3", "shopee", barcode="96385075", image_url="mistyped"),
            make_product("4", "shopee", barcode=OTHER_CODE, image_url="nine"),
            make_product("5", "shopee", barcode=OTHER_CODE),
        ],
    )
    assert collect_rows(matching.find_cross_store_gtins(products_df)) == [
        (GTIN, 0, 1, 3, 2, 2)
    ]
    assert collect_rows(matching.lookup_images_by_gtin(products_df)) == [
        ("1", GTIN, "ten", "lazada", "10", 2),
        ("2", *[None] * 4, 0),
    ]
    assert collect_rows(
        matching.group_product_families(products_df),
        "group_platform_id",
        "group_size",
        "group_stores",
    ) == [
        *[("0", 6, 3)] * 6,
        ("2", 1, 1),
        ("3", 1, 1),
    ]


def test_stock_is_compared_only_between_unique_listings(spark):
    shopee_listings = [
        ("differs ", 5),
        ("equal", 1),
        ("twice", 1),
        ("twice", None),
        ("unknown", None),
    ]
    staged_rows = [
        make_staged_record(1, f"s{n}", n, barcode=barcode, stock=quantity)
        for n, (barcode, quantity) in enumerate(shopee_listings)
    ]
    lazada_barcodes = ["differs", "equal", "twice", "unknown"]
    staged_rows += [
        make_staged_record(2, f"l{n}", n, store_id="lazada", barcode=barcode, stock=n)
        for n, barcode in enumerate(lazada_barcodes)
    ]
    assert collect_rows(
        matching.find_stock_mismatches(records(spark, *staged_rows))
    ) == [(1, "differs", "s0", "l0", 5, 0, 5)]


def test_missing_listings_are_reported_only_where_shop_has_an_account(spark):
    accounts_df = make_input_df(
        spark, "shop_accounts", [ACCOUNT, {**ACCOUNT, "platform": "lazada"}]
    )
    staged_df = records(
        spark,
        make_staged_record(1, "a", barcode=CODE),
        make_staged_record(2, "b", shop_id=2, store_id="lazada", barcode=CODE),
    )
    assert collect_rows(matching.find_missing_listings(staged_df, accounts_df)) == [
        (1, GTIN, "lazada", ("shopee",))
    ]


def test_duplicate_name_detection_normalizes_case_and_whitespace(spark):
    names = {
        "9": "Red  Tea",
        "10": "red\ttea\n",
        "None": "red tea",
        "7": "red\xa0tea",
        "8": "red tea",
    }
    names |= {"5": " ", "6": ""}
    staged_rows = [
        make_staged_record(1, key, n, product_name=name, barcode=key[1:] or None)
        for n, (key, name) in enumerate(names.items())
    ]
    staged_df = records(
        spark, *staged_rows, make_staged_record(2, "8", product_name="renamed")
    )
    assert collect_rows(matching.find_duplicate_names(staged_df)) == [
        (1, "shopee", "red tea", 2, ("10", "9"), 1)
    ]
    assert collect_rows(
        matching.find_duplicate_listings(staged_df), "platform_id", "listings"
    ) == [("10", 2), ("9", 2)]


def test_first_order_page_is_limited_to_100_and_flags_overflow(spark):
    def make_order(shop_id, order_no, create_time, status="COMPLETED", update_time=1):
        timestamps = {"create_time": create_time, "update_time": update_time}
        return {
            "shop_id": shop_id,
            "order_sn": f"N{order_no:03d}",
            "order_status": status,
            **timestamps,
        }

    matching_orders = [
        make_order(shop_id, n, 10 if n % 2 else 20)
        for shop_id, count in [(1, 100), (2, 101)]
        for n in range(count)
    ]
    excluded_orders = [
        make_order(1, 200, 9),
        make_order(1, 201, 21),
        make_order(1, 202, 15),
        make_order(1, 202, 15, "completed", 2),
    ]
    result_df = orders.get_first_order_page(
        make_input_df(spark, "shop_orders", matching_orders + excluded_orders),
        "COMPLETED",
        10,
        20,
    )
    assert collect_rows(
        result_df.filter("position in (1, 100, 101)"),
        "shop_id",
        "position",
        "order_sn",
        "more",
    ) == [
        (1, 1, "N001", False),
        (1, 100, "N098", False),
        (2, 1, "N001", True),
        (2, 100, "N098", True),
    ]


def list_page(run_id, page_no, offset, *ids, **paging_fields):
    return page(
        "shopee_list",
        listing_body(*ids, **paging_fields),
        run_id,
        page_no,
        page_offset=offset,
    )


def test_offsets_are_validated_against_previous_page(spark):
    pages = [
        list_page(1, 1, 0, more=True, next_offset=40),
        list_page(1, 2, 40, more=True),
        list_page(1, 3, 89),
        list_page(1, 4, 500),
        *(
            page("lazada", lazada_body(), 2, page_no, page_offset=50 * page_no)
            for page_no in (1, 2, 4)
        ),
    ]
    result_df = paging.find_offset_gaps(
        validate_pages(make_input_df(spark, "api_pages", pages))
    )
    assert collect_rows(result_df.drop("feed")) == [
        (1, 3, 89, 90, -1),
        (2, 1, 50, 0, 50),
        (2, 4, 200, 150, 50),
    ]


def test_run_is_complete_when_count_reaches_first_reported_total(spark):
    pages = [
        list_page(1, 1, 0, *range(49), None, more=True),
        list_page(1, 2, 50, 50, total_count="51"),
        list_page(2, 1, 0, *range(49), more=True, total_count=50),
        list_page(2, 2, 50, total_count=1),
        list_page(3, 1, 0, total_count=0),
        list_page(4, 1, 0, None, 7),
    ]
    validated_df = validate_pages(make_input_df(spark, "api_pages", pages))
    assert collect_rows(paging.compute_coverage(validated_df).drop("feed")) == [
        (1, 51, 2, 2, 51, True),
        (2, 50, 1, 2, 49, False),
        (3, 0, 1, 1, 0, True),
        (4, None, None, 1, 2, None),
    ]
    runs_df = make_input_df(
        spark,
        "sync_runs",
        [{"run_id": run_id, "status": "success"} for run_id in range(5)],
    )
    assert collect_rows(
        paging.find_false_successes(validated_df, runs_df), "run_id"
    ) == [(2,)]
    assert collect_rows(
        paging.trace_listings(validated_df)
        .filter("run_id in (1, 4)")
        .drop("page_offset")
    ) == [
        (1, 1, 0, 50, True, 50, (0, 1, 2, 3, 4)),
        (1, 2, 51, 1, False, 51, (50,)),
        (4, 1, 0, 2, False, 2, (None, 7)),
    ]


def test_listing_replay_reports_every_terminal_outcome(spark):
    pages = [
        *(list_page(run_id, 1, 0, more=True) for run_id in (1, 2, 3, 4)),
        list_page(1, 2, 50),
        list_page(1, 3, 50, more=True),
        list_page(2, 2, 50, more=True, next_offset=50),
        page("shopee_list", {"error": "busy"}, 3, 2, page_offset=50),
        list_page(5, 2, 50),
    ]
    result_df = paging.replay_listings(
        parse_pages(make_input_df(spark, "api_pages", pages))
    ).filter("outcome != 'continued'")
    assert collect_rows(
        result_df, "run_id", "step", "page_no", "next_offset", "outcome"
    ) == [
        (1, 2, 2, None, "finished"),
        (2, 2, 2, 50, "loop"),
        (3, 2, 2, None, "failed"),
        (4, 1, 1, 50, "missing_page"),
    ]


def test_requests_one_minute_apart_do_not_share_a_rate_window(spark):
    calls = [
        (1, after_noon(0), 429),
        (1, after_noon(1), None),
        (2, after_noon(0), 200),
        (2, after_noon(1) - ONE_MICROSECOND, 200),
        *[(2, after_noon(5), 200)] * 2,
    ]
    request_rows = [
        {
            **ACCOUNT,
            "request_id": request_id,
            "shop_id": shop_id,
            "sent_at": sent_at,
            "http_status": status,
        }
        for request_id, (shop_id, sent_at, status) in enumerate(calls)
    ]
    assert collect_rows(
        requests.peak_request_rates(
            make_input_df(spark, "api_requests", request_rows * 2)
        ).drop("platform")
    ) == [
        (1, 2, 1, 1, 1, after_noon(0)),
        (2, 4, 0, 0, 2, after_noon(1) - ONE_MICROSECOND),
    ]


def save(save_id, shop_id, saved_at=NOON, expiry=None, refresh_token="fake"):
    token_fields = {
        "access_token": "fake",
        "refresh_token": refresh_token,
        "token_expiry": expiry,
    }
    return {
        **ACCOUNT,
        "save_id": save_id,
        "shop_id": shop_id,
        "saved_at": saved_at,
        **token_fields,
    }


def test_token_refresh_buffer_is_inclusive(spark):
    saves = [
        save(1, 1, expiry="2025-03-11T20:05:00+08:00"),
        save(2, 2, expiry="2025-03-11T12:05:00.000001"),
        save(3, 3, expiry="2025-03-12T00:00:00Z"),
        save(4, 3, expiry="2025-02-30T00:00:00", refresh_token=""),
        save(5, 3, after_noon(-1), expiry="2025-03-12T00:00:00Z"),
    ]
    saves_df = make_input_df(spark, "token_saves", saves * 2)
    assert collect_rows(tokens.token_states(saves_df), "save_id", "saves") == [
        (1, 1),
        (2, 1),
        (4, 3),
    ]
    assert collect_rows(
        tokens.token_actions(saves_df, NOON), "save_id", "expired", "action"
    ) == [
        (1, True, "refresh"),
        (2, False, "use"),
        (4, None, "unusable"),
    ]


def test_refresh_token_expires_30_days_after_first_save(spark):
    issue_times = [
        after_noon(days=-30),
        after_noon(days=-30) + ONE_MICROSECOND,
        after_noon(days=-23),
        after_noon(days=-23) + ONE_MICROSECOND,
    ]
    saves = [
        *(
            save(shop_id, shop_id, issued_at)
            for shop_id, issued_at in enumerate(issue_times)
        ),
        save(8, 0),
        save(9, 4, refresh_token=""),
    ]
    accounts_df = make_input_df(
        spark,
        "shop_accounts",
        [{**ACCOUNT, "shop_id": shop_id} for shop_id in range(6)],
    )
    result_df = tokens.authorization_alerts(
        accounts_df, make_input_df(spark, "token_saves", saves), NOON
    )
    alerts = dict(collect_rows(result_df, "shop_id", "alert"))
    assert alerts == {
        0: "expired",
        1: "expiring",
        2: "expiring",
        4: "missing",
        5: "missing",
    }


def test_stale_token_check_uses_latest_save_as_of_request_time(spark):
    saves_df = make_input_df(
        spark,
        "token_saves",
        [
            save(1, 1, after_noon(0), "2025-03-11T12:10:00"),
            save(2, 1, after_noon(20), "soon"),
        ],
    )
    request_times = [
        after_noon(0) - ONE_MICROSECOND,
        after_noon(0),
        after_noon(5) - ONE_MICROSECOND,
        after_noon(5),
        after_noon(20),
    ]
    requests_df = make_input_df(
        spark,
        "api_requests",
        [
            {**ACCOUNT, "request_id": n, "sent_at": sent_at}
            for n, sent_at in enumerate(request_times)
        ],
    )
    assert collect_rows(
        tokens.stale_token_calls(requests_df, saves_df),
        "request_id",
        "save_id",
        "problem",
    ) == [
        (0, None, "no_token"),
        (3, 1, "expired"),
        (4, 2, "unknown_expiry"),
    ]


def test_adjacent_runs_do_not_overlap(spark):
    intervals = {
        1: (0, 10),
        2: (10, 20),
        3: (19, 30),
        4: (11, 12),
        5: (15, 15),
        6: (30, 31),
    }
    run_rows = [
        {
            **ACCOUNT,
            "run_id": n,
            "started_at": after_noon(start),
            "ended_at": after_noon(end),
        }
        for n, (start, end) in intervals.items()
    ]
    run_rows[2]["platform"] = "lazada"
    result_df = runs.concurrent_runs(
        make_input_df(
            spark,
            "sync_runs",
            [*run_rows, {**ACCOUNT, "run_id": 0, "started_at": after_noon(0)}],
        )
    )
    assert collect_rows(result_df.drop(*ACCOUNT)) == [
        (2, 2, 1, 3),
        (3, 1, 0, 2),
        (4, 1, 1, 2),
    ]


def test_schedule_tick_matches_runs_started_less_than_an_hour_later(spark):
    hourly_account = {**ACCOUNT, "schedule_name": "hourly"}
    schedule = {
        "schedule_name": "hourly",
        "cron": "30 * * * *",
        "time_zone": "Asia/Kolkata",
    }
    accounts_df = make_input_df(
        spark,
        "shop_accounts",
        [
            {
                **hourly_account,
                "enabled_at": after_noon(0),
                "disabled_at": after_noon(240),
            }
        ],
    )
    run_starts = [
        (after_noon(60), "success"),
        (after_noon(180) - ONE_MICROSECOND, "success"),
        (after_noon(181), "failure"),
        (after_noon(182), None),
    ]
    runs_df = make_input_df(
        spark,
        "sync_runs",
        [
            {**hourly_account, "started_at": started_at, "status": status}
            for started_at, status in run_starts
        ],
    )
    result_df = runs.missed_ticks(
        accounts_df,
        make_input_df(spark, "sync_schedules", [schedule]),
        runs_df,
        after_noon(-600),
        after_noon(600),
    )
    assert collect_rows(result_df, "tick_at", "runs", "problem") == [
        (after_noon(0), 0, "not_run"),
        (after_noon(180), 2, "not_successful"),
    ]


def test_fourth_retry_exceeds_limit(spark):
    parents = {1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 7, 7: None}
    run_rows = [
        {"run_id": n, "retry_of": parent, "status": "success" if n == 5 else None}
        for n, parent in parents.items()
    ]
    assert collect_rows(
        runs.trace_retries(make_input_df(spark, "sync_runs", run_rows)).filter(
            "run_id in (1, 4, 5, 6)"
        )
    ) == [
        (1, 1, 0, False, 5, True),
        (4, 1, 3, False, 5, True),
        (5, 1, 4, True, 5, True),
        (6, 6, 0, False, 1, False),
    ]
