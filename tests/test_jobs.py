"""Tests for batch job outputs, idempotency, recovery and error handling."""

from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from shelfsync.catalog import merge
from shelfsync.catalog.checks import run_checks
from shelfsync.catalog.merge import CATALOG, install_catalog, read_catalog
from shelfsync.jobs import backlog, bookkeeping, flat_loads, loaders
from shelfsync.jobs.sync import (
    LOADS,
    QUARANTINE,
    summarize_load_changes,
    find_empty_listings,
    sync,
    verdicts_of,
)
from shelfsync.schemas import COMPACT_COLUMNS, PLATFORMS
from shelfsync.sinks.dataset import Commit, Dataset
from shelfsync.sinks.export import EXPORT_FORMATS, read_export, write_export
from tests.support import (
    NOON,
    make_input_df,
    lazada_body,
    listing_body,
    page,
    make_product,
    redmart_body,
    collect_rows,
    scanned_row_counts,
    staged,
    capture_writes,
)


def make_pages_df(spark, *pages):
    return make_input_df(spark, "api_pages", pages)


def names(dataset) -> dict:
    return dict(collect_rows(read_catalog(dataset), "platform_id", "product_name"))


def test_sync_records_load_and_rerun_leaves_products_unchanged(spark, dataset):
    pages_df = make_pages_df(
        spark,
        page("redmart", redmart_body({1: "Tea", 2: None})),
        page("redmart", "<html>", page_no=2),
        page("shopee_list", listing_body(), run_id=2),
    )
    load = sync(dataset, pages_df)
    assert collect_rows(
        dataset.read(LOADS),
        "platform",
        "load_id",
        "table_location",
        "runs",
        "pages",
        "rejected_pages",
    ) == [
        (platform, load.id, f"{dataset.root.uri}/products", *counts)
        for platform, counts in [
            ("lazada", (0, 0, 0)),
            ("redmart", (1, 2, 1)),
            ("shopee", (1, 1, 0)),
        ]
    ]
    assert collect_rows(
        verdicts_of(dataset, load).filter("not passed"), "severity", "description"
    ) == [
        ("ERROR", "No Lazada products found in database"),
        ("ERROR", "No Shopee products found in database"),
        ("WARN", "1 products missing product_name"),
    ]

    rerun_load = sync(dataset, pages_df)
    assert names(dataset) == {"1": "Tea", "2": None}
    assert (
        collect_rows(summarize_load_changes(dataset, rerun_load), "inserted", "updated")
        == [(0, 0)] * 3
    )
    assert collect_rows(dataset.read(QUARANTINE), "page_no", "reason", "body") == [
        (2, "malformed", "<html>")
    ]
    assert collect_rows(find_empty_listings(dataset, rerun_load), "run_id") == [(2,)]


def test_late_arriving_older_run_only_inserts_products(spark, dataset):
    sync(
        dataset,
        make_pages_df(spark, page("redmart", redmart_body({1: "new"}), run_id=9)),
        ["redmart"],
    )
    sync(
        dataset,
        make_pages_df(
            spark, page("redmart", redmart_body({1: "old", 2: "old"}), run_id=8)
        ),
        ["redmart"],
    )
    assert names(dataset) == {"1": "new", "2": "old"}


def test_single_marketplace_sync_does_not_rewrite_or_check_others(spark, dataset):
    install_catalog(
        dataset,
        make_input_df(
            spark, "products", [make_product("1", "lazada", product_name="kept")]
        ),
    )
    files_before = dataset.read(CATALOG, ["lazada"]).inputFiles()
    pages_df = make_pages_df(
        spark,
        page("redmart", redmart_body({2: "Tea"})),
        page("lazada", lazada_body({"item_id": 1}), 2),
    )
    load = sync(dataset, pages_df, ["redmart"])
    assert names(dataset) == {"1": "kept", "2": "Tea"}
    assert dataset.read(CATALOG, ["lazada"]).inputFiles() == files_before
    assert collect_rows(verdicts_of(dataset, load), "store_id") == [("redmart",)] * 2


def test_small_sync_of_all_marketplaces_writes_only_changed_rows(spark, dataset):
    products = [
        make_product(str(n), store, product_name=f"goods {n**5}")
        for n in range(3_000)
        for store in PLATFORMS
    ]
    install_catalog(dataset, make_input_df(spark, "products", products))
    files_before = set(dataset.read(CATALOG).inputFiles())
    sync(dataset, make_pages_df(spark, page("redmart", redmart_body({7: "Tea"}))))
    changed_files = set(dataset.read(CATALOG).inputFiles()) ^ files_before
    assert collect_rows(
        spark.read.parquet(*changed_files), "store_id", "platform_id", "product_name"
    ) == [("redmart", "7", "Tea")]


@pytest.mark.parametrize(
    "bytes_per_record", [0, 10**9], ids=["as a small load", "as a large load"]
)
def test_tie_breaking_is_independent_of_load_size(
    spark, dataset, monkeypatch, bytes_per_record
):
    monkeypatch.setattr(merge, "_STORED_BYTES_PER_RECORD", bytes_per_record)
    initial_batch = [
        staged(5, key, seq, stock=3)
        for seq, key in enumerate(["raised", "lowered", "newer", "older", "twice"])
    ]
    corrections = [staged(5, "raised", 0, stock=4), staged(5, "lowered", 1, stock=2)]
    conflicts = [staged(5, "twice", 4, stock=stock) for stock in (1, 2, None)]
    for batch in (
        initial_batch,
        [
            *corrections,
            *conflicts,
            staged(6, "newer", stock=1),
            staged(4, "older", stock=9),
        ],
    ):
        flat_loads.merge_staged(dataset, make_input_df(spark, "staged_products", batch))
    stock = dict(collect_rows(read_catalog(dataset), "platform_id", "stock"))
    assert stock == {"raised": 4, "lowered": 2, "newer": 1, "older": 3, "twice": 2}


def test_checks_raise_on_unreadable_catalog(spark, dataset):
    install_catalog(dataset, make_input_df(spark, "products", [make_product("1")]))
    for file in dataset.read(CATALOG).inputFiles():
        Path(urlsplit(file).path).write_text("damage made up for the test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_checks(read_catalog(dataset)).collect()


def test_checks_report_both_missing_fields(spark):
    results_df = run_checks(
        make_input_df(spark, "products", [make_product(None), make_product("1")]),
        ["shopee"],
    )
    assert collect_rows(results_df, "description") == [
        ("1 products missing platform_id; 2 products missing product_name",),
        ("Found 2 Shopee products",),
    ]


def test_backlog_resumes_after_mid_load_crash(spark, dataset, monkeypatch):
    pages_df = make_pages_df(
        spark,
        *(
            page(
                "redmart",
                redmart_body({day: "x"}),
                day,
                fetched_at=NOON + timedelta(days=day),
            )
            for day in (0, 1)
        ),
        page(
            "redmart",
            redmart_body({7: "after midnight"}),
            0,
            2,
            fetched_at=NOON + timedelta(days=1),
        ),
    )
    assert backlog.load_backlog(dataset, pages_df, max_loads=1) == [date(2025, 3, 11)]

    def crash(_):
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Commit, "_publish", crash)
        backlog.load_backlog(dataset, pages_df)
    assert set(names(dataset)) == {"0", "7"}

    assert backlog.load_backlog(dataset, pages_df) == [date(2025, 3, 12)]
    assert backlog.load_backlog(dataset, pages_df) == []
    assert collect_rows(dataset.read(backlog.LEDGER)) == [
        (date(2025, 3, 11), 1, 2, 2, 2),
        (date(2025, 3, 12), 1, 1, 1, 3),
    ]


def make_page_on_day(day, run_id, page_no, *ids):
    return page(
        "redmart",
        redmart_body(dict.fromkeys(ids, f"run {run_id}")),
        run_id,
        page_no,
        fetched_at=day,
    )


def test_late_runs_and_pages_produce_same_ledger_as_in_order_load(spark, dataset):
    day1, day2, day3, day4 = (NOON + timedelta(days=day) for day in range(4))
    initial_pages = [
        make_page_on_day(day1, 1, 1, 1),
        make_page_on_day(day2, 3, 1, 2, 3),
        make_page_on_day(day3, 4, 1, 4),
        make_page_on_day(day4, 5, 2, 5),
    ]
    backlog.load_backlog(dataset, make_pages_df(spark, *initial_pages))

    all_pages_df = make_pages_df(
        spark,
        *initial_pages,
        make_page_on_day(day1, 2, 1, 2, 6),
        make_page_on_day(day3, 5, 1, 7),
    )
    assert backlog.load_backlog(dataset, all_pages_df) == [
        day1.date(),
        day3.date(),
        day4.date(),
    ]
    assert backlog.load_backlog(dataset, all_pages_df) == []
    assert collect_rows(dataset.read(backlog.LEDGER)) == [
        (day1.date(), 2, 3, 3, 3),
        (day2.date(), 1, 2, 2, 4),
        (day3.date(), 2, 3, 3, 7),
    ]
    assert list(names(dataset).values()) == [
        f"run {run_id}" for run_id in (1, 3, 3, 4, 5, 2, 5)
    ]


def test_late_error_page_retracts_run_records_from_catalog_and_ledger(spark, dataset):
    install_catalog(
        dataset,
        make_input_df(
            spark, "products", [make_product("1", "redmart", product_name="installed")]
        ),
    )
    day1, day2 = NOON, NOON + timedelta(days=1)
    initial_pages = [
        make_page_on_day(day1, 1, 1, 2),
        make_page_on_day(day1, 2, 2, 1, 2, 3, 4),
        make_page_on_day(day2, 3, 1, 3),
    ]
    backlog.load_backlog(dataset, make_pages_df(spark, *initial_pages))
    assert names(dataset) == {"1": "run 2", "2": "run 2", "3": "run 3", "4": "run 2"}

    error_page = page("redmart", {"code": "busy"}, 2, 1, fetched_at=day1)
    assert backlog.load_backlog(
        dataset, make_pages_df(spark, *initial_pages, error_page)
    ) == [day1.date()]
    assert names(dataset) == {"1": "installed", "2": "run 1", "3": "run 3"}
    assert collect_rows(dataset.read(backlog.LEDGER)) == [
        (day1.date(), 2, 1, 1, 2),
        (day2.date(), 1, 1, 1, 3),
    ]
    assert collect_rows(dataset.read(QUARANTINE), "page_no", "reason") == [
        (1, "error"),
        (2, "after_stop"),
    ]


def test_daily_load_reads_only_its_runs_and_finds_inserts_without_catalog_scan(
    spark, dataset, monkeypatch
):
    install_catalog(
        dataset,
        make_input_df(
            spark, "products", [make_product(str(n), "redmart") for n in range(100)]
        ),
    )
    next_day_pages = [
        make_page_on_day(NOON + timedelta(days=1), run_id, 1, 1)
        for run_id in range(2, 50)
    ]
    writes = capture_writes(monkeypatch)
    backlog.load_backlog(
        dataset,
        make_pages_df(
            spark, make_page_on_day(NOON, 1, 1, 99, 100, None), *next_day_pages
        ),
        max_loads=1,
    )
    assert collect_rows(dataset.read(backlog.DAILY_INSERTS), "platform_id") == [
        ("100",),
        ("None",),
    ]
    assert max(scanned_row_counts(*writes[backlog.DAILY_INSERTS.name])) <= 3
    assert scanned_row_counts(*writes[backlog.DAILY_RUNS.name]) == [1]


def test_dev_mode_starts_empty_and_leaves_named_dataset_unchanged(spark, tmp_path):
    prod_load = loaders.load_redmart(
        make_pages_df(spark, page("redmart", redmart_body({1: "live"}))),
        tmp_path,
        "shop",
    )
    dev_load = loaders.load_redmart(
        make_pages_df(spark, page("redmart", redmart_body({2: "trial"}))),
        tmp_path,
        "shop",
        True,
    )
    assert names(Dataset(spark, tmp_path / "shop")) == {"1": "live"}
    assert names(dev_load.dataset) == {"2": "trial"}
    assert read_catalog(dev_load.dataset).columns == COMPACT_COLUMNS
    assert prod_load.tables == ["loaded_runs", "loads", "products", "rejected_pages"]
    assert collect_rows(prod_load.dataset.read(LOADS), "load_id") == [
        tuple(prod_load.load_ids)
    ]


def test_loader_fails_fast_on_missing_settings(spark, tmp_path):
    with pytest.raises(ValueError, match="dataset_name"):
        loaders.load_shopee(make_pages_df(spark), tmp_path, "")
    assert not list(tmp_path.iterdir())


def test_merge_staged_is_idempotent(spark, dataset):
    install_catalog(
        dataset,
        make_input_df(spark, "products", [make_product(key, stock=1) for key in "abc"]),
    )
    staged_df = make_input_df(
        spark,
        "staged_products",
        [staged(1, "a", 0), staged(1, "b", 1, stock=1), staged(1, "d", 2)],
    )
    outcomes = dict(
        collect_rows(
            flat_loads.merge_staged(dataset, staged_df), "platform_id", "outcome"
        )
    )
    assert outcomes == {"a": "updated", "b": "unchanged", "c": "kept", "d": "inserted"}
    first_merge_rows = collect_rows(read_catalog(dataset))
    assert (
        collect_rows(flat_loads.merge_staged(dataset, staged_df).drop("outcome"))
        == first_merge_rows
    )


def test_item_ids_are_replaced_per_shop_and_ignore_older_runs(spark, dataset):
    def store_and_read_ids(*runs):
        pages = [
            page("shopee_list", listing_body(*ids), run_id, shop_id=shop_id)
            for shop_id, run_id, ids in runs
        ]
        bookkeeping.store_item_ids(dataset, make_pages_df(spark, *pages))
        return collect_rows(dataset.read(bookkeeping.ITEM_IDS), "shop_id", "item_id")

    assert store_and_read_ids((1, 10, [1, 2]), (2, 11, [3]), (3, 12, [4])) == [
        (1, 1),
        (1, 2),
        (2, 3),
        (3, 4),
    ]
    assert store_and_read_ids((1, 20, [2, 2]), (2, 21, [])) == [(1, 2), (1, 2), (3, 4)]
    assert store_and_read_ids((1, 20, [2, 2]), (2, 15, [9])) == [(1, 2), (1, 2), (3, 4)]


def test_audit_runs_is_idempotent(spark, dataset):
    pages_df = make_pages_df(spark, page("redmart", redmart_body({1: "Tea"})))
    runs_df = make_input_df(spark, "sync_runs", [])
    for _ in range(2):
        bookkeeping.audit_runs(dataset, pages_df, runs_df)
    assert collect_rows(
        dataset.read(bookkeeping.RUN_AUDIT), "run_id", "status", "ids_found", "records"
    ) == [(1, None, None, 1)]


@pytest.mark.parametrize("file_format", EXPORT_FORMATS)
def test_export_round_trips_and_replaces_previous_export(spark, tmp_path, file_format):
    barcodes = [None, "", "None", ' "trà",\r\n ']
    products = [
        make_product(f"0{n}", barcode=barcode, stock=2**62 + 1)
        for n, barcode in enumerate(barcodes)
    ]
    products_df = make_input_df(spark, "products", products)
    write_export(
        make_input_df(spark, "products", [make_product("gone", "lazada")]), tmp_path
    )
    write_export(products_df, tmp_path, file_format)
    (tmp_path / "export-000003").mkdir()
    assert collect_rows(read_export(spark, tmp_path)) == collect_rows(products_df)
