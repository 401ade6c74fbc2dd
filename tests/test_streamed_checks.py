"""Test scan counts and edge-case record handling in the streaming data quality checks."""

from shelfsync.catalog.checks import run_checks
from shelfsync.catalog.merge import install_catalog, read_catalog
from shelfsync.streaming.records import (
    CURRENT_CHECKS,
    read_current_verdicts,
    merge_and_check,
)
from shelfsync.streaming.runner import stream_table
from tests.support import (
    write_landing_file,
    make_input_df,
    make_product,
    collect_rows,
    scanned_row_counts,
    staged,
    capture_writes,
)


def ingest_records(dataset, landing_dir, *records):
    write_landing_file(landing_dir, "staged_products", records)
    merge_and_check(
        dataset, stream_table(dataset.spark, landing_dir, "staged_products")
    )


def test_batch_and_its_changes_are_each_scanned_once(
    spark, dataset, tmp_path, monkeypatch
):
    install_catalog(
        dataset,
        make_input_df(spark, "products", [make_product(str(n)) for n in range(10)]),
    )
    captured_writes = capture_writes(monkeypatch)
    ingest_records(
        dataset,
        tmp_path / "records",
        *(staged(1, str(seq % 20), seq) for seq in range(100))
    )
    assert scanned_row_counts(*captured_writes["scratch"]).count(100) == 1
    assert scanned_row_counts(*captured_writes[CURRENT_CHECKS.name]).count(20) == 1


def test_streaming_checks_match_catalog_checks_with_nulls_duplicates_and_empty_batches(
    spark, dataset, tmp_path
):
    install_catalog(
        dataset,
        make_input_df(
            spark,
            "products",
            [make_product("a"), make_product("b", product_name="Tea")],
        ),
    )
    edge_case_rows = [
        staged(2, "a", product_name=""),
        staged(2, "b", 1),
        staged(2, None, 2),
        staged(2, "c", 3, store_id=None),
    ]
    ingest_records(
        dataset,
        tmp_path / "records",
        *edge_case_rows,
        *edge_case_rows,
        staged(1, "b", product_name="late")
    )
    ingest_records(dataset, tmp_path / "records")
    check_results_df = read_current_verdicts(dataset)
    assert collect_rows(check_results_df) == collect_rows(
        run_checks(read_catalog(dataset))
    )
    assert (3, 1, 2) in collect_rows(
        check_results_df, "product_count", "null_platform_id", "null_product_name"
    )
