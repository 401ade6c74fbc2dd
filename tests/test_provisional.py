"""Tests for merging provisional runs: the rows retained for rollback and the number of catalog shuffles."""

import pytest

from shelfsync.catalog import merge
from shelfsync.catalog.merge import CATALOG, from_staged, install_catalog, read_catalog
from shelfsync.catalog.provisional import MERGE_CANDIDATES, merge_runs
from shelfsync.jobs.flat_loads import merge_staged
from tests.support import (
    executed_plan,
    make_input_df,
    make_product,
    collect_rows,
    scanned_row_counts,
    staged,
    capture_writes,
)


@pytest.fixture(params=[0, 10**9], ids=["as a small load", "as a large load"])
def any_size(request, monkeypatch):
    monkeypatch.setattr(merge, "_STORED_BYTES_PER_RECORD", request.param)


def load(dataset, provisional_by_run: dict, *records, stores=("shopee",)):
    runs_df = dataset.spark.createDataFrame(
        list(provisional_by_run.items()), "run_id bigint, provisional boolean"
    )
    incoming_df = from_staged(make_input_df(dataset.spark, "staged_products", records))
    with dataset.commit() as commit:
        merge_runs(
            commit, incoming_df, dict.fromkeys(stores, len(records) + 1), runs_df
        )


def collect_stock(df) -> list[tuple]:
    return collect_rows(df, "platform_id", "stock")


def test_retains_only_viable_candidates_for_duplicate_and_null_ids(
    spark, dataset, any_size
):
    initial_products = [
        make_product(key, stock=0) for key in ("a", "b", "c", "c", None, None)
    ]
    install_catalog(dataset, make_input_df(spark, "products", initial_products))
    run_ids_by_key = {
        "a": (1, 2, 3, 5, 5),
        "b": (1, 3),
        "c": (4, 5),
        "d": (5,),
        None: (2, 2),
    }
    records = [
        staged(run_id, key, stock=run_id)
        for key, run_ids in run_ids_by_key.items()
        for run_id in run_ids
    ]
    load(dataset, {1: True, 2: False, 3: None, 4: True, 5: True}, *records)
    assert collect_stock(read_catalog(dataset)) == [
        (None, 2),
        ("a", 5),
        ("b", 3),
        ("c", 5),
        ("d", 5),
    ]
    assert collect_stock(dataset.read(MERGE_CANDIDATES)) == [
        ("a", 1),
        ("a", 3),
        ("a", 5),
        ("c", 0),
        ("c", 4),
        ("c", 5),
        ("d", 5),
    ]

    load(dataset, {5: False})
    assert collect_stock(read_catalog(dataset)) == [
        (None, 2),
        ("a", 3),
        ("b", 3),
        ("c", 4),
    ]
    assert collect_stock(dataset.read(MERGE_CANDIDATES)) == [("c", 0), ("c", 4)]


def test_preserves_candidates_of_other_stores_and_rows_from_other_jobs(
    spark, dataset, any_size
):
    load(
        dataset,
        {1: True},
        staged(1, "a"),
        staged(1, "b", 1, store_id="lazada"),
        stores=["shopee", "lazada"],
    )
    merge_staged(
        dataset, make_input_df(spark, "staged_products", [staged(2, "a", stock=2)])
    )
    load(dataset, {1: False}, stores=["shopee", None])
    assert collect_stock(read_catalog(dataset)) == [("a", 2), ("b", None)]
    assert collect_stock(dataset.read(MERGE_CANDIDATES)) == [("b", None)]


def test_large_load_ranks_catalog_once_for_both_output_tables(
    spark, dataset, monkeypatch
):
    monkeypatch.setattr(merge, "_STORED_BYTES_PER_RECORD", 10**9)
    install_catalog(
        dataset,
        make_input_df(spark, "products", [make_product(str(n)) for n in range(100)]),
    )
    load(dataset, {1: True}, staged(1, "0"))
    writes = capture_writes(monkeypatch)
    load(dataset, {2: True}, *(staged(2, "0", seq) for seq in range(200)))
    (catalog_df,), (candidates_df,) = (
        writes[CATALOG.name],
        writes[MERGE_CANDIDATES.name],
    )
    assert "Exchange" not in executed_plan(catalog_df) + executed_plan(candidates_df)
    assert max(scanned_row_counts(candidates_df)) == 3
