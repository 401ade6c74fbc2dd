from datetime import timedelta

import pytest

from shelfsync.catalog.merge import read_catalog
from shelfsync.cli import CHECKS_FAILED, main
from shelfsync.sinks.export import read_export
from shelfsync.sinks.landing import land_pages
from tests.support import (
    NOON,
    write_landing_file,
    make_input_df,
    page,
    make_product,
    redmart_body,
    collect_rows,
    staged,
    write_tables,
)


def test_end_to_end_from_landing_to_export(spark, tmp_path, capsys):
    archive, dataset, target = (
        str(tmp_path / name) for name in ("archive", "dataset", "export")
    )
    land_pages(
        make_input_df(spark, "api_pages", [page("redmart", redmart_body({1: "Tea"}))]),
        archive,
    )
    assert (
        main(
            ["sync", "--dataset", dataset, "--pages", archive, "--platforms", "redmart"]
        )
        == 0
    )
    assert (
        "PASS   redmart_products_not_empty: Found 1 Redmart products"
        in capsys.readouterr().out
    )

    land_pages(
        make_input_df(
            spark, "api_pages", [page("redmart", redmart_body({2: "Rice"}), run_id=2)]
        ),
        archive,
    )
    assert main(["refresh", "--dataset", dataset, "--pages", archive]) == CHECKS_FAILED
    assert "No Shopee products found" in capsys.readouterr().out
    assert main(["refresh", "--dataset", dataset, "--pages", archive]) == 0

    main(
        [
            "sql",
            "SELECT concat(store_id, ':', count(*)) FROM products GROUP BY store_id",
            "--dataset",
            dataset,
        ]
    )
    assert "redmart:2" in capsys.readouterr().out
    main(["export", "--dataset", dataset, "--target", target, "--format", "json"])
    assert collect_rows(read_export(spark, target), "product_name") == [
        ("Rice",),
        ("Tea",),
    ]


def test_sync_loads_complete_runs_started_in_date_range(spark, dataset, tmp_path):
    day_offsets = {(1, 1): -1, (1, 2): 0, (2, 1): 0, (2, 2): 1, (3, 1): 1}
    pages = [
        page(
            "redmart",
            redmart_body({10 * run_id + page_no: "x"}),
            run_id,
            page_no,
            fetched_at=NOON + timedelta(days),
        )
        for (run_id, page_no), days in day_offsets.items()
    ]
    land_pages(make_input_df(spark, "api_pages", pages), str(tmp_path / "archive"))
    main(
        [
            "sync",
            "--dataset",
            dataset.root.uri,
            "--pages",
            str(tmp_path / "archive"),
            "--days",
            *["2025-03-11"] * 2,
        ]
    )
    assert collect_rows(read_catalog(dataset), "platform_id") == [("21",), ("22",)]


def test_named_query_writes_full_result(spark, data_dir, tmp_path):
    main(
        [
            "query",
            "count_by_store",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "counts")), "store_id") == [
        ("lazada",),
        ("redmart",),
        ("shopee",),
    ]


def test_query_accepts_command_line_parameters(spark, tmp_path):
    data_dir = write_tables(tmp_path, products=[make_product(str(i)) for i in range(5)])
    query_args = ["--set", "store=shopee", "page_no=2", "page_size=3"]
    main(
        [
            "query",
            "page_slice",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "page"),
            *query_args,
        ]
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "page")), "platform_id", "returned"
    ) == [("3", 2), ("4", 2)]
    with pytest.raises(ValueError, match="no parameter 'colour'"):
        main(["query", "page_slice", "--data", data_dir, "--set", "colour=red"])


def test_merges_staged_records_in_batch_then_streaming_mode(
    spark, dataset, tmp_path, capsys
):
    data_dir = write_tables(tmp_path, staged_products=[staged(2, "a", stock=2)])
    main(["run", "merge", "--dataset", dataset.root.uri, "--data", data_dir])
    for record in (staged(1, "a", stock=1), staged(3, "b", stock=3)):
        write_landing_file(tmp_path / "staged_products", "staged_products", [record])
    main(
        [
            "stream",
            "merge",
            "--dataset",
            dataset.root.uri,
            "--landing",
            data_dir,
            "--files-per-batch",
            "1",
        ]
    )
    assert collect_rows(read_catalog(dataset), "platform_id", "stock") == [
        ("a", 2),
        ("b", 3),
    ]
    assert dataset.snapshot().version == 3

    main(["tables", "--dataset", dataset.root.uri])
    assert "|products|stock|bigint|2|2|" in capsys.readouterr().out.replace(" ", "")


def test_missing_required_option_fails_fast(capsys):
    with pytest.raises(SystemExit):
        main(["load", "--warehouse", "somewhere", "--pages", "somewhere"])
    assert "--name" in capsys.readouterr().err
