"""Tests for the scans a refresh runs to plan its merge and quarantine writes."""

from shelfsync.catalog.merge import read_catalog
from shelfsync.jobs.sync import QUARANTINE
from shelfsync.streaming.refresh import refresh
from shelfsync.streaming.runner import stream_table
from tests.support import write_landing_file, page, redmart_body, collect_rows


def test_refresh_scans_validated_pages_once_for_sizes_and_after_stop_files(
    spark, dataset, tmp_path, monkeypatch
):
    after_stop_page = page("redmart", redmart_body({2: "cut off"}), 1, 2)
    write_landing_file(
        tmp_path / "pages",
        "api_pages",
        [page("redmart", None), page("redmart", redmart_body({1: None}), 2)],
    )
    write_landing_file(
        tmp_path / "pages",
        "api_pages",
        [after_stop_page, after_stop_page, page("redmart", redmart_body({}), 3)],
    )
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect
    scratch_read_flags = []

    def collect_spy(df):
        scratch_read_flags.append(any("/scratch-" in file for file in df.inputFiles()))
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    refresh(dataset, stream_table(spark, tmp_path / "pages", "api_pages"))
    assert collect_rows(read_catalog(dataset), "platform_id", "product_name") == [
        ("1", None)
    ]
    assert collect_rows(dataset.read(QUARANTINE), "reason", "body") == [
        ("after_stop", after_stop_page["body"]),
        ("malformed", None),
    ]
    assert sum(scratch_read_flags) == 1
