"""Tests that the page archive stores each page exactly once, even with concurrent writers."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from shelfsync.sinks import landing
from shelfsync.sinks.dataset import Commit
from shelfsync.sinks.landing import land_pages
from shelfsync.sources.page_files import read_page_files
from tests.support import NOON, make_input_df, page, collect_rows


@pytest.fixture
def archive(tmp_path) -> str:
    return str(tmp_path / "archive")


def make_pages_df(spark, feed, *page_numbers):
    return make_input_df(
        spark,
        "api_pages",
        [page(feed, "{}", page_no=page_no) for page_no in page_numbers],
    )


def read_landed_keys(spark, archive) -> list[tuple]:
    return collect_rows(read_page_files(spark, archive), "feed", "page_no")


def test_landing_preserves_raw_bodies_and_deduplicates_pages(spark, archive, tmp_path):
    # Synthetic bodies that would not round-trip through a line-delimited text file.
    bodies = [None, "", " \r\n", '{"cut": "', "\x00 \\u00e9 😀", "null"]
    next_day = NOON + timedelta(days=1, microseconds=1)
    pages = [
        page("lazada", body, page_no=page_no) for page_no, body in enumerate(bodies)
    ]
    pages.append(page("redmart", "x", run_id=2, fetched_at=next_day))
    all_pages_df = make_input_df(spark, "api_pages", pages)
    land_pages(make_input_df(spark, "api_pages", pages[:3] * 2), archive)
    land_pages(all_pages_df, archive)
    assert collect_rows(
        read_page_files(spark, archive), *all_pages_df.columns
    ) == collect_rows(all_pages_df)
    assert (tmp_path / "archive/platform=redmart/fetch_date=2025-03-12").is_dir()
    assert not list((tmp_path / "archive/_staging").iterdir())


@pytest.mark.parametrize(
    "other_feed", ["lazada", "redmart"], ids=["of the same pages", "of other pages"]
)
def test_landing_handles_concurrent_writer(spark, archive, monkeypatch, other_feed):
    original_publish = Commit._publish

    def publish_after_concurrent_write(commit):
        monkeypatch.undo()
        land_pages(make_pages_df(spark, other_feed, 2, 3), archive)
        original_publish(commit)

    monkeypatch.setattr(Commit, "_publish", publish_after_concurrent_write)
    land_pages(make_pages_df(spark, "lazada", 1, 2), archive)
    assert read_landed_keys(spark, archive) == sorted(
        {("lazada", 1), ("lazada", 2), (other_feed, 2), (other_feed, 3)}
    )


@pytest.mark.parametrize(
    "step", [(Commit, "_publish"), (landing, "_publish")], ids=["its entry", "its move"]
)
def test_landing_can_be_retried_after_publish_failure(
    spark, archive, monkeypatch, step
):
    def crash(*_):
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(*step, crash)
        land_pages(make_pages_df(spark, "lazada", 1), archive)
    assert read_landed_keys(spark, archive) == []
    land_pages(make_pages_df(spark, "lazada", 1, 2), archive)
    assert read_landed_keys(spark, archive) == [("lazada", 1), ("lazada", 2)]


def test_landing_does_not_read_page_files_or_other_index_partitions(
    spark, archive, tmp_path
):
    land_pages(
        make_pages_df(spark, "lazada", 1).union(make_pages_df(spark, "redmart", 1)),
        archive,
    )
    files = [
        *tmp_path.glob("archive/platform=*/*/*.json"),
        *tmp_path.glob("archive/_index/**/part=redmart*/*.parquet"),
    ]
    original_contents = {file: file.read_bytes() for file in files}
    for file in files:
        file.write_text("damage made up for the test")
    land_pages(make_pages_df(spark, "lazada", 1, 2), archive)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert len(files) == 3 and read_landed_keys(spark, archive) == [
        ("lazada", 1),
        ("lazada", 2),
        ("redmart", 1),
    ]


def test_pages_that_predate_the_index_are_not_duplicated(spark, archive):
    legacy_df = make_pages_df(spark, "lazada", 1).withColumn(
        "fetch_date", lit(NOON.date())
    )
    legacy_df.write.partitionBy("platform", "fetch_date").json(archive)
    for page_numbers in [(1, 2), (1, 3)]:
        land_pages(make_pages_df(spark, "lazada", *page_numbers), archive)
    assert read_landed_keys(spark, archive) == [
        ("lazada", 1),
        ("lazada", 2),
        ("lazada", 3),
    ]
