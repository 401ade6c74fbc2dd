import pytest

from shelfsync.llm.__main__ import main
from tests.llm.support import row_counts, make_df


def test_query_writes_archive_and_result(spark, tmp_path):
    pages_df = make_df(
        spark,
        [(1, "https://a.example/", "<p>")],
        "page_id long, url string, html string",
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    main(
        [
            "warc_round_trip",
            str(tmp_path),
            str(tmp_path / "index"),
            "--folder",
            str(tmp_path / "archives"),
        ]
    )
    assert row_counts(
        spark.read.parquet(str(tmp_path / "index")), "page_id", "payload_bytes"
    ) == {(1, 3): 1}
    assert len(list(tmp_path.glob("archives/*.warc.gz"))) == 1


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicate_classes" in capsys.readouterr().out
