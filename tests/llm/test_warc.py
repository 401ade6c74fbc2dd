"""Chunk-level round-trip tests for WARC archives. The test pages and corrupt inputs are synthetic."""

import gzip
import hashlib
import io
import tracemalloc
from collections import Counter
from datetime import datetime, timezone
from itertools import groupby

import pytest

from shelfsync.llm.queries import warc_round_trip
from shelfsync.llm.statements import ARCHIVED_PAGES
from shelfsync.llm.tasks import read_manifest
from shelfsync.llm.warc import page_chunks, page_index, read_chunks, write_archives
from shelfsync.llm.warc_format import (
    Chunk,
    CorruptRecordError,
    read_records,
    write_record,
)
from tests.llm.support import NO_BROADCASTS, assert_matches_duckdb, row_counts, make_df
from tests.support import settings

CAPTURED_AT = datetime(2025, 3, 11, 12, tzinfo=timezone.utc)
LARGE_HTML = "<p>é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 3_000
AT_LIMIT, BELOW_LIMIT = "é" * 50, "x" * 99

# Each entry is (page, expected record_type, expected refers_to).
PAGES = [
    ((5, "https://a.example/", LARGE_HTML), "revisit", 3),
    ((3, "https://a.example/?q=é", LARGE_HTML), "response", None),
    ((None, "https://a.example/", LARGE_HTML), "revisit", 3),
    ((6, None, AT_LIMIT), "response", None),
    ((6, None, AT_LIMIT), "revisit", 6),
    ((6, "https://b.example/\r\nWARC-Type: revisit", AT_LIMIT), "revisit", 6),
    ((7, "", BELOW_LIMIT), "response", None),
    ((7, "", BELOW_LIMIT), "response", None),
    ((8, "https://c.example/", None), "response", None),
    ((9, "https://c.example/", ""), "response", None),
    ((10, "https://c.example/", "y" * 2_000), "response", None),
    *(
        ((page_id, "https://hot.example/", "y" * 2_000), "revisit", 10)
        for page_id in range(11, 40)
    ),
]


def make_chunks_df(spark, records):
    return page_chunks(
        make_df(spark, records, "page_id long, url string, html string"),
        CAPTURED_AT,
        chunk_bytes=1_000,
    )


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def assert_chunks_match_pages(chunks_df) -> None:
    payloads = [
        (page_id, (html or "").encode(), *expected)
        for (page_id, _, html), *expected in PAGES
    ]
    actual = row_counts(
        page_index(chunks_df),
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert actual == Counter(
        (page_id, len(data), digest(data), *rest) for page_id, data, *rest in payloads
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    write_archives(
        make_chunks_df(spark, [page for page, *_ in PAGES]),
        archive_dir,
        file_bytes=2_000,
    )
    return archive_dir


def test_pages_round_trip_as_response_and_revisit_records(spark, folder):
    assert_chunks_match_pages(read_chunks(read_manifest(spark, folder)))


def test_round_trip_without_broadcasts_ignores_orphan_file(spark, tmp_path):
    with settings(spark, NO_BROADCASTS):
        write_archives(make_chunks_df(spark, [page for page, *_ in PAGES]), tmp_path)
    (tmp_path / "part-00000-lost.warc.gz").write_bytes(
        next(tmp_path.glob("*.warc.gz")).read_bytes()
    )
    assert_chunks_match_pages(read_chunks(read_manifest(spark, tmp_path)))


def test_chunks_have_bounded_size_and_running_digest(spark, folder):
    chunks = (
        read_chunks(read_manifest(spark, folder), 777)
        .orderBy("record_id", "chunk_no")
        .collect()
    )
    payloads = []
    for _, record_chunks in groupby(chunks, key=lambda chunk: chunk.record_id):
        data = b""
        for chunk_no, chunk in enumerate(record_chunks):
            data += chunk.data
            assert (chunk.chunk_no, chunk.running_digest) == (
                chunk_no,
                digest(data),
            ) and len(chunk.data) <= 777
            assert chunk.is_last == (len(data) == chunk.payload_bytes)
        payloads.append(data.decode())
    assert Counter(payloads) == Counter(
        (html or "") * (record_type == "response")
        for (*_, html), record_type, _ in PAGES
    )


def test_rewriting_read_chunks_is_lossless(spark, folder, tmp_path):
    original_df = read_chunks(read_manifest(spark, folder))
    assert row_counts(read_chunks(write_archives(original_df, tmp_path))) == row_counts(
        original_df
    )


def test_files_are_gzip_and_roll_over_between_records(folder):
    contents = [gzip.decompress(path.read_bytes()) for path in folder.glob("*.warc.gz")]
    assert len(contents) > 3
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Record-ID: <urn:uuid:")
        for content in contents
    )
    assert (
        b"WARC-Target-URI: https://b.example/%0D%0AWARC-Type: revisit\r\n"
        in b"".join(contents)
    )


THIRD_PARTY_WARC = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Type: text/plain;\r\n\tx=y\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def test_reads_uncompressed_third_party_archives_and_reports_corrupt_files(
    spark, tmp_path
):
    def write_and_read(filename, content):
        (tmp_path / filename).write_bytes(content)
        chunks_df = read_chunks(
            make_df(spark, [(str(tmp_path / filename),)], "path string")
        )
        return row_counts(chunks_df, "record_type", "content_type", "running_digest")

    assert write_and_read("whole.warc", THIRD_PARTY_WARC * 2) == {
        ("resource", "text/plain; x=y", digest(b"hello")): 2
    }
    with pytest.raises(Exception, match="cut.warc.gz is damaged"):
        write_and_read("cut.warc.gz", gzip.compress(THIRD_PARTY_WARC)[:-12])


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_WARC[:-6],
        THIRD_PARTY_WARC + b"junk",
        THIRD_PARTY_WARC.replace(b"Length: 5", b"Length: 4"),
        THIRD_PARTY_WARC.replace(b"Length: 5", b"Length: -5"),
        THIRD_PARTY_WARC.replace(
            b"Content-Type:",
            b"WARC-Payload-Digest: sha256:" + b"0" * 64 + b"\r\nContent-Type:",
        ),
    ],
)
def test_detects_corrupt_records(content):
    with pytest.raises(CorruptRecordError):
        list(read_records(io.BytesIO(content), 2))


def make_resource_chunks(num_chunks: int, data: bytes):
    header = (
        "<urn:x>",
        "resource",
        "2025-03-11T12:00:00Z",
        *[None] * 6,
        b"",
        num_chunks * len(data),
    )
    return (
        Chunk(*header, chunk_no, chunk_no == num_chunks - 1, None, data)
        for chunk_no in range(num_chunks)
    )


def test_write_record_raises_on_missing_chunk():
    first, _, last = make_resource_chunks(3, b"x")
    with pytest.raises(CorruptRecordError, match="Chunk 1"):
        write_record(io.BytesIO(), first, iter([last]))


def test_streams_large_record_with_bounded_memory():
    chunks = make_resource_chunks(1_024, bytes(1 << 16))
    buffer = io.BytesIO()
    tracemalloc.start()
    write_record(buffer, next(chunks), chunks)
    size = sum(
        len(chunk.data)
        for chunk in read_records(
            gzip.GzipFile(fileobj=io.BytesIO(buffer.getvalue())), 1 << 16
        )
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == 64 << 20 and peak < 2 << 20


def test_empty_input_yields_no_records(spark, tmp_path):
    assert page_index(
        read_chunks(write_archives(make_chunks_df(spark, []), tmp_path))
    ).isEmpty()


def test_round_trip_query_matches_duckdb_on_sample_pages(spark, data_dir):
    assert_matches_duckdb(warc_round_trip(spark, data_dir), data_dir, ARCHIVED_PAGES)
