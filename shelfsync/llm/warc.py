"""Read and write WARC archives as a DataFrame with one row per record ID and chunk number, plus a running digest.

Reads and writes are streamed, so neither row size nor task memory depends on the payload size.
See `warc_format.Chunk` for the columns.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    when,
)

from shelfsync.llm.corpus import (
    broadcast_if_small,
    split_into_byte_chunks,
    explode_repeats,
    id_sort_key,
    text_or_empty,
)
from shelfsync.llm.tasks import (
    task_attempt_filename,
    commit_manifest,
    map_rows,
    new_file,
    repartition_by_file,
    open_file,
)
from shelfsync.llm.warc_format import (
    CHUNK_SCHEMA,
    Chunk,
    CorruptRecordError,
    read_records,
    write_record,
)
from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import lookup_join
from shelfsync.storage import Location, materialize

# The standard WARC profile for revisit records whose payload digest matches an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    chunk_bytes: int = 16_384,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Convert each (`page_id`, `url`, `html`) row into the chunks of one WARC record.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID becomes the
    response and the rest become revisits. Null IDs sort last, ties are broken by `url`, and duplicate rows produce
    only one response. A null `html` is treated as an empty payload, and a null `url` is written as `about:blank`.
    """
    records = _with_revisits(pages, min_revisit_bytes)
    is_revisit = col("role") == "revisit"
    warc_date = lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%S.%fZ}")
    original_id = _record_id(warc_date, "digest")
    unique_id = _record_id(
        warc_date, "digest", "page_id", monotonically_increasing_id()
    )
    with_headers = records.select(
        when(col("role") == "original", original_id)
        .otherwise(unique_id)
        .alias("record_id"),
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        warc_date.alias("captured_at"),
        coalesce("url", lit("about:blank")).alias("url"),
        col("page_id").cast("string"),
        when(is_revisit, original_id).alias("refers_to"),
        when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        concat(lit("sha256:"), "digest").alias("declared_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        format_string(_HTTP_HEADER_TEMPLATE, "size").cast("binary").alias("http_head"),
        when(~is_revisit, col("html")).alias("payload"),
    )
    is_last = (col("chunk_no") + 1).cast("bigint") * chunk_bytes >= col("n_bytes")
    derived = {
        "payload_bytes": col("n_bytes"),
        "is_last": is_last,
        "running_digest": lit(None).cast("string"),
    }
    return (
        split_into_byte_chunks(with_headers, "payload", chunk_bytes)
        .withColumns(derived)
        .select(*Chunk._fields)
    )


def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add `digest`, `size` and `role` columns. The role is `original` or `revisit` if deduplicated, else `single`."""
    hashed = pages.select(
        "page_id",
        "url",
        "html",
        sha2(text_or_empty("html"), 256).alias("digest"),
        octet_length(text_or_empty("html")).alias("size"),
    )
    sort_key = id_sort_key("page_id", "url")
    page_counts = (
        hashed.filter(col("size") >= min_bytes)
        .groupBy("digest", "size", sort_key.alias("place"))
        .count()
    )
    duplicates = materialize(
        page_counts.groupBy("digest", "size")
        .agg(
            F.min(struct("place", "count")).alias("first"),
            F.sum("count").alias("total"),
        )
        .filter("total > 1")
        .select(
            "digest",
            "size",
            col("first.place").alias("first"),
            col("first.count").alias("ties"),
        )
    )
    row_bytes = 192 + octet_length(text_or_empty("first.url"))
    is_first = sort_key == col("first")
    role = (
        when(isnull("ties"), "single").when(is_first, "original").otherwise("revisit")
    )
    payload_key = ["digest", "size"]
    labeled = lookup_join(
        hashed, broadcast_if_small(duplicates, row_bytes), payload_key
    ).withColumn("role", role)
    tied = duplicates.filter("ties > 1")
    if tied.isEmpty():
        return labeled
    originals = lookup_join(
        hashed, broadcast_if_small(tied, row_bytes), payload_key, "inner"
    ).filter(is_first)
    revisits = explode_repeats(
        tied.select(
            *payload_key,
            "first.page_id",
            "first.url",
            (col("ties") - 1).alias("repeats"),
        )
    )
    return union_all(
        [
            labeled.filter("role != 'original' or ties = 1"),
            originals.dropDuplicates(payload_key).withColumn("role", lit("original")),
            revisits.withColumn("role", lit("revisit")),
        ]
    )


def _record_id(*parts: Column | str) -> Column:
    """Build a name-based UUID, so a revisit can derive the original record's ID without a lookup."""
    hex_digest = md5(concat_ws(" ", *parts))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def write_archives(
    chunks: DataFrame, output_dir: str, file_bytes: int = 256 << 20
) -> DataFrame:
    """Write `.warc.gz` files to a new `output_dir` and return a manifest of `path`, `n_records` and `n_bytes`.

    A record's chunks must be consecutive within one partition, as returned by `page_chunks` and `read_chunks`.
    Control characters in header fields are percent-encoded. No archive is written if the input is empty.
    """
    output_uri = Location(chunks.sparkSession, output_dir).qualified()

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        chunk_iter = map(Chunk._make, rows)
        for first_chunk in chunk_iter:
            path = f"{output_uri}/{task_attempt_filename()}.warc.gz"
            n_records = 0
            with new_file(path) as stream:
                while first_chunk:
                    write_record(stream, first_chunk, chunk_iter)
                    n_records, n_bytes = n_records + 1, stream.tell()
                    first_chunk = (
                        next(chunk_iter, None) if n_bytes < file_bytes else None
                    )
            yield path, n_records, n_bytes

    files = map_rows(
        chunks.select(*Chunk._fields),
        write_partition,
        "path string, n_records long, n_bytes long",
    )
    return commit_manifest(files, output_dir)


def read_chunks(files: DataFrame, chunk_bytes: int = 16_384) -> DataFrame:
    """Read all records as chunks from the `.warc` or `.warc.gz` files listed in the `path` column.

    A corrupt archive fails the job with an error that includes its path.
    """

    def read_partition(paths: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in paths:
            with open_file(path) as file:
                stream = (
                    gzip.GzipFile(fileobj=file, mode="rb")
                    if path.endswith(".gz")
                    else io.BufferedReader(file)
                )
                try:
                    yield from read_records(stream, chunk_bytes)
                except (
                    CorruptRecordError,
                    EOFError,
                    gzip.BadGzipFile,
                    zlib.error,
                ) as error:
                    raise CorruptRecordError(f"{path} is damaged: {error}") from error

    return map_rows(
        repartition_by_file(files.select("path")), read_partition, CHUNK_SCHEMA
    )


def page_index(chunks: DataFrame) -> DataFrame:
    """Build an index with one row per WARC record.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, `url` and `n_chunks`.
    For a revisit, the payload size and digest come from the original record, and `refers_to` is that record's
    `page_id`. All three are null if the original is not in `chunks`.
    """
    payload = struct(
        col("page_id").try_cast("bigint").alias("page_id"),
        "payload_bytes",
        col("running_digest").alias("digest"),
    )
    records = materialize(
        chunks.filter("is_last").select(
            "record_id",
            "record_type",
            "refers_to",
            "url",
            "chunk_no",
            payload.alias("own"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.filter(~is_revisit)
    originals = responses.select(
        col("record_id").alias("refers_to"), col("own").alias("full")
    )
    revisits = lookup_join(records.filter(is_revisit), originals, ["refers_to"])
    return union_all([responses.withColumn("full", col("own")), revisits]).select(
        "own.page_id",
        "full.payload_bytes",
        col("full.digest").alias("payload_digest"),
        "record_type",
        when(is_revisit, col("full.page_id")).alias("refers_to"),
        "url",
        (col("chunk_no") + 1).alias("n_chunks"),
    )
