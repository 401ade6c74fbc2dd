"""Exact token counting, with large texts encoded in overlapping chunks across executors.

A chunk's encoding may be wrong near its boundaries, so adjacent chunks are spliced inside their overlap, at a unit
that has the same offsets in both encodings. See `tokenizing` for why such a unit is stable. If an overlap has no
shared unit, for example inside a long run of one character, the text is retried with wider overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    every,
    isnotnull,
    isnull,
    lead,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    try_element_at,
    when,
)

from shelfsync.llm.corpus import select_texts, get_shuffle_partitions
from shelfsync.llm.tasks import map_rows
from shelfsync.llm.tokenizing import TokenizerFile, Unit
from shelfsync.operators.frames import union_all
from shelfsync.storage import ScratchFolder, materialize, scratch_scope

# Ignore units this close to a chunk boundary, which may have split a special token or a composed character.
_MARGIN = 32
_OVERLAP_GROWTH_FACTOR = 8


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 32_768, overlap: int = 256
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, with the same counts as encoding the whole text.

    No special tokens are added. `n_chunks` is the number of chunks used to encode the text. Null and empty texts have
    zero bytes and zero tokens. Rows with null or duplicate ids are counted like any other.
    """
    if not 2 * _MARGIN < overlap <= chunk_chars // 2:
        raise ValueError(
            f"The overlap must be over {2 * _MARGIN} characters and at most half a chunk."
        )
    tokenizer = TokenizerFile(docs.sparkSession, tokenizer_path)
    if not tokenizer.load().has_stable_units():
        raise ValueError("Encodings of a unigram model cannot be spliced exactly.")

    def count_unchunked(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = tokenizer.load().encode
        return (
            (doc_id, n_bytes, len(encode(text)), 1) for doc_id, text, n_bytes in rows
        )

    texts = select_texts(docs).withColumn(
        "n_bytes", octet_length("text").cast("bigint")
    )
    is_large = col("n_bytes") > chunk_chars
    counts = map_rows(
        texts.filter(~is_large),
        count_unchunked,
        "doc_id long, n_bytes long, n_tokens long, n_chunks long",
    )
    return counts.unionByName(
        _count_in_chunks(texts.filter(is_large), tokenizer, chunk_chars, overlap)
    )


def _count_in_chunks(
    texts: DataFrame, tokenizer: TokenizerFile, chunk_chars: int, overlap: int
) -> DataFrame:
    """Count tokens by chunk, growing the overlap and chunk size until each text aligns or fits in a single chunk."""
    output_folder = ScratchFolder(texts.sparkSession)
    with scratch_scope():
        pending = indexed = materialize(
            texts.withColumn("row", monotonically_increasing_id())
        )
        aligned = []
        while True:
            counts = materialize(
                _merge_chunk_counts(
                    _encode_chunks(pending, tokenizer, chunk_chars, overlap)
                )
            )
            aligned.append(counts.filter("aligned"))
            misaligned = counts.filter("not aligned").select("row")
            if misaligned.isEmpty():
                break
            pending = indexed.join(misaligned, "row", "left_semi")
            overlap *= _OVERLAP_GROWTH_FACTOR
            chunk_chars = max(chunk_chars, 2 * overlap)
        return output_folder.store(
            indexed.join(union_all(aligned), "row").select(
                "doc_id", "n_bytes", "n_tokens", "n_chunks"
            )
        )


def _encode_chunks(
    texts: DataFrame, tokenizer: TokenizerFile, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and the cumulative count through each unit in its `head` and `tail` overlaps."""

    def split_into_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row_id, text in rows:
            for start in range(0, max(1, len(text) - overlap), chunk_chars - overlap):
                yield row_id, start, text[start : start + chunk_chars]

    def get_overlap_counts(units: list[Unit], overlap_start: int) -> dict[int, int]:
        return {
            (unit.start - overlap_start) * overlap
            + unit.end
            - overlap_start: unit.tokens_through
            for unit in units
            if overlap_start + _MARGIN <= unit.start
            and unit.end <= overlap_start + overlap - _MARGIN
        }

    def encode(chunks: Iterator[tuple]) -> Iterator[tuple]:
        model = tokenizer.load()
        for row_id, start, chunk in chunks:
            units, n_tokens = model.units(chunk)
            yield row_id, start, n_tokens, get_overlap_counts(
                units, 0
            ), get_overlap_counts(units, chunk_chars - overlap)

    chunks = map_rows(
        texts.select("row", "text"),
        split_into_chunks,
        "row long, start long, chunk string",
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(texts.sparkSession), "row", "start"
    )
    return map_rows(
        repartitioned,
        encode,
        "row long, start long, tokens long, head map<long, long>, tail map<long, long>",
    )


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Sum counts per text. Each chunk adds its tokens up to the splice point, minus the next chunk's up to there."""
    with_next = encoded.withColumn(
        "next_head", lead("head").over(Window.partitionBy("row").orderBy("start"))
    )
    shared_unit = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    net_tokens = try_element_at("tail", shared_unit) - try_element_at(
        "next_head", shared_unit
    )
    contribution = when(isnull("next_head"), col("tokens")).otherwise(net_tokens)
    return (
        with_next.select("row", contribution.alias("share"))
        .groupBy("row")
        .agg(
            F.sum("share").alias("n_tokens"),
            count("*").alias("n_chunks"),
            every(isnotnull("share")).alias("aligned"),
        )
    )
