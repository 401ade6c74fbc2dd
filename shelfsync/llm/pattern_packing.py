"""Pack a corpus into as few training sequences as possible without shuffling its tokens.

Spark tokenizes the texts and counts the pieces of each length. `length_patterns` turns that histogram into a
plan whose size is bounded by the capacity. Each piece is then assigned a slot by its rank among equal-length pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from shelfsync.llm.best_fit import BinLayout
from shelfsync.llm.corpus import select_texts, get_shuffle_partitions
from shelfsync.llm.length_patterns import plan_layouts
from shelfsync.llm.tasks import Batches, map_batches, map_rows
from shelfsync.llm.tokenizing import SequenceFormat, TokenizerFile
from shelfsync.storage import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame,
    seq_format: SequenceFormat,
    max_depth: int = 3,
    max_size_classes: int = 512,
) -> DataFrame:
    """Return one row per document piece, with its assigned `sequence_id` and `offset`.

    Each row has the `piece` index, its `start` within the document's tokens, its `length`, and the checksum
    `ids_crc32` of its token ids. Only documents longer than a sequence are split. A null or empty text yields just
    the EOS token. All rows are packed, even with a null or duplicate `doc_id`. Sequences are numbered from 0 and have
    no gaps.
    """
    return assign_pieces_to_sequences(
        _split_into_pieces(docs, seq_format),
        seq_format.capacity,
        max_depth,
        max_size_classes,
    )


def _split_into_pieces(docs: DataFrame, seq_format: SequenceFormat) -> DataFrame:
    tokenizer = TokenizerFile(docs.sparkSession, seq_format.tokenizer_path)

    def compute_piece_metadata(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = tokenizer.load().encode
        for doc_id, text in rows:
            for piece_idx, token_ids in enumerate(seq_format.pieces(encode(text))):
                yield doc_id, piece_idx, piece_idx * seq_format.capacity, len(
                    token_ids
                ), zlib.crc32(token_ids)

    return map_rows(select_texts(docs), compute_piece_metadata, _PIECE_SCHEMA)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, max_depth: int = 3, max_size_classes: int = 512
) -> DataFrame:
    """Add `sequence_id` and `offset` columns to `pieces`. Each `length` must be between 1 and `capacity`."""
    salt = pmod(
        xxhash64(monotonically_increasing_id()),
        lit(get_shuffle_partitions(pieces.sparkSession)),
    )
    salted = materialize(pieces.withColumn("_salt", salt))
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in salted.groupBy("length").count().collect():
        counts[length] = count
    num_shorter = np.cumsum(counts) - counts
    _, first_sequence_ids, offsets, run_sizes, slot_counts = _build_slot_table(
        plan_layouts(counts, max_depth, max_size_classes)
    )
    first_slots = np.cumsum(slot_counts) - slot_counts

    def assign_slots(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            *columns, rank = batch.columns
            length = batch["length"].to_numpy()
            global_rank = num_shorter[length] + rank.to_numpy()
            run_idx = np.searchsorted(first_slots, global_rank, side="right") - 1
            repeat_idx, position_in_run = np.divmod(
                global_rank - first_slots[run_idx], run_sizes[run_idx]
            )
            yield *columns, first_sequence_ids[run_idx] + repeat_idx, offsets[
                run_idx
            ] + position_in_run * length

    return map_batches(
        _with_rank(salted),
        assign_slots,
        f"{pieces.schema.toDDL()}, sequence_id long, offset long",
    )


def _build_slot_table(layouts: list[BinLayout]) -> np.ndarray:
    """Build a columnar table with one entry per layout run, sorted by piece length.

    The columns are piece length, first sequence id, offset, pieces per sequence, and total slot count.
    """
    entries, sequence_id = [], 0
    for layout in layouts:
        offset = 0
        for length, run_size in layout.runs:
            entries.append(
                (length, sequence_id, offset, run_size, run_size * layout.repeats)
            )
            offset += length * run_size
        sequence_id += layout.repeats
    return np.array(sorted(entries), np.int64).reshape(-1, 5).T


def _with_rank(salted: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0. Salting avoids skew, since a third of all pieces may share a length."""
    columns = salted.drop("_salt").columns
    group_keys = ["length", "_salt"]
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("_salt")
    ) - col("count")
    group_offsets = (
        salted.groupBy(*group_keys)
        .count()
        .select(*group_keys, rank_offset.alias("_earlier"))
    )
    rank = (
        col("_earlier")
        + row_number().over(Window.partitionBy(*group_keys).orderBy(*columns))
        - 1
    )
    return salted.join(group_offsets, group_keys).select(*columns, rank.alias("_rank"))
