"""Store token ids as NumPy shards that a training loop can memory-map.

Each task tokenizes its own documents and applies best-fit packing, one shard at a time. Tokens are never
shuffled, and task memory is bounded by the shard size. A shard consists of two files:

* `NAME.ids.npy`, a matrix with one padded sequence per row, in the smallest unsigned dtype that holds every id.
* `NAME.index.npz`, containing `position_ids`, a matrix of the same shape that resets to 0 at each segment, and
  arrays with one entry per segment: `segment_ends` (cumulative lengths within the sequence), `doc_ids`,
  `has_doc_id` and `pieces`. The entries for sequence `i` are the slice `first_segments[i]:first_segments[i + 1]`.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shelfsync.llm.best_fit import pack_pieces
from shelfsync.llm.corpus import select_texts
from shelfsync.llm.tasks import (
    task_attempt_filename,
    commit_manifest,
    map_rows,
    new_file,
    repartition_by_file,
    open_file,
)
from shelfsync.llm.tokenizing import SequenceFormat, TokenizerFile
from shelfsync.storage import Location

_MANIFEST_SCHEMA = "shard string, n_sequences long, n_segments long, n_tokens long"
_SEQUENCE_SCHEMA = """
    shard string, row int, n_tokens int, cu_seqlens array<int>, doc_ids array<long>, pieces array<int>,
    id_type string, input_ids binary, position_type string, position_ids binary"""

# Per-segment bookkeeping overhead, in tokens, so that shards of very short documents also stay small.
_SEGMENT_OVERHEAD = 64


class _Segment(NamedTuple):
    doc_id: int | None
    piece: int
    ids: np.ndarray


def write_token_shards(
    docs: DataFrame,
    folder: str,
    sequence_format: SequenceFormat,
    pad_id: int = 0,
    shard_tokens: int = 1 << 24,
) -> DataFrame:
    """Pack all documents into shards in the new `folder`, and return its manifest with one row per shard.

    Documents longer than a sequence are split into numbered pieces without truncation. A null or empty text yields
    only the EOS token. Every row is written, even with a null or duplicate id. An empty corpus produces no shards.
    """
    tokenizer = TokenizerFile(docs.sparkSession, sequence_format.tokenizer_path)
    output_uri = Location(docs.sparkSession, folder).qualified()

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        model = tokenizer.load()
        id_dtype = np.min_scalar_type(
            max(model.size - 1, sequence_format.end_id, pad_id)
        )
        segments, shard_size = [], 0
        for doc_id, text in rows:
            for piece_index, ids in enumerate(
                sequence_format.pieces(model.encode(text))
            ):
                segments.append(_Segment(doc_id, piece_index, ids.astype(id_dtype)))
                shard_size += len(ids) + _SEGMENT_OVERHEAD
                if shard_size >= shard_tokens:
                    yield _write_shard(
                        output_uri, segments, sequence_format.capacity, pad_id
                    )
                    segments, shard_size = [], 0
        if segments:
            yield _write_shard(output_uri, segments, sequence_format.capacity, pad_id)

    return commit_manifest(
        map_rows(select_texts(docs), write_partition, _MANIFEST_SCHEMA), folder
    )


def _write_shard(
    folder: str, segments: list[_Segment], capacity: int, pad_id: int
) -> tuple:
    sequences = pack_pieces([len(segment.ids) for segment in segments], capacity)
    input_ids = np.full((len(sequences), capacity), pad_id, segments[0].ids.dtype)
    positions = np.arange(capacity, dtype=np.min_scalar_type(capacity - 1))
    position_ids = np.zeros(input_ids.shape, positions.dtype)
    packed_segments, ends = [], []
    for row, indexes in enumerate(sequences):
        end = 0
        for segment in map(segments.__getitem__, indexes):
            start, end = end, end + len(segment.ids)
            input_ids[row, start:end] = segment.ids
            position_ids[row, start:end] = positions[: end - start]
            packed_segments.append(segment)
            ends.append(end)
    shard = f"{folder}/{task_attempt_filename()}"
    with new_file(f"{shard}.ids.npy") as stream:
        np.save(stream, input_ids)
    with new_file(f"{shard}.index.npz") as stream:
        np.savez_compressed(
            stream,
            position_ids=position_ids,
            first_segments=np.cumsum([0, *map(len, sequences)]),
            segment_ends=np.array(ends, np.int32),
            doc_ids=np.array(
                [segment.doc_id or 0 for segment in packed_segments], np.int64
            ),
            has_doc_id=np.array(
                [segment.doc_id is not None for segment in packed_segments]
            ),
            pieces=np.array([segment.piece for segment in packed_segments], np.int32),
        )
    return (
        shard,
        len(sequences),
        len(packed_segments),
        sum(len(segment.ids) for segment in packed_segments),
    )


def read_sequences(manifest: DataFrame) -> DataFrame:
    """Read the shards listed in `manifest`, returning one row per sequence.

    `cu_seqlens` runs from 0 to `n_tokens`. `input_ids` and `position_ids` are the padded matrix rows, as
    raw bytes with the NumPy dtypes `id_type` and `position_type`.
    """

    def read_partition(shards: Iterator[tuple]) -> Iterator[tuple]:
        for (shard,) in shards:
            yield from _read_shard(shard)

    return map_rows(
        repartition_by_file(manifest.select("shard")), read_partition, _SEQUENCE_SCHEMA
    )


def _read_shard(shard: str) -> Iterator[tuple]:
    with open_file(f"{shard}.ids.npy") as ids_file, open_file(
        f"{shard}.index.npz"
    ) as index_file:
        input_ids = np.load(ids_file)
        index = dict(np.load(index_file))
    doc_ids = np.where(index["has_doc_id"], index["doc_ids"], None).tolist()
    ends, pieces, offsets = (
        index[name].tolist() for name in ("segment_ends", "pieces", "first_segments")
    )
    for row, (ids, positions) in enumerate(zip(input_ids, index["position_ids"])):
        segment_slice = slice(offsets[row], offsets[row + 1])
        layout = (
            ends[segment_slice][-1],
            [0, *ends[segment_slice]],
            doc_ids[segment_slice],
            pieces[segment_slice],
        )
        yield shard, row, *layout, ids.dtype.str, ids.tobytes(), positions.dtype.str, positions.tobytes()
