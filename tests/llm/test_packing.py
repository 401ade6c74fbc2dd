"""Tests that packing includes every token exactly once and uses a near-minimal number of sequences."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from pathlib import Path
from random import Random
from urllib.parse import unquote, urlsplit

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfsync.llm.best_fit import pack_histogram, pack_pieces
from shelfsync.llm.length_patterns import (
    fit_pattern_counts,
    fit_layouts,
    enumerate_exact_patterns,
    plan_layouts,
)
from shelfsync.llm.pattern_packing import pack_documents
from shelfsync.llm.queries import (
    pattern_packing,
    token_shards,
    tokenizer_path,
    training_format,
)
from shelfsync.llm.tasks import read_manifest
from shelfsync.llm.token_shards import read_sequences, write_token_shards
from shelfsync.llm.tokenizing import JsonTokenizer, SequenceFormat
from tests.llm.support import (
    row_counts,
    edge_case_rows,
    random_text,
    read_sample_rows,
    make_df,
)

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
length_lists = st.lists(st.integers(1, 37), max_size=120)


def small_format(name="word_bpe_49k.json") -> SequenceFormat:
    return SequenceFormat(tokenizer_path(name), end_id=1, capacity=256)


def records_to_pack() -> list[tuple]:
    """Return records with edge cases, a hot length shared by a third of the rows, and lengths around capacity."""
    rng = Random(3)
    texts = [random_text(rng, rng.randint(1, 90)) for _ in range(200)] + [
        "the same"
    ] * 100
    return [
        *edge_case_rows(),
        *enumerate([*texts, *("a " * count for count in (254, 255, 256, 511))]),
    ]


def expected_pieces(records, seq_format: SequenceFormat) -> list[tuple]:
    tokenizer = Tokenizer.from_file(seq_format.tokenizer_path)
    pieces = []
    for doc_id, text in records:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            seq_format.end_id,
        ]
        starts = range(0, len(ids), seq_format.capacity)
        pieces += [
            (doc_id, i, tuple(ids[start : start + seq_format.capacity]))
            for i, start in enumerate(starts)
        ]
    return pieces


def assert_packed(packed_df, records, seq_format: SequenceFormat) -> None:
    pieces = expected_pieces(records, seq_format)
    rows = packed_df.collect()
    assert Counter(tuple(row)[:5] for row in rows) == Counter(
        (
            doc_id,
            piece_no,
            piece_no * seq_format.capacity,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
        for doc_id, piece_no, ids in pieces
    )
    seq_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= seq_format.capacity
    )
    assert (
        len(seq_lengths) <= 1.01 * sum(seq_lengths.values()) / seq_format.capacity + 1
    )


def reference_best_fit(lengths, capacity) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        feasible_loads = [load for load in loads if load + length <= capacity]
        if feasible_loads:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


@deterministic_settings
@given(length_lists)
def test_best_fit_matches_linear_search_reference(lengths):
    bins = pack_pieces(lengths, 37)
    assert sorted(index for indices in bins for index in indices) == list(
        range(len(lengths))
    )
    assert sorted(
        sum(lengths[index] for index in indices) for indices in bins
    ) == reference_best_fit(lengths, 37)
    layouts = pack_histogram(np.bincount(lengths, minlength=38), [])
    assert sorted(
        layout.used for layout in layouts for _ in range(layout.repeats)
    ) == reference_best_fit(lengths, 37)


@deterministic_settings
@given(
    length_lists,
    st.sampled_from([1, 10**9]),
    st.sampled_from([5, 12, 37]),
    st.integers(1, 4),
)
def test_plan_allocates_one_slot_per_piece(lengths, scale, num_classes, depth):
    counts = np.bincount(lengths, minlength=38) * scale
    slot_counts = np.zeros(38, np.int64)
    for layout in plan_layouts(counts, depth, num_classes):
        assert layout.used <= 37 and layout.repeats > 0
        for length, count in layout.runs:
            slot_counts[length] += count * layout.repeats
    assert slot_counts.tolist() == counts.tolist()


def test_enumerates_all_exact_patterns():
    combos = (
        combo
        for depth in range(1, 5)
        for combo in combinations_with_replacement(range(15, 0, -1), depth)
    )
    assert sorted(enumerate_exact_patterns(15, 4, 15)) == sorted(
        combo for combo in combos if sum(combo) == 15
    )


@deterministic_settings
@given(st.lists(st.integers(0, 1_000), min_size=24, max_size=24))
def test_fitted_pattern_counts_are_optimal(counts):
    """Check the KKT conditions: neither increasing any count nor decreasing a positive one reduces the residual."""
    patterns = np.array(
        [
            pattern + (0,) * (3 - len(pattern))
            for pattern in enumerate_exact_patterns(24, 3, 24)
        ]
    )
    histogram = np.array([0, *counts])
    sizes = np.arange(25)
    repeats = fit_pattern_counts(patterns, histogram)
    matrix = np.array(
        [np.bincount(pattern, minlength=25) * sizes for pattern in patterns]
    )
    neg_gradient = (
        matrix @ (histogram * sizes - repeats @ matrix) / np.linalg.norm(matrix, axis=1)
    )
    assert (
        repeats.min() > -1e-9
        and neg_gradient.max() < 0.1
        and np.abs(neg_gradient[repeats > 0]).max(initial=0) < 0.1
    )


def test_pattern_packing_beats_best_fit_on_adversarial_lengths():
    counts = np.bincount([40, 31, 29] * 600, minlength=101)
    assert not fit_layouts(counts, 3, 100)[1].any()
    assert sum(layout.repeats for layout in plan_layouts(counts, 3, 100)) == 600
    assert sum(layout.repeats for layout in pack_histogram(counts, [])) == 700


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr("shelfsync.llm.tokenizing._CACHED_WORDS", 50)
    tokenizer = JsonTokenizer(Path(tokenizer_path(name)).read_bytes())
    reference = Tokenizer.from_file(tokenizer_path(name))
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0 \u0301\x00aeΣİ7.'",
        "'s",
        "\u1100",
        "\u1161",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = Random(4)
    letters = [char for char in map(chr, range(0x600)) if char.isalpha()]
    fuzz_texts = (
        "".join(rng.choices(alphabet, k=12))
        for alphabet in [fragments, [*letters, *" .,?" * 60]] * 3_000
    )
    for text in (
        *fuzz_texts,
        *(f"{letter} {letter}{letter}. A{letter}, {letter}a" for letter in letters),
    ):
        assert (
            tokenizer.encode(text).tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_pattern_packing_handles_edge_cases_and_length_skew(spark):
    records = records_to_pack()
    seq_format = small_format()
    assert_packed(
        pack_documents(make_df(spark, records), seq_format), records, seq_format
    )


def test_pattern_packing_query_on_sample_corpus(spark, data_dir):
    assert_packed(
        pattern_packing(spark, data_dir), read_sample_rows(data_dir), training_format()
    )


@pytest.mark.parametrize(
    ("name", "pad_id"), [("word_bpe_49k.json", 0), ("byte_bpe_50k.json", 70_000)]
)
def test_shards_round_trip_all_documents(spark, tmp_path, name, pad_id):
    records = records_to_pack()
    seq_format = small_format(name)
    shard_dir = tmp_path / "token shards"
    manifest_df = write_token_shards(
        make_df(spark, records), shard_dir, seq_format, pad_id, shard_tokens=8_000
    )
    assert manifest_df.count() > 3
    actual = []
    for row in read_sequences(read_manifest(spark, shard_dir)).collect():
        ids = np.frombuffer(row.input_ids, row.id_type).tolist()
        positions = np.frombuffer(row.position_ids, row.position_type).tolist()
        assert (
            ids
            == np.load(f"{unquote(urlsplit(row.shard).path)}.ids.npy", mmap_mode="r")[
                row.row
            ].tolist()
        )
        assert ids[row.n_tokens :] == [pad_id] * (
            seq_format.capacity - row.cu_seqlens[-1]
        )
        for doc_id, piece_no, start, end in zip(
            row.doc_ids, row.pieces, row.cu_seqlens, row.cu_seqlens[1:]
        ):
            assert positions[start:end] == list(range(end - start))
            actual.append((doc_id, piece_no, tuple(ids[start:end])))
    assert Counter(actual) == Counter(expected_pieces(records, seq_format))


def test_token_shards_query_on_sample_corpus(spark, data_dir):
    sequences = row_counts(
        token_shards(spark, data_dir), "doc_ids", "pieces", "cu_seqlens"
    )
    actual = [
        segment
        for doc_ids, pieces, offsets in sequences
        for segment in zip(doc_ids, pieces, np.diff(offsets))
    ]
    pieces = expected_pieces(read_sample_rows(data_dir), training_format())
    assert sorted(actual) == [
        (doc_id, piece_no, len(ids)) for doc_id, piece_no, ids in sorted(pieces)
    ]
    assert (
        len(sequences)
        <= sum(length for *_, length in actual) / 4096
        + 2 * spark.sparkContext.defaultParallelism
    )


def test_empty_input_yields_no_sequences_and_overwrite_is_rejected(spark, tmp_path):
    assert pack_documents(make_df(spark, []), small_format()).isEmpty()
    assert read_sequences(
        write_token_shards(make_df(spark, []), tmp_path, small_format())
    ).isEmpty()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_shards(make_df(spark, [(1, "text")]), tmp_path, small_format())
    assert [path.name for path in tmp_path.iterdir()] == ["manifest.parquet"]
