"""Test exact deduplication against a reference that groups by the full text."""

from collections import Counter, defaultdict
from random import Random

import pytest

from shelfsync.llm.corpus import expand_results_per_row
from shelfsync.llm.exact_dedup import (
    POLYNOMIALS,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from shelfsync.llm.queries import exact_dedup
from shelfsync.llm.statements import EXACT_DUPLICATES
from tests.llm.support import (
    NO_BROADCASTS,
    assert_matches_duckdb,
    row_counts,
    edge_case_rows,
    random_text,
    assert_passthrough_and_count_rows,
    make_df,
)
from tests.support import settings

COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def brute_force(records) -> list[tuple]:
    groups = defaultdict(list)
    for index, (doc_id, text) in enumerate(records):
        groups[text or ""].append((doc_id is not None, doc_id or 0, index))
    canonical_indices = [max(groups[text or ""])[-1] for _, text in records]
    return [
        (
            doc_id,
            records[canonical_index][0],
            len(groups[text or ""]),
            index == canonical_index,
        )
        for index, ((doc_id, text), canonical_index) in enumerate(
            zip(records, canonical_indices)
        )
    ]


def corpus_with_duplicates() -> list[tuple]:
    """Build a corpus with a hot key, one-character edits of a long text, and case, whitespace and Unicode variants."""
    rng = Random(8)
    long_text = random_text(rng, 12_000)
    texts = [
        long_text,
        long_text,
        "x" + long_text[1:],
        long_text[:-1] + "!",
        long_text + "\x00",
        "é",
        "e\u0301",
        "Tea",
        "tea",
        "tea ",
    ]
    return [
        *enumerate(
            [*texts, *["hot"] * 200, *(random_text(rng, 9) for _ in range(300))]
        ),
        *edge_case_rows(),
    ]


def test_duplicate_groups_match_brute_force(spark):
    records = corpus_with_duplicates()
    assert row_counts(
        expand_results_per_row(find_exact_duplicates(make_df(spark, records))), *COLUMNS
    ) == Counter(brute_force(records))


def test_keeps_one_row_per_text_with_broadcasts_disabled(spark):
    records = [*corpus_with_duplicates(), (999, "")]
    docs_df = make_df(spark, records)
    expected = [
        row for row, (*_, is_kept) in zip(records, brute_force(records)) if is_kept
    ]
    with settings(spark, NO_BROADCASTS):
        assert assert_passthrough_and_count_rows(
            drop_exact_duplicates(docs_df), docs_df
        ) == Counter(expected)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4_096])
def test_fingerprint_matches_polynomial_hash_for_any_chunk_size(spark, chunk_bytes):
    data = random_text(Random(9), 40, "east").encode()
    hashes = [
        sum(byte * base**offset for offset, byte in enumerate(data)) % prime
        for base, prime in POLYNOMIALS
    ]
    fingerprints_df = compute_fingerprints(
        make_df(spark, [(1, data.decode())] * 2), chunk_bytes
    )
    assert row_counts(fingerprints_df, "repeats", "fingerprint") == {
        (2, (len(data), *hashes)): 1
    }


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    """With base 1, the fingerprint is the sum of the bytes, so all anagrams collide."""
    records = [
        *enumerate(["same abc", "same bca", "same abc", "same cab", "same bca"]),
        (4, "same cab"),
        (None, "x"),
    ]
    result_df = find_exact_duplicates(
        make_df(spark, records), chunk_bytes=3, polynomials=[(1, 101)]
    )
    assert row_counts(expand_results_per_row(result_df), *COLUMNS) == Counter(
        brute_force(records)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_df(spark, [])).isEmpty()


def test_query_matches_duckdb_on_sample_corpus(spark, data_dir):
    assert_matches_duckdb(exact_dedup(spark, data_dir), data_dir, EXACT_DUPLICATES)
