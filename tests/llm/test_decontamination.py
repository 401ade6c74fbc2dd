"""Test benchmark overlap against a brute-force sliding-window reference. The benchmark items are synthetic."""

import re
from collections import Counter
from random import Random

import pytest

from shelfsync.llm import decontamination
from shelfsync.llm.corpus import BROADCAST_BYTES_SETTING
from shelfsync.llm.decontamination import (
    compute_benchmark_overlap,
    drop_contaminated,
    remove_benchmark_spans,
)
from shelfsync.llm.queries import benchmark_contamination
from shelfsync.llm.statements import BENCHMARK_CONTAMINATION
from tests.llm.support import (
    assert_matches_duckdb,
    row_counts,
    random_words,
    edge_case_rows,
    reference_split_words,
    assert_passthrough_and_count_rows,
    make_df,
)
from tests.support import executed_plan, settings

QUESTION = [f"q{number}" for number in range(20)]
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[5:]).upper()),
    (9, "Émile's two"),
    (None, "nameless item"),
    (11, "q18 q19"),
    (12, "?!"),
    (13, None),
]


def items(spark, records=BENCHMARK_ITEMS):
    return make_df(spark, records, "item_id long, text string")


def contaminated_corpus() -> list[tuple]:
    filler = random_words(Random(10), 248)
    texts = [
        QUESTION,
        QUESTION[:12],
        QUESTION[:13] + filler[:247],
        filler + QUESTION[:13],
        QUESTION[:14] + ["gap"] + QUESTION[:13],
        ["--".join(QUESTION[6:19]).upper()],
        ["ÉMILE'S TWO, émile's two; Nameless_item one"],
    ]
    return [
        *enumerate(map(" ".join, texts)),
        (0, " ".join(QUESTION)),
        (None, "q18 q19"),
        *edge_case_rows(),
    ]


def brute_force(records, benchmark) -> list[tuple]:
    def tokenize(text):
        return [word.encode().lower() for word in reference_split_words(text)]

    ngrams = [
        (item_id, words[start : start + 13])
        for item_id, words in ((item_id, tokenize(text)) for item_id, text in benchmark)
        for start in range(max(len(words) - 12, bool(words)))
    ]
    expected = []
    for doc_id, text in records:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for item_id, ngram in ngrams:
            for start in (
                start
                for start in range(len(words))
                if words[start : start + len(ngram)] == ngram
            ):
                matched_positions.update(range(start + 1, start + len(ngram) + 1))
                matched_ids.update([] if item_id is None else [str(item_id)])
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        expected.append(
            (
                doc_id,
                len(words),
                tuple(sorted(matched_positions)),
                tuple(sorted(matched_ids)),
                contaminated,
            )
        )
    return expected


@pytest.mark.parametrize(
    "benchmark",
    [BENCHMARK_ITEMS, BENCHMARK_ITEMS[:2] * 2, [*BENCHMARK_ITEMS, (14, "ONE")], []],
    ids=len,
)
def test_overlap_matches_brute_force(spark, benchmark):
    records = contaminated_corpus()
    overlap_df = compute_benchmark_overlap(
        make_df(spark, records), items(spark, benchmark)
    )
    assert row_counts(overlap_df) == Counter(brute_force(records, benchmark))


def test_overlap_matches_brute_force_when_benchmark_exceeds_broadcast_limit(spark):
    records = contaminated_corpus()
    with settings(spark, {BROADCAST_BYTES_SETTING: "1200"}):
        assert row_counts(
            compute_benchmark_overlap(make_df(spark, records), items(spark))
        ) == Counter(brute_force(records, BENCHMARK_ITEMS))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    records = contaminated_corpus()
    docs_df = make_df(spark, records)
    clean_rows = [
        row
        for row, (*_, contaminated) in zip(
            records, brute_force(records, BENCHMARK_ITEMS)
        )
        if not contaminated
    ]
    assert assert_passthrough_and_count_rows(
        drop_contaminated(docs_df, items(spark)), docs_df
    ) == Counter(clean_rows)
    assert records[2] not in clean_rows and records[3] in clean_rows


def test_removes_benchmark_spans_and_preserves_other_text(spark):
    records = [
        (1, f" Keep THIS: {' '.join(QUESTION[:13])}! And this."),
        (2, "q18, q19."),
        (3, None),
        (None, " q18 "),
    ]
    docs_df = make_df(spark, records)
    expected = [(1, " Keep THIS: And this."), (2, ""), (3, None), (None, " q18 ")]
    assert assert_passthrough_and_count_rows(
        remove_benchmark_spans(docs_df, items(spark)), docs_df
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_contaminated(make_df(spark, []), items(spark)).isEmpty()


def test_query_matches_duckdb_without_python_udfs_or_sort_merge_joins(
    spark, data_dir, monkeypatch
):
    plans = []
    original_materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: plans.append(executed_plan(df)) or original_materialize(df),
    )
    result_df = benchmark_contamination(spark, data_dir)
    assert_matches_duckdb(result_df, data_dir, BENCHMARK_CONTAMINATION)
    plan = "".join([*plans, executed_plan(result_df)])
    assert plan.count("BroadcastHashJoin") == 2 and not re.search(
        "Python|Arrow|Pandas|SortMergeJoin", plan
    )
