"""Tests that each pipeline stage filters out exactly the documents it targets."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from shelfsync.llm.queries import training_format
from tests.llm.support import (
    edge_case_rows,
    random_text,
    assert_passthrough_and_count_rows,
    make_df,
)
from tests.llm.test_packing import assert_packed
from tests.support import capture_plan_metrics

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture each stage's input rows, keyed by stage name."""
    inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs_df, sf_dir):
            inputs[name] = assert_passthrough_and_count_rows(
                docs_df, make_df(spark, [], SCHEMA)
            )
            return stage(spark, docs_df, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return inputs


def run_pipeline(spark, data_dir, documents, benchmark):
    make_df(spark, documents, SCHEMA).write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, benchmark, "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_stages_drop_expected_documents_and_pack_the_rest(
    spark, tmp_path, stage_inputs
):
    rng = Random(21)
    clean_rows = [(doc_id, random_text(rng, 120)) for doc_id in range(100, 160)]
    benchmark_text = random_text(rng, 30)
    other_lang = (1, random_text(rng, 120, "isle"))
    exact_dup = (2, clean_rows[0][1])
    near_dup = (300, clean_rows[1][1] + " the end")
    contaminated = (3, random_text(rng, 100) + benchmark_text)
    low_overlap = (4, random_text(rng, 900) + benchmark_text)
    edge_cases = [(doc_id, text) for doc_id, text in edge_case_rows() if doc_id != -908]
    non_alpha_rows = [
        (doc_id, text)
        for doc_id, text in edge_cases
        if not any(map(str.isalpha, text or ""))
    ]
    duplicate_text = Counter(text for _, text in edge_cases if text).most_common(1)[0][
        0
    ]
    unlabelled_rows = [
        other_lang,
        exact_dup,
        near_dup,
        contaminated,
        low_overlap,
        *edge_cases,
    ]
    packed_df = run_pipeline(
        spark,
        tmp_path,
        [*((*row, "no") for row in clean_rows), *unlabelled_rows],
        [(1, benchmark_text)],
    )

    inputs = list(stage_inputs.values())
    assert inputs[0] == Counter(clean_rows + unlabelled_rows)
    assert [before - after for before, after in zip(inputs, inputs[1:])] == [
        Counter([other_lang, *non_alpha_rows]),
        Counter([exact_dup, (906, duplicate_text), (None, duplicate_text)]),
        Counter([near_dup]),
        Counter([contaminated]),
    ]
    assert not inputs[-1] - inputs[0]
    assert_packed(packed_df, list(inputs[-1].elements()), training_format())


def test_near_dedup_does_not_broadcast_paths_of_all_documents(spark, monkeypatch):
    rng = Random(22)
    clean_rows = [(doc_id, random_text(rng, 60)) for doc_id in range(300)]
    docs_df = make_df(spark, [*clean_rows, (300, clean_rows[0][1] + " the end")])
    broadcast_row_counts = capture_plan_metrics(
        monkeypatch, "BroadcastExchange", "numOutputRows"
    )
    assert assert_passthrough_and_count_rows(
        corpus_pipeline.keep_one_per_class(spark, docs_df, ""), docs_df
    ) == Counter(clean_rows)
    assert max(broadcast_row_counts) <= docs_df.count()


def test_empty_input_yields_no_sequences(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).isEmpty()
