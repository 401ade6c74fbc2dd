"""Tests for the quality classifier's held-out accuracy and absence of label leakage."""

import math
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfsync.llm.quality import (
    Features,
    Ftrl,
    _shuffled_examples,
    train_quality_model,
)
from shelfsync.llm.queries import quality_scores
from tests.llm.support import (
    row_counts,
    random_words,
    edge_case_rows,
    random_text,
    read_sample_rows,
    make_df,
)


def make_labels_df(spark, records):
    return make_df(spark, records, "doc_id long, label int")


def scores(model, docs_df) -> list[tuple]:
    return list(
        row_counts(
            docs_df.select("doc_id", "text", model.score(docs_df.sparkSession))
        ).elements()
    )


def test_ftrl_weights_minimize_cumulative_regularized_loss():
    """Compare the closed-form weights with a grid search over the cumulative objective at each step."""
    ftrl = Ftrl(l1=0.3)
    state = np.zeros((2, 1))
    rng = Random(12)
    grid = np.linspace(-4, 4, 80_001)
    objective = (
        ftrl.l1 * np.abs(grid) + (ftrl.l2 + ftrl.beta / ftrl.alpha) * grid**2 / 2
    )
    grad_sq_sum = 0
    for _ in range(40):
        weight = ftrl.weights(*state)[0]
        value = rng.uniform(0.2, 1)
        label = rng.random() < 0.7
        assert weight == pytest.approx(grid[objective.argmin()], abs=1e-3)
        grad = (1 / (1 + math.exp(-weight * value)) - label) * value
        sigma = (math.sqrt(grad_sq_sum + grad**2) - math.sqrt(grad_sq_sum)) / ftrl.alpha
        objective = objective + grad * grid + sigma * (grid - weight) ** 2 / 2
        grad_sq_sum = grad_sq_sum + grad**2
        ftrl.learn(state, np.array([0]), np.array([value]), label)


def test_features_capture_word_order_and_end_of_long_text():
    long_text = random_text(Random(13), 20_000)
    assert set(Features().of("very good")[0]) != set(Features().of("good very")[0])
    assert set(Features().of(long_text)[0]) < set(
        Features().of(f"{long_text} lastword")[0]
    )


def test_classifies_spam_despite_edge_case_rows_and_labels(spark):
    rng = Random(14)
    texts = [
        random_text(rng, 50) if n % 3 else "!! buy now ".join(random_words(rng, 20))
        for n in range(300)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (901, 0),
        (906, 1),
        (906, 0),
    ]
    docs_df = make_df(spark, [*enumerate(texts), *edge_case_rows()])
    scored_rows = scores(
        train_quality_model(docs_df, make_labels_df(spark, labels)), docs_df
    )
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score <= 1 for *_, score in scored_rows
    )
    assert all(
        (score > 0.5) == (doc_id % 3 > 0)
        for doc_id, _, score in scored_rows
        if doc_id in range(200, 300)
    )
    assert len({score for _, text, score in scored_rows if not text}) == 1


def test_training_sample_size_is_bounded(spark):
    docs_df = make_df(spark, [(n, "text") for n in range(3_000)])
    labels_df = make_labels_df(spark, [(n, 1) for n in range(3_000)])
    assert 240 < _shuffled_examples(docs_df, labels_df, max_examples=300).count() < 360


def test_empty_training_set_scores_one_half(spark):
    model = train_quality_model(make_df(spark, []), make_labels_df(spark, []), epochs=1)
    assert scores(model, make_df(spark, [(1, "text")])) == [(1, "text", 0.5)]
    assert scores(model, make_df(spark, [])) == []


def test_query_is_accurate_without_leaking_held_out_labels(spark, data_dir, tmp_path):
    results = {row.doc_id: row for row in quality_scores(spark, data_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in results.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in results.values())
    labels = read_sample_rows(data_dir, "labels", ("doc_id", "quality"))
    for target in (0, 1):
        predictions = [
            results[doc_id].predicted
            for doc_id, label in labels
            if results[doc_id].held_out and label == target
        ]
        assert predictions.count(target) >= 0.75 * len(predictions)

    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ results[doc_id].held_out}
        for doc_id, label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    docs_table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    retrained_scores = {
        row.doc_id: row.score for row in quality_scores(spark, str(tmp_path)).collect()
    }
    assert retrained_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in results.items()}, abs=1e-6
    )
