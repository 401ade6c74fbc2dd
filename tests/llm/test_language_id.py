"""Test held-out accuracy and rejection on synthetic languages and the sample corpus."""

import zlib
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfsync.llm import language_id
from shelfsync.llm.language_id import (
    drop_rejected,
    char_ngram_counts,
    train_language_model,
)
from shelfsync.llm.queries import language_predictions
from tests.llm.support import (
    row_counts,
    edge_case_rows,
    random_text,
    read_sample_rows,
    assert_passthrough_and_count_rows,
    make_df,
)

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on data where `so` uses two scripts and some `no` texts are mislabelled as `so`."""
    rng = Random(15)
    specs = (
        [("north", "no")] * 300
        + [("south", "so")] * 150
        + [("east", "so")] * 100
        + [("north", "so")] * 30
    )
    records = [
        (n, random_text(rng, rng.choice([2, 8, 40, 200]), language), label)
        for n, (language, label) in enumerate(specs)
    ]
    edge_cases = [(*row, label) for row in edge_case_rows() for label in ("no", None)]
    return train_language_model(
        make_df(spark, [*records, *edge_cases, (0, "1 2 3", "digits")], SCHEMA),
        sample_per_language=200,
    )


def test_classifies_and_accepts_unseen_texts(model):
    rng = Random(16)
    for language, label in [("north", "no"), ("south", "so"), ("east", "so")]:
        for num_words in [3, 10, 100, 5_000] * 10:
            predicted, score, rejected = model.judge(
                random_text(rng, num_words, language)
            )
            assert (predicted, rejected) == (label, False) and 0 < score <= 1


def test_each_script_of_a_language_has_its_own_centroid(model):
    nearest = [
        model.nearest(random_text(Random(17), 500, language))
        for language in ("south", "east")
    ]
    assert nearest[0][0] != nearest[1][0] and all(
        cosine > 0.85 for _, cosine, _ in nearest
    )


def test_rejects_unknown_language_but_accepts_mix_of_known_languages(model):
    rng = Random(18)
    predicted, _, rejected = model.judge(random_text(rng, 80, "isle"))
    assert rejected and predicted in ("no", "so")
    assert not model.judge(
        random_text(rng, 80, "north") + random_text(rng, 80, "south")
    )[2]


def test_rejects_short_unknown_language_texts_without_short_training_examples(spark):
    rng = Random(21)
    specs = [("north", "no")] * 60 + [("south", "so")] * 6
    records = [
        (n, random_text(rng, 30, language), label)
        for n, (language, label) in enumerate(specs)
    ]
    model = train_language_model(make_df(spark, records, SCHEMA), iterations=2)
    for num_words in [2, 3, 5] * 10:
        assert model.judge(random_text(rng, num_words, "east"))[2]
        assert not any(
            model.judge(random_text(rng, num_words, language))[2]
            for language in ("north", "south")
        )
    assert all(model.floors[label].min() > 0 for label in ("no", "so"))


def test_rejection_threshold_stays_positive_with_high_score_variance(spark, model):
    cosine_counts = [("no", 6, 0.1, 10), ("no", 6, 0.4, 20)]
    histogram_df = spark.createDataFrame(
        cosine_counts, "lang string, size int, cosine double, count long"
    )
    assert language_id._compute_rejection_thresholds(histogram_df, model, 0.5)["no"][
        [4, 6, 8]
    ] == pytest.approx([0.05, 0.1, 0.1])


def test_only_rejected_rows_are_dropped(spark, model):
    accepted_rows = [
        (doc_id, text)
        for doc_id, text in edge_case_rows()
        if text and text.endswith(".") and text[0].isalpha()
    ]
    docs_df = make_df(
        spark,
        [
            *accepted_rows,
            (1, None),
            (2, ""),
            (3, "12 ?! \u0301"),
            (4, random_text(Random(19), 80, "isle")),
        ],
    )
    assert sorted(
        assert_passthrough_and_count_rows(
            drop_rejected(docs_df, model), docs_df
        ).elements(),
        key=str,
    ) == sorted(accepted_rows, key=str)
    no_letters_df = docs_df.filter("doc_id in (1, 2, 3)").select(
        model.verdict(spark).alias("verdict")
    )
    assert row_counts(no_letters_df, "verdict.*") == {("und", 0.0, True): 3}


def test_chunked_ngram_counts_match_unchunked_counts(monkeypatch):
    text = random_text(Random(20), 100).upper()[:490]
    expected = char_ngram_counts(text.lower(), 10)
    monkeypatch.setattr(language_id, "_CHARS_AT_ONCE", 7)
    assert char_ngram_counts(text, 10).tolist() == expected.tolist()


def test_model_trained_without_labels_predicts_undetermined_and_rejects_nothing(spark):
    model = train_language_model(make_df(spark, [], SCHEMA), iterations=2)
    assert model.judge("text") == ("und", 0.0, False)
    assert drop_rejected(make_df(spark, []), model).isEmpty()


def test_query_is_accurate_without_held_out_label_leakage(spark, data_dir, tmp_path):
    documents = read_sample_rows(data_dir, columns=("doc_id", "text", "lang"))
    held_out = {
        doc_id: label
        for doc_id, _, label in documents
        if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    masked_rows = [
        {"doc_id": n, "text": text, "lang": "hidden" if n in held_out else label}
        for n, text, label in documents
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    predictions = language_predictions(spark, str(tmp_path)).collect()
    assert len(predictions) == len(documents) and {
        row.doc_id for row in predictions if row.held_out
    } == set(held_out)
    assert sum(
        row.lang_pred == held_out.get(row.doc_id) for row in predictions
    ) >= 0.97 * len(held_out)
    assert sum(row.rejected for row in predictions) <= 0.01 * len(predictions)
