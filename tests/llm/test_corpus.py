"""Tests for the shared helpers that the operators rely on to scale."""

from pyspark.sql.functions import length, lit, repeat

from shelfsync.llm import corpus, tasks
from shelfsync.storage import materialize
from tests.llm.support import row_counts, make_df
from tests.support import executed_plan, settings


def test_explode_repeats_numbers_rows_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(corpus, "_REPEATS_AT_ONCE", 3)
    repeats_df = make_df(
        spark,
        [(count, count) for count in (1, 2, 3, 4, 7)],
        "doc_id long, repeats long",
    )
    expected = {
        (count, index): 1 for count in (1, 2, 3, 4, 7) for index in range(count)
    }
    assert (
        row_counts(corpus.explode_repeats(repeats_df), "doc_id", "repeat") == expected
    )


def test_broadcasts_only_up_to_size_limit(spark):
    materialized_df = materialize(spark.range(100))
    for limit, expected_join in [(800, "BroadcastHashJoin"), (799, "SortMergeJoin")]:
        conf = {
            corpus.BROADCAST_BYTES_SETTING: str(limit),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        with settings(spark, conf):
            assert expected_join in executed_plan(
                spark.range(9).join(corpus.broadcast_if_small(materialized_df, 8), "id")
            )


def test_small_files_do_not_trigger_broadcast_above_limit(spark):
    texts_df = corpus.select_keyed_texts(
        make_df(spark, [(doc_id, "x") for doc_id in range(100)])
    )
    materialized_df = materialize(texts_df.drop("text"))
    with settings(spark, {corpus.BROADCAST_BYTES_SETTING: "1"}):
        assert "Broadcast" not in executed_plan(
            texts_df.join(corpus.broadcast_if_small(materialized_df, 8), "doc_id")
        )
        assert "Broadcast" not in executed_plan(
            corpus.join_stored(texts_df, materialized_df, 8, "inner")
        )


def test_map_rows_returns_large_and_small_results_intact(spark):
    def generate_texts(rows):
        return (
            (number, "x" * (9 << 20 if number < 3 else number)) for (number,) in rows
        )

    result_df = tasks.map_rows(
        spark.range(0, 600, 1, 1), generate_texts, "number long, text string"
    )
    expected = {(number, 9 << 20 if number < 3 else number): 1 for number in range(600)}
    assert row_counts(result_df.select("number", length("text"))) == expected


def test_map_batches_limits_input_batch_size(spark):
    texts_df = spark.range(0, 2_000, 1, 1).select(repeat(lit("x"), 10_000))
    sizes_df = tasks.map_batches(
        texts_df, lambda batches: ([[batch.nbytes]] for batch in batches), "size long"
    )
    assert max(row_counts(sizes_df)) < (3 << 20,)
