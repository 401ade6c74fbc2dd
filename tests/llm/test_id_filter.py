"""Test joining results back to their texts via broadcast, Bloom-filtered and plain shuffle joins."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length

from shelfsync.llm.corpus import (
    BROADCAST_BYTES_SETTING,
    ROW_KEY,
    select_keyed_texts,
    join_stored,
    exclude_rows,
)
from shelfsync.llm.id_filter import split_by_bloom_filter
from shelfsync.storage import materialize
from tests.llm.support import (
    NO_BROADCASTS,
    row_counts,
    edge_case_rows,
    assert_passthrough_and_count_rows,
    make_df,
)
from tests.support import executed_plan, settings


def test_bloom_filter_prunes_most_non_matches_without_false_negatives_or_shuffle(spark):
    docs_df = spark.range(20_000).select(col("id").cast("int").alias("doc_id"))
    candidates_df, unmatched_df = split_by_bloom_filter(
        docs_df,
        materialize(spark.range(0, 20_000, 10).toDF("doc_id")),
        most_bytes=1 << 20,
    )
    assert "Exchange hashpartitioning" not in executed_plan(unmatched_df)
    assert row_counts(candidates_df) + row_counts(unmatched_df) == row_counts(docs_df)
    assert unmatched_df.filter("doc_id % 10 = 0").isEmpty()
    assert unmatched_df.count() > 17_000


@pytest.mark.parametrize(
    "most_bytes", [1 << 20, 256, 1], ids=["broadcast", "filtered", "shuffled"]
)
def test_all_join_strategies_return_same_rows(spark, most_bytes):
    records = [
        *edge_case_rows(),
        *((doc_id, "x" * (doc_id % 7)) for doc_id in range(300)),
    ]
    docs_df = make_df(spark, records)
    texts_df = select_keyed_texts(docs_df)
    lookup_df = materialize(
        texts_df.select(*ROW_KEY, length("text").alias("size"))
        .filter("size < 3")
        .distinct()
    )
    normalized = [(doc_id, text or "") for doc_id, text in records]
    matched_counts = Counter(
        (doc_id, text, len(text)) for doc_id, text in normalized if len(text) < 3
    )
    unmatched_rows = [(doc_id, text) for doc_id, text in normalized if len(text) >= 3]
    with settings(spark, {**NO_BROADCASTS, BROADCAST_BYTES_SETTING: str(most_bytes)}):
        assert assert_passthrough_and_count_rows(
            exclude_rows(docs_df, lookup_df), docs_df
        ) == Counter(unmatched_rows)
        assert (
            row_counts(
                join_stored(texts_df, lookup_df, 64, "inner"), "doc_id", "text", "size"
            )
            == matched_counts
        )
        left_join_counts = row_counts(
            join_stored(texts_df, lookup_df, 64, "left"), "doc_id", "text", "size"
        )
        assert left_join_counts == matched_counts + Counter(
            (*row, None) for row in unmatched_rows
        )
