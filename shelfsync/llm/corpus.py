"""Corpus row keys, and helpers for joining operator results back to the input rows.

Ids may be null or duplicated, so a row is keyed by its id and a hash of its text. Rows with the same key are
*repeats*. Operators do not distinguish between repeats, and treat null text as empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from shelfsync.llm.id_filter import split_by_bloom_filter
from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import lookup_join
from shelfsync.storage import materialize

ROW_KEY = ["doc_id", "text_tag"]

BROADCAST_BYTES_SETTING = "spark.shelfsync.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_REPEATS_AT_ONCE = 1 << 16


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def text_tag(text: Column | str = "text") -> Column:
    """Hash the text to distinguish different texts that share an id."""
    return xxhash64(text_or_empty(text))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the row key and `text`, replacing null text with an empty string."""
    return select_texts(docs).select("doc_id", text_tag().alias("text_tag"), "text")


def id_sort_key(id_column: str, *tiebreakers: str) -> Column:
    """Build a struct that sorts by id, nulls last, and then by the tiebreaker columns."""
    return struct(isnull(id_column).alias("nameless"), id_column, *tiebreakers)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum number of bytes an operator may broadcast at once."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def _is_broadcastable(df: DataFrame, row_bytes: Column | int) -> bool:
    return (df.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= get_broadcast_threshold(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Measure the materialized `df` and hint a broadcast if it is small, to avoid shuffling the other join side.

    Otherwise force a sort-merge join, even if Spark underestimates either side's size from compressed files.
    """
    return broadcast(df) if _is_broadcastable(df, row_bytes) else df.hint("merge")


def _prepare_join_sides(
    docs: DataFrame, lookup: DataFrame, row_bytes: Column | int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows of `docs` that may match `lookup`, the rows that cannot, and `lookup` with a join hint."""
    if _is_broadcastable(lookup, row_bytes):
        return docs, docs.limit(0), broadcast(lookup)
    return *split_by_bloom_filter(
        docs, lookup, get_broadcast_threshold(docs.sparkSession)
    ), lookup.hint("merge")


def join_stored(
    texts: DataFrame, lookup: DataFrame, row_bytes: Column | int, how: str
) -> DataFrame:
    """Join `texts` to the materialized `lookup` on the row key (`inner` or `left`), minimizing shuffled text."""
    candidates, unmatched, lookup = _prepare_join_sides(texts, lookup, row_bytes)
    joined = lookup_join(candidates, lookup, ROW_KEY, how)
    return union_all([joined, unmatched]) if how == "left" else joined


def matches_row_key(docs: DataFrame, lookup: DataFrame) -> Column:
    """Build the null-safe join condition between `docs`, which may have extra columns, and the keys in `lookup`."""
    return docs["doc_id"].eqNullSafe(lookup["doc_id"]) & (
        text_tag(docs["text"]) == lookup["text_tag"]
    )


def _join_keys(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    candidates, unmatched, keys = _prepare_join_sides(docs, lookup.select(*ROW_KEY), 64)
    joined = candidates.join(keys, matches_row_key(candidates, keys), how)
    return joined.union(unmatched) if how == "left_anti" else joined


def exclude_rows(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose row key is not in `excluded_keys`."""
    return _join_keys(docs, materialize(excluded_keys.select(*ROW_KEY)), "left_anti")


def filter_kept_rows(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Filter `docs` using the `kept` flag and `repeats` count that `results` holds for each row key.

    If a kept key has several rows, an arbitrary one is retained.
    """
    affected_keys = materialize(
        results.filter("not kept or repeats > 1").select(*ROW_KEY, "kept")
    )
    unaffected = _join_keys(docs, affected_keys, "left_anti")
    if affected_keys.filter("kept").isEmpty():
        return unaffected
    tag_column = f"tag_{uuid.uuid4().hex}"
    duplicates = _join_keys(docs, affected_keys.filter("kept"), "left_semi").withColumn(
        tag_column, text_tag()
    )
    return unaffected.union(
        duplicates.dropDuplicates(["doc_id", tag_column]).drop(tag_column)
    )


def explode_repeats(df: DataFrame) -> DataFrame:
    """Explode each row into `repeats` rows with a 0-based `repeat` index, rebalancing large counts across tasks."""
    zero = lit(0).cast("bigint")
    last_index = col("repeats") - 1
    batch_starts = explode(sequence(zero, last_index, lit(_REPEATS_AT_ONCE)))
    batches = (
        df.filter("repeats > 1").withColumn("repeat", batch_starts).hint("rebalance")
    )
    indexes = explode(
        sequence("repeat", least(last_index, col("repeat") + _REPEATS_AT_ONCE - 1))
    )
    singletons = df.filter("repeats = 1").withColumn("repeat", zero)
    return singletons.union(batches.withColumn("repeat", indexes)).drop("repeats")


def expand_results_per_row(results: DataFrame) -> DataFrame:
    """Expand materialized per-key results to one row per input row, marking at most one row per key as `kept`."""
    return (
        explode_repeats(results)
        .withColumn("kept", col("kept") & (col("repeat") == 0))
        .drop("repeat")
    )


def split_into_byte_chunks(df: DataFrame, column: str, chunk_bytes: int) -> DataFrame:
    """Split a string or binary `column` into rows of `chunk_no` and `data`, with the total length in `n_bytes`.

    A null or empty value produces one empty chunk. A value's chunks are consecutive within a single partition.
    """
    other_columns = [name for name in df.columns if name != column]
    encoded = df.select(
        *other_columns, coalesce(col(column).cast("binary"), lit(b"")).alias("whole")
    )
    n_bytes = length("whole")
    last_chunk_no = greatest(ceil(n_bytes / chunk_bytes) - 1, lit(0)).cast("int")
    return encoded.withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk_no))
    ).select(
        *other_columns,
        n_bytes.cast("bigint").alias("n_bytes"),
        "chunk_no",
        substring("whole", col("chunk_no") * chunk_bytes + 1, lit(chunk_bytes)).alias(
            "data"
        ),
    )
