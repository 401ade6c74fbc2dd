"""Exact set-similarity self-join that finds all pairs of names with a word-level Jaccard similarity of at least 0.8.

Candidate pairs come only from equi-joins on signatures. The longer name of a pair determines the scheme:

* Short names get one signature for each set obtained by deleting up to two words. The signature includes the
  number of deletions on each side, so only similar names match, regardless of how frequent their words are.
* Longer names would produce too many such sets. Their words are hash-partitioned into more groups than two
  similar names can have differing words, so at least one group is identical in both (Arasu et al., "Efficient
  Exact Set-Similarity Joins", 2006). By prefix filtering, they also share one of their rarest words (Xiao et al.,
  "Efficient Similarity Joins for Near Duplicate Detection", 2008). Each signature combines a group with a prefix
  word, so it stays selective both for templated names and for names without rare words. It also includes the
  group count, which acts as a length filter.

Very long names are first hash-partitioned into slices that are matched in their place, which keeps the
signature count linear in the name length.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_size,
    array_union,
    ceil,
    col,
    collect_set,
    explode,
    explode_outer,
    flatten,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfsync.functions.numbers import int_divide
from shelfsync.functions.text import name_words
from shelfsync.operators.keyed import lookup_join
from shelfsync.storage import materialize

JACCARD_THRESHOLD = Fraction(4, 5)

# Minimum number of shared words per unshared word for two names to be similar.
_MIN_SHARED_TO_UNSHARED_RATIO = int(JACCARD_THRESHOLD / (1 - JACCARD_THRESHOLD))

# In a similar pair, the maximum fraction of the shorter name's words that can be missing from the longer name.
_MAX_UNSHARED_FRACTION_OF_SHORTER = (1 - JACCARD_THRESHOLD) / (1 + JACCARD_THRESHOLD)

# A name with up to this many words has at most two that are missing from any similar name.
_MAX_SHORT_NAME_WORDS = int(3 / (1 - JACCARD_THRESHOLD)) - 1

# A name with up to this many words has fewer than 2,000 signatures.
_MAX_UNSLICED_WORDS = 100


def similar_names(names_df: DataFrame) -> DataFrame:
    """Return the similar pairs `(name_a, name_b, similarity)` among the distinct values of the `name` column."""
    word_hashes = transform(name_words(col("name")), lambda word: xxhash64(word))
    tokenized_df = materialize(
        names_df.select("name")
        .distinct()
        .withColumns({"id": monotonically_increasing_id(), "words": word_hashes})
        .withColumn("size", array_size("words"))
    )
    lookup_df = tokenized_df.select("id", "name")
    pairs_df = (
        _candidate_pairs(tokenized_df)
        .join(lookup_df.toDF("a", "text_a"), "a")
        .join(lookup_df.toDF("b", "text_b"), "b")
    )
    words_a = name_words(col("text_a"))
    words_b = name_words(col("text_b"))
    similarity = array_size(array_intersect(words_a, words_b)) / array_size(
        array_union(words_a, words_b)
    )
    return pairs_df.select(
        least("text_a", "text_b").alias("name_a"),
        greatest("text_a", "text_b").alias("name_b"),
        similarity.alias("similarity"),
    ).filter(col("similarity") >= float(JACCARD_THRESHOLD))


def _candidate_pairs(names_df: DataFrame) -> DataFrame:
    """Return candidate id pairs `(a, b)`. Each name has signatures for both the `shorter` and `longer` join side."""
    slices_df = _slice_names(names_df)
    signatures_df = _deletion_signatures(slices_df).unionByName(
        _group_signatures(slices_df)
    )
    shorter_df = signatures_df.select("id", explode_outer("shorter").alias("signature"))
    longer_df = signatures_df.select(
        col("id").alias("other"), explode_outer("longer").alias("signature")
    )
    # Force a sort-merge join: size estimates ignore the explode fan-out and could wrongly trigger a broadcast.
    matched_df = shorter_df.join(longer_df.hint("merge"), "signature").filter(
        "id != other"
    )
    return matched_df.select(
        least("id", "other").alias("a"), greatest("id", "other").alias("b")
    ).distinct()


def _floor_fraction(size: Column, fraction: Fraction) -> Column:
    return int_divide(size * fraction.numerator, fraction.denominator).cast("int")


def _words_in_bucket(
    words: Column | str, bucket: Column, num_buckets: Column, salt: str
) -> Column:
    """Return the words that hash to `bucket` out of `num_buckets`."""
    return F.filter(
        words, lambda word: pmod(xxhash64(word, lit(salt)), num_buckets) == bucket
    )


def _slice_names(names_df: DataFrame) -> DataFrame:
    """Slice each name using the slice counts for its own length and its longest possible match. Most need one slice.

    The similarity of two names is a weighted mean of their slice similarities, so at least one slice pair reaches it.
    """

    def get_slice_count(size: Column) -> Column:
        return F.pow(2, ceil(log2(greatest(size / _MAX_UNSLICED_WORDS, lit(1))))).cast(
            "int"
        )

    size, num_slices = col("size"), col("slices")
    slice_counts = array_distinct(
        array(
            get_slice_count(size),
            get_slice_count(_floor_fraction(size, 1 / JACCARD_THRESHOLD)),
        )
    )
    slices = transform(
        sequence(lit(0), num_slices - 1),
        lambda bucket: _words_in_bucket("words", bucket, num_slices, "slice"),
    )
    slices_df = names_df.withColumn("slices", explode(slice_counts)).select(
        "id",
        explode(when(num_slices == 1, array("words")).otherwise(slices)).alias("words"),
    )
    return slices_df.withColumn("size", array_size("words"))


def _pair_hashes(words: Column) -> Column:
    """Return one hash for each unordered pair of words in a name."""

    def xor_with_preceding(word: Column, index: Column) -> Column:
        return transform(
            F.slice(words, 1, index),
            lambda preceding_word: preceding_word.bitwiseXOR(word),
        )

    return flatten(transform(words, xor_with_preceding))


def _deletion_signatures(names_df: DataFrame) -> DataFrame:
    words = col("words")
    empty_hash = lit(0).cast("bigint")
    deletions = col("omitted")
    other_deletions = col("other_omits")
    max_other_deletions = (
        int_divide(col("size") - deletions, _MIN_SHARED_TO_UNSHARED_RATIO) - deletions
    ).cast("int")
    deleted_hashes = (
        when(deletions == 0, array(empty_hash))
        .when(deletions == 1, words)
        .otherwise(_pair_hashes(words))
    )
    base_hash = col("whole").bitwiseXOR(
        xxhash64(
            least(deletions, other_deletions), greatest(deletions, other_deletions)
        )
    )
    signatures = transform(
        deleted_hashes, lambda deleted_hash: base_hash.bitwiseXOR(deleted_hash)
    )
    return (
        names_df.filter(col("size").between(1, _MAX_SHORT_NAME_WORDS))
        .withColumn(
            "whole",
            aggregate(words, empty_hash, lambda acc, word: acc.bitwiseXOR(word)),
        )
        .withColumn("omitted", explode(lit([0, 1, 2])))
        .filter(max_other_deletions >= 0)
        .withColumn("other_omits", explode(sequence(lit(0), max_other_deletions)))
        .withColumns(
            {
                "shorter": when(deletions <= other_deletions, signatures),
                "longer": when(deletions >= other_deletions, signatures),
            }
        )
        .select("id", "shorter", "longer")
    )


def _group_signatures(names_df: DataFrame) -> DataFrame:
    """Build signatures by combining the hash of each word group with each of the name's rarest words.

    Prefix filtering: if a name has at most k unshared words, its rarest shared word is among its k + 1 rarest.
    """
    words = col("words")
    size = col("size")
    num_groups = col("groups")

    def get_group_count(longer_size: Column) -> Column:
        return _floor_fraction(longer_size, 2 * _MAX_UNSHARED_FRACTION_OF_SHORTER) + 1

    def xor_with_group(word: Column) -> Column:
        return word.bitwiseXOR(col("group"))

    def build_signatures(unshared_fraction: Fraction) -> Column:
        return transform(
            F.slice(words, 1, _floor_fraction(size, unshared_fraction) + 1),
            xor_with_group,
        )

    def hash_group(bucket: Column) -> Column:
        return xxhash64(
            num_groups, bucket, _words_in_bucket(words, bucket, num_groups, "group")
        )

    min_groups = get_group_count(greatest(size, lit(_MAX_SHORT_NAME_WORDS + 1)))
    max_groups = get_group_count(_floor_fraction(size, 1 / JACCARD_THRESHOLD))
    longer_signatures = when(
        (size > _MAX_SHORT_NAME_WORDS) & (num_groups == min_groups),
        build_signatures(1 - JACCARD_THRESHOLD),
    )
    return (
        _sort_words_by_frequency(
            names_df.filter(
                size >= math.ceil((_MAX_SHORT_NAME_WORDS + 1) * JACCARD_THRESHOLD)
            )
        )
        .withColumn("groups", explode(sequence(min_groups, max_groups)))
        .withColumn(
            "group", explode(transform(sequence(lit(0), num_groups - 1), hash_group))
        )
        .select(
            "id",
            build_signatures(_MAX_UNSHARED_FRACTION_OF_SHORTER).alias("shorter"),
            longer_signatures.alias("longer"),
        )
    )


def _sort_words_by_frequency(names_df: DataFrame) -> DataFrame:
    """Sort the words of each name or slice by ascending document frequency."""
    words_df = names_df.withColumn("slice", xxhash64("words")).withColumn(
        "word", explode("words")
    )
    with_counts_df = lookup_join(
        words_df, words_df.groupBy("word").count(), ["word"], "inner"
    )
    by_frequency = sort_array(collect_set(struct("count", "word")))
    return with_counts_df.groupBy("id", "size", "slice").agg(
        by_frequency["word"].alias("words")
    )
