"""Predict whether two listings are the same product, using a classifier trained on labelled pairs.

All features are symmetric and case-insensitive. IDs are not used as features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    array_size,
    coalesce,
    col,
    exists,
    greatest,
    least,
    levenshtein,
    lit,
    log1p,
    lower,
    struct,
    substring_index,
    trim,
    try_divide,
    upper,
    when,
)

from shelfsync.functions.barcodes import gtin
from shelfsync.functions.text import null_if_empty
from shelfsync.learning.classifier import Prediction, fit_probability, evaluate_model
from shelfsync.storage import materialize

# Labelled pairs whose ID is divisible by this value are held out for testing.
_HOLDOUT_MODULUS = 5


def _select_pair_side(products: DataFrame, side: str) -> DataFrame:
    words = F.split(upper(lower(coalesce("product_name", lit("")))), r"[\s\p{Z}]+")
    barcode = upper(trim("barcode"))
    listing = struct(
        array_remove(array_distinct(words), "").alias("words"),
        gtin(col("barcode")).alias("gtin"),
        when(barcode.rlike("[1-9]"), barcode).alias("code"),
        null_if_empty(substring_index("image_url", "/", -1)).alias("image"),
        when(col("stock") > 0, col("stock")).alias("stock"),
    )
    join_keys = (
        col(name).alias(f"{side}_{name}") for name in ("store_id", "platform_id")
    )
    return products.select(*join_keys, listing.alias(side))


def _unmatched_words(words: Column, other_words: Column) -> Column:
    """Return the words missing from `other_words`, allowing an edit distance of 1 except in sizes and model codes."""

    def is_unmatched(word: Column) -> Column:
        has_fuzzy_match = exists(
            other_words, lambda other: levenshtein(word, other, 1) >= 0
        )
        return ~(word.rlike(r"\A\p{L}{4,}\z") & has_fuzzy_match)

    return F.filter(array_except(words, other_words), is_unmatched)


def _build_features() -> dict[str, Column]:
    left, right = col("left"), col("right")
    unmatched_counts = [array_size("left_stray"), array_size("right_stray")]
    word_counts = [array_size(left["words"]), array_size(right["words"])]
    both_have_names = (word_counts[0] > 0) & (word_counts[1] > 0)
    has_unmatched_number = [
        exists(side, lambda word: word.rlike("[0-9]"))
        for side in ("left_stray", "right_stray")
    ]
    name_features = {
        "named": both_have_names,
        "shared_words": 1
        - try_divide(
            unmatched_counts[0] + unmatched_counts[1], word_counts[0] + word_counts[1]
        ),
        "both_have_strays": least(*unmatched_counts) > 0,
        "fewer_strays": log1p(least(*unmatched_counts)),
        "more_strays": log1p(greatest(*unmatched_counts)),
        "numbers_conflict": has_unmatched_number[0] & has_unmatched_number[1],
        "number_missing": has_unmatched_number[0] | has_unmatched_number[1],
    }
    features = {
        **{name: when(both_have_names, value) for name, value in name_features.items()},
        **{
            f"same_{field}": left[field] == right[field]
            for field in ("gtin", "code", "image", "stock")
        },
        "other_gtin": left["gtin"] != right["gtin"],
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


def score_pairs(pairs: DataFrame, products: DataFrame) -> Prediction:
    """Predict the probability that each pair is the same product, using a model fitted on the `train` split only."""
    label = col("same_product")
    split = (
        when(label.isNull(), "unlabeled")
        .when(col("pair_id") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    features = _build_features()
    examples = materialize(
        pairs.join(
            _select_pair_side(products, "left"),
            ["left_store_id", "left_platform_id"],
            "left",
        )
        .join(
            _select_pair_side(products, "right"),
            ["right_store_id", "right_platform_id"],
            "left",
        )
        .withColumn(
            "left_stray", _unmatched_words(col("left.words"), col("right.words"))
        )
        .withColumn(
            "right_stray", _unmatched_words(col("right.words"), col("left.words"))
        )
        .withColumns({**features, "split": split, "label": label})
        .select("pair_id", "split", "label", *features)
    )
    scored = examples.withColumn(
        "score", fit_probability(examples.filter("split = 'train'"), list(features))
    )
    return Prediction(
        scored.select("pair_id", "split", "score"),
        evaluate_model(scored.filter("split = 'test'")),
    )
