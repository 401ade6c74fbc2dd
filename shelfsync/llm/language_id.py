"""Nearest-centroid language identification, with rejection of texts that are far from every centroid.

Each text is an L2-normalized TF-IDF vector of hashed character n-grams. The vectors of each language are clustered
with spherical k-means, so a language can cover several scripts or registers. Cosine similarity depends on the
number of n-grams in a text, so rejection thresholds are calibrated per language and size bucket.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    octet_length,
    percentile,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from shelfsync.llm.corpus import broadcast_if_small, text_or_empty
from shelfsync.llm.sampling import in_sample
from shelfsync.llm.tasks import Batches, make_udf, iter_rows, map_batches, map_rows
from shelfsync.storage import materialize, scratch_scope

UNDETERMINED = "und"

_MAX_NGRAM_SIZE = 4
_CHARS_AT_ONCE = 1 << 18
_SPACE = np.uint32(ord(" "))
# Knuth's multiplicative hash constant for 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2_654_435_761)

_MIN_TEXTS_PER_SIZE = 10
_DEVIATIONS_BELOW_MEDIAN = 6


@lru_cache(maxsize=1)
def _case_folding_table() -> np.ndarray:
    """Build a lookup table that maps letters and marks to lowercase, and all other code points to a space."""
    chars = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 32
        for char in chars
    )
    return np.fromiter(folded, np.uint32)


def char_ngram_counts(text: str, hash_bits: int) -> np.ndarray:
    """Count hashed character 1- to 4-grams, collapsing each run of non-letters into one space."""
    counts = np.zeros(1 << hash_bits, np.float32)
    context = np.full(_MAX_NGRAM_SIZE - 1, _SPACE)
    for start in range(0, len(text) + 1, _CHARS_AT_ONCE):
        chunk = text[start : start + _CHARS_AT_ONCE] + " " * (
            start + _CHARS_AT_ONCE > len(text)
        )
        codes = np.append(
            context[-1],
            _case_folding_table().take(np.frombuffer(chunk.encode("utf-32-le"), "<u4")),
        )
        codes = np.append(
            context, codes[1:][(codes[1:] != _SPACE) | (codes[:-1] != _SPACE)]
        )
        ngrams = np.empty((_MAX_NGRAM_SIZE, len(codes) - len(context)), np.uint32)
        for lag in range(_MAX_NGRAM_SIZE):
            lagged_codes = codes[len(context) - lag : len(codes) - lag]
            ngrams[lag] = (
                lagged_codes ^ ngrams[lag - 1] if lag else lagged_codes
            ) * _HASH_MULTIPLIER
        counts += np.bincount(
            (ngrams >> (32 - hash_bits)).ravel(), minlength=len(counts)
        )
        context = codes[-len(context) :]
    return counts


def _tfidf_vector(text: str, idf: np.ndarray) -> np.ndarray:
    """Return the unit TF-IDF vector of a text, which must contain a letter. Square-root TF dampens frequent n-grams."""
    weights = np.sqrt(char_ngram_counts(text, len(idf).bit_length() - 1)) * idf
    return weights / np.sqrt(weights @ weights)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm `centroids`, their languages, and rejection thresholds (`floors`) per language and size bucket."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: dict[str, np.ndarray] = field(default_factory=dict)

    def nearest(self, text: str) -> tuple[int, float, int]:
        """Return the nearest centroid's index, its cosine similarity, and the text's size bucket.

        The size bucket is the bit length of the number of distinct n-grams.
        """
        vector = _tfidf_vector(text, self.idf)
        cosines = self.centroids @ vector
        return (
            int(cosines.argmax()),
            min(1.0, float(cosines.max())),
            int(np.count_nonzero(vector > 0)).bit_length(),
        )

    def judge(self, text: str) -> tuple[str, float, bool]:
        if not _has_letter(text):
            return UNDETERMINED, 0.0, True
        if not self.languages:
            return UNDETERMINED, 0.0, False
        centroid_idx, cosine, size_bucket = self.nearest(text)
        language = self.languages[centroid_idx]
        return (
            language,
            cosine,
            language in self.floors
            and bool(cosine < self.floors[language][size_bucket]),
        )

    def verdict(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct column with the predicted `lang`, its cosine similarity `score`, and a `rejected` flag.

        A text that is null or has no letters is labelled `und`, scored 0 and rejected. A rejected text with letters
        still gets its nearest language. A model with no languages labels all texts `und` and rejects only those
        without letters.
        """
        broadcast_model = spark.sparkContext.broadcast(self)
        result_type = "struct<lang: string, score: double, rejected: boolean>"
        return make_udf(
            spark, lambda text: broadcast_model.value.judge(text), result_type
        )(text_or_empty(text))


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows of `docs` that the model rejects, preserving all columns."""
    return docs.filter(~model.verdict(docs.sparkSession)["rejected"])


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 5_000,
    iterations: int = 4,
    hash_bits: int = 14,
    rejection_ratio: float = 0.5,
) -> LanguageModel:
    """Train on the rows that have a non-null `lang` and a `text` with at least one letter.

    Document frequencies and rejection thresholds use all such rows. Centroids are fitted to a sample of about
    `sample_per_language` rows per language. A text is rejected if its cosine similarity is below `rejection_ratio`
    times the median for its language and size bucket, and is also an outlier given that group's spread. Below half
    that cutoff it is always rejected. If no language has ten texts in one size bucket, no thresholds are learned.
    """
    labelled = docs.select("doc_id", "lang", "text").filter(
        "lang is not null and text is not null"
    )
    idf = _inverse_document_frequencies(labelled.select("text"), hash_bits)
    with scratch_scope():
        lang_counts = broadcast_if_small(
            materialize(labelled.groupBy("lang").count()), 64 + octet_length("lang")
        )
        sample = materialize(
            labelled.join(lang_counts, "lang")
            .filter(in_sample(sample_per_language / col("count"), "doc_id", "text"))
            .select(
                "text",
                "lang",
                pmod(xxhash64("text"), lit(centroids_per_language)).alias("cluster"),
            )
        )
        model = LanguageModel(idf, np.empty((0, len(idf)), np.float32), [])
        for _ in range(iterations):
            model = _update_centroids(sample, model)
    return (
        _calibrate(labelled.select("text", "lang"), model, rejection_ratio)
        if model.languages
        else model
    )


def _filter_rows_with_letters(rows: Iterator[tuple]) -> Iterator[tuple]:
    return (row for row in rows if _has_letter(row[0]))


def _inverse_document_frequencies(texts: DataFrame, hash_bits: int) -> np.ndarray:
    """Compute the smoothed IDF of each hashed n-gram. An extra, final counter tracks the total document count."""

    def count_doc_frequencies(batches: Batches) -> Iterator[Sequence]:
        doc_counts = np.zeros((1 << hash_bits) + 1, np.int32)
        for (text,) in _filter_rows_with_letters(iter_rows(batches)):
            doc_counts[:-1] += char_ngram_counts(text, hash_bits) > 0
            doc_counts[-1] += 1
        yield np.flatnonzero(doc_counts), doc_counts[doc_counts > 0]

    totals = (
        map_batches(texts, count_doc_frequencies, "gram int, texts long")
        .groupBy("gram")
        .agg(F.sum("texts"))
        .toArrow()
    )
    frequencies = np.zeros((1 << hash_bits) + 1)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _update_centroids(sample: DataFrame, model: LanguageModel) -> LanguageModel:
    """Run one k-means iteration per language. The first iteration uses each text's random `cluster` assignment."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)

    def sum_cluster_vectors(batches: Batches) -> Iterator[Sequence]:
        current = broadcast_model.value
        lang_centroids = {
            lang: current.centroids[np.array(current.languages) == lang]
            for lang in set(current.languages)
        }
        sums = defaultdict(lambda: np.zeros(len(current.idf), np.float32))
        for text, lang, cluster in _filter_rows_with_letters(iter_rows(batches)):
            vector = _tfidf_vector(text, current.idf)
            sums[
                lang,
                (
                    int((lang_centroids[lang] @ vector).argmax())
                    if lang_centroids
                    else cluster
                ),
            ] += vector
        for (lang, cluster), total in sums.items():
            yield [lang], [cluster], [total]

    partial_sums = map_batches(
        sample, sum_cluster_vectors, "lang string, cluster int, total array<float>"
    )
    exploded = partial_sums.select(
        "lang", "cluster", posexplode("total").alias("gram", "weight")
    ).filter("weight > 0")
    totals = exploded.groupBy("lang", "cluster", "gram").agg(
        F.sum("weight").cast("float").alias("weight")
    )
    sparse_vectors = totals.groupBy("lang", "cluster").agg(
        collect_list(struct("gram", "weight")).alias("cells")
    )
    clusters = sparse_vectors.toArrow().sort_by(
        [("lang", "ascending"), ("cluster", "ascending")]
    )
    broadcast_model.destroy()
    centroids = np.zeros((len(clusters), len(model.idf)), np.float32)
    for centroid, entries in zip(centroids, clusters["cells"]):
        ngrams, weights = (column.to_numpy() for column in entries.values.flatten())
        centroid[ngrams] = weights / np.linalg.norm(weights)
    return replace(model, centroids=centroids, languages=clusters["lang"].to_pylist())


def _calibrate(
    labelled: DataFrame, model: LanguageModel, rejection_ratio: float
) -> LanguageModel:
    """Learn rejection thresholds and prune centroids that mostly match texts of other languages.

    Such centroids form around mislabelled texts. Each language keeps at least its best-scoring centroid.
    """
    broadcast_model = labelled.sparkSession.sparkContext.broadcast(model)

    def score_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, lang in _filter_rows_with_letters(rows):
            centroid_idx, cosine, size_bucket = broadcast_model.value.nearest(text)
            yield centroid_idx, lang, lang == broadcast_model.value.languages[
                centroid_idx
            ], size_bucket, round(cosine, 3)

    scored = map_rows(
        labelled,
        score_rows,
        "centroid int, lang string, is_right boolean, size int, cosine double",
    )
    with scratch_scope():
        score_counts = materialize(scored.groupBy(*scored.columns).count())
        net_correct = np.zeros(len(model.languages))
        for centroid_idx, is_correct, num_texts in (
            score_counts.groupBy("centroid", "is_right").sum("count").collect()
        ):
            net_correct[centroid_idx] += num_texts if is_correct else -num_texts
        thresholds = _compute_rejection_thresholds(
            score_counts.filter("is_right"), model, rejection_ratio
        )
    broadcast_model.destroy()
    languages = np.array(model.languages)
    keep_mask = [
        score >= min(0, net_correct[languages == lang].max())
        for lang, score in zip(languages, net_correct)
    ]
    return LanguageModel(
        model.idf, model.centroids[keep_mask], languages[keep_mask].tolist(), thresholds
    )


def _compute_rejection_thresholds(
    score_counts: DataFrame, model: LanguageModel, rejection_ratio: float
) -> dict[str, np.ndarray]:
    """Compute a positive cosine similarity threshold for each language and size bucket.

    A bucket with too few texts falls back to the next smaller one. If there is none, the next larger bucket's lower
    bound is scaled down, since a short text's similarity grows with the square root of its n-gram count. A language
    with too few texts in every bucket uses the minimum of the other languages' lower bounds.
    """
    quantiles = percentile("cosine", [0.16, 0.5], col("count"))
    bucket_stats = score_counts.groupBy("lang", "size").agg(F.sum("count"), quantiles)
    size_buckets = np.arange(len(model.idf).bit_length() + 1)
    thresholds = {}
    lower_bounds = {}
    for lang, size_bucket, num_texts, (p16, median) in sorted(bucket_stats.collect()):
        if num_texts >= _MIN_TEXTS_PER_SIZE:
            lower = rejection_ratio * median / 2
            upper = rejection_ratio * median
            if lang not in thresholds:
                lower_bounds[lang] = lower * np.sqrt(
                    2.0 ** (size_buckets - size_bucket)
                )
                thresholds[lang] = lower_bounds[lang].copy()
            lower_bounds[lang][size_bucket:] = lower
            thresholds[lang][size_bucket:] = np.clip(
                median - _DEVIATIONS_BELOW_MEDIAN * (median - p16), lower, upper
            )
    if not thresholds:
        return {}
    return (
        dict.fromkeys(model.languages, np.min(list(lower_bounds.values()), axis=0))
        | thresholds
    )
