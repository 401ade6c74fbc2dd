"""Quality classifier: logistic regression on hashed word n-grams, trained with Follow the Regularized Leader (FTRL).

The updates are FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). In each epoch
every task trains on its own partition from the same initial state, and Spark averages the updates (McDonald et
al., "Distributed Training Strategies for the Structured Perceptron", 2010). Feature hashing fixes the model size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, xxhash64

from shelfsync.llm.corpus import broadcast_if_small, select_texts, text_or_empty
from shelfsync.llm.hashing import (
    hash_values,
    ngram_hashes,
    split_symbols,
    split_words,
    unique_counts,
)
from shelfsync.llm.sampling import in_sample
from shelfsync.llm.tasks import make_udf, map_rows
from shelfsync.storage import materialize, scratch_scope

_EXAMPLES_PER_TASK = 5_000
_SHAPE_FEATURE_VALUE = 0.6
_STATE_BLOCKS = 64
_FLOAT16_MAX = float(np.finfo(np.float16).max)


@dataclass(frozen=True)
class Features:
    """Feature hasher that maps word n-grams (n up to `longest`) and punctuation runs to `bits`-bit indexes."""

    longest: int = 2
    bits: int = 20

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse feature vector of the full text as unique indexes and their values.

        An n-gram's value is the square root of its relative frequency, which normalizes for text length. The
        intercept and the features for text length and repetitiveness are hashed into the same space.
        """
        word_hashes = hash_values(split_words(text))
        ngrams_by_order = [
            self._indexes(ngram_hashes(word_hashes, n))
            for n in range(1, self.longest + 1)
        ]
        terms = np.concatenate(
            [*ngrams_by_order, self._indexes(hash_values(split_symbols(text)))]
        )
        shape_features = [b" intercept", b" length %d" % len(word_hashes).bit_length()]
        for i, ngrams in enumerate(ngrams_by_order):
            shape_features.append(
                b" variety %d %d"
                % (i, 10 * len(unique_counts(ngrams)[0]) // max(1, len(ngrams)))
            )
        shape_indexes = self._indexes(hash_values(shape_features))
        indexes, counts = unique_counts(np.append(terms, shape_indexes))
        values = np.sqrt(counts / max(1, len(terms)))
        values[np.searchsorted(indexes, shape_indexes)] = _SHAPE_FEATURE_VALUE
        return indexes, values

    def _indexes(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.bits)).astype(np.int32)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with L1 and L2 regularization.

    The per-feature learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.
    """

    alpha: float = 4.0
    beta: float = 0.5
    l1: float = 0.1
    l2: float = 0.01

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss. They are exactly 0 where `|z| <= l1`."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, indexes: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update `state` in place with one example. Row 0 is the `z` accumulator, row 1 the squared gradient sums."""
        z = state[0, indexes]
        grad_sq_sum = state[1, indexes]
        weights = self.weights(z, grad_sq_sum)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_grad_sq_sum = grad_sq_sum + gradient**2
        state[0, indexes] = (
            z
            + gradient
            - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.alpha * weights
        )
        state[1, indexes] = new_grad_sq_sum


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature."""

    features: Features
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for the full text. Null is scored as empty; untrained models give 0.5."""
        features = self.features
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        def predict_proba(text: str) -> float:
            indexes, values = features.of(text)
            return _sigmoid(broadcast_weights.value[indexes] @ values)

        return make_udf(spark, predict_proba, "double")(text_or_empty(text))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    epochs: int = 3,
    features: Features = Features(),
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a model on `docs` joined by `doc_id` to `labels`, where `label` is 0 or 1.

    If more than `max_examples` ids are labelled, about that many are sampled by hashing the id. Null ids and null
    labels are ignored, multiple labels for an id are averaged, and rows are deduplicated. The weights depend
    slightly on how the examples are partitioned, but not on task retries.
    """
    state = np.zeros((2, 1 << features.bits), np.float32)
    with scratch_scope():
        examples = _shuffled_examples(docs, labels, max_examples)
        for _ in range(epochs):
            state += _compute_mean_update(examples, state, features, optimizer)
    return QualityModel(features, optimizer.weights(*state))


def _shuffled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", "label").dropna()
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(
            avg(col("label").cast("double")).alias("label")
        )
    )
    num_labels = max(1, valid_labels.count())
    sampled_labels = broadcast_if_small(
        valid_labels.filter(in_sample(lit(max_examples / num_labels), "doc_id")), 48
    )
    num_partitions = math.ceil(min(num_labels, max_examples) / _EXAMPLES_PER_TASK)
    examples = (
        select_texts(docs)
        .join(sampled_labels, "doc_id")
        .withColumn("turn", xxhash64("doc_id", "text"))
    )
    shuffled = (
        examples.dropDuplicates(["turn"])
        .coalesce(num_partitions)
        .sortWithinPartitions("turn")
    )
    return materialize(shuffled.select("text", "label"))


def _compute_mean_update(
    examples: DataFrame, state: np.ndarray, features: Features, optimizer: Ftrl
) -> np.ndarray:
    """Run one epoch and return the mean state delta across tasks, weighted by example count.

    Each task updates most features, so it emits its delta as dense blocks. Half precision is sufficient for these.
    """
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        local_state = broadcast_state.value.copy()
        num_examples = 0
        for num_examples, (text, label) in enumerate(rows, 1):
            optimizer.learn(local_state, *features.of(text), label)
        delta = np.clip(
            local_state - broadcast_state.value, -_FLOAT16_MAX, _FLOAT16_MAX
        ).astype(np.float16)
        for block_idx, block in enumerate(
            np.array_split(delta.ravel(), _STATE_BLOCKS) if num_examples else ()
        ):
            yield block_idx, num_examples, block.tobytes()

    def average_deltas(blocks: pa.Table) -> pa.Table:
        deltas = np.array(
            [
                np.frombuffer(block, np.float16)
                for block in blocks["change"].to_pylist()
            ],
            np.float32,
        )
        mean = np.average(deltas, axis=0, weights=blocks["examples"].to_numpy()).astype(
            np.float32
        )
        return pa.table({"block": blocks["block"][:1], "change": [mean.tobytes()]})

    deltas = map_rows(
        examples, train_partition, "block int, examples long, change binary"
    )
    mean_deltas = (
        deltas.groupBy("block")
        .applyInArrow(average_deltas, "block int, change binary")
        .collect()
    )
    broadcast_state.destroy()
    if not mean_deltas:
        return np.zeros_like(state)
    return np.frombuffer(
        b"".join(delta for _, delta in sorted(mean_deltas)), np.float32
    ).reshape(state.shape)


def _sigmoid(logit: float) -> float:
    return 0.5 + 0.5 * math.tanh(logit / 2)
