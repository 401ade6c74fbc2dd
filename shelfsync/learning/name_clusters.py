"""Cluster products into categories using only their names.

Names in the same category often share no words (e.g. "wok" and "kettle"), but their words occur in similar contexts.
Each word vector is initialized randomly and repeatedly updated to the mean of the names containing the word. The
dominant components then separate groups of words (Lin and Cohen, "Power Iteration Clustering", 2010). Each name is
embedded as the normalized mean of its word vectors, and the embeddings are clustered with k-means.

The full vocabulary is used, and its vectors stay in DataFrames. Only a dimensions x dimensions matrix is collected.
Names are hash-partitioned into blocks of bounded size, so an iteration shuffles a vector once per block, not per name.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    lower,
    pmod,
    row_number,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
)

from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import lookup_join
from shelfsync.storage import ScratchFolder, materialize, scratch_scope

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Match alphabetic tokens only, which excludes sizes and model codes.
_WORD_PATTERN = r"\A[\p{L}\p{M}]+\z"

_LABEL_WORDS = 4
_POWER_ITERATIONS = 7

# Double the dimensions while (smallest / second-largest eigenvalue) or (clusters / dimensions) exceeds the threshold.
_INITIAL_DIMENSIONS = 32
_SATURATION_THRESHOLD = 0.75

# Approximate number of vector coordinates per block, assuming no word repeats within the block.
_BLOCK_COORDINATES = 1 << 24


def cluster_names(
    products: DataFrame, num_clusters: int | None = None, seed: int = 0
) -> DataFrame:
    """Assign each product a `cluster_id` and a `cluster_label` made of the cluster's most representative words.

    Both are null only if the product name has no words. `num_clusters` is estimated unless given. Names are
    deduplicated by word set, so a very frequent name neither becomes a hot key nor forms its own cluster.
    """
    tokens = split(lower(coalesce("product_name", lit(""))), _WORD_SEPARATOR_PATTERN)
    words = sort_array(
        array_distinct(F.filter(tokens, lambda token: token.rlike(_WORD_PATTERN)))
    )
    columns = ["platform_id", "store_id", "product_name"]
    tokenized = materialize(
        products.select(*columns, words.alias("words")).withColumn(
            "name", xxhash64("words")
        )
    )
    result_folder = ScratchFolder(products.sparkSession)
    with scratch_scope():
        names = tokenized.select("name", "words").distinct()
        name_words = materialize(
            names.select(
                "name", size("words").alias("size"), explode("words").alias("word")
            )
        )
        assignments = result_folder.store(
            _assign_clusters(name_words, num_clusters, seed)
        )
    return lookup_join(tokenized, assignments, ["name"]).select(
        *columns, "cluster_id", "cluster_label"
    )


def _assign_clusters(
    name_words: DataFrame, num_clusters: int | None, seed: int
) -> DataFrame:
    """Assign each `name` to a cluster, given one row per (`name`, `word`) with the name's word count in `size`."""
    words = materialize(
        name_words.groupBy("word").agg(
            count("*").alias("uses"), F.sum(1 / col("size")).alias("share")
        )
    )
    mean_frequency, num_names = words.agg(avg("uses"), F.sum("share")).first()
    if not num_names:
        return name_words.select(
            "name", lit(0).alias("cluster_id"), lit("").alias("cluster_label")
        )
    # Regularize with the mean frequency so that small cliques of rare words do not dominate any dimension.
    word_weights = words.select("word", (col("uses") + mean_frequency).alias("weight"))
    dimensions = max(_INITIAL_DIMENSIONS, 2 * (num_clusters or 0))
    while True:
        vectors, eigvals, components = _embed_words(
            name_words, word_weights, dimensions, seed
        )
        estimated_k = (
            int(np.argmax(-np.diff(eigvals[1:]))) + 2 if len(eigvals) > 2 else 2
        )
        is_saturated = (
            len(eigvals) == dimensions
            and max(eigvals[-1] / eigvals[1], estimated_k / dimensions)
            > _SATURATION_THRESHOLD
        )
        # Stop past sqrt(num_names) dimensions, where there would be more clusters than names per cluster.
        if num_clusters or not is_saturated or dimensions**2 > num_names:
            break
        dimensions *= 2
    k = num_clusters or estimated_k
    embeddings = materialize(_embed_names(name_words, vectors, components[:, :k]))
    model = KMeans(
        k=k, seed=seed, maxIter=15, tol=0.01, predictionCol="cluster_id"
    ).fit(embeddings)
    assignments = materialize(model.transform(embeddings).select("name", "cluster_id"))
    return lookup_join(
        assignments,
        _label_clusters(name_words.join(assignments, "name"), words),
        ["cluster_id"],
    )


def _coordinate_columns(vectors: DataFrame) -> list[str]:
    return [column for column in vectors.columns if column.startswith("x")]


def _embed_words(
    name_words: DataFrame, words: DataFrame, dimensions: int, seed: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Run power iteration and return the word vectors, eigenvalues and components, largest eigenvalue first.

    Each eigenvalue is a component's scale factor per iteration, estimated from the last two second-moment matrices.
    """
    init_exprs = (
        f"xxhash64(word, {seed}, {index}) / pow(2, 63) AS x{index}"
        for index in range(dimensions)
    )
    num_blocks = math.ceil(name_words.count() * dimensions / _BLOCK_COORDINATES)
    partitioned = name_words.select(
        pmod("name", lit(num_blocks)).alias("block"), "name", "word"
    )
    vectors = (
        partitioned.groupBy("word")
        .agg(collect_set("block").alias("blocks"))
        .selectExpr("*", *init_exprs)
    )
    for _ in range(_POWER_ITERATIONS - 1):
        vectors = _propagate_vectors(partitioned, words, vectors)
    vectors = materialize(vectors)
    final_vectors = materialize(
        _propagate_vectors(partitioned, words, vectors).drop("blocks")
    )
    previous_moments = _second_moments(vectors)
    final_moments = _second_moments(final_vectors)
    moment_eigvals, moment_eigvecs = np.linalg.eigh(previous_moments)
    is_nonzero = moment_eigvals > 1e-12 * moment_eigvals[-1]
    whitening = moment_eigvecs[:, is_nonzero] / np.sqrt(moment_eigvals[is_nonzero])
    squared_eigvals, rotation = np.linalg.eigh(whitening.T @ final_moments @ whitening)
    return (
        final_vectors,
        np.sqrt(np.abs(squared_eigvals[::-1])),
        (whitening @ rotation)[:, ::-1],
    )


def _propagate_vectors(
    name_words: DataFrame, words: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Run one power iteration step. A word's contribution to itself is halved so that rare words do not stand out.

    Each vector is replicated to the `blocks` containing its word, and each block returns a partial sum over its names.
    """
    vector_columns = _coordinate_columns(vectors)

    def sum_block(block_words: pa.Table, block_vectors: pa.Table) -> pa.Table:
        word_index = (
            pc.index_in(block_words["word"], block_vectors["word"])
            .to_numpy()
            .astype(np.intp)
        )
        _, name_index, name_lengths = np.unique(
            block_words["name"].to_numpy(), return_inverse=True, return_counts=True
        )
        self_weights = np.bincount(word_index, 1 / name_lengths[name_index])
        sums = {}
        for column in vector_columns:
            values = block_vectors[column].to_numpy()
            name_means = np.bincount(name_index, values[word_index]) / name_lengths
            sums[column] = (
                np.bincount(word_index, name_means[name_index])
                - self_weights / 2 * values
            )
        return pa.table(
            {"block": block_vectors["block"], "word": block_vectors["word"], **sums}
        )

    # Re-alias the columns with toDF, since Spark confuses columns that share lineage on both sides of a cogroup.
    replicas = vectors.select(explode("blocks"), "word", *vector_columns).toDF(
        "block", "word", *vector_columns
    )
    partials = (
        name_words.groupBy("block")
        .cogroup(replicas.groupBy("block"))
        .applyInArrow(sum_block, replicas.schema.toNullable())
    )
    sums = (
        expr(f"sum({column}) / max(weight) AS {column}") for column in vector_columns
    )
    by_word = union_all([words, partials]).groupBy("word")
    return by_word.agg(
        collect_list("block").alias("blocks"), F.max("weight").alias("weight"), *sums
    )


def _second_moments(vectors: DataFrame) -> np.ndarray:
    """Compute the second-moment matrix: the weighted sum of the outer products of the word vectors."""
    vector_columns = _coordinate_columns(vectors)

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([batch[column].to_numpy() for column in vector_columns])
            moments = ((values * batch["weight"].to_numpy()) @ values.T).ravel()
            yield pa.record_batch({"cell": np.arange(len(moments)), "moment": moments})

    partials = vectors.select("weight", *vector_columns).mapInArrow(
        compute_moments, "cell long, moment double"
    )
    summed = partials.groupBy("cell").sum("moment").toArrow().sort_by("cell")
    return summed[1].to_numpy().reshape(len(vector_columns), len(vector_columns))


def _embed_names(
    name_words: DataFrame, vectors: DataFrame, components: np.ndarray
) -> DataFrame:
    """Embed each name as a unit vector in `features`. Word vectors are projected first to reduce shuffle size."""
    vector_columns = _coordinate_columns(vectors)
    output_columns = vector_columns[: components.shape[1]]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = components.T @ np.array(
                [batch[column].to_numpy() for column in vector_columns]
            )
            yield pa.record_batch(
                {"word": batch["word"], **dict(zip(output_columns, coordinates))}
            )

    projected = vectors.select("word", *vector_columns).mapInArrow(
        project, vectors.select("word", *output_columns).schema
    )
    summed = (
        name_words.join(projected, "word")
        .groupBy("name")
        .agg(array_to_vector(array(*map(F.sum, output_columns))).alias("point"))
    )
    return (
        Normalizer(inputCol="point", outputCol="features")
        .transform(summed)
        .drop("point")
    )


def _label_clusters(cluster_words: DataFrame, words: DataFrame) -> DataFrame:
    """Label each cluster with the words that are frequent in it and rare in other clusters."""
    counts = cluster_words.groupBy("cluster_id", "word").count()
    relevance = col("count") * F.pow(col("count") / col("uses"), 2)
    rank = row_number().over(
        Window.partitionBy("cluster_id").orderBy(relevance.desc(), "word")
    )
    top_words = (
        counts.join(words, "word")
        .withColumn("rank", rank)
        .filter(col("rank") <= _LABEL_WORDS)
    )
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words.groupBy("cluster_id").agg(
        array_join(sorted_words, " ").alias("cluster_label")
    )
