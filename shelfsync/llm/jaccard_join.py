"""Self-join a corpus on the Jaccard similarity of word shingles.

Documents with identical shingles are deduplicated into one set. `chosen_path` generates candidate pairs and `tiles`
verifies them exactly, so there are no false positives. A *class* is a connected component of linked documents.

Spark greatly underestimates the in-memory size of materialized ids and sketches. A DataFrame that grows with the
corpus is therefore broadcast only after its size has been measured, and otherwise uses a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
)
from xxhash import xxh3_128_digest

from shelfsync.llm.chosen_path import JoinSettings, find_leaf_buckets
from shelfsync.llm.corpus import (
    ROW_KEY,
    broadcast_if_small,
    id_sort_key,
    filter_kept_rows,
    select_keyed_texts,
)
from shelfsync.llm.shingles import pack_probe, shingle_set, minhash_sketch
from shelfsync.llm.tasks import map_rows
from shelfsync.llm.tiles import find_verified_links
from shelfsync.operators.graphs import connected_components
from shelfsync.operators.keyed import lookup_join
from shelfsync.storage import ScratchFolder, materialize, materialize_all, scratch_scope


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Return each row key with its `repeats`, `class_id`, `class_size` and `n_links`, marking one per class as `kept`.

    `n_links` counts the other rows that meet the similarity threshold, including exact duplicates. `class_id` is
    the smallest `doc_id` in the class, nulls last. A text shorter than one shingle matches only texts with the same
    words, a text without words matches only identical text, and null equals empty. Use
    `corpus.expand_results_per_row` to get one row per input row.
    """
    # Jaccard distance is a metric, so sets within half the allowed distance of a leader are linked to each other.
    return _cluster_documents(
        docs, settings, core_similarity=(1 + settings.threshold) / 2
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `jaccard_join` class, preserving all columns."""
    # Link counts are not needed here, and all sets linked to a leader already belong to the same class.
    return filter_kept_rows(
        docs, _cluster_documents(docs, settings, core_similarity=settings.threshold)
    )


def _cluster_documents(
    docs: DataFrame, settings: JoinSettings, core_similarity: float
) -> DataFrame:
    texts = select_keyed_texts(docs)
    output_folder = ScratchFolder(docs.sparkSession)
    with scratch_scope():
        sketches = materialize(_sketch_rows(texts, settings.shingle_words))
        keys = sketches.groupBy(*ROW_KEY, "set_hash").agg(count("*").alias("repeats"))
        keys, sets = materialize_all(keys, _distinct_shingle_sets(sketches))
        deduped_texts = filter_kept_rows(texts, keys.withColumn("kept", lit(True)))
        links = find_verified_links(
            deduped_texts,
            sets,
            find_leaf_buckets(sets, settings),
            settings,
            core_similarity,
        )
        results = lookup_join(
            keys, _cluster_sets(sets, links).hint("merge"), ["set_hash"], "inner"
        ).select(
            *ROW_KEY,
            "repeats",
            col("keeper.doc_id").alias("class_id"),
            "class_size",
            "n_links",
            (id_sort_key(*ROW_KEY) == col("keeper")).alias("kept"),
        )
        return output_folder.store(results)


def _sketch_rows(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_sketches(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, text in rows:
            shingles = shingle_set(text, shingle_words)
            sketch = minhash_sketch(shingles)
            yield *key, xxh3_128_digest(shingles), len(shingles), sketch, pack_probe(
                sketch
            )

    schema = "doc_id long, text_tag long, set_hash binary, size long, sketch array<short>, probe binary"
    return map_rows(texts, compute_sketches, schema)


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct set with its `copies` and smallest row key. `set_id` is stable only once materialized."""
    min_key = F.min(id_sort_key(*ROW_KEY))
    sets = sketches.groupBy("set_hash").agg(
        count("*").alias("copies"),
        *(min_key[name].alias(name) for name in ROW_KEY),
        *(any_value(name).alias(name) for name in ("size", "sketch", "probe")),
    )
    return sets.withColumn("set_id", monotonically_increasing_id())


def _cluster_sets(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each `set_hash` with its `n_links`, its `class_size`, and its class's smallest row key as `keeper`."""
    components = connected_components(
        links.select(col("set_id").alias("a"), col("partner").alias("b"))
    )
    members = (
        sets.join(
            broadcast_if_small(components, 128).toDF("set_id", "root"), "set_id", "left"
        )
        .join(
            broadcast_if_small(links, 128)
            .groupBy("set_id")
            .agg(F.sum("links").alias("links")),
            "set_id",
            "left",
        )
        .select(
            "set_hash",
            "copies",
            id_sort_key(*ROW_KEY).alias("first"),
            coalesce("root", "set_id").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    classes = members.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
    )
    return lookup_join(members, classes.hint("merge"), ["root"], "inner")
