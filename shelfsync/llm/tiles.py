"""Exact similarity verification of sets that share a bucket, without materializing a row per pair.

Colliding sets are grouped into *families*, which are split into size-bounded *blocks*. A *tile* is a pair of blocks,
or a block paired with itself. A set is assigned to a tile (a row in `seats`) if it has a candidate in the other block.
Each pair of sets belongs to only one tile, however many buckets it shares, so a tile can count its links and emit a
spanning forest instead of the full edge list.

A family's *core* contains the dense-bucket members that are similar enough to its leader to skip pairwise comparison.
This keeps the run time linear for very large groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfsync.llm.chosen_path import JoinSettings
from shelfsync.llm.corpus import (
    ROW_KEY,
    broadcast_if_small,
    get_shuffle_partitions,
    join_stored,
)
from shelfsync.llm.shingles import (
    SKETCH_SIZE,
    probe_hamming_distances,
    shingle_set,
    jaccard_similarities,
)
from shelfsync.llm.tasks import Batches, map_batches, map_rows
from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import lookup_join
from shelfsync.storage import materialize

_NO_CORE = -1
_PROBE_BYTES = SKETCH_SIZE // 4
_PROBE_PAIR_BATCH_SIZE = 1 << 18
# Memory per member across all the broadcasts that the tile assignment query holds at once.
_MEMBER_BYTES = 512


def find_verified_links(
    texts: DataFrame,
    sets: DataFrame,
    leaves: DataFrame,
    settings: JoinSettings,
    core_similarity: float,
) -> DataFrame:
    """Return rows of `set_id`, a `partner` in the same cluster, and the number of `links` to other sets' documents.

    A set may have several rows, whose link counts are additive. A set joins a core if its similarity to the leader is
    at least `core_similarity`, and then counts as linked to the entire core. `texts` must have one row per row key.
    """
    members = leaves.groupBy("set_id").agg(
        F.min("leader").alias("family"), F.max("dense").alias("dense")
    )
    set_metadata = sets.select("set_id", *ROW_KEY, "copies", "size", "probe")
    members = materialize(members.join(set_metadata.hint("merge"), "set_id"))
    members = members.withColumn("core", lit(_NO_CORE).cast("bigint"))
    has_dense = not members.filter("dense").isEmpty()
    if has_dense:
        members = _with_cores(members, texts, sets, settings, core_similarity)
    members = materialize(_with_blocks(members, settings))
    member_lookup = broadcast_if_small(members, _MEMBER_BYTES)
    candidates = [
        _small_bucket_candidates(leaves.filter("not dense"), member_lookup, settings)
    ]
    if has_dense:
        candidates.append(
            _dense_bucket_candidates(leaves.filter("dense"), member_lookup)
        )
    assignments = union_all(candidates).distinct().join(member_lookup, "set_id")
    assignments = assignments.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    tile_links = _compare(
        assignments.withColumn("side", col("block") != col("low")),
        texts,
        settings,
        settings.threshold,
    )
    core_links = members.filter(col("core") != _NO_CORE).select(
        "set_id",
        col("core").alias("partner"),
        (col("part_copies") - col("copies")).alias("links"),
    )
    return materialize(tile_links.drop("side").unionByName(core_links))


def _with_blocks(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Hash-partition each `part` (a family's core or its non-core members) into blocks."""
    with_parts = members.withColumn(
        "part", 2 * col("family") + (col("core") != _NO_CORE).cast("bigint")
    )
    n_blocks = ceil(
        greatest(
            count("*") / settings.block_sets, F.sum("size") / settings.block_shingles
        )
    )
    totals = with_parts.groupBy("part").agg(
        n_blocks.alias("blocks"), F.sum("copies").alias("part_copies")
    )
    block = xxhash64("part", pmod(xxhash64("set_id"), "blocks"))
    return lookup_join(
        with_parts, broadcast_if_small(materialize(totals), 128), ["part"], "inner"
    ).withColumn("block", block)


def _with_cores(
    members: DataFrame,
    texts: DataFrame,
    sets: DataFrame,
    settings: JoinSettings,
    core_similarity: float,
) -> DataFrame:
    """Assign cores by comparing dense-bucket members with their leader, which is replicated for each block."""
    dense = _with_blocks(members.filter("dense"), settings)
    leaders = materialize(
        dense.select(col("family").alias("set_id"), "block", "core").distinct()
    )
    leaders = lookup_join(
        broadcast_if_small(leaders, 128),
        sets.select("set_id", *ROW_KEY, "copies"),
        ["set_id"],
        "inner",
    )
    assignments = union_all(
        [dense.withColumn("side", lit(False)), leaders.withColumn("side", lit(True))]
    )
    assignments = assignments.withColumns(
        {"low": col("block"), "high": bitwise_not("block")}
    )
    matches = materialize(
        _compare(assignments, texts, settings, core_similarity)
        .filter("not side")
        .select("set_id", "side")
    )
    core = when(isnotnull("side"), col("family")).otherwise(_NO_CORE)
    return (
        members.join(broadcast_if_small(matches, 128), "set_id", "left")
        .withColumn("core", core)
        .drop("side")
    )


def _small_bucket_candidates(
    leaves: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compare all probe pairs per small bucket and return each `set_id` with its candidates' blocks as `other`."""
    max_distance = settings.most_probe_differences()

    def find_candidates(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            yield from _candidate_blocks(batch["members"], max_distance)

    sorted_members = sort_array(
        collect_list(struct("block", "set_id", "core", "probe"))
    )
    buckets = (
        leaves.select("path", "set_id")
        .join(members, "set_id")
        .groupBy("path")
        .agg(sorted_members.alias("members"))
    )
    return map_batches(
        buckets.select("members"), find_candidates, "set_id long, other long"
    )


def _candidate_blocks(buckets: pa.ListArray, max_distance: int) -> Iterator[Sequence]:
    """Search equal-sized buckets in batches. Members are sorted by block, so duplicate candidates are adjacent."""
    *id_columns, probes = buckets.flatten().flatten()
    blocks, set_ids, cores = (column.to_numpy() for column in id_columns)
    probes = np.frombuffer(
        b"".join(probes.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(-1, _PROBE_BYTES)
    sizes = buckets.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        rows = starts[sizes == size, None] + np.arange(size)
        batch_size = max(1, _PROBE_PAIR_BATCH_SIZE // size**2)
        for batch in (
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        ):
            # Treat members of the same core as one set, so they are not candidates for each other.
            group_ids = np.where(cores[batch] == _NO_CORE, ~batch, cores[batch])
            is_similar = probe_hamming_distances(probes[batch]) <= max_distance
            bucket, left, right = np.nonzero(
                is_similar & (group_ids[:, :, None] != group_ids[:, None, :])
            )
            candidates = np.array(
                [set_ids[batch[bucket, left]], blocks[batch[bucket, right]]]
            )
            if candidates.size:
                yield candidates[
                    :,
                    np.append(
                        True, (candidates[:, 1:] != candidates[:, :-1]).any(axis=0)
                    ),
                ]


def _dense_bucket_candidates(leaves: DataFrame, members: DataFrame) -> DataFrame:
    """Return all-pairs candidates for parts that share a dense bucket, except for a core paired with itself."""
    bucket_parts = materialize(
        leaves.select("path", "set_id")
        .join(members, "set_id")
        .select("path", "part")
        .distinct()
    )
    other_parts = broadcast_if_small(bucket_parts, 128).toDF("path", "other_part")
    part_pairs = bucket_parts.join(other_parts, "path").filter(
        "part != other_part or part % 2 = 0"
    )
    blocks = members.select("part", "block").distinct()
    tiles = (
        part_pairs.drop("path")
        .distinct()
        .join(blocks, "part")
        .join(blocks.toDF("other_part", "other"), "other_part")
    )
    return (
        members.select("set_id", "block").join(tiles, "block").select("set_id", "other")
    )


def _compare(
    seats: DataFrame, texts: DataFrame, settings: JoinSettings, threshold: float
) -> DataFrame:
    """Join the tile assignments in `seats` to their texts and return a row for each that has a link in its tile."""
    columns = ["low", "high", "side", "set_id", "core", "copies"]

    def compare_tiles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (low, high), tile in groupby(rows, key=lambda row: row[:2]):
            _, _, sides, set_ids, cores, copies, tile_texts = zip(*tile)
            shingles = [
                shingle_set(text, settings.shingle_words) for text in tile_texts
            ]
            left, right = _similar_pairs(
                shingles, sides.count(False) if low != high else None, threshold
            )
            cores, copies = np.array(cores), np.array(copies)
            no_shared_core = (cores[left] != cores[right]) | (cores[left] == _NO_CORE)
            left = left[no_shared_core]
            right = right[no_shared_core]
            link_counts = np.bincount(
                np.append(left, right),
                np.append(copies[right], copies[left]),
                len(sides),
            )
            roots = _find_component_roots(len(sides), left, right)
            for index in np.flatnonzero(link_counts).tolist():
                yield set_ids[index], sides[index], set_ids[roots[index]], int(
                    link_counts[index]
                )

    joined = join_stored(
        texts, materialize(seats.select(*ROW_KEY, *columns)), 128, "inner"
    ).select(*columns, "text")
    tiled = joined.repartition(
        get_shuffle_partitions(texts.sparkSession), "low", "high"
    ).sortWithinPartitions(*columns[:4])
    return map_rows(
        tiled, compare_tiles, "set_id long, side boolean, partner long, links long"
    )


def _similar_pairs(
    sets: list[np.ndarray], n_left: int | None, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of similar pairs across a tile's two sides, or within the tile if `n_left` is None."""
    if n_left is None:
        return np.nonzero(
            np.triu(
                jaccard_similarities(sets, slice(None), slice(None)) >= threshold, 1
            )
        )
    left, right = np.nonzero(
        jaccard_similarities(sets, slice(n_left), slice(n_left, None)) >= threshold
    )
    return left, right + n_left


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node in each node's connected component, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
