"""Chosen Path candidate generation for set similarity joins.

This follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). All sets start in one
bucket. Each bucket samples about 1 / threshold sketch positions and, for each position, partitions its sets by their
MinHash value. A pair at the threshold therefore shares one child bucket in expectation, while less similar pairs
separate within a few levels. Splitting stops when a bucket is small enough for brute force, or too dense to shrink
further. Independent runs are added until a pair at the threshold is found with the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfsync.llm.corpus import broadcast_if_small
from shelfsync.llm.shingles import SKETCH_SIZE
from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import lookup_join
from shelfsync.storage import materialize

_LEVELS_PER_SHUFFLE = 4
_EXPECTED_DEPTH = 2 * _LEVELS_PER_SHUFFLE
_MAX_DEPTH = 10 * _LEVELS_PER_SHUFFLE
# A bucket is dense if the mean similarity of its sets is at least this fraction of the threshold.
_DENSE_FRACTION = 0.9
_DENSITY_POSITIONS = 64
# Fraction of the false negative budget reserved for probe comparison.
_PROBE_FRACTION = 0.05


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and task size limits for the join."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    """Minimum probability of finding a pair exactly at the threshold. Recall rises quickly with similarity."""
    bucket_limit: int = 1024
    """Maximum number of sets whose probes are compared pairwise in one batch."""
    block_sets: int = 512
    block_shingles: int = 400_000
    """Approximate limits on the number of sets and shingles on each side of an exact comparison."""

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1], and the recall in (0, 1)."
            )

    def runs_for(self, depth: int) -> int:
        """Return the number of runs needed for the target recall if a pair must share a bucket for `depth` levels.

        Given the fraction of matching sketch positions, a pair's shared child buckets form a branching process.
        """
        match_fractions = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        min_branches, extra_prob = divmod(1 / self.threshold, 1)
        miss_prob = np.zeros(len(match_fractions))
        for _ in range(depth):
            branch_miss_prob = 1 - match_fractions * (1 - miss_prob)
            miss_prob = branch_miss_prob**min_branches * (
                1 - extra_prob + extra_prob * branch_miss_prob
            )
        pmf = _binomial_pmf(self.threshold)
        miss_budget = (1 - _PROBE_FRACTION) * (1 - self.recall)
        return next(
            runs for runs in count(1) if pmf[1:] @ miss_prob[1:] ** runs <= miss_budget
        )

    def most_probe_differences(self) -> int:
        """Return the maximum probe mismatches for a candidate pair. Different shingles collide with probability 1/4."""
        cdf = np.cumsum(_binomial_pmf(0.75 * (1 - self.threshold)))
        return int(np.searchsorted(cdf, 1 - _PROBE_FRACTION * (1 - self.recall)))


def _binomial_pmf(p: float) -> np.ndarray:
    """Return the binomial PMF for `SKETCH_SIZE` trials with success probability `p`."""
    outcomes = range(SKETCH_SIZE + 1)
    return np.array(
        [
            math.comb(SKETCH_SIZE, n) * p**n * (1 - p) ** (SKETCH_SIZE - n)
            for n in outcomes
        ]
    )


def find_leaf_buckets(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the leaf buckets with more than one set, given materialized `set_id` and `sketch` rows.

    The result has one row per bucket and member: the bucket's `path`, the member's `set_id`, the bucket's lowest id
    as `leader`, and whether the bucket is `dense`. Non-dense buckets have at most `bucket_limit` members.
    """
    sketches = sets.select("set_id", "sketch")
    leaves = []
    completed_runs = 0
    max_depth = _EXPECTED_DEPTH
    while completed_runs < (required_runs := settings.runs_for(max_depth)):
        roots = sketches.withColumn(
            "path", explode(sequence(lit(completed_runs), lit(required_runs - 1)))
        )
        new_leaves, depth = _split_until_small(roots, sketches, settings)
        leaves += new_leaves
        completed_runs = required_runs
        max_depth = max(max_depth, depth)
    return union_all(leaves).select("path", "set_id", "leader", "dense")


def _split_until_small(
    members: DataFrame, sketches: DataFrame, settings: JoinSettings
) -> tuple[list[DataFrame], int]:
    """Split buckets until they are small or dense, dropping singletons. Only ids and paths are shuffled."""
    leaves = []
    for depth in count(_LEVELS_PER_SHUFFLE, _LEVELS_PER_SHUFFLE):
        children = _descend(members, settings.threshold)
        buckets = children.groupBy("path").agg(
            F.count("*").alias("size"), F.min("set_id").alias("leader")
        )
        # Force a sort-merge join: size estimates ignore paths per set and sketch length, so a broadcast is unsafe.
        candidates = materialize(
            lookup_join(
                children, buckets.filter("size > 1").hint("merge"), ["path"], "inner"
            )
        )
        is_small = col("size") <= settings.bucket_limit
        leaves.append(candidates.filter(is_small).withColumn("dense", lit(False)))
        oversized = candidates.filter(~is_small)
        if oversized.isEmpty():
            return leaves, depth
        min_similarity = (
            _DENSE_FRACTION * settings.threshold if depth < _MAX_DEPTH else 0
        )
        density = materialize(
            _estimate_density(
                broadcast_if_small(oversized, 128).join(sketches, "set_id"),
                min_similarity,
            )
        )
        classified = lookup_join(
            oversized, broadcast_if_small(density, 128), ["path"], "inner"
        )
        leaves.append(classified.filter("dense"))
        if density.filter("not dense").isEmpty():
            return leaves, depth
        members = broadcast_if_small(classified.filter("not dense"), 128).join(
            sketches, "set_id"
        )


def _descend(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each member to its buckets `_LEVELS_PER_SHUFFLE` levels down. A path is a hash of the branches taken."""
    min_branches, extra_prob = divmod(1 / threshold, 1)
    has_extra = pmod(xxhash64("path"), lit(1 << 30)) < extra_prob * (1 << 30)
    branches = when(has_extra, lit(list(range(int(min_branches) + 1)))).otherwise(
        lit(list(range(int(min_branches))))
    )
    position = pmod(xxhash64("path", "branch"), lit(SKETCH_SIZE)).cast("int")
    child = xxhash64("path", "branch", get("sketch", position))
    for _ in range(_LEVELS_PER_SHUFFLE):
        members = members.withColumn("branch", explode(branches)).select(
            "set_id", "sketch", child.alias("path")
        )
    return members.drop("sketch")


def _estimate_density(members: DataFrame, min_similarity: float) -> DataFrame:
    """Estimate whether each bucket is `dense`, using sums that support map-side partial aggregation.

    With one bit of a sketch position mapped to +1 or -1, the expected product for two sets equals their similarity.
    The squared mean over a bucket therefore estimates its mean pairwise similarity.
    """
    squares = ", ".join(
        f"pow(avg(2 * (sketch[{position}] & 1) - 1), 2)"
        for position in range(_DENSITY_POSITIONS)
    )
    similarity = aggregate(expr(f"array({squares})"), lit(0.0), lambda acc, x: acc + x)
    return members.groupBy("path").agg(
        (similarity / _DENSITY_POSITIONS >= min_similarity).alias("dense")
    )
