"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration consists of equi-joins and aggregations, and is materialized to shared storage before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import lookup_join
from shelfsync.storage import materialize, materialize_all

# IDs compress so well on disk that Spark's size estimate would allow millions of edges to be broadcast.
_MOST_BROADCAST_EDGES = 1 << 18


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each child node's `root` and its distance in `steps`, given a forest of `(node, parent)` edges.

    Uses pointer jumping: each iteration doubles the distance covered by the unresolved nodes.
    """
    paths = materialize(
        edges.select("node", col("parent").alias("root")).withColumns(
            {"steps": lit(1).cast("bigint"), "finished": lit(False)}
        )
    )
    resolved = [paths.limit(0)]
    while not paths.isEmpty():
        next_hops = union_all([paths, *resolved]).select(
            col("node").alias("root"),
            struct("root", "steps", "finished").alias("onward"),
        )
        extended = materialize(
            paths.join(next_hops, "root", "left").select(
                "node",
                coalesce("onward.root", "root").alias("root"),
                (col("steps") + coalesce("onward.steps", lit(0))).alias("steps"),
                coalesce("onward.finished", lit(True)).alias("finished"),
            )
        )
        resolved.append(extended.filter("finished"))
        paths = extended.filter("not finished")
    return union_all(resolved).drop("finished")


def traverse_links(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return every `node` reachable from `starts` along `(node, target)` edges, with its minimum number of `steps`.

    Each node must have at most one outgoing edge. Cycles are allowed. Each iteration self-joins the edges to
    double the jump length (pointer jumping), dropping jumps that would pass the end of a chain.
    """
    visited = starts.select("node", lit(0).cast("bigint").alias("steps"))
    jumps, stride = edges.select("node", "target"), 1
    while True:
        targets = visited.join(jumps, "node").select(
            col("target").alias("node"), (col("steps") + stride).alias("steps")
        )
        reached = (
            visited.unionByName(targets)
            .groupBy("node")
            .agg(F.min("steps").alias("steps"))
        )
        next_jumps = (
            jumps.toDF("node", "halfway")
            .join(jumps.toDF("halfway", "target"), "halfway")
            .drop("halfway")
        )
        visited, jumps = materialize_all(reached, next_jumps)
        if visited.filter(col("steps") == 2 * stride - 1).isEmpty():
            return visited
        stride *= 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node of its component (`root`), given undirected `(a, b)` edges.

    Root nodes are omitted from the output. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count.
    """
    edges = edges.filter("a != b").select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = materialize(edges.distinct())
    use_merge_join = edges.count() > _MOST_BROADCAST_EDGES
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = step(edges.hint("merge") if use_merge_join else edges)
        edges = materialize(edges)
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, _min_neighbours(edges), ["high"], "inner")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high = 1 and degree > 1").isEmpty()
