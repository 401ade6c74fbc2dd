"""Interval overlap detection without enumerating the overlapping pairs.

Each interval must have a unique `id` and `start < end`. Intervals that only touch at an endpoint do not overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    length,
    lit,
    sequence,
    struct,
    when,
)

from shelfsync.operators.keyed import lookup_join
from shelfsync.operators.ordered import OrderedGroups, sum_before


def sweep_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each interval's `overlaps` within its group, using one sweep-line pass over the sorted endpoints.

    Also returns `rank`, the interval's position in the group by start, and `reach`, an exclusive upper bound:
    the intervals ranked strictly between `rank` and `reach` are those that start while this one is open.
    """
    endpoints = array(
        struct(col("start").alias("at"), lit(1).alias("opens")),
        struct(col("end").alias("at"), lit(0).alias("opens")),
    )
    events = intervals.select(*keys, "id", inline(endpoints))
    running_counts = OrderedGroups(keys, ["at", "opens", "id"], like=events).scan(
        events, opened=sum_before(col("opens")), closed=sum_before(1 - col("opens"))
    )
    return running_counts.groupBy(*keys, "id").agg(
        F.min("opened").alias("rank"),
        F.max("opened").alias("reach"),
        (F.max("opened") - F.min("closed") - 1).alias("overlaps"),
    )


def min_overlapping_id(ranked_intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the lowest overlapping ID as `lowest_other` for each `sweep_overlaps` row that has overlaps.

    As in a segment tree, ranks are split into aligned blocks of size 1, 2, 4 and so on. At each level, an interval
    belongs to one block and uses at most two blocks to cover its rank range. Two intervals overlap if and only if
    one belongs to a block that the other covers, so two minimums per block replace all pairwise comparisons.
    """
    levels = sequence(lit(0), length(F.bin("reach")) - 1)
    by_level = ranked_intervals.filter("overlaps > 0").withColumn(
        "level", explode(levels)
    )
    rank_block = expr("shiftright(rank, level)")
    reach_block = expr("shiftright(reach, level)")
    covers_any = rank_block + 1 < reach_block
    block_entries = array(
        _block_entry(rank_block, covers=False),
        _block_entry(when(covers_any, rank_block + 1), covers=True),
        _block_entry(when(covers_any, reach_block - 1), covers=True),
    )
    members = by_level.select(*keys, "id", "level", inline(block_entries)).filter(
        col("block").isNotNull()
    )
    block_key = [*keys, "level", "block"]
    block_min_ids = members.groupBy(*block_key).agg(
        F.min(when(col("covers"), col("id"))).alias("lowest_covering"),
        F.min(when(~col("covers"), col("id"))).alias("lowest_inside"),
    )
    other_id = when(col("covers"), col("lowest_inside")).otherwise(
        col("lowest_covering")
    )
    joined = lookup_join(
        members,
        block_min_ids.filter(col("lowest_covering").isNotNull()),
        block_key,
        "inner",
    )
    return joined.groupBy("id").agg(F.min(other_id).alias("lowest_other"))


def _block_entry(block: Column, covers: bool) -> Column:
    return struct(block.alias("block"), lit(covers).alias("covers"))
