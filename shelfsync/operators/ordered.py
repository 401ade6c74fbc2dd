"""Skew-tolerant window functions.

A standard window sorts an entire group in one task. `OrderedGroups` range-partitions oversized groups by
their sort key, evaluates the window within each range, and merges in the other ranges using one partial
aggregate per range. Range boundaries are sampled and affect only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    collect_set,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from shelfsync.storage import materialize

ROWS_PER_RANGE_SETTING = "spark.shelfsync.rowsPerRange"
_DEFAULT_ROWS_PER_RANGE = 250_000
_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 20


@dataclass(frozen=True)
class WindowMeasure:
    """A value computed for each row from the preceding or following rows in its group."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    """Window function that excludes the current row. Applied to the rows of a range and to the ranges of a group."""
    summary: Callable[[Column, Column], Column]
    """Computes the partial aggregate of a range from the value and the sort key."""
    combine: Callable[[Column, Column], Column]
    """Merges the result from a row's own range with the result from the other ranges, which may be null."""


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return coalesce(F.sum(value).over(_preceding_frame(window)), lit(0))


def _sum_following(value: Column, window: WindowSpec) -> Column:
    """Sum the following rows by subtracting from the total, since Spark recomputes a shrinking frame for every row."""
    total = F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        coalesce(total, lit(0))
        - _sum_preceding(value, window)
        - coalesce(value, lit(0))
    )


def _sum_measure(
    value: Column, window_fn: Callable[[Column, WindowSpec], Column]
) -> WindowMeasure:
    return WindowMeasure(
        value,
        window_fn,
        lambda col, _: F.sum(col),
        lambda local, offset: local + coalesce(offset, lit(0)),
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's `columns` as a struct, or null for a group's first row."""
    return WindowMeasure(
        struct(*columns),
        lambda value, window: lag(value).over(window),
        max_by,
        coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's `columns` as a struct, or null for a group's last row."""
    return WindowMeasure(
        struct(*columns),
        lambda value, window: lead(value).over(window),
        min_by,
        coalesce,
    )


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the preceding rows, or 0 if there are none."""
    return _sum_measure(value, _sum_preceding)


def sum_after(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the following rows, or 0 if there are none."""
    return _sum_measure(value, _sum_following)


def row_index() -> WindowMeasure:
    """Return a measure for the row's zero-based index within its group."""
    return sum_before(lit(1))


def count_after() -> WindowMeasure:
    """Return a measure for the number of following rows in the group."""
    return sum_after(lit(1))


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the maximum over the preceding rows, or null if there are none."""
    return WindowMeasure(
        value,
        lambda col, window: F.max(col).over(_preceding_frame(window)),
        lambda col, _: F.max(col),
        greatest,
    )


class OrderedGroups:
    """A window partitioned by the non-null columns `keys` and sorted by `order`, which must be unique per group.

    `like` is sampled to detect skewed groups. It only needs the key and order columns, so it can be a stored
    table upstream of the DataFrame being scanned.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str], like: DataFrame):
        self.keys = list(keys)
        self.order = list(order)
        self._cuts, self._most_cuts = self._sample_cuts(like.select(*keys, *order))

    def scan(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Return `df` with an additional column for each measure."""
        if not self._most_cuts:
            return df.withColumns(self._over(measures, self.keys))
        range_key = [*self.keys, "_range"]
        ranged_df = materialize(self._with_range(df))
        windowed_df = ranged_df.withColumns(self._over(measures, range_key))
        # Safe to broadcast: one row per range of a skewed group, so at most twice the number of boundaries.
        carryover_df = broadcast(
            self._from_other_ranges(ranged_df.filter("_range > 0"), measures)
        )
        combined_cols = {
            name: measure.combine(F.col(name), F.col("_carried")[name])
            for name, measure in measures.items()
        }
        return (
            windowed_df.join(carryover_df, range_key, "left")
            .withColumns(combined_cols)
            .select(*df.columns, *measures)
        )

    def _over(
        self, measures: dict[str, WindowMeasure], partition_cols: list[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return {
            name: measure.over(measure.value, window)
            for name, measure in measures.items()
        }

    def _from_other_ranges(
        self, ranged_df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        summary_df = ranged_df.groupBy(*self.keys, "_range").agg(
            *(
                measure.summary(measure.value, struct(*self.order)).alias(name)
                for name, measure in measures.items()
            )
        )
        window = Window.partitionBy(*self.keys).orderBy("_range")
        carryover = struct(
            *(
                measure.over(F.col(name), window).alias(name)
                for name, measure in measures.items()
            )
        )
        return summary_df.select(*self.keys, "_range", carryover.alias("_carried"))

    def _sample_cuts(self, df: DataFrame) -> tuple[DataFrame | None, int]:
        """Return the sorted range boundaries of each skewed group and the maximum boundary count per group.

        The range size scales with the input, so the sample size and boundary count grow with the number of
        shuffle partitions rather than with the data volume.
        """
        conf = df.sparkSession.conf
        max_ranges = _RANGES_PER_PARTITION * int(
            conf.get("spark.sql.shuffle.partitions")
        )
        row_count = df.count()
        rows_per_range = max(
            int(conf.get(ROWS_PER_RANGE_SETTING, str(_DEFAULT_ROWS_PER_RANGE))),
            row_count // max_ranges,
        )
        if row_count <= rows_per_range:
            return None, 0
        samples_per_range = min(_SAMPLES_PER_RANGE, rows_per_range)
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        boundaries_df = materialize(
            df.sample(samples_per_range / rows_per_range, seed=0)
            .withColumn(
                "_cut", when(row_number % samples_per_range == 0, struct(*self.order))
            )
            .filter(F.col("_cut").isNotNull())
            .groupBy(*self.keys)
            .agg(sort_array(collect_set("_cut")).alias("_cuts"))
        )
        return (
            boundaries_df,
            boundaries_df.agg(F.max(array_size("_cuts"))).first()[0] or 0,
        )

    def _with_range(self, df: DataFrame) -> DataFrame:
        """Assign 1-based range ids in skewed groups by binary search over their boundaries. Other groups get 0."""
        range_id = F.col("_range")
        # Safe to broadcast: there are about four boundaries per shuffle partition, regardless of input size.
        ranged_df = df.join(broadcast(self._cuts), self.keys, "left")
        ranged_df = ranged_df.withColumn(
            "_range", F.col("_cuts").isNotNull().cast("int")
        )
        for bit in reversed(range(self._most_cuts.bit_length())):
            step = 1 << bit
            is_past_boundary = get("_cuts", range_id + (step - 2)) < struct(*self.order)
            ranged_df = ranged_df.withColumn(
                "_range", when(is_past_boundary, range_id + step).otherwise(range_id)
            )
        return ranged_df.drop("_cuts")


def collapse_consecutive_rows(
    df: DataFrame,
    groups: OrderedGroups,
    compare_cols: Sequence[str],
    from_next: Sequence[str],
) -> DataFrame:
    """Return the first row of each run of consecutive rows with equal `compare_cols` (gaps and islands).

    Adds the run's 1-based number `stretch_no`, its `length`, and a struct `next` holding the `from_next`
    columns of the first row after the run.
    """
    windowed_df = groups.scan(
        df, _previous=previous_row(*compare_cols), _later=count_after()
    )
    run_starts_df = windowed_df.filter(
        ~F.col("_previous").eqNullSafe(struct(*compare_cols))
    ).drop("_previous")
    with_next_df = groups.scan(
        run_starts_df, next=next_row(*from_next, "_later"), _earlier=row_index()
    )
    return with_next_df.select(
        *df.columns,
        (F.col("_earlier") + 1).alias("stretch_no"),
        (F.col("_later") - coalesce("next._later", lit(-1))).alias("length"),
        "next",
    )
