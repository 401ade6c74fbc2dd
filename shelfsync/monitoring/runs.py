"""Reports on sync runs: missed schedule ticks, concurrent runs, retry chains and account freshness."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    convert_timezone,
    count,
    count_if,
    explode,
    hour,
    lit,
    max_by,
    minute,
    raise_error,
    regexp_extract,
    sequence,
    when,
)

from shelfsync.functions.times import hour_start, timestamp_literal
from shelfsync.operators.graphs import find_roots
from shelfsync.operators.intervals import min_overlapping_id, sweep_overlaps
from shelfsync.operators.keyed import lookup_join
from shelfsync.schemas import ACCOUNT_KEY
from shelfsync.storage import materialize

MAX_RETRIES = 3
STALE_AFTER = timedelta(hours=24)

_HOUR = timedelta(hours=1)

# Matches the supported cron expressions. Group 1 captures the minute, and group 2 the hour unless it is `*`.
_CRON_PATTERN = r"\A\s*(\d+)\s+(?:(\d+)|\*)\s+\*\s+\*\s+\*\s*\z"


def _succeeded() -> Column:
    return col("status").eqNullSafe("success")


def schedule_ticks(schedules: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return each schedule's UTC trigger times in `[start, end)` as `tick_at`.

    Every minute is evaluated in the schedule's time zone, which handles any UTC offset and daylight saving
    transitions. Cron expressions other than hourly or daily raise an error.
    """
    cron = when(col("cron").rlike(_CRON_PATTERN), col("cron")).otherwise(
        raise_error(concat(lit("Unsupported cron expression: "), "cron"))
    )
    cron_fields = {
        name: regexp_extract(cron, _CRON_PATTERN, group).try_cast("int")
        for group, name in enumerate(("minute", "hour"), 1)
    }
    hour_offsets = sequence(lit(0), lit(max((end - start) // _HOUR, 0) + 1))
    local_ts = convert_timezone(lit("UTC"), col("time_zone"), "tick_at")
    return (
        schedules.withColumns(cron_fields)
        .withColumn("hour_no", explode(hour_offsets))
        .withColumn(
            "minute_no",
            explode(sequence(col("hour_no") * 60, col("hour_no") * 60 + 59)),
        )
        .withColumn(
            "tick_at",
            hour_start(timestamp_literal(start))
            + lit(timedelta(minutes=1)) * col("minute_no"),
        )
        .filter(
            (col("tick_at") >= timestamp_literal(start))
            & (col("tick_at") < timestamp_literal(end))
        )
        .filter(
            (minute(local_ts) == col("minute"))
            & (col("hour").isNull() | (hour(local_ts) == col("hour")))
        )
        .select("schedule_name", col("platform").alias("only_platform"), "tick_at")
    )


def missed_ticks(
    accounts: DataFrame,
    schedules: DataFrame,
    runs: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return each account's schedule ticks for which no successful run started within the following hour."""
    ticks = materialize(schedule_ticks(schedules, start, end))
    tick_at = col("tick_at")
    started_at = col("started_at")
    # The join fans each account out to hundreds of rows, which Spark cannot infer from the table size.
    repartitioned = accounts.repartition(
        accounts.sparkSession.sparkContext.defaultParallelism, *ACCOUNT_KEY
    )
    expected_ticks = repartitioned.join(ticks, "schedule_name").filter(
        (coalesce("only_platform", "platform") == col("platform"))
        & (col("enabled_at").isNull() | (tick_at >= col("enabled_at")))
        & (col("disabled_at").isNull() | (tick_at < col("disabled_at")))
    )
    # The hour after a tick spans at most two hourly buckets, so the range join can run as an equi-join.
    tick_hours = ticks.withColumn(
        "hour", explode(array(hour_start(tick_at), hour_start(tick_at + lit(_HOUR))))
    )
    tick_key = [*ACCOUNT_KEY, "tick_at", "schedule_name"]
    run_stats = (
        runs.withColumn("hour", hour_start(started_at))
        .join(tick_hours, ["schedule_name", "hour"])
        .filter((started_at >= tick_at) & (started_at < tick_at + lit(_HOUR)))
        .groupBy(*tick_key)
        .agg(count("*").alias("runs"), bool_or(_succeeded()).alias("succeeded"))
    )
    problem = when(col("runs").isNull(), "not_run").otherwise("not_successful")
    missed = expected_ticks.join(run_stats, tick_key, "left").filter(
        ~col("succeeded").eqNullSafe(True)
    )
    return missed.select(
        *tick_key, coalesce("runs", lit(0)).alias("runs"), problem.alias("problem")
    )


def concurrent_runs(runs: DataFrame) -> DataFrame:
    """Return finished runs that overlap within a shop, with overlap counts and the lowest overlapping run ID."""
    intervals = runs.filter("ended_at > started_at").select(
        col("run_id").alias("id"),
        *ACCOUNT_KEY,
        col("started_at").alias("start"),
        col("ended_at").alias("end"),
    )
    shop_overlaps = materialize(
        sweep_overlaps(intervals, ["shop_id"]).filter("overlaps > 0")
    )
    platform_overlaps = sweep_overlaps(intervals, ACCOUNT_KEY).select(
        "id", "platform", col("overlaps").alias("same_platform_count")
    )
    return (
        shop_overlaps.join(platform_overlaps, "id")
        .join(min_overlapping_id(shop_overlaps, ["shop_id"]), "id")
        .select(
            col("id").alias("run_id"),
            *ACCOUNT_KEY,
            col("overlaps").alias("overlap_count"),
            "same_platform_count",
            col("lowest_other").alias("first_other_run_id"),
        )
    )


def trace_retries(runs: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Trace each run to its original attempt and report the size and outcome of its retry chain."""
    retries = runs.filter("retry_of < run_id").select(
        col("run_id").alias("node"), col("retry_of").alias("parent")
    )
    edges = retries.join(
        runs.select(col("run_id").alias("parent")), "parent", "left_semi"
    )
    roots = find_roots(edges).withColumnRenamed("node", "run_id")
    runs_with_root = runs.join(roots, "run_id", "left").select(
        "run_id",
        coalesce("root", "run_id").alias("root_run_id"),
        coalesce("steps", lit(0)).alias("retry_no"),
        "status",
    )
    chain_stats = runs_with_root.groupBy("root_run_id").agg(
        count("*").alias("chain_runs"), bool_or(_succeeded()).alias("chain_succeeded")
    )
    attempts = runs_with_root.drop("status").withColumn(
        "over_limit", col("retry_no") > max_retries
    )
    return lookup_join(attempts, chain_stats, ["root_run_id"], "inner")


def sync_freshness(
    accounts: DataFrame,
    runs: DataFrame,
    as_of: datetime,
    max_age: timedelta = STALE_AFTER,
) -> DataFrame:
    """Report each account's last successful sync, the failures since, and whether it is stale under `max_age`."""
    past_runs = runs.filter(col("started_at") <= timestamp_literal(as_of))
    last_successes = (
        past_runs.filter(_succeeded())
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.max("run_id").alias("success_id"),
            max_by("started_at", "run_id").alias("last_success_at"),
        )
    )
    run_stats = (
        lookup_join(past_runs, last_successes, ACCOUNT_KEY)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            count("*").alias("runs"),
            F.max("last_success_at").alias("last_success_at"),
            count_if(
                col("success_id").isNull() | (col("run_id") > col("success_id"))
            ).alias("failures_since"),
        )
    )
    is_stale = coalesce(
        col("last_success_at") < timestamp_literal(as_of - max_age), lit(True)
    )
    account_stats = accounts.select(*ACCOUNT_KEY).join(run_stats, ACCOUNT_KEY, "left")
    return account_stats.fillna(0, ["runs", "failures_since"]).withColumn(
        "stale", is_stale
    )
