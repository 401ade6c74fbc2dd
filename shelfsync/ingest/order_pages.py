"""Parse landed Shopee order list responses and find the time ranges that no complete response covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from shelfsync.functions.json import parse_object
from shelfsync.functions.text import null_if_empty
from shelfsync.ingest.envelopes import ERROR, OK, UNKNOWN_ERROR, classify_response
from shelfsync.operators.frames import with_expensive_column
from shelfsync.operators.ordered import OrderedGroups, next_row, sum_before
from shelfsync.storage import materialize

_RESPONSE_FIELDS = (
    "error string, message string, "
    "response struct<more boolean, order_list array<struct<order_sn string, order_status string>>>"
)

_LISTING_KEY = ["shop_id", "asked_status"]
_OUTCOMES = ("complete", "failed", "cut")


def parse_order_pages(pages: DataFrame) -> DataFrame:
    """Parse each response, adding `verdict`, `error_code` and `message`, plus `orders` and `more` if it is ok."""
    response = col("_answer")
    verdict = col("verdict")
    orders = response["response"]["order_list"]
    error_code = null_if_empty(response["error"])
    parsed = with_expensive_column(
        pages, "_answer", parse_object(col("body"), _RESPONSE_FIELDS)
    )
    derived_columns = {
        "orders": when(verdict == OK, orders),
        "more": when(verdict == OK, response["response"]["more"].eqNullSafe(True)),
        "error_code": error_code,
        "message": when(
            verdict == ERROR, coalesce(response["message"], lit(UNKNOWN_ERROR))
        ),
    }
    classified = parsed.withColumn(
        "verdict",
        classify_response(col("body"), response, error_code, orders.isNotNull()),
    )
    return classified.withColumns(derived_columns).drop("_answer")


def explode_orders(parsed: DataFrame) -> DataFrame:
    """Return one row per listed order, with a zero-based `pos`. A call with no orders gets one row with `pos` -1."""
    call_columns = ["shop_id", "asked_status", "fetched_at", "verdict"]
    outcome_columns = ["more", "error_code", "message"]
    calls = parsed.select(
        "call_id", *call_columns, *outcome_columns, "orders"
    ).distinct()
    exploded = calls.select("*", posexplode_outer("orders").alias("pos", "order"))
    return exploded.select(
        "call_id",
        coalesce("pos", lit(-1)).alias("pos"),
        *call_columns,
        "order.*",
        *outcome_columns,
    )


def find_listing_gaps(parsed: DataFrame) -> DataFrame:
    """Find the maximal time ranges, in seconds, that were requested but never fully returned, per shop and status.

    `failed_calls` and `cut_calls` count the failed and truncated calls that overlap each gap. Ranges are never
    exploded or self-joined: a single sweep over their boundaries counts the calls that have begun and ended.
    """
    bounds = materialize(_bounds(parsed))
    timelines = OrderedGroups(_LISTING_KEY, ["at"], like=bounds)
    counters = [
        f"{outcome}_{event}" for outcome in _OUTCOMES for event in ("begun", "ended")
    ]
    running_counts = timelines.scan(
        bounds, **{f"{name}_before": sum_before(col(name)) for name in counters}
    )
    before = {name: col(f"{name}_before") for name in counters}
    after = {name: before[name] + col(name) for name in counters}
    gap_bounds = running_counts.filter(_is_gap(before) != _is_gap(after))
    gaps = timelines.scan(
        gap_bounds, end=next_row("at", "failed_begun_before", "cut_begun_before")
    ).filter(_is_gap(after))
    return gaps.select(
        *_LISTING_KEY,
        col("at").cast("bigint").alias("gap_from"),
        (col("end.at") - 1).cast("bigint").alias("gap_to"),
        *(
            (col(f"end.{outcome}_begun_before") - after[f"{outcome}_ended"]).alias(
                f"{outcome}_calls"
            )
            for outcome in _OUTCOMES[1:]
        ),
    )


def _bounds(parsed: DataFrame) -> DataFrame:
    """Count, by outcome, the calls whose range begins or ends at each second `at`. End boundaries are exclusive."""
    call_outcome = (
        when(col("verdict") != OK, "failed")
        .when(col("more"), "cut")
        .otherwise("complete")
    )
    valid_ranges = parsed.filter("time_from <= time_to").withColumn(
        "outcome", call_outcome
    )
    calls = valid_ranges.select(
        "call_id", *_LISTING_KEY, "time_from", "time_to", "outcome"
    ).distinct()
    # Cast to decimal because `time_to + 1` can overflow a 64-bit integer.
    bounds = array("time_from", col("time_to").cast("decimal(20, 0)") + 1)
    events = calls.select(
        *_LISTING_KEY, "outcome", posexplode(bounds).alias("is_end", "at")
    )
    return events.groupBy(*_LISTING_KEY, "at").agg(
        *(
            count_if((col("outcome") == outcome) & (col("is_end") == is_end)).alias(
                f"{outcome}_{event}"
            )
            for outcome in _OUTCOMES
            for is_end, event in enumerate(("begun", "ended"))
        )
    )


def _is_gap(counts: dict[str, Column]) -> Column:
    complete, failed, truncated = (
        counts[f"{outcome}_begun"] - counts[f"{outcome}_ended"] for outcome in _OUTCOMES
    )
    return (complete == 0) & (failed + truncated > 0)
