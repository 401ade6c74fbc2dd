"""Determine where pagination ends in each run and which pages can be loaded.

A page is *reached* unless an earlier page stops pagination for its feed, and *accepted* if it is reached and `ok`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from shelfsync.ingest.envelopes import OK, parse_pages
from shelfsync.ingest.feeds import CHAINED_FEEDS, FEEDS, Feed, in_feeds
from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import lookup_join
from shelfsync.schemas import PAGE_KEY
from shelfsync.storage import materialize

AFTER_STOP = "after_stop"

CHAIN_KEY = ["run_id", "feed"]


def validate_pages(
    pages_df: DataFrame, feeds: Sequence[Feed] = FEEDS, with_records: bool = True
) -> DataFrame:
    """Parse the pages of `feeds` and validate them with `validate_parsed`."""
    return validate_parsed(parse_pages(pages_df, feeds, with_records))


def drop_ok_bodies(parsed_df: DataFrame) -> DataFrame:
    """Prepare parsed pages for storage by setting `body` to null on `ok` pages."""
    return parsed_df.withColumn("body", when(col("verdict") != OK, col("body")))


def validate_parsed(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate the output of `parse_pages` and apply `mark_accepted`. Only non-`ok` pages keep their `body`.

    Bodies are parsed once and materialized directly from the scan. The few duplicate or unreached pages are then
    identified from the key columns alone. If that set is small, Spark broadcasts it and the records are not
    shuffled. Otherwise they are shuffled once by page key, so a very large run does not cause skew.
    """
    materialized_df = materialize(
        drop_ok_bodies(parsed_df).withColumn("copy", monotonically_increasing_id())
    )
    page_counts_df = materialized_df.groupBy(*PAGE_KEY).agg(
        F.min("copy").alias("first_copy"), count("*").alias("copies")
    )
    stop_pages_df = (
        materialized_df.filter("stops").groupBy(*CHAIN_KEY).agg(first_stop_page())
    )
    duplicate_or_unreached_df = materialize(
        lookup_join(page_counts_df, stop_pages_df, CHAIN_KEY)
        .filter("copies > 1 or page_no > stop_page")
        .drop("copies")
    )
    deduplicated_df = lookup_join(
        materialized_df, duplicate_or_unreached_df, PAGE_KEY
    ).filter("first_copy is null or copy = first_copy")
    return mark_accepted(deduplicated_df).drop("copy", "first_copy")


def first_stop_page() -> Column:
    """Build the `stop_page` aggregate: the lowest page number that stops pagination."""
    return F.min(when(col("stops"), col("page_no"))).alias("stop_page")


def has_gap() -> Column:
    """Build the `provisional` aggregate: whether a run's distinct pages have a gap that could contain a stop page."""
    chained_page_no = when(in_feeds(CHAINED_FEEDS), col("page_no"))
    return (count(chained_page_no) < F.max(chained_page_no)).alias("provisional")


def mark_accepted(parsed_df: DataFrame) -> DataFrame:
    """Derive each page's `reached` and `accepted` flags from its run's `stop_page`, then drop that column."""
    is_reached = coalesce(
        ~in_feeds(CHAINED_FEEDS) | (col("page_no") <= col("stop_page")), lit(True)
    )
    return parsed_df.withColumns(
        {"reached": is_reached, "accepted": is_reached & (col("verdict") == OK)}
    ).drop("stop_page")


def get_rejected_pages(marked_df: DataFrame) -> DataFrame:
    """Return distinct rejected pages with the rejection reason. Expects `mark_accepted` output with `body` intact."""
    reason = (
        when(col("verdict") == OK, AFTER_STOP).otherwise(col("verdict")).alias("reason")
    )
    return (
        marked_df.filter("not accepted")
        .select(*PAGE_KEY, "shop_id", "fetched_at", reason, "body")
        .distinct()
    )


def is_after_stop() -> Column:
    """Return whether a page from `mark_accepted` is `ok` but comes after pagination stopped."""
    return (col("verdict") == OK) & ~col("reached")


def rejected_pages(validated_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Apply `get_rejected_pages` to validated pages, looking up `body` in `pages_df` only for `after_stop` pages.

    Their keys are materialized first so that Spark knows whether it can broadcast them and avoid shuffling the bodies.
    """
    after_stop_df = materialize(
        validated_df.filter(is_after_stop()).select(*PAGE_KEY, "verdict", "accepted")
    )
    later_pages_df = pages_df.filter(in_feeds(CHAINED_FEEDS) & (col("page_no") > 1))
    invalid_df = validated_df.filter(col("verdict") != OK)
    return get_rejected_pages(
        union_all(
            [invalid_df, lookup_join(later_pages_df, after_stop_df, PAGE_KEY, "inner")]
        )
    )
