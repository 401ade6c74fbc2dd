"""Pagination completeness reports for each catalog, built from validated pages or envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    min_by,
    struct,
    transform,
    try_add,
    try_subtract,
    when,
)

from shelfsync.functions.json import json_integer
from shelfsync.functions.numbers import pages_needed
from shelfsync.ingest.chain import CHAIN_KEY
from shelfsync.ingest.envelopes import OK
from shelfsync.ingest.feeds import CHAINED_FEEDS, SHOPEE_LIST, in_feeds
from shelfsync.ingest.records import get_accepted_pages, summarize_runs
from shelfsync.operators.graphs import traverse_links
from shelfsync.operators.ordered import OrderedGroups, previous_row, sum_before
from shelfsync.schemas import PAGE_KEY
from shelfsync.storage import materialize


def expected_next_offset() -> Column:
    """Return the next offset to request: Shopee's `next_offset` if present, otherwise offset plus page size."""
    shopee_offset = when(col("feed") == SHOPEE_LIST.name, col("next_offset"))
    return coalesce(shopee_offset, try_add("page_offset", "page_size"))


def find_offset_gaps(envelopes: DataFrame) -> DataFrame:
    """Find reached pages whose offset doesn't follow from the previous page. A positive `gap` means skipped records."""
    pages = envelopes.filter("reached").select(
        *PAGE_KEY, "page_offset", expected_next_offset().alias("following")
    )
    with_previous = OrderedGroups(CHAIN_KEY, ["page_no"], like=pages).scan(
        pages, before=previous_row("following")
    )
    expected = when(col("before").isNull(), 0).otherwise(col("before.following"))
    return with_previous.filter(col("page_offset") != expected).select(
        *PAGE_KEY,
        "page_offset",
        expected.alias("expected_offset"),
        try_subtract(col("page_offset"), expected).alias("gap"),
    )


def compute_coverage(envelopes: DataFrame) -> DataFrame:
    """Compare each page chain's fetched record count with the first total that the marketplace reported."""
    accepted = col("accepted")
    page_with_total = when(accepted & col("total").isNotNull(), col("page_no"))
    total = min_by("total", page_with_total)
    fetched_count = F.sum(when(accepted, col("record_count")).otherwise(0))
    return envelopes.groupBy(*CHAIN_KEY).agg(
        total.alias("announced_total"),
        pages_needed(total, min_by("page_size", page_with_total)).alias(
            "expected_pages"
        ),
        count_if(accepted).alias("accepted_pages"),
        fetched_count.alias("fetched_records"),
        (fetched_count >= total).alias("complete"),
    )


def find_false_successes(envelopes: DataFrame, runs: DataFrame) -> DataFrame:
    """Find runs marked successful that have rejected pages or fewer records than the reported total."""
    coverage = compute_coverage(envelopes.filter(in_feeds(CHAINED_FEEDS)))
    return (
        summarize_runs(envelopes)
        .join(runs.filter(col("status") == "success"), "run_id", "left_semi")
        .join(coverage, "run_id", "left")
        .filter("rejected_pages > 0 or not complete")
        .select(
            "run_id",
            "shop_id",
            "platform",
            "pages",
            "rejected_pages",
            "announced_total",
            "fetched_records",
        )
    )


def trace_listings(validated: DataFrame, sample_size: int = 5) -> DataFrame:
    """Return each accepted Shopee list page with a running count of fetched entries and its first `sample_size` ids."""
    first_ids = transform(
        F.slice(col(SHOPEE_LIST.name)["item_id"], 1, sample_size), json_integer
    )
    pages = materialize(
        get_accepted_pages(validated, SHOPEE_LIST).select(
            "run_id",
            "page_no",
            "page_offset",
            coalesce("total", lit(0)).alias("total_count"),
            col("record_count").alias("fetched"),
            "has_next_page",
            coalesce(first_ids, array()).alias("first_ids"),
        )
    )
    with_counts = OrderedGroups(["run_id"], ["page_no"], like=pages).scan(
        pages, before=sum_before(col("fetched"))
    )
    running_total = (col("before") + col("fetched")).alias("running_fetched")
    return with_counts.select(
        *pages.drop("first_ids").columns, running_total, "first_ids"
    )


def replay_listings(parsed: DataFrame) -> DataFrame:
    """Replay each run's Shopee list pagination from offset 0, following each page's next offset.

    A step's `outcome` is `continued` or a terminal state: `finished`, `failed`, `missing_page` or `loop`.
    """
    is_ok = col("verdict") == OK
    next_offset = when(is_ok & col("has_next_page"), expected_next_offset())
    page = struct("page_no", is_ok.alias("ok"), next_offset.alias("next_offset"))
    pages = materialize(
        parsed.filter(
            (col("feed") == SHOPEE_LIST.name) & col("page_offset").isNotNull()
        )
        .groupBy("run_id", "page_offset")
        .agg(F.min(page).alias("page"))
        .select("run_id", "page_offset", "page.*")
    ).withColumns(
        {"node": _offset_key("page_offset"), "target": _offset_key("next_offset")}
    )
    reachable = traverse_links(
        pages.filter(col("next_offset").isNotNull()),
        starts=pages.filter("page_offset = 0"),
    )
    visited = pages.join(reachable, "node")
    targets = visited.select(
        col("node").alias("target"), col("steps").alias("target_steps")
    )
    outcome = (
        when(~col("ok"), "failed")
        .when(col("next_offset").isNull(), "finished")
        .when(col("target_steps").isNull(), "missing_page")
        .when(col("target_steps") <= col("steps"), "loop")
        .otherwise("continued")
    )
    return visited.join(targets, "target", "left").select(
        "run_id",
        (col("steps") + 1).alias("step"),
        "page_no",
        "page_offset",
        "next_offset",
        outcome.alias("outcome"),
    )


def _offset_key(offset_column: str) -> Column:
    return struct("run_id", col(offset_column).alias("offset"))
