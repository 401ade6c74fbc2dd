"""Streaming jobs over landed pages and the request log, both of which are delivered at least once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from shelfsync.functions.times import hour_start
from shelfsync.ingest.envelopes import (
    ERROR,
    MALFORMED,
    NOT_OBJECT,
    OK,
    UNEXPECTED,
    parse_pages,
)
from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import deduplicate_new_rows
from shelfsync.schemas import PAGE_KEY, TABLE_SCHEMAS
from shelfsync.sinks.dataset import Commit, Dataset, Table
from shelfsync.streaming.runner import process_available_batches, run_id_range_filter

# A page that takes longer than this to land misses an hourly refresh.
LANDING_DEADLINE = timedelta(hours=1)

_PAGE_KEY_SCHEMA = "run_id bigint, feed string, page_no bigint"

_HEALTH_CLASSES = {
    "ok_pages": [OK],
    "error_pages": [ERROR],
    "malformed_pages": [MALFORMED],
    "odd_pages": [NOT_OBJECT, UNEXPECTED],
}
_HEALTH_COUNTS = ["pages", *_HEALTH_CLASSES, "records"]

PAGES = Table("pages", f"{TABLE_SCHEMAS['api_pages']}, body_bytes bigint, late boolean")
PAGE_VERDICTS = Table(
    "page_verdicts",
    f"{_PAGE_KEY_SCHEMA}, fetched_at timestamp_ntz, verdict string, record_count bigint",
)
PAGE_HEALTH = Table(
    "page_health",
    ", ".join(
        [
            "feed string, hour_start timestamp_ntz",
            *(f"{name} bigint" for name in _HEALTH_COUNTS),
        ]
    ),
)
LANDINGS = Table("landings", f"{_PAGE_KEY_SCHEMA}, landed_at timestamp_ntz")
UNANSWERED_REQUESTS = Table(
    "unanswered_requests",
    f"request_id bigint, {_PAGE_KEY_SCHEMA}, sent_at timestamp_ntz, http_status int",
    key=["request_id"],
)


def take_in_pages(dataset: Dataset, pages: DataFrame) -> None:
    """Ingest each page exactly once, including its body, and flag late arrivals."""

    def apply_batch(commit: Commit, batch: DataFrame) -> None:
        commit.append(
            PAGES,
            deduplicate_new_rows(
                batch, commit.read(PAGES).filter(run_id_range_filter(batch)), PAGE_KEY
            ),
        )

    derived_columns = {
        "body_bytes": octet_length("body").cast("bigint"),
        "late": col("landed_at") > col("fetched_at") + lit(LANDING_DEADLINE),
    }
    process_available_batches(
        pages.withColumns(derived_columns), dataset, "page_intake", apply_batch
    )


def track_page_health(dataset: Dataset, pages: DataFrame) -> None:
    """Maintain page counts by feed, hour and `verdict`. Each batch adds counts for its new pages only."""

    def apply_batch(commit: Commit, batch: DataFrame) -> None:
        parse_results = parse_pages(batch).select(*PAGE_VERDICTS.columns)
        deltas = _append_new_rows(
            commit, PAGE_VERDICTS, parse_results, run_id_range_filter(batch)
        ).select(
            "feed",
            hour_start(col("fetched_at")).alias("hour_start"),
            lit(1).alias("pages"),
            *(
                col("verdict").isin(verdicts).cast("int").alias(name)
                for name, verdicts in _HEALTH_CLASSES.items()
            ),
            col("record_count").alias("records"),
        )
        hourly_groups = union_all([commit.read(PAGE_HEALTH), deltas]).groupBy(
            "feed", "hour_start"
        )
        commit.replace(
            PAGE_HEALTH,
            hourly_groups.agg(*(F.sum(name).alias(name) for name in _HEALTH_COUNTS)),
        )

    process_available_batches(pages, dataset, "page_health", apply_batch)


def track_unanswered(dataset: Dataset, requests: DataFrame, pages: DataFrame) -> None:
    """Maintain the table of requests with no page known to have landed within the deadline.

    A request is inserted if it arrives before its page, and deleted once a page that landed on time is processed,
    however late that event arrives. Requests from the last hour may still be in flight; older ones are lost or late.
    """

    def apply_batch(commit: Commit, batch: DataFrame) -> None:
        run_filter = run_id_range_filter(batch)
        is_request = col("request_id").isNotNull()
        new_landings = _append_new_rows(
            commit,
            LANDINGS,
            batch.filter(~is_request).select(*LANDINGS.columns),
            run_filter,
        )
        requests_to_recheck = (
            commit.read(UNANSWERED_REQUESTS)
            .filter(run_filter)
            .join(new_landings, PAGE_KEY, "left_semi")
        )
        candidates = requests_to_recheck.unionByName(
            batch.filter(is_request).drop("landed_at")
        ).distinct()
        is_on_time = col("landed_at").between(
            col("sent_at"), col("sent_at") + lit(LANDING_DEADLINE)
        )
        unanswered = candidates.join(
            commit.read(LANDINGS).filter(run_filter), PAGE_KEY, "left"
        ).filter(~is_on_time.eqNullSafe(True))
        commit.upsert(
            UNANSWERED_REQUESTS,
            unanswered.select(*UNANSWERED_REQUESTS.columns),
            clear=requests_to_recheck,
        )

    events = union_all(
        [requests.select(*UNANSWERED_REQUESTS.columns), pages.select(*LANDINGS.columns)]
    )
    process_available_batches(events, dataset, "unanswered_requests", apply_batch)


def _append_new_rows(
    commit: Commit, table: Table, df: DataFrame, run_filter: Column
) -> DataFrame:
    """Deduplicate `df` by page key, then append and return the rows not already in `table`.

    Only existing rows that match `run_filter` are checked for duplicates.
    """
    new_rows = df.dropDuplicates(PAGE_KEY).join(
        commit.read(table).filter(run_filter), PAGE_KEY, "left_anti"
    )
    return commit.append(table, new_rows)
