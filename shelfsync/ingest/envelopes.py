"""Parse each API response independently and classify it using marketplace-specific rules."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    from_json,
    get_json_object,
    json_object_keys,
    lit,
    to_json,
    when,
)

from shelfsync.functions.json import is_json, json_integer, json_type, parse_object
from shelfsync.functions.text import null_if_empty
from shelfsync.ingest.feeds import (
    FEEDS,
    SHOPEE_LIST,
    Feed,
    by_feed,
    get_platform_feeds,
    in_feeds,
)
from shelfsync.operators.frames import with_expensive_column
from shelfsync.schemas import PAGE_KEY

OK = "ok"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
ERROR = "error"
UNEXPECTED = "unexpected"

UNKNOWN_ERROR = "Unknown error"


def parse_pages(
    pages_df: DataFrame, feeds: Sequence[Feed] = FEEDS, with_records: bool = False
) -> DataFrame:
    """Parse each page of `feeds` once, without shuffling or deduplicating. Add the following columns:

    * `verdict`: the first match among `malformed` (not strict JSON), `not_object`, `error` (reported by the
      marketplace, even if records are present), `unexpected` (no payload) and `ok`;
    * `error_code` and `message`;
    * `record_count`, which is 0 unless the page is `ok`;
    * the pagination fields `total`, `has_next_page`, `next_offset` and `stops` (whether pagination ends here);
    * if `with_records` is set, one column per feed, named after the feed, holding the page's array of records.
    """
    feed_pages_df = pages_df.filter(in_feeds(feeds))
    parsed_df = with_expensive_column(
        feed_pages_df,
        "_body",
        parse_object(col("body"), _body_fields(feeds, with_records)),
    )
    envelope_columns = {
        **{feed.name: _records(feed, with_records) for feed in feeds},
        "error_code": _error_code(),
        "message": col("_body.message"),
        "total": json_integer(by_feed({feed: _total(feed) for feed in feeds})),
        "has_next_page": col("_body.response.has_next_page").eqNullSafe(True),
        "next_offset": json_integer(col("_body.response.next_offset")),
    }
    classified_df = (
        parsed_df.withColumns(envelope_columns)
        .withColumn("verdict", _page_status(feeds))
        .withColumns(
            {
                "record_count": _record_count(feeds),
                "stops": by_feed({feed: _stops_pagination(feed) for feed in feeds}),
            }
        )
    )
    return classified_df.drop(
        "_body", *(() if with_records else (feed.name for feed in feeds))
    )


def _record_type(feed: Feed, with_records: bool) -> str:
    """Return the record's DDL type. When only counting records, a dummy field lets the parser skip their content."""
    return f"struct<{feed.record_schema if with_records else '_ boolean'}>"


def _body_fields(feeds: Sequence[Feed], with_records: bool) -> str:
    fields_by_container = defaultdict(
        list, response=["has_next_page boolean", "next_offset string"]
    )
    for feed in feeds:
        fields_by_container[feed.container].append(
            f"{feed.records} array<{_record_type(feed, with_records)}>"
        )
        if feed.total:
            fields_by_container[feed.container].append(f"{feed.total} string")
    payload_fields = [
        f"{name} struct<{', '.join(fields)}>"
        for name, fields in fields_by_container.items()
    ]
    # Only the variant type distinguishes a missing code, a JSON null, the number 0 and the string "0".
    return ", ".join(
        ["error string", "code variant", "message string", *payload_fields]
    )


def _records(feed: Feed, with_records: bool) -> Column:
    path = f"{feed.container}.{feed.records}"
    records = col(f"_body.{path}")
    if feed.lone_record:
        # Spark parses a single object as a one-element array, but only at the root of a JSON document.
        singleton_array = from_json(
            get_json_object("body", f"$.{path}"),
            f"array<{_record_type(feed, with_records)}>",
        )
        records = coalesce(records, singleton_array)
    return by_feed({feed: records})


def _error_code() -> Column:
    """Extract the error code: a non-empty `error` for Shopee, otherwise any `code` present except the string "0"."""
    code = col("_body.code")
    return when(
        in_feeds(get_platform_feeds(["shopee"])), null_if_empty(col("_body.error"))
    ).when(to_json(code) != '"0"', coalesce(code.cast("string"), lit("None")))


def _total(feed: Feed) -> Column:
    return (
        col(f"_body.{feed.container}.{feed.total}")
        if feed.total
        else lit(None).cast("string")
    )


def _page_status(feeds: Sequence[Feed]) -> Column:
    # Shopee omits the item array from an empty list response, so the container alone counts as a payload.
    payloads = {
        feed: col(f"_body.{feed.container}" if feed == SHOPEE_LIST else feed.name)
        for feed in feeds
    }
    has_payload = by_feed(
        {feed: payload.isNotNull() for feed, payload in payloads.items()}
    )
    return classify_response(col("body"), col("_body"), col("error_code"), has_payload)


def classify_response(
    body: Column, parsed_body: Column, error_code: Column, has_payload: Column
) -> Column:
    """Return the status of an API response, given its raw `body` and the result of `parse_object`."""
    parse_failure_status = (
        when(~is_json(body), MALFORMED)
        .when(json_type(body) != "object", NOT_OBJECT)
        .otherwise(UNEXPECTED)
    )
    failure_status = when(parsed_body.isNull(), parse_failure_status).when(
        error_code.isNotNull(), ERROR
    )
    return failure_status.when(has_payload, OK).otherwise(UNEXPECTED)


def _record_count(feeds: Sequence[Feed]) -> Column:
    size = coalesce(*(array_size(feed.name) for feed in feeds))
    return coalesce(when(col("verdict") == OK, size), lit(0)).cast("bigint")


def _stops_pagination(feed: Feed) -> Column:
    if not feed.chained:
        return lit(False)
    if feed == SHOPEE_LIST:
        return (col("verdict") != OK) | ~col("has_next_page")
    return col("verdict").isin(ERROR, MALFORMED)


def page_verdicts(pages_df: DataFrame) -> DataFrame:
    """Return one row per page with its status and record count."""
    return parse_pages(pages_df).select(*PAGE_KEY, "verdict", "record_count").distinct()


def summarize_errors(pages_df: DataFrame) -> DataFrame:
    """Summarize each distinct API error with its page, run and shop counts and its first and last occurrence."""
    message = coalesce("message", lit(UNKNOWN_ERROR)).alias("message")
    errors_df = parse_pages(pages_df).filter(col("error_code").isNotNull())
    return (
        errors_df.select(*PAGE_KEY, "shop_id", "fetched_at", "error_code", message)
        .distinct()
        .groupBy("feed", "error_code", "message")
        .agg(
            count("*").alias("pages"),
            count_distinct("run_id").alias("runs"),
            count_distinct("shop_id").alias("shops"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
    )


def describe_unexpected(pages_df: DataFrame) -> DataFrame:
    """Return the JSON type and top-level keys of pages that are valid JSON but have an unexpected schema."""
    unexpected_df = parse_pages(pages_df).filter(
        col("verdict").isin(NOT_OBJECT, UNEXPECTED)
    )
    body = col("body")
    return unexpected_df.select(
        *PAGE_KEY,
        json_type(body).alias("json_type"),
        json_object_keys(body).alias("top_keys"),
    ).distinct()
