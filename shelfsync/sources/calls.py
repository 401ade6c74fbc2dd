"""Plan the paginated API calls that fetch full catalogs.

Sequential pagination would keep one task busy for days on a large shop, so pages are prefetched in waves.
Each wave predicts the next range of offsets for every feed from its last page and fetches them in parallel.
Only pages that sequential pagination would have requested are kept, and the prefetch window grows as long as
the predictions are correct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    least,
    lit,
    sequence,
    when,
)

from shelfsync.catalog.browse import get_page_size
from shelfsync.functions.numbers import pages_needed
from shelfsync.ingest.chain import CHAIN_KEY, validate_pages
from shelfsync.ingest.envelopes import OK, parse_pages
from shelfsync.ingest.feeds import (
    CHAINED_FEEDS,
    LAZADA,
    REDMART,
    SHOPEE_DETAIL,
    SHOPEE_LIST,
    by_feed,
)
from shelfsync.ingest.paging import expected_next_offset
from shelfsync.ingest.records import (
    ACTIVE_STATUS,
    DETAIL_BATCH_SIZE,
    plan_detail_batches,
)
from shelfsync.operators.keyed import latest_per_key, lookup_join
from shelfsync.schemas import PAGE_KEY

# The API path of each feed.
_PATHS = {
    SHOPEE_LIST: "/api/v2/product/get_item_list",
    SHOPEE_DETAIL: "/api/v2/product/get_item_base_info",
    REDMART: "/rss/products/get",
    LAZADA: "/products/get",
}

# A wave requests up to this many pages of a feed for each page kept from the previous wave.
_PREFETCH_GROWTH_FACTOR = 32
# Cap on pages per feed in one wave. Limits the calls wasted on an account that reports an incorrect total.
_MAX_PREFETCH_PAGES = 32_768


def call_params(**values: Column | str | int) -> Column:
    """Build the `params` map column for an API call."""
    return create_map(
        *(lit(part).cast("string") for pair in values.items() for part in pair)
    )


def _build_page_calls(pages: DataFrame) -> DataFrame:
    """Add the API path and request parameters to planned pages.

    `stride` is the predicted offset increment, and `place` is the page's index within the wave.
    """
    offset = col("page_offset")
    page_size = col("page_size")
    params = {
        SHOPEE_LIST: call_params(
            offset=offset, page_size=page_size, item_status=ACTIVE_STATUS
        ),
        REDMART: call_params(
            storeId=col("shop_id"), pageSize=page_size, page=col("page_no")
        ),
        LAZADA: call_params(limit=page_size, offset=offset),
    }
    numeric_columns = (
        "page_no",
        "page_offset",
        "page_size",
        "stride",
        "announced",
        "place",
    )
    return pages.select(
        "run_id",
        "feed",
        "shop_id",
        "platform",
        *(col(name).cast("bigint") for name in numeric_columns),
        by_feed(_PATHS).alias("path"),
        by_feed(params).alias("params"),
    )


def build_first_page_calls(runs: DataFrame) -> DataFrame:
    """Build the API call for the first page of each run."""
    platform = col("platform")
    first_page_columns = {
        "feed": coalesce(
            *(when(platform == feed.platform, feed.name) for feed in CHAINED_FEEDS)
        ),
        "page_no": lit(1),
        "page_offset": lit(0),
        "page_size": get_page_size(platform),
        "stride": get_page_size(platform),
        "announced": lit(None),
        "place": lit(0),
    }
    return _build_page_calls(runs.withColumns(first_page_columns))


def get_pagination_state(responses: DataFrame) -> DataFrame:
    """Return the last page to keep for each feed in a wave's responses.

    `goes_on` indicates whether pagination continues after that page. `stalled` flags a listing that reports more
    pages but provides no offset to reach them.
    """
    next_offset = col("following")
    offset = col("page_offset")
    total = col("announced")
    is_empty_page = (col("verdict") == OK) & (col("record_count") == 0)
    has_more_records = ~is_empty_page & coalesce(
        next_offset < total, col("record_count") > 0
    )
    # An offset that does not advance would repeat the listing forever.
    has_next_page = ~col("stops") & when(
        col("feed") == SHOPEE_LIST.name, next_offset > offset
    ).otherwise(has_more_records)
    pages = (
        parse_pages(responses, CHAINED_FEEDS)
        .withColumns(
            {
                "following": expected_next_offset(),
                "announced": coalesce("total", "announced"),
            }
        )
        .withColumn("goes_on", has_next_page)
    )
    ends_wave = ~col("goes_on") | (next_offset != offset + col("stride"))
    ranked_pages = pages.select(
        *PAGE_KEY,
        *(
            "shop_id",
            "platform",
            "page_offset",
            "page_size",
            "place",
            "following",
            "announced",
            "goes_on",
        ),
        ((col("feed") == SHOPEE_LIST.name) & ~col("stops") & ~col("goes_on")).alias(
            "stalled"
        ),
        when(ends_wave, -col("page_no")).alias("early_break"),
    )
    return latest_per_key(ranked_pages, CHAIN_KEY, ["early_break", "page_no"])


def drop_overfetched_pages(
    responses: DataFrame, pagination_state: DataFrame
) -> DataFrame:
    """Drop responses prefetched beyond the last page identified by `get_pagination_state`."""
    last_pages = pagination_state.select(*CHAIN_KEY, col("page_no").alias("last_page"))
    return (
        lookup_join(responses, last_pages, CHAIN_KEY, "inner")
        .filter("page_no <= last_page")
        .drop("last_page")
    )


def build_next_page_calls(pagination_state: DataFrame) -> DataFrame:
    """Build the next wave of API calls from the output of `get_pagination_state`."""
    stride = col("stride")
    page_index = col("next_place")
    remaining_pages = coalesce(
        pages_needed(col("announced") - col("following"), stride), col("place") + 2
    )
    prefetch_count = least(
        remaining_pages,
        (col("place") + 1) * _PREFETCH_GROWTH_FACTOR,
        lit(_MAX_PREFETCH_PAGES),
    )
    planned_pages = (
        pagination_state.filter("goes_on")
        .withColumn("stride", col("following") - col("page_offset"))
        .withColumn("next_place", explode(sequence(lit(0), prefetch_count - 1)))
    )
    next_page_columns = {
        "page_no": col("page_no") + page_index + 1,
        "page_offset": col("following") + page_index * stride,
        "place": page_index,
    }
    return _build_page_calls(planned_pages.withColumns(next_page_columns))


def build_detail_calls(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Build detail calls for all item IDs on the Shopee list pages, in batches no larger than the page size."""
    batches = plan_detail_batches(
        validate_pages(pages, [SHOPEE_LIST]), least("page_size", lit(DETAIL_BATCH_SIZE))
    )
    params = call_params(
        item_id_list=col("item_id_list"),
        need_tax_info="false",
        need_complaint_policy="false",
    )
    return batches.join(runs, "run_id").select(
        "run_id",
        lit(SHOPEE_DETAIL.name).alias("feed"),
        (col("batch_no") + 1).alias("page_no"),
        "shop_id",
        "platform",
        lit(DETAIL_BATCH_SIZE).cast("bigint").alias("page_size"),
        lit(_PATHS[SHOPEE_DETAIL]).alias("path"),
        params.alias("params"),
    )
