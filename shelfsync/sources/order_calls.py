"""Build calls to Shopee's order list API and parse the responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer, when

from shelfsync.ingest.envelopes import OK
from shelfsync.ingest.order_pages import parse_order_pages
from shelfsync.schemas import ACCOUNT_KEY
from shelfsync.sources.calls import call_params

_PATH = "/api/v2/order/get_order_list"
_PAGE_SIZE = 100


def build_order_calls(
    accounts: DataFrame, status: str, time_from: int, time_to: int
) -> DataFrame:
    """Build one order list call per Shopee account."""
    params = call_params(
        time_range_field="create_time",
        time_from=time_from,
        time_to=time_to,
        order_status=status,
        page_size=_PAGE_SIZE,
        response_optional_fields="order_status",
    )
    shopee_accounts = accounts.filter(col("platform") == "shopee")
    return shopee_accounts.select(
        *ACCOUNT_KEY, lit(_PATH).alias("path"), params.alias("params")
    )


def parse_order_responses(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per order, with a 1-based `position` and a `more` flag for further pages.

    A shop that returned no orders keeps one row with a null `order_sn` and the `error`, if any.
    """
    error = coalesce("error_code", when(col("verdict") != OK, "unreadable"))
    exploded_orders = parse_order_pages(responses).select(
        "*", posexplode_outer("orders").alias("pos", "order")
    )
    return exploded_orders.select(
        "shop_id",
        "order.*",
        (col("pos") + 1).alias("position"),
        "more",
        error.alias("error"),
    )
