"""Reports on the request log. The log may contain duplicate rows, so every report deduplicates requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    split,
    struct,
    when,
)

from shelfsync.functions.signing import lazada_signature, shopee_signature, signing_key
from shelfsync.functions.urls import api_path, parse_query_pairs, get_param_values
from shelfsync.ingest.feeds import SHOPEE_DETAIL
from shelfsync.operators.frames import with_expensive_column
from shelfsync.operators.ordered import OrderedGroups, sum_before
from shelfsync.schemas import ACCOUNT_KEY

TOO_MANY_REQUESTS = 429

_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def _parse_urls(requests: DataFrame, *columns: str) -> DataFrame:
    url = col("url")
    deduped = requests.select("request_id", "url", *columns).distinct()
    return with_expensive_column(
        deduped.withColumn("api_path", api_path(url)), "pairs", parse_query_pairs(url)
    )


def request_parameters(requests: DataFrame) -> DataFrame:
    """Return one row per request and query parameter name, with all of its values in URL order."""
    params = _parse_urls(requests).withColumn(
        "name", explode(array_distinct("pairs.name"))
    )
    values = get_param_values(col("pairs"), col("name"))
    return params.select("request_id", "name", "api_path", values.alias("param_values"))


def request_signatures(requests: DataFrame, secret: str) -> DataFrame:
    """Compute the expected marketplace signature for each request, or null if the URL cannot be signed."""
    args = (signing_key(requests.sparkSession, secret), col("api_path"), col("pairs"))
    signature = when(col("platform") == "shopee", shopee_signature(*args)).otherwise(
        lazada_signature(*args)
    )
    return _parse_urls(requests, "platform").select(
        "request_id", "platform", signature.alias("signature")
    )


def requested_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Extract the item IDs from Shopee detail requests and left join them to the product catalog."""
    id_list = get(get_param_values(col("pairs"), "item_id_list"), 0)
    requested_ids = (
        _parse_urls(requests.filter(col("feed") == SHOPEE_DETAIL.name))
        .select(
            "request_id", posexplode(split(id_list, ",")).alias("pos", "platform_id")
        )
        .filter(col("platform_id").rlike(r"\A[0-9]+\z"))
    )
    shopee_products = products.filter(col("store_id") == SHOPEE_DETAIL.platform)
    return requested_ids.join(shopee_products, "platform_id", "left").select(
        *requested_ids.columns,
        col("store_id").isNotNull().alias("found"),
        "product_name",
        "barcode",
        "stock",
    )


def peak_request_rates(requests: DataFrame) -> DataFrame:
    """Compute each account's peak requests in a sliding one-minute window, plus its throttle and timeout counts.

    Each request emits a +1 event when sent and a -1 event a minute later, so the window count is a running sum.
    At equal timestamps, the -1 events are applied first.
    """
    deltas = array(
        struct(col("sent_at").alias("at"), lit(1).alias("change")),
        struct(
            (col("sent_at") + lit(timedelta(minutes=1))).alias("at"),
            lit(-1).alias("change"),
        ),
    )
    calls = requests.select("request_id", *ACCOUNT_KEY, "sent_at", "http_status")
    by_account = OrderedGroups(
        ACCOUNT_KEY,
        ["at", "change", "request_id"],
        like=calls.select("*", inline(deltas)),
    )
    counts = by_account.scan(
        calls.distinct().select("*", inline(deltas)), before=sum_before(col("change"))
    )
    return (
        counts.filter("change = 1")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            count("*").alias("requests"),
            count_if(col("http_status") == TOO_MANY_REQUESTS).alias("throttled"),
            count_if(col("http_status").isNull()).alias("timeouts"),
            (F.max("before") + 1).alias("peak_per_minute"),
            min_by("at", struct(-col("before"), "at")).alias("peak_at"),
        )
    )


def latency_quantiles(requests: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency, and the exact maximum, per feed and day."""
    day = col("sent_at").cast("date").alias("day")
    timings = (
        requests.filter(col("elapsed_ms").isNotNull())
        .select("request_id", "feed", day, "elapsed_ms")
        .distinct()
    )
    quantiles = percentile_approx(
        "elapsed_ms", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return timings.groupBy("feed", "day").agg(
        count("*").alias("requests"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        F.max("elapsed_ms").alias("max_ms"),
    )
