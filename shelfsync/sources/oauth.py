"""Obtain and refresh OAuth tokens for accounts in bulk.

New tokens are returned as `token_saves` rows. Persist them immediately, because a marketplace's refresh tokens
may be single-use.
"""

from __future__ import annotations

from datetime import timedelta
from urllib.parse import urlencode

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    lit,
    shiftrightunsigned,
    translate,
    when,
    xxhash64,
)

from shelfsync.functions.json import json_integer, parse_object
from shelfsync.schemas import ACCOUNT_KEY
from shelfsync.sources.api import ApiClient, send_calls

# Endpoints where a seller authorizes the application.
_SHOPEE_CONSENT_PATH = "/api/v2/shop/auth_partner"
_LAZADA_CONSENT_URL = "https://auth.lazada.com/oauth/authorize"

# Token endpoints by grant type, as (Shopee path, path for the other marketplaces).
_TOKEN_PATHS = {
    "code": ("/api/v2/auth/token/get", "/auth/token/create"),
    "refresh_token": ("/api/v2/auth/access_token/get", "/auth/token/refresh"),
}

# Default access token lifetimes in seconds, used when the response omits the expiry.
_SHOPEE_TOKEN_SECONDS = 14_400
_LAZADA_TOKEN_SECONDS = 604_800


def build_consent_url(client: ApiClient, platform: str, redirect_uri: str) -> str:
    """Build the URL of the seller consent page, which redirects to `redirect_uri` with an authorization code."""
    app = client.apps[platform]
    if platform != "shopee":
        query = {
            "response_type": "code",
            "client_id": app.key,
            "redirect_uri": redirect_uri,
            "force_auth": "true",
        }
        return f"{_LAZADA_CONSENT_URL}?{urlencode(query)}"
    now = int(client.clock())
    signature = app.digest(f"{app.key}{_SHOPEE_CONSENT_PATH}{now}")
    query = {
        "partner_id": app.key,
        "timestamp": now,
        "sign": signature,
        "redirect": redirect_uri,
    }
    return f"{app.token_gateway}{_SHOPEE_CONSENT_PATH}?{urlencode(query)}"


def exchange_auth_codes(client: ApiClient, grants: DataFrame) -> DataFrame:
    """Exchange the authorization `code` of each account in `grants` for its initial tokens."""
    return _request_tokens(
        client, grants.withColumn("refresh_token", lit(None).cast("string")), "code"
    )


def renew_tokens(client: ApiClient, accounts: DataFrame) -> DataFrame:
    """Request new tokens for accounts that have a `refresh_token`. Rejected accounts are omitted from the result."""
    return _request_tokens(client, accounts, "refresh_token")


def _request_tokens(
    client: ApiClient, accounts: DataFrame, grant_type: str
) -> DataFrame:
    is_shopee = col("platform") == "shopee"
    shopee_path, lazada_path = _TOKEN_PATHS[grant_type]
    calls = accounts.select(
        *ACCOUNT_KEY,
        "refresh_token",
        when(is_shopee, shopee_path).otherwise(lazada_path).alias("path"),
        create_map(lit(grant_type), col(grant_type)).alias("params"),
        lit(None).cast("string").alias("access_token"),
    )
    response_schema = (
        "access_token string, refresh_token string, expire_in string, expires_in string"
    )
    responses = (
        send_calls(client, calls)
        .filter("final")
        .withColumn("answer", parse_object(col("body"), response_schema))
    )
    ttl_seconds = coalesce(
        json_integer(coalesce("answer.expire_in", "answer.expires_in")),
        when(is_shopee, _SHOPEE_TOKEN_SECONDS).otherwise(_LAZADA_TOKEN_SECONDS),
    )
    expiry = col("fetched_at") + lit(timedelta(seconds=1)) * ttl_seconds
    return responses.filter(col("answer.access_token") != "").select(
        shiftrightunsigned(xxhash64(*ACCOUNT_KEY, "fetched_at"), 1).alias("save_id"),
        *ACCOUNT_KEY,
        col("fetched_at").alias("saved_at"),
        "answer.access_token",
        coalesce("answer.refresh_token", "refresh_token").alias("refresh_token"),
        concat(translate(expiry.cast("string"), " ", "T"), lit("Z")).alias(
            "token_expiry"
        ),
    )
