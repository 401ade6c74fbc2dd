"""Reports on each account's OAuth token state, derived from the log of token saves."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct, when

from shelfsync.functions.text import null_if_empty
from shelfsync.functions.times import timestamp_literal, parse_iso_time
from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import latest_per_key, latest_with_aggregates
from shelfsync.operators.ordered import OrderedGroups, max_before
from shelfsync.schemas import ACCOUNT_KEY

# An access token is refreshed this long before it expires.
EXPIRY_BUFFER = timedelta(minutes=5)
REFRESH_TOKEN_LIFETIME = timedelta(days=30)
REFRESH_TOKEN_NOTICE = timedelta(days=7)

_SAVE_ORDER = ["saved_at", "save_id"]


def _is_refresh_due(as_of: Column, expires_at: Column, buffer: timedelta) -> Column:
    return as_of >= expires_at - lit(buffer)


def get_latest_saves(saves: DataFrame) -> DataFrame:
    """Return the latest token save for each account, with all columns."""
    return latest_per_key(saves, ACCOUNT_KEY, _SAVE_ORDER)


def token_states(saves: DataFrame) -> DataFrame:
    """Return the latest token save and the number of distinct saves for each account."""
    state_key = concat("platform", lit("_oauth_tokens")).alias("state_key")
    latest = latest_with_aggregates(
        saves.distinct(), ACCOUNT_KEY, _SAVE_ORDER, saves=count("*")
    )
    return latest.select(
        *ACCOUNT_KEY,
        state_key,
        "save_id",
        "saved_at",
        "access_token",
        "refresh_token",
        "token_expiry",
        "saves",
    )


def token_actions(
    saves: DataFrame, as_of: datetime, buffer: timedelta = EXPIRY_BUFFER
) -> DataFrame:
    """Return each account's latest token save with the required `action`: `use`, `refresh` or `unusable`.

    If the expiry cannot be parsed, `expired` is null and the access token is treated as invalid.
    """
    action = (
        when(~col("expired"), "use")
        .when(col("refresh_token") != "", "refresh")
        .otherwise("unusable")
    )
    return (
        get_latest_saves(saves)
        .withColumn("expires_at", parse_iso_time(col("token_expiry")))
        .withColumn(
            "expired",
            _is_refresh_due(timestamp_literal(as_of), col("expires_at"), buffer),
        )
        .withColumn("action", action)
    )


def authorization_alerts(
    accounts: DataFrame,
    saves: DataFrame,
    as_of: datetime,
    lifetime: timedelta = REFRESH_TOKEN_LIFETIME,
    notice_period: timedelta = REFRESH_TOKEN_NOTICE,
) -> DataFrame:
    """Return accounts whose refresh token is `missing`, `expired` or `expiring`.

    A token's lifetime is measured from its first save.
    """
    tokens = saves.groupBy(*ACCOUNT_KEY, "refresh_token").agg(
        F.min("saved_at").alias("issued_at"),
        F.max(struct(*_SAVE_ORDER)).alias("last_save"),
    )
    latest = latest_per_key(tokens, ACCOUNT_KEY, ["last_save"]).filter(
        null_if_empty(col("refresh_token")).isNotNull()
    )
    expires_at = col("issued_at") + lit(lifetime)
    alert = (
        when(expires_at.isNull(), "missing")
        .when(expires_at <= timestamp_literal(as_of), "expired")
        .when(expires_at <= timestamp_literal(as_of + notice_period), "expiring")
    )
    return (
        accounts.join(latest, ACCOUNT_KEY, "left")
        .select(
            *ACCOUNT_KEY,
            alert.alias("alert"),
            "issued_at",
            expires_at.alias("expires_at"),
        )
        .filter(col("alert").isNotNull())
    )


def stale_token_calls(
    requests: DataFrame, saves: DataFrame, buffer: timedelta = EXPIRY_BUFFER
) -> DataFrame:
    """Return requests sent while the account's token was missing, had an unknown expiry or was due for refresh.

    This is an as-of join: saves and requests are unioned into one timeline per account, and each request takes
    the latest preceding save. This avoids comparing a request against all of the account's saves.
    """
    save = struct(*_SAVE_ORDER, parse_iso_time(col("token_expiry")).alias("expires_at"))

    def to_events(
        df: DataFrame, time_col: str, id_col: str, is_call: bool, *extra_cols: Column
    ) -> DataFrame:
        order_cols = (
            col(time_col).alias("at"),
            lit(is_call).alias("is_call"),
            col(id_col).alias("id"),
        )
        return df.select(*ACCOUNT_KEY, *order_cols, *extra_cols)

    timeline = union_all(
        [
            to_events(saves, "saved_at", "save_id", False, save.alias("save")),
            to_events(requests, "sent_at", "request_id", True),
        ]
    )
    by_account = OrderedGroups(ACCOUNT_KEY, ["at", "is_call", "id"], like=timeline)
    calls = by_account.scan(
        timeline.distinct(), in_force=max_before(col("save"))
    ).filter("is_call")
    problem = (
        when(col("in_force").isNull(), "no_token")
        .when(col("in_force.expires_at").isNull(), "unknown_expiry")
        .when(_is_refresh_due(col("at"), col("in_force.expires_at"), buffer), "expired")
    )
    return calls.filter(problem.isNotNull()).select(
        col("id").alias("request_id"),
        *ACCOUNT_KEY,
        col("at").alias("sent_at"),
        "in_force.save_id",
        "in_force.expires_at",
        problem.alias("problem"),
    )
