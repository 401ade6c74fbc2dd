"""Manage account OAuth tokens in a dataset: obtain the initial tokens and refresh them during API calls."""

from __future__ import annotations

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfsync.monitoring.tokens import EXPIRY_BUFFER, get_latest_saves, token_actions
from shelfsync.operators.frames import union_all
from shelfsync.operators.keyed import semi_join, lookup_join
from shelfsync.schemas import ACCOUNT_KEY, TABLE_SCHEMAS
from shelfsync.sinks.dataset import ConcurrentCommitError, Dataset, Table
from shelfsync.sources.api import ApiClient, send_calls
from shelfsync.sources.oauth import exchange_auth_codes, renew_tokens
from shelfsync.storage import materialize, scratch_scope

TOKEN_SAVES = Table("token_saves", TABLE_SCHEMAS["token_saves"])

_TOKEN = [*ACCOUNT_KEY, "access_token"]


@scratch_scope()
def authorize(dataset: Dataset, client: ApiClient, grants: DataFrame) -> DataFrame:
    """Exchange each account's authorization `code` in `grants` for its initial tokens, then store and return them."""
    return _store_tokens(
        dataset,
        exchange_auth_codes(client, grants.filter(col("platform").isin(*client.apps))),
    )


def _store_tokens(dataset: Dataset, saves: DataFrame) -> DataFrame:
    """Append `saves`, retrying on every commit conflict because a refresh token may be single-use."""
    while True:
        with suppress(ConcurrentCommitError), dataset.commit() as commit:
            return commit.append(TOKEN_SAVES, saves)


class AuthorizedCaller:
    """Sends authenticated calls for `accounts`, first refreshing and storing any tokens that are due for refresh.

    An account's current tokens come from its latest save in either `saves` or the dataset. They are checked before each
    pass over the calls. A token that expires during a pass is refreshed, and the affected calls are retried.
    """

    def __init__(
        self,
        dataset: Dataset,
        client: ApiClient,
        accounts: DataFrame,
        saves: DataFrame,
        expiry_buffer: timedelta = EXPIRY_BUFFER,
    ):
        self._dataset = dataset
        self._client = client
        self._margin = expiry_buffer
        latest_saves = get_latest_saves(union_all([saves, dataset.read(TOKEN_SAVES)]))
        self._saves = materialize(semi_join(latest_saves, accounts, ACCOUNT_KEY))
        self._tried = self._saves.select(*_TOKEN).limit(0)
        self._waves: list[DataFrame] = []

    def answers(self, calls: DataFrame) -> DataFrame:
        """Send a batch of calls and return each call's final response. Calls for accounts with no token are skipped."""
        tokens = self._current_tokens(refused=calls.limit(0))
        attempts = send_calls(
            self._client,
            lookup_join(calls, tokens, ACCOUNT_KEY, "inner"),
            self._current_tokens,
        )
        self._waves.append(attempts.withColumn("wave", lit(len(self._waves))))
        return attempts.filter("final")

    def attempts(self) -> DataFrame:
        """Return all attempts made so far, with their batch number in `wave`."""
        return union_all(self._waves)

    def _current_tokens(self, refused: DataFrame) -> DataFrame:
        """Return each account's `access_token` after refreshing tokens that are due or were used by `refused` calls.

        If a refresh is rejected, the existing token stays in use and its refresh is not retried.
        """
        tokens = token_actions(self._saves, self._client.now(), self._margin).filter(
            col("refresh_token") != ""
        )
        rejected = semi_join(tokens.filter("action = 'use'"), refused, ACCOUNT_KEY)
        to_refresh = materialize(
            tokens.filter("action = 'refresh'")
            .union(rejected)
            .join(self._tried, _TOKEN, "left_anti")
        )
        if not to_refresh.isEmpty():
            refreshed = _store_tokens(
                self._dataset, renew_tokens(self._client, to_refresh)
            )
            self._saves = materialize(
                self._saves.join(refreshed, ACCOUNT_KEY, "left_anti").unionByName(
                    refreshed
                )
            )
            self._tried = self._tried.union(to_refresh.select(*_TOKEN))
        return self._saves.select(*_TOKEN)
