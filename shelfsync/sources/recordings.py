"""Replay previously landed pages as API responses, to dry-run a fetch without calling any marketplace."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.request import Request

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from shelfsync.operators.keyed import lookup_join
from shelfsync.schemas import ACCOUNT_KEY, PAGE_KEY, PLATFORMS
from shelfsync.sources.api import AppConfig, ApiClient, Response
from shelfsync.storage import materialize

_CALL_KEY = [*ACCOUNT_KEY, "feed", "page_no"]
_NOT_FOUND_RESPONSE = (404, None)

# Calls are still signed as usual, but with placeholder credentials.
_PLACEHOLDER_APP = AppConfig(
    key="0",
    secret="rehearsal",
    gateway="https://api.invalid",
    token_gateway="https://auth.invalid",
)


@dataclass(frozen=True)
class RecordedClient(ApiClient):
    """API client that joins each call to its recorded response before tasks run. Unmatched calls return 404."""

    recordings: DataFrame | None = None

    def equip(self, calls: DataFrame) -> DataFrame:
        """Join calls to their recordings.

        The recorded page size and offset take precedence, since some accounts were fetched with smaller pages.
        """
        if "page_no" not in calls.columns:
            return calls
        pagination_columns = [
            name for name in ("page_size", "page_offset") if name in calls.columns
        ]
        overrides = {
            name: coalesce(f"recording.{name}", name) for name in pagination_columns
        }
        return lookup_join(calls, self.recordings, _CALL_KEY).withColumns(overrides)

    def _exchange(self, call: dict, request: Request) -> Response:
        return (
            (200, call["recording"]["body"])
            if call.get("recording")
            else _NOT_FOUND_RESPONSE
        )

    def __getstate__(self) -> dict:
        return {**vars(self), "recordings": None}


def build_recorded_client(pages: DataFrame) -> RecordedClient:
    """Build a client that replays each account's latest run from the landed `pages`."""
    latest_runs = materialize(
        pages.groupBy(*ACCOUNT_KEY)
        .agg(F.max("run_id").alias("run_id"))
        .select("run_id")
    )
    recorded_pages = lookup_join(
        pages, latest_runs, ["run_id"], "left_semi"
    ).dropDuplicates(PAGE_KEY)
    recordings = recorded_pages.select(
        *_CALL_KEY, struct("page_size", "page_offset", "body").alias("recording")
    )
    # Hint a sort-merge join to prevent a broadcast: bodies are many times larger in memory than on disk.
    return RecordedClient(
        dict.fromkeys(PLATFORMS, _PLACEHOLDER_APP),
        recordings=materialize(recordings).hint("merge"),
    )
