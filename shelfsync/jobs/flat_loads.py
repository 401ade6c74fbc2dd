"""Jobs that load already flattened records into the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfsync.catalog.merge import (
    CATALOG,
    from_staged,
    get_last_successful_loads,
    merge,
    merge_bulk,
    classify_merge_outcomes,
    get_latest_rows,
)
from shelfsync.schemas import COMPACT_COLUMNS, EXTRACTION_ORDER, RAW_ID_COLUMN
from shelfsync.sinks.dataset import Dataset


def merge_staged(dataset: Dataset, staged: DataFrame) -> DataFrame:
    """Upsert flat records into the catalog and return the updated catalog with each row's merge outcome."""
    with dataset.commit() as commit:
        before = commit.read(CATALOG)
        merge(commit, from_staged(staged))
    return classify_merge_outcomes(before, commit.read(CATALOG))


def merge_store(dataset: Dataset, staged: DataFrame, store: str) -> None:
    """Upsert one store's records using only the columns it provides. The table schema evolves as needed."""
    store_df = staged.filter(col("store_id") == store).select(
        *EXTRACTION_ORDER, *COMPACT_COLUMNS, RAW_ID_COLUMN[store]
    )
    with dataset.commit() as commit:
        merge_bulk(commit, from_staged(store_df), [store])


def refresh_in_full(dataset: Dataset, staged: DataFrame, runs: DataFrame) -> None:
    """Overwrite the catalog with the records from each account's last successful run, dropping all other rows."""
    with dataset.commit() as commit:
        commit.replace(
            CATALOG,
            get_latest_rows(from_staged(get_last_successful_loads(staged, runs))),
        )
