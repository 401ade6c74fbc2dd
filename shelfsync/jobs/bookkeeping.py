"""Idempotent jobs that maintain the catalog's auxiliary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from shelfsync.catalog.history import build_version_history
from shelfsync.ingest.chain import rejected_pages, validate_pages
from shelfsync.ingest.feeds import ID_FEEDS, SHOPEE_LIST
from shelfsync.ingest.records import get_listed_ids, get_loaded_ids, summarize_runs
from shelfsync.jobs.sync import QUARANTINE
from shelfsync.monitoring.tokens import token_states
from shelfsync.sinks.dataset import Dataset, Table
from shelfsync.storage import materialize, scratch_scope

RUN_AUDIT = Table(
    "run_audit",
    "run_id bigint, shop_id bigint, platform string, started_at timestamp_ntz, status string, pages bigint, "
    "rejected_pages bigint, ids_found bigint, records bigint, keys_written bigint, load_id string",
    key=["run_id"],
)
ITEM_IDS = Table(
    "item_ids",
    "shop_id bigint, run_id bigint, page_no bigint, pos int, item_id bigint",
    key=["shop_id"],
)
ITEM_ID_RUNS = Table("item_id_runs", "shop_id bigint, run_id bigint", key=["shop_id"])
PRODUCT_HISTORY = Table(
    "product_history",
    "platform_id string, store_id string, version_no bigint, product_name string, barcode string, "
    "image_url string, valid_from timestamp_ntz, valid_to timestamp_ntz, sightings bigint",
)
TOKEN_STATE = Table(
    "token_state",
    "shop_id bigint, platform string, state_key string, save_id bigint, saved_at timestamp_ntz, "
    "access_token string, refresh_token string, token_expiry string, saves bigint",
)


@scratch_scope()
def quarantine(dataset: Dataset, pages: DataFrame) -> None:
    """Upsert rejected pages into the quarantine table without loading the accepted pages."""
    with dataset.commit() as commit:
        commit.upsert(
            QUARANTINE, rejected_pages(validate_pages(pages, with_records=False), pages)
        )


@scratch_scope()
def audit_runs(dataset: Dataset, pages: DataFrame, runs: DataFrame) -> None:
    """Upsert an audit row with the fetched, rejected and extracted counts for each run in `pages`."""
    validated = validate_pages(pages, ID_FEEDS)
    counts = {"records": count("*"), "keys_written": count_distinct("platform_id")}
    extracted = (
        get_loaded_ids(validated)
        .groupBy("run_id")
        .agg(*(expr.alias(name) for name, expr in counts.items()))
    )
    audit = (
        summarize_runs(validated)
        .join(extracted, "run_id", "left")
        .fillna(0, list(counts))
        .join(runs.select("run_id", "started_at", "status"), "run_id", "left")
    )
    with dataset.commit() as commit:
        commit.upsert(
            RUN_AUDIT,
            audit.withColumn("load_id", lit(commit.id)).select(*RUN_AUDIT.columns),
        )


@scratch_scope()
def store_item_ids(dataset: Dataset, pages: DataFrame) -> None:
    """Replace each shop's active Shopee ids with those from its latest run, even if that run listed none.

    The source run id is stored too, so a late-arriving older run cannot overwrite newer data.
    """
    list_pages = pages.filter(col("feed") == SHOPEE_LIST.name)
    with dataset.commit() as commit:
        stored_runs = commit.read(ITEM_ID_RUNS).withColumnRenamed("run_id", "held")
        latest_runs = (
            list_pages.groupBy("shop_id")
            .agg(F.max("run_id").alias("run_id"))
            .join(stored_runs, "shop_id", "left")
        )
        updates = materialize(
            latest_runs.filter("held is null or run_id >= held").drop("held")
        )
        ids = get_listed_ids(
            validate_pages(
                list_pages.join(updates, ["shop_id", "run_id"], "left_semi"),
                [SHOPEE_LIST],
            )
        )
        commit.upsert(ITEM_IDS, ids.select(*ITEM_IDS.columns), clear=updates)
        commit.upsert(ITEM_ID_RUNS, updates)


@scratch_scope()
def store_history(dataset: Dataset, staged: DataFrame) -> None:
    """Rebuild the full product version history from the flattened records of all runs."""
    with dataset.commit() as commit:
        commit.replace(PRODUCT_HISTORY, build_version_history(staged))


def store_token_state(dataset: Dataset, saves: DataFrame) -> None:
    """Store each account's current tokens for use by the next run."""
    with dataset.commit() as commit:
        commit.replace(TOKEN_STATE, token_states(saves))
