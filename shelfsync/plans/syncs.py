"""End-to-end plans for loading landed pages into the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length, sha2

from shelfsync.catalog.merge import install_catalog, read_catalog
from shelfsync.jobs import backlog, bookkeeping, loaders
from shelfsync.jobs.fetch import fetch
from shelfsync.jobs.sync import LOADS, summarize_load_changes, sync, verdicts_of
from shelfsync.operators.frames import union_all
from shelfsync.plans._datasets import dataset_with_catalog, empty_dataset
from shelfsync.schemas import ACCOUNT_KEY, COMPACT_COLUMNS, PAGE_KEY, PLATFORMS
from shelfsync.sinks.dataset import Dataset
from shelfsync.sinks.landing import land_pages
from shelfsync.sources.page_files import read_page_files
from shelfsync.sources.recordings import build_recorded_client
from shelfsync.sources.tables import read_landed_pages, read_table, read_tables
from shelfsync.storage import new_folder_path

_DATASET_NAME = "catalog"


def _synced_catalog(
    spark: SparkSession, data_dir: str, platforms: Sequence[str]
) -> DataFrame:
    dataset = dataset_with_catalog(spark, data_dir)
    sync(dataset, read_landed_pages(spark, data_dir), platforms)
    return read_catalog(dataset)


def sync_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after loading and validating all three marketplaces."""
    return _synced_catalog(spark, data_dir, PLATFORMS)


def sync_shopee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after loading and validating Shopee only."""
    return _synced_catalog(spark, data_dir, ["shopee"])


def sync_redmart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after loading and validating Redmart only."""
    return _synced_catalog(spark, data_dir, ["redmart"])


def sync_lazada(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after loading and validating Lazada only."""
    return _synced_catalog(spark, data_dir, ["lazada"])


def sync_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full sync and return the six quality check results stored with the load."""
    dataset = dataset_with_catalog(spark, data_dir)
    return verdicts_of(dataset, sync(dataset, read_landed_pages(spark, data_dir)))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full sync and return its run, page and rejected page counts per marketplace."""
    dataset = dataset_with_catalog(spark, data_dir)
    sync(dataset, read_landed_pages(spark, data_dir))
    return dataset.read(LOADS).select(
        "platform", "runs", "runs_without_ids", "pages", "rejected_pages"
    )


def staggered_platform_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the three marketplaces into one catalog sequentially and summarize each commit's changes."""
    dataset = dataset_with_catalog(spark, data_dir)
    pages = read_landed_pages(spark, data_dir)
    summaries = {
        platform: summarize_load_changes(dataset, sync(dataset, pages, [platform]))
        for platform in PLATFORMS
    }
    return union_all(
        summary.select(
            lit(commit_no).alias("commit_no"), lit(platform).alias("writer"), "*"
        )
        for commit_no, (platform, summary) in enumerate(summaries.items(), 1)
    )


def sync_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backlog job after one load, resume it in a second job, and return the daily load ledger."""
    root = dataset_with_catalog(spark, data_dir).root.uri
    pages = read_landed_pages(spark, data_dir)
    backlog.load_backlog(Dataset(spark, root), pages, max_loads=1)
    backlog.load_backlog(Dataset(spark, root), pages)
    return Dataset(spark, root).read(backlog.LEDGER)


def standalone_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-column catalog after each marketplace's standalone loader has merged into it."""
    warehouse = new_folder_path(spark, "warehouse")
    dataset = Dataset(spark, f"{warehouse}/{_DATASET_NAME}")
    install_catalog(
        dataset, read_table(spark, data_dir, "products").select(*COMPACT_COLUMNS)
    )
    for loader in (loaders.load_shopee, loaders.load_redmart, loaders.load_lazada):
        loader(read_landed_pages(spark, data_dir), warehouse, _DATASET_NAME)
    return read_catalog(dataset)


def dev_mode_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-column catalog from a dev-mode load, which starts empty alongside the existing dataset."""
    warehouse = new_folder_path(spark, "warehouse")
    install_catalog(
        Dataset(spark, f"{warehouse}/{_DATASET_NAME}"),
        read_table(spark, data_dir, "products"),
    )
    report = loaders.load_compact(
        read_landed_pages(spark, data_dir), warehouse, _DATASET_NAME, dev_mode=True
    )
    return read_catalog(report.dataset)


def replace_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active Shopee item ids from each shop's latest run."""
    dataset = empty_dataset(spark)
    bookkeeping.store_item_ids(dataset, read_landed_pages(spark, data_dir))
    return dataset.read(bookkeeping.ITEM_IDS)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-run audit of fetched pages, rejected pages, and extracted records and keys."""
    dataset = empty_dataset(spark)
    bookkeeping.audit_runs(
        dataset,
        read_landed_pages(spark, data_dir),
        read_table(spark, data_dir, "sync_runs"),
    )
    return dataset.read(bookkeeping.RUN_AUDIT)


def fetch_marketplace_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the fetch for every account, serving signed requests from its latest recorded run."""
    accounts, token_saves, recorded_pages = read_tables(
        spark, data_dir, "shop_accounts", "token_saves", "api_pages"
    )
    runs = fetch(
        empty_dataset(spark),
        build_recorded_client(recorded_pages),
        accounts,
        token_saves,
        new_folder_path(spark, "archive"),
    )
    return runs.select(
        *ACCOUNT_KEY, "status", "requests", "retries", "pages", "bad_pages", "records"
    )


def land_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to the file archive and read them back with each body's size and hash."""
    archive = new_folder_path(spark, "archive")
    land_pages(read_table(spark, data_dir, "api_pages"), archive)
    return read_page_files(spark, archive).select(
        *PAGE_KEY,
        "shop_id",
        "platform",
        "fetch_date",
        "page_offset",
        "fetched_at",
        octet_length("body").cast("bigint").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )
