"""Marketplace product catalogs on Spark: fetch, validate, normalize, merge, check and report."""

from shelfsync.catalog.checks import run_checks
from shelfsync.catalog.merge import install_catalog, read_catalog
from shelfsync.ingest.chain import validate_pages
from shelfsync.ingest.normalize import (
    lazada_products,
    product_records,
    redmart_products,
    shopee_products,
)
from shelfsync.jobs.sync import sync, verdicts_of
from shelfsync.session import build_session
from shelfsync.sinks.dataset import Dataset
from shelfsync.sources.page_files import read_page_files, stream_page_files
from shelfsync.streaming.refresh import refresh

__all__ = [
    "Dataset",
    "build_session",
    "install_catalog",
    "lazada_products",
    "product_records",
    "read_catalog",
    "read_page_files",
    "redmart_products",
    "refresh",
    "run_checks",
    "shopee_products",
    "stream_page_files",
    "sync",
    "validate_pages",
    "verdicts_of",
]
