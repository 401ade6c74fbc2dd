"""Standalone loaders that write six-column records to a named dataset without running data quality checks."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfsync.jobs.sync import extract, write_load
from shelfsync.schemas import COMPACT_COLUMNS, PLATFORMS
from shelfsync.sinks.dataset import Dataset
from shelfsync.storage import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of a loader run: the target dataset, load IDs and tables."""

    dataset: Dataset
    load_ids: list[str]
    tables: list[str]

    def __str__(self) -> str:
        return (
            f"{len(self.load_ids)} load(s) into {self.dataset.root.uri}, the first with id {self.load_ids[0]}; "
            f"tables: {', '.join(self.tables)}"
        )


@scratch_scope()
def load_compact(
    pages: DataFrame,
    warehouse: str,
    dataset_name: str,
    platforms: Sequence[str] = PLATFORMS,
    dev_mode: bool = False,
) -> LoadReport:
    """Merge the six common columns of `platforms` into the dataset `dataset_name` in the `warehouse` directory.

    In `dev_mode` the load is written to a new sibling dataset, and the named one is neither read nor modified.
    """
    missing = [
        name
        for name, value in (("warehouse", warehouse), ("dataset_name", dataset_name))
        if not value
    ]
    if missing:
        raise ValueError(f"Missing required settings: {', '.join(missing)}.")
    folder = f"{dataset_name}_dev_{uuid.uuid4().hex[:12]}" if dev_mode else dataset_name
    dataset = Dataset(pages.sparkSession, f"{warehouse}/{folder}")
    extracted = extract(pages, platforms, COMPACT_COLUMNS)
    with dataset.commit() as commit:
        write_load(commit, extracted, platforms)
    report = LoadReport(dataset, [commit.id], commit.tables())
    log.info("%s", report)
    return report


def load_shopee(
    pages: DataFrame, warehouse: str, dataset_name: str, dev_mode: bool = False
) -> LoadReport:
    """Run `load_compact` for Shopee only."""
    return load_compact(pages, warehouse, dataset_name, ["shopee"], dev_mode)


def load_redmart(
    pages: DataFrame, warehouse: str, dataset_name: str, dev_mode: bool = False
) -> LoadReport:
    """Run `load_compact` for Redmart only."""
    return load_compact(pages, warehouse, dataset_name, ["redmart"], dev_mode)


def load_lazada(
    pages: DataFrame, warehouse: str, dataset_name: str, dev_mode: bool = False
) -> LoadReport:
    """Run `load_compact` for Lazada only."""
    return load_compact(pages, warehouse, dataset_name, ["lazada"], dev_mode)
