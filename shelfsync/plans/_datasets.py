"""Dataset factories for queries that write tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfsync.catalog.merge import install_catalog
from shelfsync.sinks.dataset import Dataset
from shelfsync.sources.tables import read_table
from shelfsync.storage import new_folder_path


def empty_dataset(spark: SparkSession) -> Dataset:
    """Create an empty dataset in a new subdirectory of the shared storage directory."""
    return Dataset(spark, new_folder_path(spark, "dataset"))


def dataset_with_catalog(spark: SparkSession, data_dir: str) -> Dataset:
    """Create a dataset with its catalog seeded from the `products` input table."""
    dataset = empty_dataset(spark)
    install_catalog(dataset, read_table(spark, data_dir, "products"))
    return dataset
