from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfsync.session import build_session
from shelfsync.sinks.dataset import Dataset
from tests.awkward_tables import generate_edge_case_tables
from tests.support import SMALL_RANGE_CONF, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session whose time zone has a DST transition in the data's date range, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def dataset(spark, tmp_path) -> Dataset:
    return Dataset(spark, str(tmp_path / "dataset"))


@pytest.fixture
def tiny_ranges(spark):
    with settings(spark, SMALL_RANGE_CONF):
        yield
