"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from tests.tables import generate_edge_case_tables, write_tables
from touchledger.operators.skew import MIN_SLICE_ROWS
from touchledger.session import build_session, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session in a time zone with daylight saving time, which must not affect any result.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tiny_slices(spark):
    """Treat keys with a few dozen rows as hot, so that small datasets exercise skew handling."""
    with settings(spark, {MIN_SLICE_ROWS: "8"}):
        yield


def sample_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the smallest sample dataset."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a sample dataset that is large enough to train models on."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to small edge-case tables with ties, nulls, duplicates and one very active user."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
