"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from brandwise import session
from brandwise.sources.outputs import Workspace
from tests.odd_tables import make_edge_case_rows
from tests.support import write_tables

# Thresholds low enough that a few dozen rows trigger the code paths for hot keys and tables too large to broadcast.
TIGHT_LIMITS = {
    session.BROADCAST_ROWS.key: 2,
    session.GROUP_ROWS.key: 16,
    session.TILE_ROWS.key: 7,
    session.BASKET_BRANDS.key: 12,
    session.VECTOR_BRANDS.key: 9,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return session.with_recommended_settings(spark)


def _sample_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    with session.overridden(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=["usual limits", "tight limits"])
def either_limits(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with default limits, and with limits that force the code paths for large or skewed data."""
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")
