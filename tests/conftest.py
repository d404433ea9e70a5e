"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from brookmill.session import get_session, scoped_settings
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "4g",
        # An unusual offset (UTC+05:45) exposes expressions that assume a UTC session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("brookmill-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path of a dataset large enough for model evaluation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the plans used when both sides are large."""
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the sample tables with default settings, then the edge-case tables with broadcast joins disabled."""
    if request.param == "odd":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(f"{request.param}_dir")
