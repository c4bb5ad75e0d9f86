"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skywake.session import SETTING_PREFIX, build_session
from tests import made_up

# Limits low enough that a few hundred rows exercise the code paths for hot keys.
TIGHT_LIMITS = {
    "task_rows": 40,
    "broadcast_bytes": 2_000,
    "crowd_rows": 30,
    "search_rows": 64,
    "tile_rows": 16,
    "fan_out": 4,
    "slice_ms": 60_000,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of jobs too short to benefit from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.log.level": "FATAL",
    }
    session = build_session("tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight_spark(spark) -> SparkSession:
    """Return a session with limits low enough to force skew handling on small inputs.

    It uses a non-UTC time zone, since results must not depend on the session time zone.
    """
    session = spark.newSession()
    for name, value in TIGHT_LIMITS.items():
        session.conf.set(SETTING_PREFIX + name, value)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(params=["spark", "tight_spark"])
def either_spark(request) -> SparkSession:
    """Run a test with the default limits and again with ``TIGHT_LIMITS``."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def any_tables(request) -> str:
    """Run a test against each of the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
