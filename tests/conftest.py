"""Shared fixtures for Spark sessions and test data."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerflow import Ledger, Warehouse, build_session
from ledgerflow.operators.skew import HOT_KEY_SETTING
from tests.support.awkward_ledger import write_edge_case_ledger
from tests.support.comparison import SqlDefinitions

# Simulate a large input: disable auto-broadcast and partition coalescing, and make most keys hot.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_SETTING: "3",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        local_cores=8,
        settings={
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # A time zone with a half-hour offset and DST exposes any dependence on local time.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for name, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "large_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test with both the small-data and large-data query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root: Path) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_ledger(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def expected(awkward_dir: str) -> SqlDefinitions:
    return SqlDefinitions(awkward_dir)


@pytest.fixture
def ledger(spark: SparkSession, awkward_dir: str) -> Ledger:
    return Ledger(spark, awkward_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
