"""Shared pytest fixtures for Spark sessions and input data."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.messy_data import MessyData, write_dataset
from wardlake.session import MAX_BROADCAST_ROWS, MIN_SPLIT_ROWS, start_session
from wardlake.sources.datasets import SCHEMAS
from wardlake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with daylight saving time, to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "wardlake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Disable the optimizing JIT compiler: its overhead outweighs the gains for many short tests.
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
            ),
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark: SparkSession) -> SparkSession:
    """Return a session that splits hot keys and rarely broadcasts, to exercise large-data code paths on small inputs."""
    session = spark.newSession()
    session.conf.set(MIN_SPLIT_ROWS, "1")
    session.conf.set(MAX_BROADCAST_ROWS, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy() -> MessyData:
    return MessyData(seed=1)


@pytest.fixture(scope="session")
def messy_dir(messy: MessyData, tmp_path_factory: pytest.TempPathFactory) -> str:
    return messy.write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_dataset(data_dir, name, [])
    return str(data_dir)
