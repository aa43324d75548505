"""Shared Spark session and data directory fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sessionrank.session import MAX_GROUP_ROWS, SMALL_INPUT_BYTES, create_local_session
from tests import sample_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a Spark session in a non-UTC time zone to expose any dependence on the session time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": 4,
        "spark.sql.leafNodeDefaultParallelism": 3,
    }
    session = create_local_session(8, "6g", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Create a session that forces large-data code paths by disabling broadcasts and splitting groups at 25 rows."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, 25)
    session.conf.set(SMALL_INPUT_BYTES, -1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return sample_data.write_folder(
        tmp_path_factory.mktemp("odd"), sample_data.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return sample_data.write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def work_dir(tmp_path: Path) -> str:
    return str(tmp_path / "work")
