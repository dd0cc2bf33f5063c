"""Shared fixtures for Spark sessions, scratch layers and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallymart.operators.joins import BROADCAST_LIMIT_SETTING
from tallymart.session import build_session
from tallymart.storage.tables import Layer

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> SparkSession:
    """A session that forces the large-data code paths, in a time zone with DST transitions at midnight."""
    session = spark.newSession()
    for key, value in {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/Santiago",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def layer(spark: SparkSession) -> Layer:
    return Layer.scratch(spark)
