"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedgauge import build_session
from feedgauge.operators import ordering
from tests.tables import TableFactory, generate_edge_case_rows

# Disable partition coalescing and automatic broadcast joins so small data runs like large data.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone far from UTC, to expose results that depend on it."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override the Spark session config for one test."""
    original_conf: dict[str, str] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(
    configure: Callable[[str, object], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Apply `CLUSTER_LIKE_CONF` for one test and split even tiny inputs into multiple ranges."""
    monkeypatch.setattr(ordering, "RANGE_ROWS", 1)
    for key, value in CLUSTER_LIKE_CONF.items():
        configure(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, or skip the test if none is configured."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with nulls, duplicates, extreme IDs and boundary times."""
    return TableFactory(spark, tmp_path_factory.mktemp("awkward")).land(
        **generate_edge_case_rows()
    )


@pytest.fixture
def tables(spark: SparkSession, tmp_path: Path) -> TableFactory:
    """Return a factory for one test's input tables."""
    return TableFactory(spark, tmp_path / "input")


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "output")
