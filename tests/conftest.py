"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from gantryflow.session import SETTINGS_PREFIX, build_session
from tests.odd_city import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        "gantryflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Set a Spark config, or a library setting by its unprefixed name, for a single test."""
    changed_keys = []

    def set_config(name: str, value: object) -> None:
        changed_keys.append(
            name if name.startswith("spark.") else SETTINGS_PREFIX + name
        )
        spark.conf.set(changed_keys[-1], str(value))

    yield set_config
    for name in changed_keys:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset: two weeks of data for a small city."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with many ties, boundary values and malformed values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path) -> str:
    """Return a fresh output path for a job."""
    return str(tmp_path / "out")
