"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from labelmend import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # maxFailures=2 allows a failed task to be retried, as it would be on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def tables() -> str:
    """Path to the provided dataset at the smallest scale where models must meet the minimum accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def dirty_copies() -> list[str]:
    """A list with the path to the dataset copy with injected nulls and duplicates, or empty if absent."""
    return list(
        filter(os.path.isdir, [os.path.join(os.environ["TEST_DATA_DIR"], "odd")])
    )


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small handwritten dataset covering each kind of data quality issue."""
    return samples.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset with stored models but otherwise empty tables."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["tables", "odd_tables", "empty_tables"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the three dataset directories."""
    return request.getfixturevalue(request.param)
