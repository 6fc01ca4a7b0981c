"""Shared test fixtures: a small Spark session and the test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyport.runtime import build_session
from tallyport.sources.catalog import generate_unique_table_name
from tallyport.sources.lake import Lake
from tests import made_up

# Test inputs are too small to benefit from the optimizing JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session_dir = tmp_path_factory.mktemp("session")
    settings = {
        "spark.checkpoint.dir": str(session_dir / "shared"),
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.warehouse.dir": str(session_dir / "warehouse"),
        "spark.ui.showConsoleProgress": False,
    }
    # Use four cores and retry a failed task once, to mimic task retries on a cluster.
    session = build_session("tallyport-tests", "local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def table_name() -> str:
    return generate_unique_table_name()


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def numberless_dir(tmp_path_factory) -> str:
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("numberless"), made_up.generate_tables_without_numbers()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def data_dirs(small_dir, awkward_dir, numberless_dir, empty_dir) -> list[str]:
    """Return the directories of the regular dataset and the three edge-case datasets."""
    return [small_dir, awkward_dir, numberless_dir, empty_dir]
