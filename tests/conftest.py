"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.building import low_thresholds, write_edge_case_tables

# The tests run thousands of tiny Spark jobs, so runtime is dominated by code compilation and plan string generation.
_TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=_TEST_SPARK_CONF)
        # Results must not depend on the session time zone, so test with a fractional-hour UTC offset.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small, skewed tables with nulls, duplicates and boundary values."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def everything_is_big(spark: SparkSession) -> Iterator[None]:
    with low_thresholds(spark):
        yield
