"""Shared fixtures for the Spark session and sample tables."""

import os
from collections.abc import Iterator
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_rows, write_tables
from trendboard.operators import joins
from trendboard.session import create_session, overridden


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local Spark session in a time zone with daylight saving time, which must not affect any result."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Tests run many small plans once each, so the JVM's optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("odd"), generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def small_partitions(spark) -> Iterator[None]:
    """Disable partition coalescing and broadcast joins so small inputs exercise the large-input code paths."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, spark_conf), mock.patch.multiple(
        joins, BROADCAST_BYTES=-1, MAX_PUSHED_VALUES=0
    ):
        yield
