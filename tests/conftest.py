"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ridewait.session import RECOMMENDED_SETTINGS
from tests.rough_data import generate_edge_case_tables, write_tables

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session in a time zone with DST, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.default.parallelism", "3")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return dataset paths: the supplied scale factors, a small edge-case set and an empty set."""
    paths = {
        scale: f"{os.environ['TEST_DATA_DIR']}/{scale}" for scale in ("sf0.01", "sf0.1")
    }
    paths["rough"] = write_tables(
        tmp_path_factory.mktemp("rough"), generate_edge_case_tables()
    )
    paths["empty"] = write_tables(tmp_path_factory.mktemp("empty"), {})
    return paths
