"""Fixtures shared by all tests. Set `TEST_DATA_DIR` to the directory containing the datasets."""

import os
from collections.abc import Iterator

import duckdb
import pytest
from pyspark.sql import SparkSession

from lapsewise.session import build_session
from tests.comparison import connect_duckdb
from tests.support import LARGE_TABLE_CONF, settings

# Tests run many tiny jobs, for which the overhead of the JVM's optimising compiler outweighs the speedup.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--data-set",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to run the queries on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            # Use a time zone far from UTC to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--data-set")
    )


@pytest.fixture(scope="session")
def duck(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture(params=["one partition", "many partitions"])
def any_partitioning(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test twice: with Spark's plan for small inputs, and with large-table range partitioning and joins."""
    with settings(
        spark, LARGE_TABLE_CONF if request.param == "many partitions" else {}
    ):
        yield
