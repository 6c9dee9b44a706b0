"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from ordersift.operators.hot_keys import HOT_ROWS_SETTING
from ordersift.operators.scratch import scratch_scope
from ordersift.session import build_session, using_settings
from ordersift.sources.catalog import Database
from tests.made_up_tables import write_empty_tables, write_edge_case_tables

# The tests run many short jobs, so the JVM's optimising JIT compiler only adds overhead.
QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Force small inputs through the code paths for hot keys and for tables too large to broadcast.
AT_SCALE_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_ROWS_SETTING: "3"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "ordersift tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": QUICK_START_JVM,
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def remove_scratch_tables() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    with using_settings(spark, AT_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "at scale"])
def at_any_scale(request: pytest.FixtureRequest) -> None:
    """Run the test twice: with the default settings and with the large-data code paths forced."""
    if request.param == "at scale":
        request.getfixturevalue("at_scale")


@pytest.fixture
def database(spark: SparkSession, tmp_path: Path) -> Database:
    return Database(spark, f"test_{uuid4().hex}", str(tmp_path / "database"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables under sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run the test on the sample tables, then on the edge-case tables with the large-data code paths forced."""
    if request.param == "odd":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(f"{request.param}_dir")
