import os
from pathlib import Path

import pytest

from loadbay.session import build_session
from loadbay.warehouse import Warehouse
from tests.awkward import ALL_TABLES, generate_edge_case_tables
from tests.support import INPUT_SETTINGS, SourceLocation, settings

# Test inputs are too small for full JIT optimization to pay off.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession that retries failed tasks once, to mimic a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    location = SourceLocation(tmp_path_factory.mktemp("awkward"))
    for table, rows in generate_edge_case_tables(seed=1):
        location.deliver(table, rows)
    return location.path


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    location = SourceLocation(tmp_path_factory.mktemp("empty"))
    for table in ALL_TABLES:
        location.deliver(table, [])
    return location.path


@pytest.fixture(params=INPUT_SETTINGS)
def data_dir(request, spark):
    """Yield each input dataset's directory with its Spark settings applied."""
    with settings(spark, INPUT_SETTINGS[request.param]):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def source(tmp_path):
    return SourceLocation(tmp_path / "source")


@pytest.fixture
def warehouse(spark, tmp_path, source):
    """Create an empty warehouse that inherits any warehouse tables written to ``source``."""
    return Warehouse(spark, str(tmp_path / "warehouse"), inherited=source.path)
