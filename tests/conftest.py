"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from ledgerloom.session import build_session
from tests.support import odd_rows
from tests.support.tables import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Test inputs are too small to benefit from the optimizing JIT compiler.
    java_options = ["-XX:TieredStopAtLevel=1", "-XX:ReservedCodeCacheSize=512m"]
    java_options.append(f"-Dderby.system.home={tmp_path_factory.mktemp('derby')}")
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # The second value (maxFailures) allows a failed task to be retried, as it would be on a cluster.
    session = build_session("local[*,2]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_rows.generate_all_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
