"""Shared pytest fixtures for the Spark session and input data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from airshed.session import build_session, setting
from airshed.sources.store import Store
from tests.awkward_network import write_edge_case_dataset
from tests.crashes import Crashes
from tests.sessions import LARGE_DATA_CONF

# Tests read only task metrics from the event log, and these events would make it huge.
_PLAN_EVENTS = [
    f"org.apache.spark.sql.execution.ui.SparkListenerSQL{name}"
    for name in (
        "ExecutionStart",
        "AdaptiveExecutionUpdate",
        "AdaptiveSQLMetricUpdates",
    )
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone far from UTC to catch results that depend on it."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(scratch_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(_PLAN_EVENTS),
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("airshed tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session configs for one test."""
    with ExitStack() as stack:

        def override_conf(conf: dict[str, str]) -> None:
            for key, value in conf.items():
                stack.enter_context(setting(spark, key, value))

        yield override_conf


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_CONF)


@pytest.fixture(scope="module")
def crashes():
    with Crashes().installed() as fault_injector:
        yield fault_injector


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)
