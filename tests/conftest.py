"""Shared fixtures for the Spark session and input tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import made_up
from tests.brute_force.jobs import ExpectedResults
from wickline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a non-UTC time zone with daylight saving time, which must not affect results."""
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark config values, and unset them after the test."""
    changed_keys = []

    def set_conf(key, value):
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="module")
def pool():
    """Yield a thread pool for running jobs concurrently, since a job on these small tables barely uses one core."""
    executor = ThreadPoolExecutor(max(2, os.cpu_count() * 3 // 4))
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def tables():
    return made_up.generate_input_tables()


@pytest.fixture(scope="session")
def data_dir(tables, tmp_path_factory):
    directory = tmp_path_factory.mktemp("made_up")
    for name, rows in tables.items():
        made_up.write_table(directory, name, rows)
    return str(directory)


@pytest.fixture(scope="session")
def expected(data_dir):
    return ExpectedResults(data_dir)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample dataset large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
