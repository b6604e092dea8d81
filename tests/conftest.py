"""Shared fixtures for the Spark session and sample datasets."""

import os
from contextlib import contextmanager
from importlib import import_module
from pathlib import Path

import pytest

from ridecast.session import build_session
from ridecast.skew.sizing import ROWS_PER_TASK_OPTION

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """A Spark session in a DST time zone, which must not affect any result. Failed tasks are retried once."""
    options = {
        "spark.master": "local[4,2]",
        "spark.driver.memory": "3g",
        # The tests are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ui.retainedExecutions": "5",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("ridecast tests", options)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    with pytest.MonkeyPatch.context() as patch:
        import_module("tests.support").patch_actions_to_record_plans(
            patch, type(session.range(0))
        )
        yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture
def data(tmp_path):
    """An empty data folder."""
    return str(tmp_path / "data")


@pytest.fixture
def out(tmp_path):
    """An empty output folder."""
    return str(tmp_path / "out")


@contextmanager
def session_options(spark, options):
    for name, value in options.items():
        spark.conf.set(name, value)
    yield
    for name in options:
        spark.conf.unset(name)


@pytest.fixture
def as_if_large(spark):
    """Force large-table query plans: disable broadcast joins and treat groups of more than ten rows as skewed."""
    with session_options(
        spark,
        {ROWS_PER_TASK_OPTION: "10", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that tests can inspect how rows are distributed."""
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
