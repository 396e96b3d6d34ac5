"""Shared pytest fixtures, including the Spark session and sample data location."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from yardflow.operators import ordered, skew
from yardflow.session import create_session
from yardflow.sources.store import TableStore


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with daylight saving, to expose time-zone-dependent behavior."""
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample tables at all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path):
    """Create an empty table store."""
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def every_key_is_heavy(monkeypatch):
    """Lower the skew thresholds so that small inputs exercise the salting and splitting code paths."""
    monkeypatch.setattr(skew, "HEAVY_ROWS", 4)
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 12)
    monkeypatch.setattr(skew, "TASK_ROWS", 5)
    monkeypatch.setattr(skew, "COPIES_PER_BLOCK", 3)
    monkeypatch.setattr(ordered, "VALUES_PER_PIECE", 50)


class SimulatedCrash(BaseException):
    """Aborts a job without letting it clean up."""


@pytest.fixture
def killed_before_publishing(monkeypatch):
    """Provide a context manager that crashes a job after it writes rows but before it publishes them."""
    original_publish = TableStore.publish

    def crash_if_written(store, update):
        if update.written:
            raise SimulatedCrash
        original_publish(store, update)

    @contextmanager
    def simulate_crash():
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(TableStore, "publish", crash_if_written)
            yield

    return simulate_crash
