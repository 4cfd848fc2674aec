"""Shared pytest fixtures: the Spark session and test data directories."""

from __future__ import annotations

import os
import threading

import pytest

from roadbeat.operators.concurrency import run_concurrently
from roadbeat.operators.iteration import IterationCheckpointer
from roadbeat.session import build_session, build_local_settings
from roadbeat.sources import storage
from tests.odd_tables import write_edge_case_tables

FAILURE_INTERVAL_SECONDS = 1.5


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **build_local_settings(cores=4),
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The recovery tests lose shuffle output far more often than a cluster would.
        "spark.stage.maxConsecutiveAttempts": "50",
        # Results must not depend on the session time zone, so run the tests at UTC+05:45.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("roadbeat tests", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def passes(monkeypatch) -> list[int]:
    """Record the row count of each iteration checkpoint written during the test."""
    row_counts = []
    original_save = IterationCheckpointer.save

    def save_and_count(self, *args):
        checkpoint_df, metric = original_save(self, *args)
        row_counts.append(checkpoint_df.count())
        return checkpoint_df, metric

    monkeypatch.setattr(IterationCheckpointer, "save", save_and_count)
    return row_counts


@pytest.fixture
def staged(monkeypatch) -> list[int]:
    """Record the row count of each staging table written during the test."""
    row_counts = []
    original_write = storage.write_table

    def write_and_count(*args):
        staged_df = original_write(*args)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(storage, "write_table", write_and_count)
    return row_counts


@pytest.fixture
def losing_executors(spark):
    """Simulate repeated executor loss by periodically unregistering all shuffle output."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.sparkContext._jsc.sc().env().executorId()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(FAILURE_INTERVAL_SECONDS):
            tracker.removeOutputsOnExecutor(executor_id)

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture
def path(tmp_path):
    """Return a function that builds paths under the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("odd-tables"))
    write_edge_case_tables(output_dir)
    return output_dir


@pytest.fixture
def on_both_table_sets(spark, odd_dir, medium_dir):
    """Run a check on the edge-case and sample data directories concurrently, which halves the runtime."""
    return lambda check: run_concurrently(spark, check, [(odd_dir,), (medium_dir,)])


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the generated edge-case tables and the sample tables."""
    return request.getfixturevalue(request.param)
