"""Tests that order-dependent streams match their batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadbeat.operators.trailing import TRAILING_COLUMNS
from roadbeat.plans.features import STREAMED_TRAILING_HISTORY_SQL
from roadbeat.plans.live import SPILLBACKS_SQL, STANDSTILL_ALERTS_SQL
from roadbeat.sources import schemas, tables
from roadbeat.sources.message_log import FolderLog
from roadbeat.sources.schemas import LOG_POSITION
from roadbeat.streaming import history
from roadbeat.streaming.ordered import OrderedRule, OrderedSink
from roadbeat.streaming.running import BACKLOG
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import utc_time, make_df, append_parquet_file, make_reading

RUSH_HOUR = 7 * 60


def replay_with_restarts(table, data_dir, input_dir, first_day, start_job):
    """Replay a table in batches that end mid rush hour and overlap by five minutes, restarting the job for each."""
    boundaries = [
        utc_time(first_day * 24 * 60 + RUSH_HOUR + minutes)
        for minutes in (65, 102.5, 24 * 60 + 40)
    ]
    batches = [[] for _ in range(len(boundaries) + 1)]
    for i, row in enumerate(pq.read_table(table.path(data_dir)).to_pylist()):
        arrival_time = (row["event_time"] or row["landed_at"]) + timedelta(
            minutes=5 * (i % 2)
        )
        batches[sum(arrival_time >= boundary for boundary in boundaries)].append(row)
    row_counts = []
    for batch in batches:
        append_parquet_file(input_dir, table.schema, batch)
        run = start_job()
        run.query.awaitTermination()
        row_counts.append(run.sink.results().count())
    assert 0 < row_counts[0] < row_counts[1] < row_counts[2] < row_counts[3]
    assert not run.sink.progress().late_rows
    return run


def test_trailing_features(spark, odd_dir, path):
    def start_job():
        log = FolderLog(path("inbox"))
        return history.start_trailing_features(
            spark, log, path("output"), path("checkpoint"), trigger=BACKLOG
        )

    run = replay_with_restarts(tables.MESSAGES, odd_dir, path("inbox"), 14, start_job)
    result = run.finish().select(
        *LOG_POSITION, "point", "event_time", *TRAILING_COLUMNS
    )
    assert_matches_sql(result, odd_dir, STREAMED_TRAILING_HISTORY_SQL)
    assert len(run.sink.progress().parts) == 1
    assert spark.read.parquet(path("checkpoint/rows")).count() == result.count()


def test_standstill_alerts(spark, odd_dir, path):
    def start_job():
        readings = tables.stream_parquet(spark, path("inbox"), schemas.READINGS)
        return history.start_standstill_alerts(
            readings, path("output"), path("checkpoint"), trigger=BACKLOG
        )

    run = replay_with_restarts(tables.READINGS, odd_dir, path("inbox"), 0, start_job)
    assert_matches_sql(run.finish(), odd_dir, STANDSTILL_ALERTS_SQL)


def test_spillbacks(spark, odd_dir, path):
    def start_job():
        inputs = tables.stream_parquet(
            spark, path("inbox"), schemas.READINGS
        ), tables.SEGMENTS.read(spark, odd_dir)
        return history.start_spillback_detection(
            *inputs, path("output"), path("checkpoint"), trigger=BACKLOG
        )

    run = replay_with_restarts(tables.READINGS, odd_dir, path("inbox"), 0, start_job)
    assert_matches_sql(run.finish(), odd_dir, SPILLBACKS_SQL)


def test_out_of_order_stream_converges_to_batch_result(spark, odd_dir, path):
    # Each file of the edge-case tables holds a random third of the rows, so nearly all after the first file are late.
    readings = tables.stream_parquet(
        spark, tables.READINGS.path(odd_dir), schemas.READINGS, files_per_batch=1
    )
    log = FolderLog(tables.MESSAGES.path(odd_dir), files_per_batch=1)
    segments = tables.SEGMENTS.read(spark, odd_dir)
    alerts = history.start_standstill_alerts(
        readings, path("alerts"), path("a"), trigger=BACKLOG
    )
    spillbacks = history.start_spillback_detection(
        readings, segments, path("spillbacks"), path("b"), trigger=BACKLOG
    )
    trailing = history.start_trailing_features(
        spark, log, path("trailing"), path("c"), trigger=BACKLOG
    )

    assert_matches_sql(alerts.finish(), odd_dir, STANDSTILL_ALERTS_SQL)
    assert_matches_sql(spillbacks.finish(), odd_dir, SPILLBACKS_SQL)
    features = trailing.finish().select(
        *LOG_POSITION, "point", "event_time", *TRAILING_COLUMNS
    )
    assert_matches_sql(features, odd_dir, STREAMED_TRAILING_HISTORY_SQL)
    assert_same_rows(
        spark.read.parquet(path("trailing")).select(*LOG_POSITION),
        features.select(*LOG_POSITION),
    )
    assert all(run.sink.progress().revision for run in (alerts, spillbacks, trailing))


def test_failed_and_replayed_batches_do_not_lose_or_duplicate_rows(spark, path):
    def make_batch(*minutes):
        return make_df(
            spark,
            schemas.READINGS,
            [make_reading(minute, minute) for minute in minutes],
        )

    def fail(df):
        raise OSError("The store is down.")

    rule = OrderedRule(lambda df: df, carry=lambda df: df.limit(0))
    sink = OrderedSink(
        spark,
        make_batch().schema,
        rule,
        path("output"),
        path("checkpoint"),
        timedelta(minutes=10),
    )
    sink.take_batch(make_batch(), 0)
    sink.take_batch(make_batch(0, 25, 30), 1)
    sink.take_batch(make_batch(0, 25, 30), 1)
    for failing_rule in (replace(rule, compute=fail), replace(rule, carry=fail)):
        with pytest.raises(OSError):
            replace(sink, rule=failing_rule).take_batch(make_batch(19, 20, 50), 2)
    files = set(Path(path("output")).rglob("*.parquet"))
    sink.take_batch(make_batch(19, 20, 50), 2)
    assert set(Path(path("output")).rglob("*.parquet")) == files
    assert_same_rows(sink.results().select("reading_id"), zip([0, 20, 25, 30]))
    assert sink.progress().late_rows == 1

    sink.finish()
    sink.finish()
    assert_same_rows(sink.results().select("reading_id"), zip([0, 19, 20, 25, 30, 50]))
    sink.take_batch(make_batch(55, 200), 3)
    assert_same_rows(
        sink.results().select("reading_id"), zip([0, 19, 20, 25, 30, 50, 55])
    )
