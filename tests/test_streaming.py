"""Tests for streaming jobs across micro-batches, stops and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roadbeat.plans import context
from roadbeat.plans.catalog import all_plans, get_plan_sql
from roadbeat.sources import schemas, tables
from roadbeat.sources.deliveries import split_deliveries
from roadbeat.sources.message_log import FolderLog, StartPosition
from roadbeat.sources.sinks import ConsoleSink, FolderSink
from roadbeat.sources.tables import stream_parquet
from roadbeat.streaming import ingest, latest, windows
from roadbeat.streaming.running import BACKLOG
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import (
    DEFAULT_POINT,
    utc_time,
    make_df,
    append_parquet_file,
    naive_time,
    make_reading,
    make_record,
    make_response,
    make_segment,
)


@pytest.fixture
def deliver(spark, path):
    """Provide a helper that appends records, runs a job over the backlog and returns its cumulative output."""

    def run_job(start_job, records, *inputs, **options):
        if records:
            append_parquet_file(path("log"), schemas.RECORDS, records)
        sink_and_checkpoint = FolderSink(path("output")), path("checkpoint")
        query = start_job(
            spark,
            FolderLog(path("log"), "road_flow"),
            *inputs,
            *sink_and_checkpoint,
            trigger=BACKLOG,
            **options,
        )
        query.awaitTermination()
        return spark.read.parquet(path("output"))

    return run_job


def test_windows_emit_once_and_accept_late_rows_only_while_open(deliver):
    for minutes in ([1, 9.99, 10, 5, 25], [2, 12], [41], []):
        output_df = deliver(
            windows.start_features, [make_record(0, minute) for minute in minutes]
        )
    counts_df = output_df.select("window_start", "traffic_events_10min")
    assert_same_rows(
        counts_df, [(naive_time(0), 3), (naive_time(10), 2), (naive_time(20), 1)]
    )


def test_rejected_record_does_not_advance_watermark(deliver):
    deliver(
        windows.start_features,
        [make_record(1, 0), make_record(2, 500, free_flow_speed=0.0)],
    )
    output_df = deliver(windows.start_features, [make_record(3, 5), make_record(4, 20)])
    assert_same_rows(
        output_df.select("window_start", "traffic_events_10min"), [(naive_time(0), 2)]
    )


def test_cleaning_skips_initial_backlog_and_deduplicates_across_restarts(deliver):
    deliver(
        ingest.start_cleaning, [make_record(1, 0)], first_start=StartPosition.LATEST
    )
    deliver(
        ingest.start_cleaning,
        [make_record(2, 1), make_record(2, 1), make_record(9, 1, topic="other")],
        first_start=StartPosition.LATEST,
    )
    next_batch = [
        make_record(2, 1),
        make_record(1, -5000, partition_id=1, landed_at=utc_time(2)),
        make_record(3, 9000),
    ]
    output_df = deliver(
        ingest.start_cleaning, next_batch, first_start=StartPosition.LATEST
    )
    assert_same_rows(
        output_df.select("partition_id", "msg_offset"), [(0, 2), (1, 1), (0, 3)]
    )
    assert output_df.filter("processed_at IS NULL").isEmpty()


def test_cleaning_keeps_record_with_same_landing_time_as_skipped_backlog(deliver):
    deliver(
        ingest.start_cleaning, [make_record(5, 3)], first_start=StartPosition.LATEST
    )
    output_df = deliver(
        ingest.start_cleaning, [make_record(4, 3)], first_start=StartPosition.LATEST
    )
    assert_same_rows(output_df.select("msg_offset"), [(4,)])


def test_deduplication_drops_duplicates_and_keeps_late_records(deliver):
    deliver(
        ingest.start_deduplication,
        [
            make_record(1, 0),
            make_record(2, 5),
            make_record(2, 5),
            make_record(2, 5, partition_id=1),
        ],
    )
    deliver(
        ingest.start_deduplication,
        [make_record(2, 5), make_record(3, 60, msg_value=None)],
    )
    late_record = make_record(4, -9000)
    far_future_record = make_record(
        5, event_time=datetime(9000, 1, 1, tzinfo=timezone.utc)
    )
    deliver(ingest.start_deduplication, [late_record, late_record])
    output_df = deliver(ingest.start_deduplication, [late_record, far_future_record])
    assert_same_rows(
        output_df.select("partition_id", "msg_offset"),
        [(0, 1), (0, 2), (1, 2), (0, 3), (0, 4), (0, 5)],
    )


def test_deduplication_evicts_expired_state(spark, deliver, path):
    for start_offset, minute in ((0, 0), (1000, 11)):
        deliver(
            ingest.start_deduplication,
            [
                make_record(offset, minute)
                for offset in range(start_offset, start_offset + 1000)
            ],
        )
    state_df = spark.read.format("statestore").load(path("checkpoint"))
    # Each (offset, timestamp) pair takes 16 bytes.
    assert (
        state_df.agg(F.sum(F.length("value.groupState.seen"))).first()[0] == 16 * 1000
    )


def test_deduplication_matches_batch_distinct_over_three_deliveries(
    spark, medium_dir, path
):
    records_df = tables.MESSAGES.read(spark, medium_dir)
    for delivery_df in split_deliveries(records_df, context.LOG_CUTOFFS):
        delivery_df.write.parquet(path("log"), "append")
        job_args = (
            FolderLog(path("log")),
            FolderSink(path("output")),
            path("checkpoint"),
        )
        ingest.start_deduplication(spark, *job_args, trigger=BACKLOG).awaitTermination()
    assert_same_rows(spark.read.parquet(path("output")), records_df.distinct())


@pytest.fixture(scope="module")
def reset_clock_dir(tmp_path_factory) -> str:
    """Write feeds with one record 1 ms before the Unix epoch, one at the epoch and a later one that closes their windows."""
    data_dir = str(tmp_path_factory.mktemp("reset-clock"))
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    timestamps = [epoch - timedelta(milliseconds=1), epoch, utc_time(0)]
    rows_by_table = {
        tables.MESSAGES: [
            make_record(i, event_time=timestamp)
            for i, timestamp in enumerate(timestamps)
        ],
        tables.RESPONSES: [
            make_response(i, fetched_at=timestamp)
            for i, timestamp in enumerate(timestamps)
        ],
    }
    for table in tables.ALL:
        append_parquet_file(
            table.path(data_dir), table.schema, rows_by_table.get(table, [])
        )
    return data_dir


@pytest.mark.parametrize(
    ("plan", "counted", "total"),
    [
        ("ingest.deduplicated_records", "1", 3),
        ("features.streamed_windows", "traffic_events_10min", 2),
        ("features.restarted_windows", "traffic_events_10min", 2),
        ("features.windows_from_responses", "traffic_events_10min", 2),
        ("live.sliding_windows", "readings", 6),
        ("live.polling_sessions", "messages", 2),
        ("live.district_index", "readings", 2),
        ("live.baseline_deviations", "1", 2),
    ],
)
def test_records_at_or_before_epoch_are_counted(
    spark, reset_clock_dir, plan, counted, total
):
    result_df = all_plans()[plan](spark, reset_clock_dir)
    assert result_df.selectExpr(f"sum({counted})").first()[0] == total
    assert_matches_sql(result_df, reset_clock_dir, get_plan_sql(all_plans()[plan]))


def test_features_are_triggered_every_thirty_seconds(spark, path):
    append_parquet_file(path("log"), schemas.RECORDS, [])
    query = windows.start_features(
        spark, FolderLog(path("log")), FolderSink(path("output")), path("checkpoint")
    )
    try:
        assert query._jsq.streamingQuery().trigger().intervalMs() == 30_000
    finally:
        query.stop()


def test_console_sink_does_not_truncate_or_require_checkpoint(spark, path):
    point = "a point with a name of well over twenty characters"
    append_parquet_file(path("log"), schemas.RECORDS, [make_record(1, point=point)])
    java = spark._jvm.java
    console = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$")
    captured_stdout = java.io.ByteArrayOutputStream()
    original_stdout = console.out()
    console.setOutDirect(java.io.PrintStream(captured_stdout, True))
    try:
        ingest.start_ingest(
            spark, FolderLog(path("log")), ConsoleSink(), None, trigger=BACKLOG
        ).awaitTermination()
    finally:
        console.setOutDirect(original_stdout)
    assert point in captured_stdout.toString()


def test_heavily_duplicated_records_are_deduplicated_before_shuffle(spark, path):
    append_parquet_file(
        path("log"),
        schemas.RECORDS,
        [make_record(1, msg_key=None)] * 5000
        + [make_record(2, msg_key=None), make_record(1)],
    )
    deduplicated_df = ingest.deduplicate_within_batches(
        FolderLog(path("log")).read(spark), ["msg_key", "msg_offset"]
    )
    assert_same_rows(
        deduplicated_df.select("msg_key", "msg_offset"),
        [(None, 1), (None, 2), (DEFAULT_POINT.encode(), 1)],
    )


def test_sliding_windows_count_redelivered_record_once(deliver):
    deliver(windows.start_sliding_features, [make_record(1, 25)])
    output_df = deliver(
        windows.start_sliding_features,
        [make_record(1, 25), make_record(2, 26), make_record(3, 70)],
    )
    assert_same_rows(
        output_df.select("window_start", "readings"),
        [(naive_time(start), 2) for start in (0, 10, 20)],
    )


def test_session_continues_across_restart_and_exact_ten_minute_gap(deliver):
    deliver(windows.start_polling_sessions, [make_record(1, 0), make_record(2, 10)])
    output_df = deliver(
        windows.start_polling_sessions,
        [make_record(3, 20), make_record(4, 30.5), make_record(5, 50.5)],
    )
    assert_same_rows(
        output_df,
        [
            (DEFAULT_POINT, naive_time(0), naive_time(20), 3),
            (DEFAULT_POINT, naive_time(30.5), naive_time(30.5), 1),
        ],
    )


def test_district_index_counts_distinct_points_across_restarts(spark, deliver):
    segment_rows = [
        make_segment(i, 0, 0, point=point, district="North")
        for i, point in enumerate("ab")
    ]
    segments_df = make_df(spark, schemas.SEGMENTS, segment_rows)
    deliver(
        windows.start_district_index,
        [make_record(1, 1, point="a"), make_record(2, 2, point="c")],
        segments_df,
    )
    next_batch = [
        make_record(3, 3, point="a"),
        make_record(4, 4, point="b", road_closure=True),
        make_record(5, 20),
    ]
    assert_same_rows(
        deliver(windows.start_district_index, next_batch, segments_df),
        [
            ("North", naive_time(0), 2, 3, 0.55, 2, 1),
            ("UNKNOWN", naive_time(0), 1, 1, 0.55, 1, 0),
        ],
    )


def test_quarantine_preserves_raw_payloads_without_duplicates(deliver):
    deliver(
        ingest.start_quarantine, [make_record(1), make_record(2, msg_value=b"\xff")]
    )
    output_df = deliver(
        ingest.start_quarantine, [make_record(3, msg_value=b'{"freeFlowSpeed":5}')]
    )
    assert_same_rows(
        output_df.select("msg_value", "reason", "dropped_by_clean"),
        [
            (b"\xff", "unreadable", True),
            (b'{"freeFlowSpeed":5}', "bad_free_flow_time", False),
        ],
    )


def test_responses_to_features_pipeline_is_idempotent(spark, path):
    log = FolderLog(path("log"))
    for responses in (
        [make_response(1, 1), make_response(2, 2, body="<html>")],
        [make_response(3, 3), make_response(4, 20)],
        [],
    ):
        append_parquet_file(path("responses"), schemas.RESPONSES, responses)
        responses_stream = stream_parquet(spark, path("responses"), schemas.RESPONSES)
        sinks = FolderSink(
            path("features"), split_by_day_of="window_start"
        ), FolderSink(path("failures"))
        windows.run_responses_to_features(
            responses_stream, log, *sinks, path("checkpoint")
        )

    assert_same_rows(log.read(spark).select("msg_offset"), [(1,), (3,), (4,)])
    assert_same_rows(
        spark.read.parquet(path("failures")).select("body", "outcome"),
        [("<html>", "invalid_json")],
    )
    assert_same_rows(
        spark.read.parquet(path("features")).select("day", "traffic_events_10min"),
        [(utc_time(0).date(), 2)],
    )


def test_strict_publishing_fails_on_invalid_body_but_not_on_error_status(spark, path):
    def publish(responses):
        append_parquet_file(path("responses"), schemas.RESPONSES, responses)
        responses_stream = stream_parquet(spark, path("responses"), schemas.RESPONSES)
        job_args = (
            FolderLog(path("log")),
            FolderSink(path("failures")),
            path("checkpoint"),
        )
        for query in ingest.start_publishing(
            responses_stream, *job_args, strict=True, trigger=BACKLOG
        ):
            query.awaitTermination()

    publish([make_response(1), make_response(2, status_code=500, body="<html>")])
    with pytest.raises(StreamingQueryException, match="Response 3 has status 200"):
        publish([make_response(3, body="<html>")])
    assert FolderLog(path("log")).read(spark).count() == 1


def test_stale_or_duplicate_delivery_does_not_overwrite_latest_condition(spark, path):
    table = latest.LatestTable(spark, path("conditions"))
    latest_rows = [make_reading(5, 10), make_reading(4, 10, road_closure=True)]
    for rows in (
        latest_rows,
        [
            make_reading(9, 5),
            make_reading(8, 99, current_speed=None),
            make_reading(7, point="b"),
        ],
        latest_rows,
    ):
        append_parquet_file(path("inbox"), schemas.READINGS, rows)
        readings_stream = stream_parquet(spark, path("inbox"), schemas.READINGS)
        latest.start_latest_conditions(
            readings_stream, table, path("checkpoint"), trigger=BACKLOG
        ).awaitTermination()
    assert_same_rows(
        table.read().select("point", "reading_id"), [(DEFAULT_POINT, 5), ("b", 7)]
    )


def test_running_job_ingests_new_files_and_preserves_session_conf(spark, path):
    original_conf = spark.conf.getAll
    append_parquet_file(path("log"), schemas.RECORDS, [make_record(1)])
    query = ingest.start_ingest(
        spark, FolderLog(path("log")), ConsoleSink(), path("checkpoint")
    )
    try:
        query.processAllAvailable()
        append_parquet_file(
            path("log"), schemas.RECORDS, [make_record(2), make_record(3)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert spark.conf.getAll == original_conf
