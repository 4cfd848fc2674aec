"""Tests for batch job output, idempotency and failure recovery."""

from __future__ import annotations

from pathlib import Path

import pytest

from roadbeat.analytics.conditions import find_congestion_episodes
from roadbeat.errors import CompactionError, InvalidResponseError
from roadbeat.jobs import archive, feature_tables, publishing
from roadbeat.plans.conditions import EPISODES_SQL
from roadbeat.sources import schemas, storage, tables
from roadbeat.sources.message_log import FolderLog
from tests.comparison import assert_matches_sql, assert_same_rows, collect_tuples
from tests.rows import make_df, naive_time, make_reading, make_response

MINUTES_PER_DAY = 24 * 60


def list_data_files(directory: str, pattern: str = "**/*.parquet") -> set[Path]:
    return set(Path(directory).glob(pattern))


@pytest.fixture
def responses(spark):
    rows = [
        make_response(1),
        make_response(1),
        make_response(2, status_code=429),
        make_response(3, body="<html>"),
    ]
    return make_df(spark, schemas.RESPONSES, rows)


def test_publish_records_failures_and_continues(spark, responses, path):
    log = FolderLog(path("log"), "speeds")
    assert publishing.publish_responses(responses, log, path("failures")) == (1, 1)
    assert_same_rows(log.read(spark).select("topic", "msg_offset"), [("speeds", 1)] * 2)
    failures = spark.read.parquet(path("failures")).select("status_code", "outcome")
    assert_same_rows(failures, [(429, "http_error"), (200, "invalid_json")])


def test_strict_publish_sends_nothing_if_any_body_is_invalid(responses, path):
    with pytest.raises(InvalidResponseError):
        publishing.publish_responses(
            responses, FolderLog(path("log")), path("failures"), strict=True
        )
    assert not list_data_files(path("log"))


def test_load_validated_is_idempotent(spark, path):
    rows = [
        make_reading(1, point=" a "),
        make_reading(1, point=" a "),
        make_reading(2, MINUTES_PER_DAY),
        make_reading(3, point=" b ", confidence=95.0),
    ]
    for _ in range(2):
        loaded = archive.load_validated(
            make_df(spark, schemas.READINGS, rows), path("valid"), path("quarantine")
        )
        assert_same_rows(loaded.valid.select("reading_id", "copies"), [(1, 2), (2, 1)])
        assert_same_rows(
            loaded.quarantined.select("point", "confidence", "verdict"),
            [(" b ", 95.0, "bad_confidence")],
        )
    partitions = sorted(file.parent.name for file in list_data_files(path("valid")))
    assert partitions == ["event_date=2025-03-03", "event_date=2025-03-04"]


def test_report_on_validated_table_matches_report_on_archive(spark, odd_dir, path):
    archive.load_validated(
        tables.READINGS.read(spark, odd_dir), path("valid"), path("quarantine")
    )
    assert_matches_sql(
        find_congestion_episodes(archive.read_validated(spark, path("valid"))),
        odd_dir,
        EPISODES_SQL,
    )


def test_backfill_overwrites_previous_output(spark, path):
    feature_tables.backfill_features(
        make_df(spark, schemas.READINGS, [make_reading(1)]), path("features")
    )
    feature_tables.backfill_features(
        make_df(spark, schemas.READINGS, [make_reading(2, MINUTES_PER_DAY)]),
        path("features"),
    )
    assert_same_rows(
        feature_tables.read_features(spark, path("features")).select("window_start"),
        [(naive_time(MINUTES_PER_DAY),)],
    )


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, path):
    table = feature_tables.MergedFeatureTable(spark, path("table"))
    first_batch = make_df(
        spark,
        schemas.READINGS,
        [make_reading(1, 0), make_reading(2, MINUTES_PER_DAY, current_speed=10.0)],
    )
    second_batch = make_df(
        spark,
        schemas.READINGS,
        [make_reading(3, MINUTES_PER_DAY + 1, current_speed=30.0)],
    )
    table.merge(first_batch, 1)
    untouched_files = list_data_files(path("table"), "**/*=2025-03-03/*.parquet")
    for batch, batch_id in (
        (second_batch, 2),
        (second_batch, 2),
        (first_batch, 1),
        (first_batch.limit(0), 3),
    ):
        table.merge(batch, batch_id)

    assert untouched_files and untouched_files <= list_data_files(path("table"))
    assert_same_rows(
        table.read().select(
            "avg_speed_10min", "traffic_events_10min", "first_delivery", "last_delivery"
        ),
        [(55.0, 1, 1, 1), (20.0, 2, 1, 2)],
    )
    direct_read_df = feature_tables.read_features(spark, path("table/windows"))
    assert_same_rows(direct_read_df.select("avg_speed_10min"), [(55.0,), (20.0,)])


@pytest.mark.parametrize("failing_note", ["prepared.json", "2.json"])
def test_interrupted_merge_can_be_retried(spark, path, monkeypatch, failing_note):
    def write_or_fail(session, metadata_path, content, original=storage.write_note):
        if metadata_path.endswith(failing_note):
            raise OSError("The job was stopped.")
        original(session, metadata_path, content)

    table = feature_tables.MergedFeatureTable(spark, path("table"))
    readings = make_df(spark, schemas.READINGS, [make_reading(1)])
    table.merge(readings, 1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "write_note", write_or_fail)
        table.merge(readings, 2)
    table.merge(readings, 2)
    assert_same_rows(table.read().select("traffic_events_10min"), [(2,)])


@pytest.fixture
def scattered(spark, path) -> str:
    readings = make_df(
        spark, schemas.READINGS, [make_reading(i, 120 * i) for i in range(24)]
    )
    feature_tables.backfill_features(readings, path("features")).repartition(
        12
    ).write.parquet(path("scattered"))
    return path("scattered")


def test_compaction_preserves_rows_and_writes_one_file_per_day(spark, scattered, path):
    expected = collect_tuples(feature_tables.read_features(spark, scattered))
    for _ in range(2):
        compacted = feature_tables.compact_features(spark, scattered, path("compacted"))
        assert_same_rows(compacted.drop("feature_date"), expected)
        assert (
            len(list_data_files(path("compacted")))
            == 2
            < len(list_data_files(scattered))
        )


@pytest.mark.parametrize("target", ["scattered", "scattered/inside", ""])
def test_compaction_rejects_target_overlapping_source(spark, path, target):
    with pytest.raises(ValueError, match="would disturb"):
        feature_tables.compact_features(spark, path("scattered"), path(target))


def test_compaction_raises_on_row_count_mismatch(spark, scattered, path, monkeypatch):
    monkeypatch.setattr(storage, "write_table", lambda df, *_, **__: df.limit(23))
    with pytest.raises(CompactionError):
        feature_tables.compact_features(spark, scattered, path("compacted"))
