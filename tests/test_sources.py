"""Tests for shared storage, the Kafka adapter and delivery splitting."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from roadbeat.operators.messages import parse_records, to_messages
from roadbeat.sources import deliveries, schemas, storage
from roadbeat.sources.message_log import EVENT_TIME_HEADER, KafkaLog, StartPosition
from tests.comparison import assert_same_rows, collect_tuples
from tests.rows import DEFAULT_POINT, utc_time, make_df, naive_time, make_reading


def mock_session_without_shared_dir(master: str) -> MagicMock:
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_temp_paths_are_unique_and_under_configured_shared_dir():
    session = mock_session_without_shared_dir("yarn")
    session.conf.get.return_value = "hdfs:///shared"
    first_path, second_path = (storage.new_temp_path(session, "rows") for _ in range(2))
    assert first_path.startswith("hdfs:///shared/") and first_path != second_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_dir(mock_session_without_shared_dir(master))


def test_version_is_ignored_until_commit_marker_is_complete(spark, path):
    folder = storage.BlueGreenFolder(spark, path("versions"))
    assert folder.current() is None
    folder.commit(folder.successor(None), rows=1)
    first_version = folder.current()

    second_version = folder.successor(first_version)
    # Simulate a commit marker truncated mid-write.
    Path(f"{second_version.path}.json").write_text('{"number": 1, "det')
    assert (
        folder.current() == first_version and second_version.path != first_version.path
    )
    folder.commit(second_version, rows=2)
    assert folder.current().details == {"rows": 2}


def test_kafka_options():
    log = KafkaLog("broker.example:9092", "speeds", {"minPartitions": "64"})
    connection_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "minPartitions": "64",
    }
    subscription_options = {"subscribe": "speeds", "startingOffsets": "latest"}
    assert log.read_options(StartPosition.LATEST) == {
        **connection_options,
        **subscription_options,
        "includeHeaders": "true",
    }
    assert log.read_options(StartPosition.EARLIEST)["startingOffsets"] == "earliest"
    assert log.write_options() == {**connection_options, "topic": "speeds"}


def test_kafka_round_trip_preserves_event_time(spark):
    produced_row = KafkaLog.from_messages(
        to_messages(make_df(spark, schemas.READINGS, [make_reading(1, 2.5)]))
    ).first()
    connector_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "headers array<struct<key: string, value: binary>>"
    )
    # Other producers may omit the event-time header or send an unparseable value.
    header_cases = [
        produced_row.headers,
        None,
        [("trace", b"1")],
        [(EVENT_TIME_HEADER, b"soon")],
    ]
    message = produced_row.key.encode(), produced_row.value.encode(), "speeds", 3
    consumed_rows = [
        (*message, offset, utc_time(5), headers)
        for offset, headers in enumerate(header_cases)
    ]
    records_df = KafkaLog.to_records(
        spark.createDataFrame(consumed_rows, connector_schema)
    )

    assert records_df.dtypes == make_df(spark, schemas.RECORDS, []).dtypes
    parsed_df = parse_records(records_df).select(
        "message_key", "current_speed", "partition_id", "msg_offset", "event_time"
    )
    assert_same_rows(
        parsed_df,
        [
            (DEFAULT_POINT, 55.0, 3, offset, naive_time(5 if offset else 2.5))
            for offset in range(4)
        ],
    )


def test_row_at_cutoff_is_assigned_to_next_delivery(spark):
    readings_df = make_df(
        spark,
        schemas.READINGS,
        [
            make_reading(minute, 12, landed_at=utc_time(minute))
            for minute in (9, 10, 25)
        ],
    )
    cutoffs = [utc_time(10), utc_time(20)]
    numbered_df = readings_df.select(
        "reading_id", deliveries.delivery_number(cutoffs), "landed_at"
    )
    rows_per_delivery = [
        collect_tuples(delivery_df.drop("landed_at"))
        for delivery_df in deliveries.split_deliveries(numbered_df, cutoffs)
    ]
    assert rows_per_delivery == [[(9, 1)], [(10, 2)], [(25, 3)]]
