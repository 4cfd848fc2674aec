"""Ingest landed responses as parsed, cleaned or quarantined messages."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadbeat.operators.cleaning import CLEAN_PROFILE
from roadbeat.operators.messages import parse_records
from roadbeat.operators.responses import failed_responses, response_messages
from roadbeat.quality.messages import find_rejected_records
from roadbeat.sources.message_log import MessageLog, StartPosition
from roadbeat.sources.schemas import LOG_POSITION
from roadbeat.sources.sinks import Sink
from roadbeat.streaming.running import (
    DEFAULT_LATENESS,
    ZERO_INTERVAL_TRIGGER,
    Trigger,
    start,
)

MESSAGE_DEDUP_KEY = ("message_key", "msg_offset", "point")

# pandas timestamps overflow in the year 2262.
_MAX_PANDAS_EPOCH_SECONDS = 9_000_000_000


def parse_and_clean_messages(
    records: DataFrame, copy_key: Sequence[str] = MESSAGE_DEDUP_KEY
) -> DataFrame:
    """Parse, fill, filter and bin messages, deduplicate them on ``copy_key`` and add ``processed_at``.

    On a stream, keys stay in state indefinitely, so duplicates are dropped however far apart they arrive. If that
    state would grow too large, use :func:`deduplicate_by_log_position`.
    """
    cleaned = deduplicate_within_batches(
        CLEAN_PROFILE.clean(parse_records(records)), copy_key
    )
    return cleaned.dropDuplicates(list(copy_key)).withColumn(
        "processed_at", F.current_timestamp()
    )


def deduplicate_by_log_position(
    records: DataFrame, retention: timedelta = DEFAULT_LATENESS, num_buckets: int = 32
) -> DataFrame:
    """Deduplicate a stream of raw records by log position, with bounded state and without dropping late records.

    A position stays in state until event time has advanced by ``retention`` since its arrival. A duplicate that
    arrives after eviction is emitted again. Each partition's offsets are hashed into ``num_buckets`` buckets, and
    that number must not change for the lifetime of a checkpoint.
    """
    timestamp_columns = ("event_time", "landed_at")
    retention_ms = retention // timedelta(milliseconds=1)

    def emit_unseen_records(
        _key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_entries = np.frombuffer(
            state.get[0] if state.exists else b"", np.int64
        ).reshape(-1, 2)
        seen_at_ms = dict(stored_entries.tolist())
        watermark_ms = state.getCurrentWatermarkMs()
        for batch in batches:
            unseen = batch[
                ~batch["msg_offset"].duplicated()
                & ~batch["msg_offset"].map(seen_at_ms.__contains__)
            ]
            seen_at_ms.update(
                zip(
                    unseen["msg_offset"].tolist(),
                    np.maximum(unseen["event_time"] // 1000, watermark_ms).tolist(),
                )
            )
            yield unseen.drop(columns=["clock", "lane"])
        entries = np.array(list(seen_at_ms.items()), np.int64)
        state.update(
            (
                entries[
                    entries[:, 1]
                    >= max(watermark_ms, entries[:, 1].max()) - retention_ms
                ].tobytes(),
            )
        )

    # The watermark only tracks event-time progress. Without an event-time timeout, Spark does not drop late rows.
    clamped_time = F.timestamp_seconds(
        F.greatest(
            F.least(F.unix_seconds("event_time"), F.lit(_MAX_PANDAS_EPOCH_SECONDS)),
            F.lit(0),
        )
    )
    bucketed = (
        deduplicate_within_batches(records, LOG_POSITION)
        .withColumns(
            {
                "clock": clamped_time,
                "lane": F.pmod(F.xxhash64("msg_offset"), F.lit(num_buckets)),
            }
        )
        .withColumns({name: F.unix_micros(name) for name in timestamp_columns})
    )
    output_schema = bucketed.drop("clock", "lane").schema
    return (
        bucketed.withWatermark("clock", "0 seconds")
        .groupBy("topic", "partition_id", "lane")
        .applyInPandasWithState(
            emit_unseen_records,
            output_schema,
            "seen binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumns({name: F.timestamp_micros(name) for name in timestamp_columns})
    )


def deduplicate_within_batches(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per ``key`` within each Arrow batch.

    Spark deduplicates a stream only after the shuffle, so a heavily duplicated record would otherwise skew one task.
    """
    key_columns = list(key)

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_indices["row_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)


def start_publishing(
    responses: DataFrame,
    log: MessageLog,
    failure_sink: Sink,
    checkpoint: str,
    *,
    strict: bool = False,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> list[StreamingQuery]:
    """Publish a stream of landed responses, with one query writing failures and another sending messages to the log."""
    return [
        start(
            failed_responses(responses),
            failure_sink,
            posixpath.join(checkpoint, "failures"),
            trigger,
        ),
        start(
            response_messages(responses, strict),
            log,
            posixpath.join(checkpoint, "messages"),
            trigger,
        ),
    ]


def start_ingest(
    spark: SparkSession,
    log: MessageLog,
    sink: Sink,
    checkpoint: str | None,
    *,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Replay the log from its earliest record as typed readings."""
    return start(parse_records(log.stream(spark)), sink, checkpoint, trigger)


def start_cleaning(
    spark: SparkSession,
    log: MessageLog,
    sink: Sink,
    checkpoint: str | None,
    *,
    first_start: StartPosition = StartPosition.LATEST,
    copy_key: Sequence[str] = MESSAGE_DEDUP_KEY,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Append the output of :func:`parse_and_clean_messages`, starting from the latest offsets by default."""
    return start(
        parse_and_clean_messages(log.stream(spark, first_start, checkpoint), copy_key),
        sink,
        checkpoint,
        trigger,
    )


def start_deduplication(
    spark: SparkSession,
    log: MessageLog,
    sink: Sink,
    checkpoint: str | None,
    *,
    lateness: timedelta = DEFAULT_LATENESS,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Append deduplicated raw records, keeping each log position in state for ``lateness`` of event time."""
    return start(
        deduplicate_by_log_position(log.stream(spark), lateness),
        sink,
        checkpoint,
        trigger,
    )


def start_quarantine(
    spark: SparkSession,
    log: MessageLog,
    sink: Sink,
    checkpoint: str | None,
    *,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Append the raw records that the cleaning or feature job would reject, along with the rejection reason."""
    return start(find_rejected_records(log.stream(spark)), sink, checkpoint, trigger)
