"""Windowed aggregations of the message stream. Each window is appended once, after the watermark passes its end."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadbeat.analytics.areas import district_index
from roadbeat.analytics.register import build_point_lookup
from roadbeat.analytics.speeds import compare_to_baseline, compute_hourly_baseline
from roadbeat.functions.clock import WINDOW, format_duration, add_duration
from roadbeat.functions.json_text import decode_utf8
from roadbeat.operators.cleaning import CLEAN_PROFILE, FEATURE_PROFILE
from roadbeat.operators.messages import parse_records
from roadbeat.operators.windows import sliding_features, window_features
from roadbeat.sources.message_log import MessageLog
from roadbeat.sources.schemas import LOG_POSITION
from roadbeat.sources.sinks import Sink
from roadbeat.sources.storage import stage
from roadbeat.streaming.ingest import start_publishing, deduplicate_within_batches
from roadbeat.streaming.running import (
    BACKLOG,
    HALF_MINUTE_TRIGGER,
    DEFAULT_LATENESS,
    Trigger,
    start,
)

# A whole number of weeks, large enough to shift timestamps in year 1 past the Unix epoch.
WATERMARK_SHIFT = timedelta(weeks=104_400)


def aggregate_with_watermark(
    df: DataFrame, lateness: timedelta, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate`` to a stream with a watermark on ``event_time``. Window durations must divide a week evenly.

    Spark's initial watermark is the epoch, which would drop records from a source whose clock was reset. To avoid
    this, event times are shifted forward by ``WATERMARK_SHIFT`` before aggregating and shifted back in the result.
    Query progress reports the shifted times.
    """
    shifted = df.withColumn("event_time", add_duration("event_time", WATERMARK_SHIFT))
    aggregated = aggregate(
        shifted.withWatermark("event_time", format_duration(lateness))
    )
    timestamp_columns = [
        name for name, dtype in aggregated.dtypes if dtype == "timestamp"
    ]
    return aggregated.withColumns(
        {name: add_duration(name, -WATERMARK_SHIFT) for name in timestamp_columns}
    )


def start_features(
    spark: SparkSession,
    log: MessageLog,
    sink: Sink,
    checkpoint: str | None,
    *,
    lateness: timedelta = DEFAULT_LATENESS,
    trigger: Trigger = HALF_MINUTE_TRIGGER,
) -> StreamingQuery:
    """Append 10-minute window features for each point. Late rows for an already emitted window are dropped."""
    return start(
        aggregate_with_watermark(
            _stream_feature_readings(spark, log), lateness, window_features
        ),
        sink,
        checkpoint,
        trigger,
    )


def run_responses_to_features(
    responses: DataFrame,
    log: MessageLog,
    feature_sink: Sink,
    failure_sink: Sink,
    checkpoint: str,
) -> None:
    """Publish the responses that have landed since the last run, then update the features from the log."""
    for query in start_publishing(
        responses, log, failure_sink, checkpoint, trigger=BACKLOG
    ):
        query.awaitTermination()
    feature_checkpoint = posixpath.join(checkpoint, "features")
    start_features(
        responses.sparkSession, log, feature_sink, feature_checkpoint, trigger=BACKLOG
    ).awaitTermination()


def start_sliding_features(
    spark: SparkSession,
    log: MessageLog,
    sink: Sink,
    checkpoint: str | None,
    *,
    lateness: timedelta = DEFAULT_LATENESS,
    trigger: Trigger = HALF_MINUTE_TRIGGER,
) -> StreamingQuery:
    """Append per-point features over 30-minute windows sliding every 10 minutes, deduplicating redelivered records."""
    cleaned = CLEAN_PROFILE.clean(parse_records(log.stream(spark)))
    # Spark does not prune columns through streaming deduplication.
    projected = cleaned.select(
        *LOG_POSITION, "event_time", "point", "current_speed", "congestion_ratio"
    )

    def deduplicate_and_aggregate(readings: DataFrame) -> DataFrame:
        return sliding_features(readings.dropDuplicates([*LOG_POSITION, "event_time"]))

    return start(
        aggregate_with_watermark(
            deduplicate_within_batches(projected, LOG_POSITION),
            lateness,
            deduplicate_and_aggregate,
        ),
        sink,
        checkpoint,
        trigger,
    )


def start_district_index(
    spark: SparkSession,
    log: MessageLog,
    segments: DataFrame,
    sink: Sink,
    checkpoint: str | None,
    *,
    lateness: timedelta = DEFAULT_LATENESS,
    trigger: Trigger = HALF_MINUTE_TRIGGER,
) -> StreamingQuery:
    """Append a congestion index per district and 10-minute window, using a startup snapshot of ``segments``."""
    district_lookup = stage(build_point_lookup(segments, "district"), "districts")
    congestion_index = aggregate_with_watermark(
        _stream_feature_readings(spark, log),
        lateness,
        lambda readings: district_index(readings, district_lookup),
    )
    return start(congestion_index, sink, checkpoint, trigger)


def start_baseline_deviation(
    spark: SparkSession,
    log: MessageLog,
    archive: DataFrame,
    sink: Sink,
    checkpoint: str | None,
    *,
    lateness: timedelta = DEFAULT_LATENESS,
    trigger: Trigger = HALF_MINUTE_TRIGGER,
) -> StreamingQuery:
    """Append each live window, classified against the point's baseline.

    The baseline is computed once from ``archive``, which must contain valid readings.
    """
    baseline = stage(compute_hourly_baseline(archive), "speed-baseline")
    live_features = aggregate_with_watermark(
        _stream_feature_readings(spark, log), lateness, window_features
    )
    return start(
        compare_to_baseline(live_features, baseline), sink, checkpoint, trigger
    )


def polling_sessions(
    records: DataFrame,
    max_gap: timedelta = WINDOW,
    lateness: timedelta = DEFAULT_LATENESS,
) -> DataFrame:
    """Group each key's records into sessions with gaps of at most ``max_gap``. The end of a session marks an outage."""

    def aggregate_sessions(polls: DataFrame) -> DataFrame:
        return polls.groupBy(
            "message_key", F.session_window("event_time", format_duration(max_gap))
        ).agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count("*").alias("messages"),
        )

    keyed_records = records.filter(F.col("msg_key").isNotNull())
    polls = keyed_records.select(
        F.trim(decode_utf8("msg_key")).alias("message_key"), "event_time"
    )
    return aggregate_with_watermark(polls, lateness, aggregate_sessions).drop(
        "session_window"
    )


def start_polling_sessions(
    spark: SparkSession,
    log: MessageLog,
    sink: Sink,
    checkpoint: str | None,
    *,
    lateness: timedelta = DEFAULT_LATENESS,
    trigger: Trigger = HALF_MINUTE_TRIGGER,
) -> StreamingQuery:
    """Append each session from :func:`polling_sessions` once the watermark closes it."""
    return start(
        polling_sessions(log.stream(spark), lateness=lateness),
        sink,
        checkpoint,
        trigger,
    )


def _stream_feature_readings(spark: SparkSession, log: MessageLog) -> DataFrame:
    """Stream parsed readings cleaned with ``FEATURE_PROFILE``.

    Apply the watermark after these filters, so that a rejected record with a far-future timestamp cannot close windows.
    """
    return FEATURE_PROFILE.clean(parse_records(log.stream(spark)))
