"""Plans that build and maintain the feature tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadbeat.jobs import feature_tables
from roadbeat.operators.trailing import TRAILING_COLUMNS, with_trailing_features
from roadbeat.plans import context
from roadbeat.plans import shared_sql as sql
from roadbeat.plans.ingest import RESPONSE_READINGS_SQL
from roadbeat.sources import tables
from roadbeat.sources.deliveries import split_deliveries
from roadbeat.sources.message_log import FolderLog
from roadbeat.sources.schemas import LOG_POSITION
from roadbeat.sources.sinks import FolderSink
from roadbeat.streaming import history, windows
from roadbeat.streaming.running import BACKLOG


def backfilled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 10-minute feature table from the full archive and return it."""
    readings = tables.READINGS.read(spark, data_dir)
    return feature_tables.backfill_features(
        readings, *context.make_scratch_paths(spark, "features")
    )


BACKFILLED_WINDOWS_SQL = (
    f"SELECT * FROM {sql.window_features_sql(sql.FEATURE_READINGS)}"
)


def streamed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log through the feature job and return the finalized windows."""
    return context.run_backlog(
        spark, windows.start_features, context.message_log(data_dir)
    )


STREAMED_WINDOWS_SQL = (
    f"SELECT * FROM {sql.finalized_windows_sql(sql.FEATURE_MESSAGES)}"
)


def restarted_windows(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = context.LOG_CUTOFFS,
) -> DataFrame:
    """Restart the feature job from the same checkpoint for each delivery batch and return the finalized windows."""
    topic, output, checkpoint = context.make_scratch_paths(
        spark, "topic", "output", "checkpoint"
    )
    log, sink = FolderLog(topic), FolderSink(output)
    for batch in split_deliveries(tables.MESSAGES.read(spark, data_dir), cutoffs):
        batch.write.parquet(topic, "append")
        windows.start_features(
            spark, log, sink, checkpoint, trigger=BACKLOG
        ).awaitTermination()
    return feature_tables.read_features(spark, output)


MARKED_MESSAGES_SQL = f"""(
    WITH delivered AS (
        SELECT *, CASE WHEN landed_at < '2025-03-18' THEN 1 WHEN landed_at < '2025-03-19' THEN 2 ELSE 3 END AS delivery
        FROM {sql.FEATURE_MESSAGES})
    SELECT *, {sql.WINDOW_START} + INTERVAL 10 MINUTE <= mark AS is_late FROM (
        SELECT *, max(event_time) OVER (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 10 MINUTE AS mark
        FROM delivered)
)"""
_ON_TIME_SQL = f"(SELECT * FROM {MARKED_MESSAGES_SQL} WHERE is_late IS NOT TRUE)"
RESTARTED_WINDOWS_SQL = f"SELECT * FROM {sql.finalized_windows_sql(_ON_TIME_SQL)}"


def windows_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw responses through the log to the feature table, and return the table."""
    topic, output, failures, checkpoint = context.make_scratch_paths(
        spark, "topic", "output", "failures", "checkpoint"
    )
    responses = tables.RESPONSES.stream(spark, data_dir)
    windows.run_responses_to_features(
        responses,
        FolderLog(topic),
        FolderSink(output),
        FolderSink(failures),
        checkpoint,
    )
    return feature_tables.read_features(spark, output)


_USABLE_SQL = f"(SELECT * FROM {RESPONSE_READINGS_SQL} WHERE outcome = 'ok')"
WINDOWS_FROM_RESPONSES_SQL = (
    f"SELECT * FROM {sql.finalized_windows_sql(sql.apply_feature_rules(_USABLE_SQL))}"
)


def merged_windows(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = context.ARCHIVE_CUTOFFS,
) -> DataFrame:
    """Incrementally merge the archive's delivery batches into a stored feature table and return the table."""
    table = feature_tables.MergedFeatureTable(
        spark, *context.make_scratch_paths(spark, "features")
    )
    for batch_id, batch in enumerate(
        split_deliveries(tables.READINGS.read(spark, data_dir), cutoffs), start=1
    ):
        table.merge(batch, batch_id)
    return table.read()


_DELIVERY_SQL = "CASE WHEN landed_at < '2025-03-08' THEN 1 WHEN landed_at < '2025-03-13' THEN 2 ELSE 3 END"
_DELIVERY_RANGE_SQL = (
    f"min({_DELIVERY_SQL}) AS first_delivery, max({_DELIVERY_SQL}) AS last_delivery"
)
MERGED_WINDOWS_SQL = f"SELECT * FROM {sql.window_features_sql(sql.FEATURE_READINGS, _DELIVERY_RANGE_SQL)}"


def rolled_up_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature table, then write and return its hourly and daily rollups."""
    features_path, rollups_path = context.make_scratch_paths(
        spark, "features", "rollups"
    )
    feature_tables.backfill_features(
        tables.READINGS.read(spark, data_dir), features_path
    )
    return feature_tables.write_rollups(spark, features_path, rollups_path)


ROLLED_UP_WINDOWS_SQL = f"""
SELECT point, grain, date_trunc(grain, window_start)::TIMESTAMP AS period_start, count(*) AS window_rows,
       sum(traffic_events_10min)::BIGINT AS readings,
       weighted_avg(avg_speed_10min, traffic_events_10min) AS avg_speed,
       weighted_avg(avg_delay_10min, traffic_events_10min) AS avg_delay,
       weighted_avg(avg_congestion_10min, traffic_events_10min) AS avg_congestion,
       max(max_speed_10min) AS max_speed, min(min_speed_10min) AS min_speed
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM ({BACKFILLED_WINDOWS_SQL})) GROUP BY 1, 2, 3
"""


def trailing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived reading with its point's mean speed and delay over the preceding 10 minutes."""
    cleaned = context.feature_readings(spark, data_dir)
    df = with_trailing_features(
        cleaned.select(
            "reading_id", "point", "event_time", "current_speed", "delay_seconds"
        )
    )
    return df.select("reading_id", "point", "event_time", *TRAILING_COLUMNS)


TRAILING_HISTORY_SQL = f"""
SELECT reading_id, point, event_time, history_rows, avg_speed_last10min, avg_delay_last10min
FROM {sql.trailing_features_sql(sql.FEATURE_READINGS)}
"""


def streamed_trailing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire log through the trailing features job and return its output."""
    log = context.message_log(data_dir)
    paths = context.make_scratch_paths(spark, "output", "checkpoint")
    run = history.start_trailing_features(spark, log, *paths, trigger=BACKLOG)
    return run.finish().select(*LOG_POSITION, "point", "event_time", *TRAILING_COLUMNS)


STREAMED_TRAILING_HISTORY_SQL = f"""
SELECT topic, partition_id, msg_offset, point, event_time, history_rows, avg_speed_last10min, avg_delay_last10min
FROM {sql.trailing_features_sql(sql.FEATURE_MESSAGES)}
"""
