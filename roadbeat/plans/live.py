"""Plans that replay a feed through the live monitoring jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadbeat.plans import context
from roadbeat.plans import shared_sql as sql
from roadbeat.sources import tables
from roadbeat.sources.deliveries import split_deliveries
from roadbeat.streaming import history, latest, windows
from roadbeat.streaming.running import BACKLOG


def current_conditions(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = context.ARCHIVE_CUTOFFS,
) -> DataFrame:
    """Upsert the archive into the current conditions table in batches, restarting the query for each batch."""
    input_path, table_path, checkpoint_path = context.make_scratch_paths(
        spark, "inbox", "conditions", "checkpoint"
    )
    table = latest.LatestTable(spark, table_path)
    for batch in split_deliveries(tables.READINGS.read(spark, data_dir), cutoffs):
        batch.write.parquet(input_path, "append")
        readings_stream = tables.stream_parquet(
            spark, input_path, tables.READINGS.schema
        )
        latest.start_latest_conditions(
            readings_stream, table, checkpoint_path, trigger=BACKLOG
        ).awaitTermination()
    return table.read()


CURRENT_CONDITIONS_SQL = f"""
SELECT point, reading_id, event_time, current_speed, congestion_ratio, delay_seconds, traffic_condition
FROM {sql.VALID_READINGS} QUALIFY row_number() OVER (PARTITION BY point ORDER BY event_time DESC, reading_id DESC) = 1
"""


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-point aggregates for finalized 30-minute windows that slide every 10 minutes."""
    return context.run_backlog(
        spark, windows.start_sliding_features, context.message_log(data_dir)
    )


SLIDING_WINDOWS_SQL = f"""
WITH kept AS (SELECT DISTINCT * FROM {sql.BANDED_MESSAGES})
SELECT point, {sql.WINDOW_START} - to_minutes(back) AS window_start,
       {sql.WINDOW_START} + to_minutes(30 - back) AS window_end, count(*) AS readings,
       avg(current_speed) AS avg_speed, min(current_speed) AS min_speed, avg(congestion_ratio) AS avg_ratio
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM kept) GROUP BY 1, 2, 3
HAVING window_end <= (SELECT max(event_time) FROM kept) - INTERVAL 10 MINUTE
"""


def polling_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized polling session windows for each point."""
    return context.run_backlog(
        spark, windows.start_polling_sessions, context.message_log(data_dir)
    )


POLLING_SESSIONS_SQL = f"""
WITH seen AS (
    SELECT trim(decode(msg_key), ' ') AS message_key, event_time, count(*) AS messages
    FROM {sql.RECORDS} WHERE msg_key IS NOT NULL GROUP BY 1, 2),
marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER by_key + INTERVAL 10 MINUTE, true) AS starts
    FROM seen WINDOW by_key AS (PARTITION BY message_key ORDER BY event_time))
SELECT message_key, min(event_time) AS first_seen, max(event_time) AS last_seen, sum(messages)::BIGINT AS messages
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY message_key ORDER BY event_time) AS run FROM marked)
GROUP BY message_key, run HAVING last_seen <= (SELECT max(event_time) FROM seen) - INTERVAL 20 MINUTE
"""


def district_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the congestion index per district and finalized 10-minute window."""
    segments = tables.SEGMENTS.read(spark, data_dir)
    return context.run_backlog(
        spark, windows.start_district_index, context.message_log(data_dir), segments
    )


DISTRICT_INDEX_SQL = f"""
WITH kept AS {sql.FEATURE_MESSAGES},
register AS (SELECT DISTINCT ON (point) point, district FROM road_segments ORDER BY segment_id)
SELECT coalesce(district, 'UNKNOWN') AS district, {sql.WINDOW_START} AS window_start,
       count(DISTINCT point) AS points, count(*) AS readings, avg(congestion_ratio) AS avg_ratio,
       count(*) FILTER (traffic_condition IN ('HEAVY', 'STAND STILL')) AS congested_readings,
       count(*) FILTER (traffic_condition = 'CLOSED') AS closed_readings
FROM kept LEFT JOIN register USING (point) GROUP BY 1, 2
HAVING window_start <= (SELECT max(event_time) FROM kept) - INTERVAL 20 MINUTE
"""


def baseline_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each finalized live window with the historical median speed for the same point and hour."""
    archived_readings = context.valid(spark, data_dir)
    return context.run_backlog(
        spark,
        windows.start_baseline_deviation,
        context.message_log(data_dir),
        archived_readings,
    )


BASELINE_DEVIATIONS_SQL = f"""
WITH norms AS (
    SELECT point, hour, median(current_speed) AS typical_speed, count(*) AS readings
    FROM {sql.VALID_READINGS} WHERE NOT closed GROUP BY 1, 2)
SELECT live.point, window_start, avg_speed_10min, typical_speed, coalesce(readings, 0) AS baseline_readings,
       CASE WHEN readings IS NULL THEN 'NO_BASELINE'
            WHEN avg_speed_10min < 0.75 * typical_speed THEN 'SLOW' ELSE 'USUAL' END AS verdict
FROM {sql.finalized_windows_sql(sql.FEATURE_MESSAGES)} live
LEFT JOIN norms ON norms.point = live.point AND norms.hour = hour(window_start)
"""


def standstill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return an event for each standstill alert that is raised or cleared."""
    paths = context.make_scratch_paths(spark, "output", "checkpoint")
    readings = tables.READINGS.stream(spark, data_dir)
    return history.start_standstill_alerts(readings, *paths, trigger=BACKLOG).finish()


STANDSTILL_ALERTS_SQL = f"""
SELECT * FROM (
    SELECT reading_id, point, event_time, if(congestion_ratio < 0.3, 'RAISED', 'CLEARED') AS alert, congestion_ratio
    FROM {sql.VALID_READINGS} WHERE congestion_ratio < 0.3 OR congestion_ratio >= 0.6)
QUALIFY alert <> lag(alert, 1, 'CLEARED') OVER {sql.POINT_WINDOW}
"""


def spillbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect standstills in the archive that spilled back to an upstream segment."""
    paths = context.make_scratch_paths(spark, "output", "checkpoint")
    readings = tables.READINGS.stream(spark, data_dir)
    segments = tables.SEGMENTS.read(spark, data_dir)
    return history.start_spillback_detection(
        readings, segments, *paths, trigger=BACKLOG
    ).finish()


SPILLBACKS_SQL = f"""
WITH placed AS (SELECT * FROM {sql.VALID_READINGS} JOIN road_segments USING (point) WHERE congestion_ratio < 0.6)
SELECT ahead.reading_id, behind.segment_id AS upstream_segment, ahead.segment_id AS downstream_segment,
       ahead.event_time, min(behind.event_time) AS upstream_time, count(*) AS upstream_readings
FROM placed ahead JOIN placed behind
  ON behind.to_junction = ahead.from_junction AND behind.from_junction <> ahead.to_junction
 AND behind.segment_id <> ahead.segment_id
 AND behind.event_time > ahead.event_time AND behind.event_time <= ahead.event_time + INTERVAL 10 MINUTE
WHERE ahead.congestion_ratio < 0.3 GROUP BY 1, 2, 3, 4
"""
