"""Plans that run data quality checks on the three feeds, the road register and the saved routes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadbeat.plans import context
from roadbeat.plans import shared_sql as sql
from roadbeat.plans.features import MARKED_MESSAGES_SQL
from roadbeat.plans.ingest import RESPONSE_READINGS_SQL
from roadbeat.quality import lateness, messages, readings, responses, roads
from roadbeat.sources import tables
from roadbeat.sources.schemas import LOG_POSITION
from roadbeat.sources.storage import write_table
from roadbeat.streaming.ingest import start_quarantine


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the traffic service's usable responses and failures by type, per point and hour."""
    return responses.compute_hourly_health(tables.RESPONSES.read(spark, data_dir))


SERVICE_HEALTH_SQL = f"""
SELECT trim(point, ' ') AS point, date_trunc('hour', event_time) AS hour_start, count(*) AS requests,
       count(*) FILTER (outcome = 'ok') AS usable, count(*) FILTER (outcome = 'invalid_json') AS invalid_json,
       count(*) FILTER (status_code = 429) AS throttled, count(*) FILTER (status_code IS NULL) AS no_answer,
       count(*) FILTER (status_code NOT IN (200, 429)) AS other_errors, usable / requests AS usable_share
FROM (SELECT DISTINCT * FROM {RESPONSE_READINGS_SQL}) GROUP BY 1, 2
"""


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log, quarantine messages that any job rejects, and return them with the rejection reason."""
    rejected = context.run_backlog(
        spark, start_quarantine, context.message_log(data_dir)
    )
    return rejected.drop("msg_key", "msg_value", "landed_at")


_READABILITY_SQL = f"""(
    SELECT *, point IS NULL AND current_speed IS NULL AND free_flow_speed IS NULL AND current_travel_time IS NULL
              AND free_flow_travel_time IS NULL AND confidence IS NULL AND road_closure IS NULL AND frc IS NULL
              AS unreadable
    FROM {sql.PARSED}
)"""
QUARANTINED_MESSAGES_SQL = f"""
SELECT topic, partition_id, msg_offset, event_time, reason,
       reason <> 'bad_free_flow_time' AS dropped_by_clean,
       reason <> 'negative_speed' OR free_flow_travel_time <= 0 AS dropped_by_features
FROM (
    SELECT *, CASE WHEN unreadable THEN 'unreadable' WHEN free_flow_speed <= 0 THEN 'bad_free_flow_speed'
                   WHEN confidence NOT BETWEEN 0 AND 1 THEN 'bad_confidence'
                   WHEN current_speed < 0 THEN 'negative_speed'
                   WHEN free_flow_travel_time <= 0 THEN 'bad_free_flow_time' END AS reason
    FROM {sql.normalized_sql(_READABILITY_SQL)})
WHERE reason IS NOT NULL
"""


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload field names and JSON types per day, including unknown fields."""
    return messages.profile_payload_fields(tables.MESSAGES.read(spark, data_dir))


PAYLOAD_FIELDS_SQL = f"""
WITH objects AS (SELECT DISTINCT * FROM {sql.PAYLOADS} WHERE json_type(doc) = 'OBJECT'),
fields AS (
    SELECT event_time, member.key AS field_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM objects, json_each(doc) member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY topic, partition_id, msg_offset, member.key))
SELECT event_time::DATE AS event_date, field_name, json_type,
       field_name IN ('point', 'currentSpeed', 'freeFlowSpeed', 'currentTravelTime', 'freeFlowTravelTime',
                      'confidence', 'roadClosure', 'frc') AS is_known,
       count(*) AS records, min(event_time) AS first_seen
FROM fields GROUP BY 1, 2, 3
"""


def missing_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each partition."""
    return messages.find_offset_gaps(tables.MESSAGES.read(spark, data_dir))


MISSING_OFFSETS_SQL = f"""
SELECT topic, partition_id, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER log - 1 AS missing_records,
       lag(landed_at) OVER log AS landed_before, landed_at AS landed_after
FROM {sql.RECORDS} WINDOW log AS (PARTITION BY topic, partition_id ORDER BY msg_offset) QUALIFY missing_records > 0
"""


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records resent at a new offset within five seconds."""
    return messages.find_resent_records(tables.MESSAGES.read(spark, data_dir))


RESENT_MESSAGES_SQL = f"""
SELECT topic, partition_id, msg_offset, lag(partition_id) OVER alike AS previous_partition_id,
       lag(msg_offset) OVER alike AS previous_offset,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER alike)) / 1000000 AS gap_seconds
FROM (SELECT DISTINCT * FROM {sql.RECORDS} WHERE msg_value IS NOT NULL)
WINDOW alike AS (PARTITION BY topic, msg_key, msg_value ORDER BY event_time, partition_id, msg_offset)
QUALIFY gap_seconds <= 5
"""


def heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: keys that account for at least one percent of the log's keyed records."""
    return messages.find_heavy_hitters(tables.MESSAGES.read(spark, data_dir))


HEAVY_KEYS_SQL = """
SELECT decode(msg_key) AS message_key, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM flow_messages WHERE msg_key IS NOT NULL GROUP BY 1 QUALIFY 100 * estimated_rows >= total_rows
"""


def landing_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion lag statistics per partition and hour."""
    return lateness.compute_ingestion_lag(tables.MESSAGES.read(spark, data_dir))


LANDING_LAGS_SQL = f"""
SELECT * EXCLUDE (lags), lags[1] AS min_lag_seconds, lags[(50 * records + 99) // 100] AS p50_lag_seconds,
       lags[(99 * records + 99) // 100] AS p99_lag_seconds, lags[records] AS max_lag_seconds
FROM (
    SELECT topic, partition_id, date_trunc('hour', landed_at) AS hour_start, count(*) AS records,
           list_sort(list((epoch_us(landed_at) - epoch_us(event_time)) / 1000000)) AS lags
    FROM (SELECT DISTINCT * FROM {sql.RECORDS}) GROUP BY 1, 2, 3)
"""


def late_records(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = context.LOG_CUTOFFS,
) -> DataFrame:
    """Write late records dropped by the feature job, with payloads, to a side output and return their metadata."""
    late = lateness.find_late_records(tables.MESSAGES.read(spark, data_dir), cutoffs)
    stored = write_table(late, *context.make_scratch_paths(spark, "late"))
    return stored.select(
        *LOG_POSITION,
        "point",
        "event_time",
        "window_start",
        "delivery",
        "mark",
        "copies",
    )


LATE_RECORDS_SQL = f"""
SELECT topic, partition_id, msg_offset, point, event_time, {sql.WINDOW_START} AS window_start, delivery, mark,
       count(*) AS copies
FROM {MARKED_MESSAGES_SQL} WHERE is_late GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""


def loss_by_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings the feature job would drop for each allowed lateness setting."""
    return lateness.compute_loss_by_allowed_lateness(
        tables.READINGS.read(spark, data_dir)
    )


LOSS_BY_ALLOWANCE_SQL = f"""
WITH marked AS (
    SELECT {sql.WINDOW_START} + INTERVAL 10 MINUTE AS window_end, max(event_time) OVER landed_earlier AS high
    FROM (SELECT DISTINCT * FROM {sql.READINGS} WHERE event_time IS NOT NULL)
    WINDOW landed_earlier AS (ORDER BY epoch_us(landed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, lost_readings / nullif(readings, 0) AS lost_share FROM (
    SELECT allowance_minutes, (SELECT count(*) FROM marked) AS readings,
           (SELECT count(*) FROM marked WHERE window_end <= high - to_minutes(allowance_minutes)) AS lost_readings
    FROM (SELECT unnest([0, 5, 10, 30, 60, 360, 1440]) AS allowance_minutes))
"""


def profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the two cleaning profiles filter and label readings."""
    return readings.compare_cleaning_profiles(tables.READINGS.read(spark, data_dir))


PROFILE_COMPARISON_SQL = f"""
SELECT if(usable AND current_speed >= 0, {sql.BANDED_LABEL}, 'DROPPED') AS banded_label,
       if(usable AND free_flow_travel_time > 0, {sql.THRESHOLD_LABEL}, 'DROPPED') AS threshold_label,
       count(*) AS readings, count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT *, current_speed / free_flow_speed AS congestion_ratio,
           free_flow_speed > 0 AND confidence BETWEEN 0 AND 1 AS usable
    FROM {sql.normalized_sql(sql.READINGS)})
GROUP BY 1, 2
"""


def field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, non-finite and out-of-range values per field and ingestion date."""
    return readings.profile_field_quality(tables.READINGS.read(spark, data_dir))


FIELD_QUALITY_SQL = f"""
SELECT landed_at::DATE AS landed_date, field_name, count(*) AS readings, count(*) - count(value) AS null_values,
       count(*) FILTER (NOT isfinite(value)) AS not_finite,
       count(*) FILTER (isfinite(value) AND CASE field_name WHEN 'current_speed' THEN value < 0
           WHEN 'confidence' THEN value NOT BETWEEN 0 AND 1 ELSE value <= 0 END) AS out_of_range,
       min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
FROM (
    SELECT landed_at,
           unnest(['current_speed', 'free_flow_speed', 'current_travel_time', 'free_flow_travel_time', 'confidence'])
               AS field_name,
           unnest([current_speed, free_flow_speed, current_travel_time, free_flow_travel_time, confidence]) AS value
    FROM {sql.READINGS})
GROUP BY 1, 2
"""


def conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting readings for the same point and event time."""
    return readings.find_conflicting_readings(context.valid(spark, data_dir))


CONFLICTS_SQL = f"""
SELECT point, event_time, count(*) AS readings, min(current_speed) AS min_speed, max(current_speed) AS max_speed,
       min(current_travel_time) AS min_travel_time, max(current_travel_time) AS max_travel_time,
       count(DISTINCT closed) > 1 AS closure_differs
FROM {sql.VALID_READINGS} GROUP BY 1, 2 HAVING count(DISTINCT (current_speed, current_travel_time, closed)) > 1
"""


def register_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each polled segment's registered road class and base travel time with the service's values."""
    valid = context.valid(spark, data_dir, with_road_class=True)
    return roads.reconcile_segment_attributes(
        valid, tables.SEGMENTS.read(spark, data_dir)
    )


REGISTER_AGREEMENT_SQL = f"""
WITH polls AS {sql.VALID_READINGS},
classes AS (
    SELECT DISTINCT ON (point) point, frc AS reported_class FROM polls GROUP BY point, frc ORDER BY count(*) DESC, frc),
times AS (SELECT point, count(*) AS readings, avg(free_flow_travel_time) AS reported_seconds FROM polls GROUP BY 1)
SELECT segment_id, readings, road_class, reported_class, base_seconds, reported_seconds,
       upper(trim(road_class, ' ')) IS DISTINCT FROM reported_class AS class_differs,
       coalesce(abs(base_seconds - reported_seconds) > 0.1 * reported_seconds, true) AS time_differs
FROM road_segments JOIN classes USING (point) JOIN times USING (point)
"""


def route_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each saved route is drivable as stored, and report any failed checks."""
    return roads.validate_routes(*context.read_commute_tables(spark, data_dir))


ROUTE_FAULTS_SQL = """
WITH driven AS (
    SELECT route_id, leg_no, from_junction, to_junction,
           from_junction <> lag(to_junction) OVER (PARTITION BY route_id ORDER BY leg_no) AS jumps
    FROM route_legs LEFT JOIN road_segments USING (segment_id))
SELECT route_id, count(leg_no) AS legs, count(leg_no) - count(from_junction) AS unknown_legs,
       count(*) FILTER (jumps) AS breaks,
       coalesce(first(from_junction ORDER BY leg_no) = origin_junction, false) AS starts_at_origin,
       coalesce(last(to_junction ORDER BY leg_no) = destination_junction, false) AS ends_at_destination,
       unknown_legs = 0 AND breaks = 0 AND starts_at_origin AND ends_at_destination AS is_drivable
FROM commute_routes LEFT JOIN driven USING (route_id) GROUP BY route_id, origin_junction, destination_junction
"""


def frozen_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged readings at each point that indicate a stuck sensor."""
    return readings.find_stuck_sensor_runs(context.valid(spark, data_dir))


FROZEN_RUNS_SQL = f"""
WITH marked AS (
    SELECT *, (current_speed = lag(current_speed) OVER polls AND confidence = lag(confidence) OVER polls
               AND current_travel_time = lag(current_travel_time) OVER polls
               AND event_time <= lag(event_time) OVER polls + INTERVAL 10 MINUTE) IS NOT TRUE AS starts
    FROM {sql.VALID_READINGS} WINDOW polls AS {sql.POINT_WINDOW})
SELECT max(reading_id) FILTER (starts) AS first_reading_id, point, min(event_time) AS first_seen,
       max(event_time) AS last_seen, count(*) AS readings, min(current_speed) AS current_speed
FROM (SELECT *, sum(starts::INT) OVER {sql.POINT_WINDOW} AS run FROM marked)
GROUP BY point, run HAVING readings >= 10 AND last_seen >= first_seen + INTERVAL 30 MINUTE
"""
