"""Plans that use the control room's incident log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadbeat.analytics import incidents
from roadbeat.operators.validation import filter_valid
from roadbeat.plans import shared_sql as sql
from roadbeat.plans.live import STANDSTILL_ALERTS_SQL
from roadbeat.sources import tables


def impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each incident's extra travel time relative to an incident-free baseline at comparable times."""
    return incidents.compute_incident_impact(*_read_inputs(spark, data_dir))


IMPACT_SQL = f"""
WITH placed AS (
    SELECT DISTINCT incident_id, segment_id, started_at, cleared_at, point
    FROM {sql.INCIDENTS} JOIN road_segments USING (segment_id) WHERE started_at < cleared_at),
paired AS MATERIALIZED (
    SELECT incident_id, polls.* FROM {sql.VALID_READINGS} polls
    LEFT JOIN placed ON placed.point = polls.point AND started_at <= event_time AND event_time < cleared_at),
norms AS (
    SELECT point, is_weekend, hour, median(current_travel_time::DOUBLE) AS norm
    FROM paired WHERE incident_id IS NULL GROUP BY 1, 2, 3)
SELECT incident_id, segment_id, started_at, cleared_at, count(reading_id) AS readings, count(norm) AS compared_readings,
       min(congestion_ratio) AS min_ratio, avg(current_travel_time - norm) AS extra_seconds
FROM placed LEFT JOIN (SELECT * FROM paired LEFT JOIN norms USING (point, is_weekend, hour)) USING (incident_id)
GROUP BY 1, 2, 3, 4
"""


def alert_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate standstill alerts per district: incidents detected, detection latency and false positives."""
    return incidents.evaluate_alerts(*_read_inputs(spark, data_dir))


ALERT_SCORECARD_SQL = f"""
WITH polled AS MATERIALIZED (SELECT * FROM ({IMPACT_SQL}) WHERE readings > 0),
raised AS (SELECT * FROM ({STANDSTILL_ALERTS_SQL}) JOIN road_segments USING (point) WHERE alert = 'RAISED'),
matches AS (
    SELECT incident_id, reading_id, greatest(epoch_us(event_time) - epoch_us(started_at), 0) / 1e6 AS wait
    FROM polled JOIN raised USING (segment_id)
    WHERE started_at - INTERVAL 10 MINUTE <= event_time AND event_time < cleared_at),
entries AS (
    SELECT segment_id, incident_id, min(wait) AS wait FROM polled LEFT JOIN matches USING (incident_id) GROUP BY 1, 2
    UNION ALL BY NAME SELECT segment_id, reading_id NOT IN (SELECT reading_id FROM matches) AS is_false FROM raised)
SELECT coalesce(district, 'UNKNOWN') AS district, count(incident_id) AS incidents, count(wait) AS detected_incidents,
       median(wait) AS median_detection_seconds, count(is_false) AS alerts, count(*) FILTER (is_false) AS false_alerts
FROM road_segments LEFT JOIN entries USING (segment_id) GROUP BY 1
"""


def _read_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the inputs, keeping duplicate readings: both reports deduplicate them in a shuffle they already need."""
    valid = filter_valid(tables.READINGS.read(spark, data_dir))
    return (
        valid,
        tables.INCIDENTS.read(spark, data_dir),
        tables.SEGMENTS.read(spark, data_dir),
    )
