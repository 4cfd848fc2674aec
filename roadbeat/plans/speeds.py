"""Plans that report on speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadbeat.analytics import neighbours, speeds
from roadbeat.plans import context
from roadbeat.plans import shared_sql as sql
from roadbeat.sources import tables
from roadbeat.sources.storage import write_table


def class_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles per road class and hour of day."""
    return speeds.compute_road_class_percentiles(
        context.valid(spark, data_dir, with_road_class=True)
    )


def typical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each point's speed profile by day type (weekday or weekend) and hour."""
    return speeds.build_speed_profiles(context.valid(spark, data_dir))


TYPICAL_PROFILE_SQL = f"""
SELECT point, is_weekend, hour, count(*) AS readings, avg(current_speed) AS avg_speed,
       median(current_speed) AS median_speed, avg(congestion_ratio) AS avg_ratio,
       count(DISTINCT event_date) AS observed_days,
       count(DISTINCT event_date) FILTER (congested_share > 0.5) AS congested_days
FROM (
    SELECT *, avg((congestion_ratio < 0.6)::INT) OVER (PARTITION BY point, event_date, hour) AS congested_share
    FROM {sql.VALID_READINGS} WHERE NOT closed)
GROUP BY 1, 2, 3
"""


def anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect speed outliers per point, day type and hour using the median absolute deviation."""
    return speeds.detect_speed_anomalies(tables.READINGS.read(spark, data_dir))


ANOMALIES_SQL = f"""
WITH centred AS (
    SELECT *, median(current_speed) OVER slot AS median_speed, count(*) OVER slot AS readings
    FROM {sql.VALID_READINGS} WINDOW slot AS (PARTITION BY point, is_weekend, hour)),
spread AS (
    SELECT *, median(abs(current_speed - median_speed)) OVER (PARTITION BY point, is_weekend, hour) AS median_deviation
    FROM centred)
SELECT reading_id, point, event_time, current_speed, median_speed, median_deviation,
       (current_speed - median_speed) / median_deviation AS score
FROM spread WHERE readings >= 10 AND median_deviation > 0 AND abs(current_speed - median_speed) > 5 * median_deviation
"""


def weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in average speed for each point."""
    return speeds.compute_week_over_week_change(context.valid(spark, data_dir))


WEEKLY_CHANGE_SQL = f"""
WITH slots AS (
    SELECT point, is_weekend, hour, date_trunc('week', event_time)::DATE AS week_start, avg(current_speed) AS speed
    FROM {sql.VALID_READINGS} GROUP BY 1, 2, 3, 4)
SELECT point, this.week_start, count(*) AS matched_slots, avg(this.speed) AS avg_speed,
       avg(earlier.speed) AS previous_avg_speed, avg_speed / nullif(previous_avg_speed, 0) AS speed_factor
FROM slots this JOIN slots earlier USING (point, is_weekend, hour)
WHERE this.week_start = earlier.week_start + 7 GROUP BY 1, 2
"""


def gap_filled_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample speeds to 10-minute intervals and linearly interpolate across short gaps."""
    return speeds.interpolate_speed_gaps(context.valid(spark, data_dir))


_WINDOW_SPEEDS_SQL = f"""(
    SELECT point, window_start, count(*) AS readings, avg(current_speed) AS avg_speed FROM {sql.VALID_READINGS} GROUP BY 1, 2
)"""
GAP_FILLED_SPEEDS_SQL = f"""
WITH observed AS {_WINDOW_SPEEDS_SQL},
gaps AS (
    SELECT *, date_diff('minute', window_start, lead(window_start) OVER series) // 10 AS distance,
           lead(avg_speed) OVER series AS next_speed
    FROM observed WINDOW series AS (PARTITION BY point ORDER BY window_start) QUALIFY distance BETWEEN 2 AND 7)
SELECT *, false AS is_filled FROM observed
UNION ALL
SELECT point, window_start + to_minutes(10 * step), 0, avg_speed + (next_speed - avg_speed) * step / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM gaps)
"""


def free_flow_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each point's free-flow speed and travel time."""
    versions = speeds.build_free_flow_history(context.valid(spark, data_dir))
    return write_table(versions, *context.make_scratch_paths(spark, "history"))


FREE_FLOW_VERSIONS_SQL = f"""
WITH marked AS (
    SELECT *, (free_flow_speed = lag(free_flow_speed) OVER polls
               AND free_flow_travel_time = lag(free_flow_travel_time) OVER polls) IS NOT TRUE AS starts
    FROM {sql.VALID_READINGS} WINDOW polls AS {sql.POINT_WINDOW})
SELECT point, version_no, free_flow_speed, free_flow_travel_time, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY point ORDER BY version_no) AS valid_to, count(*) AS readings
FROM (SELECT *, (sum(starts::INT) OVER {sql.POINT_WINDOW})::INT AS version_no FROM marked) GROUP BY 1, 2, 3, 4
"""


def lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged speed correlations between each segment and its downstream neighbours."""
    return neighbours.compute_lag_correlations(
        context.valid(spark, data_dir), tables.SEGMENTS.read(spark, data_dir)
    )


LAG_CORRELATIONS_SQL = f"""
WITH series AS (SELECT * FROM {_WINDOW_SPEEDS_SQL} JOIN road_segments USING (point))
SELECT behind.segment_id AS upstream_segment, ahead.segment_id AS downstream_segment, lag_minutes,
       count(*) AS matched_windows,
       CASE WHEN count(DISTINCT behind.avg_speed) > 1 AND count(DISTINCT ahead.avg_speed) > 1
            THEN corr(behind.avg_speed, ahead.avg_speed) END AS correlation
FROM series behind JOIN (SELECT *, unnest([0, 10, 20]) AS lag_minutes FROM series) ahead
  ON behind.to_junction = ahead.from_junction AND behind.from_junction <> ahead.to_junction
 AND behind.segment_id <> ahead.segment_id AND behind.window_start = ahead.window_start + to_minutes(lag_minutes)
GROUP BY 1, 2, 3 HAVING count(*) >= 12
"""
