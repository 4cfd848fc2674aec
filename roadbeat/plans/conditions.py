"""Plans that report on traffic conditions and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadbeat.analytics import conditions, delays
from roadbeat.plans import context
from roadbeat.plans import shared_sql as sql
from roadbeat.sources import tables


def condition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of traffic conditions per road class and hour of day."""
    return conditions.compute_condition_distribution(
        context.valid(spark, data_dir, with_road_class=True)
    )


CONDITION_SHARES_SQL = f"""
SELECT frc, hour, traffic_condition, count(*) AS readings, count(DISTINCT point) AS points,
       count(*) / sum(count(*)) OVER (PARTITION BY frc, hour) AS share
FROM {sql.VALID_READINGS} GROUP BY 1, 2, 3
"""


def transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic condition transition probabilities between consecutive polls."""
    return conditions.transitions(context.valid(spark, data_dir))


TRANSITIONS_SQL = f"""
SELECT from_condition, to_condition, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_condition) AS probability
FROM (
    SELECT traffic_condition AS from_condition, lead(traffic_condition) OVER polls AS to_condition
    FROM {sql.VALID_READINGS} WINDOW polls AS {sql.POINT_WINDOW}
    QUALIFY lead(event_time) OVER polls <= event_time + INTERVAL 10 MINUTE)
GROUP BY 1, 2
"""


def held_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds spent in each traffic condition per point and day."""
    return conditions.held_seconds(context.valid(spark, data_dir))


HELD_SECONDS_SQL = f"""
WITH held AS (
    SELECT *, epoch_us(event_time) AS since, epoch_us((event_date + 1)::TIMESTAMP) AS midnight,
           epoch_us(least(lead(event_time) OVER {sql.POINT_WINDOW}, event_time + INTERVAL 10 MINUTE)) AS until
    FROM {sql.VALID_READINGS}),
parts AS (
    SELECT point, event_date, traffic_condition, least(until, midnight) - since AS span FROM held
    UNION ALL SELECT point, event_date + 1, traffic_condition, until - midnight FROM held)
SELECT point, event_date, traffic_condition, sum(span) / 1000000 AS held_seconds
FROM parts WHERE span > 0 GROUP BY 1, 2, 3
"""


def episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each point's congestion episodes, with their start, end and severity."""
    return conditions.find_congestion_episodes(context.valid(spark, data_dir))


EPISODES_SQL = f"""
WITH congested AS (
    SELECT point, window_start, count(*) AS readings, min(congestion_ratio) AS min_ratio,
           max(delay_seconds) AS max_delay
    FROM {sql.VALID_READINGS} GROUP BY 1, 2 HAVING avg((congestion_ratio < 0.6)::INT) > 0.5)
SELECT point, min(window_start) AS episode_start, max(window_start) + INTERVAL 10 MINUTE AS episode_end,
       10 * count(*) AS duration_minutes, sum(readings)::BIGINT AS readings, min(min_ratio) AS min_ratio,
       max(max_delay) AS max_delay
FROM (
    SELECT *, window_start - to_minutes(10 * row_number() OVER (PARTITION BY point ORDER BY window_start)) AS run
    FROM congested)
GROUP BY point, run
"""


def closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find road closures, with their start, last confirmation and reopening times."""
    return conditions.closures(tables.READINGS.read(spark, data_dir))


CLOSURES_SQL = f"""
WITH reports AS (
    SELECT DISTINCT reading_id, trim(point, ' ') AS point, event_time, road_closure FROM {sql.READINGS}
    WHERE event_time IS NOT NULL AND road_closure IS NOT NULL AND trim(point, ' ') <> ''),
marked AS (
    SELECT *, (lag(road_closure) OVER polls
               AND event_time <= lag(event_time) OVER polls + INTERVAL 30 MINUTE) IS NOT TRUE AS starts,
           CASE WHEN NOT lead(road_closure) OVER polls
                 AND lead(event_time) OVER polls <= event_time + INTERVAL 30 MINUTE
                THEN lead(event_time) OVER polls END AS reopened_at
    FROM reports WINDOW polls AS {sql.POINT_WINDOW})
SELECT max(reading_id) FILTER (starts) AS first_reading_id, point, min(event_time) AS closed_from,
       max(event_time) AS last_closed_at, max(reopened_at) AS reopened_at, count(*) AS readings
FROM (SELECT *, sum(starts::INT) OVER {sql.POINT_WINDOW} AS run FROM marked WHERE road_closure) GROUP BY point, run
"""


def reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel time reliability metrics for each point."""
    return delays.compute_travel_time_reliability(context.valid(spark, data_dir))


RELIABILITY_SQL = f"""
SELECT point, readings, avg_seconds, times[(50 * readings + 99) // 100] AS p50_seconds,
       times[(95 * readings + 99) // 100] AS p95_seconds, avg_seconds / free_flow AS travel_time_index,
       p95_seconds / free_flow AS planning_time_index, (p95_seconds - avg_seconds) / avg_seconds AS buffer_index
FROM (
    SELECT point, count(*) AS readings, avg(current_travel_time) AS avg_seconds,
           avg(free_flow_travel_time) AS free_flow, list(current_travel_time ORDER BY current_travel_time) AS times
    FROM {sql.VALID_READINGS} WHERE NOT closed GROUP BY 1)
"""


def worst_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten points by mean delay for each day."""
    return delays.find_top_bottlenecks(
        context.valid(spark, data_dir), tables.SEGMENTS.read(spark, data_dir)
    )


WORST_BOTTLENECKS_SQL = f"""
SELECT event_date, (row_number() OVER (PARTITION BY event_date ORDER BY avg_delay DESC, point))::INT AS delay_rank,
       point, road_name, readings, avg_delay, max_delay
FROM (
    SELECT event_date, point, count(*) AS readings, sum(delay_seconds) / count(*) AS avg_delay,
           max(delay_seconds) AS max_delay
    FROM {sql.VALID_READINGS} WHERE NOT closed GROUP BY 1, 2)
LEFT JOIN (SELECT DISTINCT ON (point) point, road_name FROM road_segments ORDER BY segment_id) USING (point)
QUALIFY delay_rank <= 10
"""


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute window with the highest mean delay per point and day."""
    return delays.find_peak_hours(context.valid(spark, data_dir))


PEAK_HOURS_SQL = f"""
SELECT * FROM (
    SELECT point, event_date, window_start - to_minutes(back) AS peak_start, count(*) AS readings,
           sum(delay_seconds) / count(*) AS avg_delay, avg(current_speed) AS avg_speed
    FROM (SELECT *, unnest([0, 10, 20, 30, 40, 50]) AS back FROM {sql.VALID_READINGS})
    GROUP BY 1, 2, 3 HAVING count(DISTINCT back) = 6)
QUALIFY row_number() OVER (PARTITION BY point, event_date ORDER BY avg_delay DESC, peak_start) = 1
"""
