"""Plans that compute travel times for saved commutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadbeat.analytics import corridors, routes
from roadbeat.operators.validation import filter_valid
from roadbeat.plans import context
from roadbeat.plans import shared_sql as sql
from roadbeat.sources import tables

_LEGS_SQL = """(
    SELECT route_id, row_number() OVER (PARTITION BY route_id ORDER BY leg_no) AS place, point,
           CASE WHEN base_seconds > 0 THEN base_seconds END AS base_seconds
    FROM route_legs LEFT JOIN road_segments USING (segment_id)
)"""

# Each reading with the exclusive end of its validity interval: when it expires or the point's next reading replaces it.
_LIVE_SQL = f"""(
    SELECT point, event_time, current_travel_time, closed,
           least(lead(event_time) OVER {sql.POINT_WINDOW}, event_time + to_microseconds(1800000001)) AS until
    FROM {sql.VALID_READINGS}
)"""


def times_at_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each commute's duration from the latest readings as of its departure time."""
    valid = filter_valid(tables.READINGS.read(spark, data_dir))
    return routes.times_at_departure(
        *context.read_commute_tables(spark, data_dir), valid
    )


TIMES_AT_DEPARTURE_SQL = f"""
SELECT route_id, count(place) AS legs, count(live.point) AS live_legs, count(*) FILTER (closed) AS closed_legs,
       CASE WHEN bool_and(coalesce(current_travel_time, base_seconds) IS NOT NULL)
            THEN sum(coalesce(current_travel_time, base_seconds))::BIGINT END AS travel_seconds
FROM {sql.ROUTES} LEFT JOIN {_LEGS_SQL} leg USING (route_id)
LEFT JOIN {_LIVE_SQL} live ON live.point = leg.point AND event_time <= depart_at AND depart_at < until
GROUP BY 1
"""


def arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commute's actual duration from the latest readings as of the start of each leg."""
    valid = filter_valid(tables.READINGS.read(spark, data_dir))
    return routes.compute_trip_durations(
        *context.read_commute_tables(spark, data_dir), valid
    )


ARRIVAL_TIMES_SQL = f"""
WITH RECURSIVE leg AS MATERIALIZED {_LEGS_SQL}, live AS MATERIALIZED {_LIVE_SQL},
trip AS (
    SELECT route_id, 0::BIGINT AS done, depart_at AS clock FROM {sql.ROUTES} WHERE depart_at IS NOT NULL
    UNION ALL
    SELECT trip.route_id, place, clock + to_seconds(coalesce(current_travel_time, base_seconds))
    FROM trip JOIN leg ON leg.route_id = trip.route_id AND place = done + 1
    LEFT JOIN live ON live.point = leg.point AND event_time <= clock AND clock < until
    WHERE coalesce(current_travel_time, base_seconds) IS NOT NULL)
SELECT route_id, max(done) AS legs_done, (epoch_us(max(clock)) - epoch_us(min(clock))) // 1000000 AS travel_seconds,
       CASE WHEN max(done) = legs THEN max(clock) END AS arrive_at
FROM trip JOIN (SELECT route_id, count(*) AS legs FROM leg GROUP BY 1) USING (route_id) GROUP BY route_id, legs
"""


def best_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the morning hours with the shortest and longest typical travel time for each commute."""
    return routes.find_best_and_worst_hours(
        *context.read_commute_tables(spark, data_dir), context.valid(spark, data_dir)
    )


BEST_HOURS_SQL = f"""
WITH usual AS (
    SELECT point, hour, median(current_travel_time::DOUBLE) AS usual_seconds
    FROM {sql.VALID_READINGS} WHERE NOT closed AND NOT is_weekend GROUP BY 1, 2),
timed AS (
    SELECT route_id, hour, sum(coalesce(usual_seconds, base_seconds)) AS total,
           bool_and(coalesce(usual_seconds, base_seconds) IS NOT NULL) AS is_known
    FROM (SELECT *, unnest([6, 7, 8, 9]) AS hour FROM {_LEGS_SQL}) LEFT JOIN usual USING (point, hour) GROUP BY 1, 2)
SELECT route_id, first(hour ORDER BY total, hour) AS best_hour, min(total) AS best_seconds,
       first(hour ORDER BY total DESC, hour) AS worst_hour, max(total) AS worst_seconds
FROM timed JOIN commute_routes USING (route_id) GROUP BY 1 HAVING bool_and(is_known)
"""


def shared_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous sequences of three or more segments shared by at least three commutes."""
    return corridors.find_shared_corridors(tables.LEGS.read(spark, data_dir))


SHARED_CORRIDORS_SQL = """
WITH RECURSIVE uses AS (
    SELECT route_id, leg_no, [segment_id] AS segment_ids FROM route_legs WHERE segment_id IS NOT NULL
    UNION ALL
    SELECT uses.route_id, uses.leg_no, list_append(segment_ids, segment_id) FROM uses JOIN route_legs leg
      ON leg.route_id = uses.route_id AND leg.leg_no = uses.leg_no + len(segment_ids) WHERE segment_id IS NOT NULL),
common AS (
    SELECT min(route_id) AS first_route_id, first(leg_no ORDER BY route_id, leg_no) AS first_leg_no,
           len(segment_ids)::INT AS legs, segment_ids, count(DISTINCT route_id) AS routes
    FROM uses GROUP BY segment_ids HAVING legs >= 3 AND routes >= 3)
SELECT * FROM common
ANTI JOIN (SELECT unnest([segment_ids[2:], segment_ids[:-2]]) AS segment_ids, routes FROM common)
USING (segment_ids, routes)
"""
