"""Plans that aggregate readings geographically and match them to road segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadbeat.analytics import areas, register
from roadbeat.plans import context
from roadbeat.plans import shared_sql as sql
from roadbeat.sources import tables


def _locations_sql(source: str) -> str:
    return rf"""(
        SELECT *, TRY_CAST(split_part(point, ',', 1) AS DECIMAL(15, 12)) AS lat,
               TRY_CAST(split_part(point, ',', 2) AS DECIMAL(15, 12)) AS lon
        FROM {source}
        WHERE regexp_full_match(point, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?') AND abs(lat) <= 90 AND abs(lon) <= 180
    )"""


def nearest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each polled point to the nearest registered segment within 200 metres."""
    return register.match_nearest_segments(
        tables.READINGS.read(spark, data_dir), tables.SEGMENTS.read(spark, data_dir)
    )


NEAREST_SEGMENTS_SQL = f"""
WITH polled AS (SELECT DISTINCT trim(point, ' ') AS point FROM flow_readings WHERE point IS NOT NULL),
located AS {_locations_sql("polled")},
closest AS (
    SELECT DISTINCT ON (a.point) a.point, b.segment_id, 2 * 6371000 * asin(least(1, sqrt(
               sin(radians(b.lat::DOUBLE - a.lat::DOUBLE) / 2) ^ 2 + cos(radians(a.lat)) * cos(radians(b.lat))
               * sin(radians(b.lon::DOUBLE - a.lon::DOUBLE) / 2) ^ 2))) AS distance_m
    FROM located a JOIN {_locations_sql("road_segments")} b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
    WHERE distance_m <= 200 ORDER BY distance_m, b.segment_id)
SELECT point, CASE WHEN lat IS NULL THEN 'unparsable' WHEN segment_id IS NULL THEN 'too_far' ELSE 'matched' END
       AS outcome, segment_id, distance_m
FROM polled LEFT JOIN located USING (point) LEFT JOIN closest USING (point)
"""


def active_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of active and congested points per day and trailing week."""
    return areas.estimate_active_points(context.valid(spark, data_dir))


def heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a congestion heatmap by grid cell and hour of day."""
    return areas.build_congestion_heatmap(context.valid(spark, data_dir))


HEAT_GRID_SQL = f"""
SELECT floor(lat * 100)::INT AS cell_lat, floor(lon * 100)::INT AS cell_lon, hour, count(DISTINCT point) AS points,
       count(*) AS readings, avg(congestion_ratio) AS avg_ratio, avg((congestion_ratio < 0.6)::INT) AS congested_share
FROM {_locations_sql(sql.VALID_READINGS)} GROUP BY 1, 2, 3
"""


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up polling coverage and length-weighted congestion by district and road class, with subtotals."""
    return areas.rollup_by_district(
        context.valid(spark, data_dir), tables.SEGMENTS.read(spark, data_dir)
    )


DISTRICT_ROLLUP_SQL = f"""
WITH polled AS (SELECT point, count(*) AS polls, avg(congestion_ratio) AS ratio FROM {sql.VALID_READINGS} GROUP BY 1),
register AS (SELECT *, unnest(['class', 'district', 'total']) AS grain FROM road_segments)
SELECT grain, if(grain = 'total', 'ALL', coalesce(district, 'UNKNOWN')) AS district,
       if(grain = 'class', coalesce(road_class, 'UNKNOWN'), 'ALL') AS road_class, count(*) AS segments,
       count(polls) AS polled_segments, coalesce(sum(polls), 0)::BIGINT AS readings,
       sum(ratio * length_m) FILTER (length_m > 0) / sum(length_m) FILTER (length_m > 0 AND polls > 0) AS weighted_ratio
FROM register LEFT JOIN polled USING (point) GROUP BY 1, 2, 3
"""
