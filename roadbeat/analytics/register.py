"""Lookups and spatial matching between polled points and the road segment register."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.functions import geo

MATCHED = "matched"
TOO_FAR = "too_far"
UNPARSABLE = "unparsable"

# Successive search radii, as fractions of the maximum distance.
_SEARCH_RADIUS_FRACTIONS = (0.01, 0.1, 1.0)


def build_point_lookup(segments: DataFrame, column: str) -> DataFrame:
    """Return one row per registered point, taking ``column`` from its segment with the smallest id."""
    return segments.groupBy("point").agg(F.min_by(column, "segment_id").alias(column))


def match_nearest_segments(
    readings: DataFrame, segments: DataFrame, max_distance_m: float = 200.0
) -> DataFrame:
    """Match each distinct polled point to the nearest segment within ``max_distance_m``, breaking ties by smallest id.

    Points and segments are joined on grid cells. The search starts with a fine grid and widens only for unmatched
    points, which gives exact results and avoids all-pairs comparisons in dense areas.
    """
    locations = (
        _with_coordinates(segments.select("segment_id", "point"))
        .filter(F.col("latitude").isNotNull())
        .groupBy(
            F.col("latitude").alias("place_latitude"),
            F.col("longitude").alias("place_longitude"),
        )
        .agg(F.min("segment_id").alias("segment_id"))
    )
    polled_points = (
        readings.filter(F.col("point").isNotNull())
        .select(F.trim("point").alias("point"))
        .distinct()
    )
    points = _with_coordinates(polled_points).withColumn(
        "nearest", F.lit(None).cast("struct<distance_m:double,segment_id:bigint>")
    )
    for fraction in _SEARCH_RADIUS_FRACTIONS:
        points = _fill_nearest_within_radius(
            points, locations, fraction * max_distance_m
        )
    outcome = (
        F.when(F.col("latitude").isNull(), UNPARSABLE)
        .when(F.col("nearest").isNull(), TOO_FAR)
        .otherwise(MATCHED)
    )
    return points.select(
        "point", outcome.alias("outcome"), "nearest.segment_id", "nearest.distance_m"
    )


def _with_coordinates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict(zip(("latitude", "longitude"), geo.parse_coordinates("point")))
    )


def _fill_nearest_within_radius(
    points: DataFrame, locations: DataFrame, radius_m: float
) -> DataFrame:
    """Fill in ``nearest`` for unmatched points that have a segment location within ``radius_m``."""
    # Cells are slightly wider than the search diameter, so checking two cells along each axis is enough.
    cell_width = 2.02 * radius_m

    def to_grid_position(latitude: str, longitude: str) -> Column:
        return F.array(
            *(
                coord / cell_width
                for coord in geo.to_cartesian_m(F.col(latitude), F.col(longitude))
            )
        )

    def hash_cell(offsets: tuple[float, ...]) -> Column:
        return F.xxhash64(
            *(
                F.floor(F.col("position")[axis] + offset)
                for axis, offset in enumerate(offsets)
            )
        )

    grid_index = locations.withColumn(
        "position", to_grid_position("place_latitude", "place_longitude")
    ).select(*locations.columns, hash_cell((0.0, 0.0, 0.0)).alias("cell"))
    needs_match = F.col("latitude").isNotNull() & F.col("nearest").isNull()
    search_cells = F.array(*map(hash_cell, product((-0.5, 0.5), repeat=3)))
    distance = geo.haversine_distance_m(
        *map(F.col, ("latitude", "longitude", "place_latitude", "place_longitude"))
    )
    candidate = F.when(
        distance <= radius_m, F.struct(distance.alias("distance_m"), "segment_id")
    )
    return (
        points.withColumn("position", to_grid_position("latitude", "longitude"))
        # Points that need no search pass through with their own hash as the join key, to avoid skew.
        .withColumn(
            "cell",
            F.explode(
                F.when(needs_match, search_cells).otherwise(
                    F.array(F.xxhash64("point"))
                )
            ),
        )
        .join(grid_index, "cell", "left")
        .groupBy("point", "latitude", "longitude")
        .agg(F.min(F.coalesce("nearest", candidate)).alias("nearest"))
    )
