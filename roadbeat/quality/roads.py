"""Data quality checks for the road reference data and saved routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.operators.cleaning import road_class
from roadbeat.operators.sequences import legs_by_route, with_previous


def reconcile_segment_attributes(
    valid_readings: DataFrame, segments: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Compare each polled segment's class and base time with its most frequent reported class and mean free-flow time.

    Routing falls back on the reference data for unpolled segments, so this measures how reliable that data is. A time
    is flagged if it is null or its error relative to the reported time exceeds ``tolerance``.
    """
    reported_stats = (
        valid_readings.groupBy("point", road_class().alias("frc"))
        .agg(
            F.count("*").alias("polls"), F.sum("free_flow_travel_time").alias("seconds")
        )
        .groupBy("point")
        .agg(
            F.sum("polls").alias("readings"),
            F.min_by("frc", F.struct(-F.col("polls"), "frc")).alias("reported_class"),
            (F.sum("seconds") / F.sum("polls")).alias("reported_seconds"),
        )
    )
    within_tolerance = F.abs(
        F.col("base_seconds") - F.col("reported_seconds")
    ) <= tolerance * F.col("reported_seconds")
    return segments.join(reported_stats, "point").select(
        "segment_id",
        "readings",
        "road_class",
        "reported_class",
        "base_seconds",
        "reported_seconds",
        (~F.upper(F.trim("road_class")).eqNullSafe(F.col("reported_class"))).alias(
            "class_differs"
        ),
        (~within_tolerance.eqNullSafe(True)).alias("time_differs"),
    )


def validate_routes(
    routes: DataFrame, legs: DataFrame, segments: DataFrame
) -> DataFrame:
    """Count each route's legs with an unknown segment and its breaks (legs not starting where the previous one ends).

    A route is drivable if it has neither, and its legs lead from its origin to its destination.
    """
    legs_with_junctions = legs.join(
        segments.select("segment_id", "from_junction", "to_junction"),
        "segment_id",
        "left",
    )
    count_aggs = {
        "legs": F.count("*"),
        "unknown_legs": F.count_if(F.col("from_junction").isNull()),
        "breaks": F.count_if(F.col("from_junction") != F.col("previous.to_junction")),
    }
    route_stats = (
        with_previous(legs_with_junctions, legs_by_route(), "to_junction")
        .groupBy("route_id")
        .agg(
            *(expr.alias(name) for name, expr in count_aggs.items()),
            F.min_by("from_junction", "leg_no").alias("starts_at"),
            F.max_by("to_junction", "leg_no").alias("ends_at"),
        )
    )
    route_checks = routes.join(route_stats, "route_id", "left").select(
        "route_id",
        *(F.zeroifnull(name).alias(name) for name in count_aggs),
        F.col("starts_at")
        .eqNullSafe(F.col("origin_junction"))
        .alias("starts_at_origin"),
        F.col("ends_at")
        .eqNullSafe(F.col("destination_junction"))
        .alias("ends_at_destination"),
    )
    is_connected = (F.col("unknown_legs") == 0) & (F.col("breaks") == 0)
    return route_checks.withColumn(
        "is_drivable",
        is_connected & F.col("starts_at_origin") & F.col("ends_at_destination"),
    )
