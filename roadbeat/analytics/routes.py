"""Travel times for saved routes. Duplicates do not affect as-of lookups, so only medians need deduplicated input."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.analytics.speeds import with_time_slot
from roadbeat.functions.clock import SECOND, WINDOW, to_micros
from roadbeat.operators.asof import (
    prefilter_by_lookup_times,
    build_timeline,
    with_latest_reading,
    prefilter_by_spans,
)
from roadbeat.operators.iteration import iterate_until_keys_converge
from roadbeat.operators.joins import join_aggregate
from roadbeat.operators.quantiles import medians, value_counts
from roadbeat.operators.sequences import legs_by_route, with_preceding_aggregate
from roadbeat.sources.storage import stage

MAX_READING_AGE = 3 * WINDOW
MORNING_HOURS = (6, 7, 8, 9)


def times_at_departure(
    routes: DataFrame,
    legs: DataFrame,
    segments: DataFrame,
    valid: DataFrame,
    max_age: timedelta = MAX_READING_AGE,
) -> DataFrame:
    """Estimate each route's duration from readings as of departure; null if it has no legs or an unknown leg time."""
    route_legs = routes.select("route_id", "depart_at").join(
        _with_segment(legs, segments), "route_id"
    )
    timeline = build_timeline(
        prefilter_by_lookup_times(valid, route_legs, "depart_at", max_age),
        "current_travel_time",
        "road_closure",
    )
    seconds = F.coalesce("reading.current_travel_time", "base_seconds")
    durations = (
        with_latest_reading(route_legs, "depart_at", timeline, max_age)
        .groupBy("route_id")
        .agg(
            F.count("*").alias("legs"),
            F.count("reading").alias("live_legs"),
            F.count_if("reading.road_closure").alias("closed_legs"),
            F.when(F.count(seconds) == F.count("*"), F.sum(seconds)).alias(
                "travel_seconds"
            ),
        )
    )
    return (
        routes.select("route_id")
        .join(durations, "route_id", "left")
        .fillna(0, ["legs", "live_legs", "closed_legs"])
    )


def compute_trip_durations(
    routes: DataFrame,
    legs: DataFrame,
    segments: DataFrame,
    valid: DataFrame,
    max_age: timedelta = MAX_READING_AGE,
) -> DataFrame:
    """Compute each route's duration using the latest reading as of the time each leg is reached.

    A trip stops before the first leg with an unknown travel time. A leg's start depends on all preceding legs, which is
    solved by fixed-point iteration: each pass looks up all legs at their estimated starts and recomputes the starts.
    Each pass finalizes at least one more leg, and an estimate a few seconds off usually matches the same reading, so a
    few passes converge to the exact result. A route has converged once none of its legs change.
    """
    leg_cols = ["route_id", "leg_no", "depart_at", "point", "base_seconds"]
    route_legs = (
        routes.filter(F.col("depart_at").isNotNull())
        .join(_with_segment(legs, segments), "route_id")
        .select(*leg_cols)
    )
    timeline = build_timeline(
        prefilter_by_spans(
            valid, _compute_leg_arrival_bounds(route_legs, valid), max_age
        ),
        "current_travel_time",
    )

    def add_to_departure(seconds_col: str) -> Column:
        return F.timestamp_micros(
            F.unix_micros("depart_at") + F.zeroifnull(seconds_col) * to_micros(SECOND)
        )

    def update_leg_times(estimates: DataFrame) -> DataFrame:
        with_elapsed = with_preceding_aggregate(
            estimates, legs_by_route(), "elapsed", F.col("seconds")
        )
        joined = with_latest_reading(
            with_elapsed.withColumn("reached_at", add_to_departure("elapsed")),
            "reached_at",
            timeline,
            max_age,
        )
        seconds = F.coalesce("reading.current_travel_time", "base_seconds")
        return joined.select(
            *leg_cols,
            seconds.alias("seconds"),
            (~seconds.eqNullSafe(F.col("seconds"))).alias("changed"),
        )

    leg_times = iterate_until_keys_converge(
        route_legs.withColumn("seconds", F.col("base_seconds")),
        update_leg_times,
        "route_id",
    )

    first_unknown_legs = (
        leg_times.filter(F.col("seconds").isNull())
        .groupBy("route_id")
        .agg(F.min("leg_no").alias("stopped_at"))
    )
    is_completed = F.col("stopped_at").isNull() | (
        F.col("leg_no") < F.col("stopped_at")
    )
    return (
        join_aggregate(leg_times, first_unknown_legs, "route_id", "left")
        .groupBy("route_id", "depart_at", "stopped_at")
        .agg(
            F.count_if(is_completed).alias("legs_done"),
            F.zeroifnull(F.sum(F.when(is_completed, F.col("seconds")))).alias(
                "travel_seconds"
            ),
        )
        .withColumn(
            "arrive_at",
            F.when(F.col("stopped_at").isNull(), add_to_departure("travel_seconds")),
        )
        .drop("depart_at", "stopped_at")
    )


def find_best_and_worst_hours(
    routes: DataFrame,
    legs: DataFrame,
    segments: DataFrame,
    valid: DataFrame,
    hours: Sequence[int] = MORNING_HOURS,
) -> DataFrame:
    """Find the fastest and slowest of ``hours`` on weekdays, for routes whose legs all have a median or base time."""
    keys = ["point", "hour"]
    commute_readings = with_time_slot(valid).filter(
        ~F.col("is_weekend") & ~F.col("road_closure") & F.col("hour").isin(*hours)
    )
    hourly_medians = (
        medians(
            value_counts(commute_readings, keys, "current_travel_time"), keys, "seconds"
        )
        .groupBy("point")
        .agg(
            *(
                F.max(F.when(F.col("hour") == hour, F.col("seconds"))).alias(
                    f"at_{hour}"
                )
                for hour in hours
            )
        )
    )
    leg_times = [
        F.struct(F.lit(hour).alias("hour"), F.col(f"at_{hour}").alias("usual_seconds"))
        for hour in hours
    ]
    seconds = F.coalesce("usual_seconds", "base_seconds")
    return (
        join_aggregate(
            _with_segment(legs.join(routes, "route_id", "left_semi"), segments),
            hourly_medians,
            "point",
            "left",
        )
        .select("route_id", "base_seconds", F.inline(F.array(*leg_times)))
        .groupBy("route_id", "hour")
        .agg(F.when(F.count(seconds) == F.count("*"), F.sum(seconds)).alias("seconds"))
        .groupBy("route_id")
        .agg(
            F.min_by("hour", F.struct("seconds", "hour")).alias("best_hour"),
            F.min("seconds").alias("best_seconds"),
            F.max_by("hour", F.struct("seconds", -F.col("hour"))).alias("worst_hour"),
            F.max("seconds").alias("worst_seconds"),
            F.count("seconds").alias("known_hours"),
        )
        .filter(F.col("known_hours") == len(hours))
        .drop("known_hours")
    )


def _compute_leg_arrival_bounds(route_legs: DataFrame, valid: DataFrame) -> DataFrame:
    """Return each leg's arrival time range, capped by the route's worst-case duration and the leg's last reading."""
    point_maxima = valid.groupBy("point").agg(
        F.max("current_travel_time").alias("worst_seconds"),
        F.max("event_time").alias("last_seen"),
    )
    leg_maxima = route_legs.join(stage(point_maxima, "point-extremes"), "point", "left")
    max_durations = leg_maxima.groupBy("route_id").agg(
        F.sum(F.greatest("worst_seconds", "base_seconds")).alias("longest")
    )
    upper_bound = F.least(
        F.unix_seconds("depart_at") + F.col("longest"), F.unix_seconds("last_seen")
    )
    return join_aggregate(
        leg_maxima.filter(F.col("last_seen").isNotNull()), max_durations, "route_id"
    ).select(
        "point",
        F.col("depart_at").alias("earliest"),
        F.timestamp_seconds(upper_bound + 1).alias("latest"),
    )


def _with_segment(legs: DataFrame, segments: DataFrame) -> DataFrame:
    """Add each leg's ``point`` and ``base_seconds`` (null unless positive); both are null for an unknown segment."""
    base_seconds = F.when(F.col("base_seconds") > 0, F.col("base_seconds")).alias(
        "base_seconds"
    )
    return legs.join(
        segments.select("segment_id", "point", base_seconds), "segment_id", "left"
    )
