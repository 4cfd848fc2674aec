"""Data quality checks for the readings archive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.functions.clock import WINDOW, to_micros, micros_between, utc_date
from roadbeat.functions.numbers import is_finite
from roadbeat.functions.traffic import congestion_ratio
from roadbeat.operators.cleaning import (
    CLEAN_PROFILE,
    FEATURE_PROFILE,
    CleaningProfile,
    normalize,
)
from roadbeat.operators.sequences import runs

DROPPED = "DROPPED"


def compare_cleaning_profiles(readings: DataFrame) -> DataFrame:
    """Cross-tabulate the labels of the two cleaning profiles. Readings a profile rejects are labelled ``DROPPED``."""

    def build_label_expr(profile: CleaningProfile) -> Column:
        return F.when(profile.keeps(), profile.condition(congestion_ratio())).otherwise(
            DROPPED
        )

    pair_counts = (
        normalize(readings)
        .groupBy(
            build_label_expr(CLEAN_PROFILE).alias("banded_label"),
            build_label_expr(FEATURE_PROFILE).alias("threshold_label"),
        )
        .agg(F.count("*").alias("readings"))
    )
    # Six labels give at most 36 pairs, so an unpartitioned window is safe.
    return pair_counts.withColumn(
        "share", F.col("readings") / F.sum("readings").over(Window.partitionBy())
    )


def profile_field_quality(readings: DataFrame) -> DataFrame:
    """Profile null, non-finite and out-of-range values of each numeric field per ingestion date, in one pass."""
    out_of_range_conditions = {
        "current_speed": F.col("current_speed") < 0,
        "free_flow_speed": F.col("free_flow_speed") <= 0,
        "current_travel_time": F.col("current_travel_time") <= 0,
        "free_flow_travel_time": F.col("free_flow_travel_time") <= 0,
        "confidence": ~F.col("confidence").between(0.0, 1.0),
    }

    def build_field_stats(name: str) -> Column:
        value = F.col(name).cast("double")
        finite = is_finite(value)
        return F.struct(
            F.lit(name).alias("field_name"),
            F.count("*").alias("readings"),
            F.count_if(value.isNull()).alias("null_values"),
            F.count_if(~finite).alias("not_finite"),
            F.count_if(finite & out_of_range_conditions[name]).alias("out_of_range"),
            F.min(F.when(finite, value)).alias("min_value"),
            F.max(F.when(finite, value)).alias("max_value"),
        )

    return (
        readings.groupBy(utc_date("landed_at").alias("landed_date"))
        .agg(F.array(*map(build_field_stats, out_of_range_conditions)).alias("fields"))
        .select("landed_date", F.inline("fields"))
    )


def find_conflicting_readings(valid_readings: DataFrame) -> DataFrame:
    """Return each point and event time with conflicting speed, travel time or closure, along with the value ranges."""
    metric_cols = {"speed": "current_speed", "travel_time": "current_travel_time"}
    min_max_aggs = [
        agg_func(column).alias(f"{prefix}_{name}")
        for name, column in metric_cols.items()
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    closure_differs = (F.min("road_closure") != F.max("road_closure")).alias(
        "closure_differs"
    )
    return (
        valid_readings.groupBy("point", "event_time")
        .agg(F.count("*").alias("readings"), *min_max_aggs, closure_differs)
        .filter(
            "min_speed < max_speed OR min_travel_time < max_travel_time OR closure_differs"
        )
    )


def find_stuck_sensor_runs(
    valid_readings: DataFrame,
    min_readings: int = 10,
    min_duration: timedelta = 3 * WINDOW,
    max_gap: timedelta = WINDOW,
) -> DataFrame:
    """Return long runs in which a point reported the same speed, travel time and confidence."""
    return (
        runs(
            valid_readings,
            ["current_speed", "current_travel_time", "confidence"],
            max_gap,
            min_readings,
        )
        .filter(micros_between("event_time", "last_time") >= to_micros(min_duration))
        .select(
            F.col("reading_id").alias("first_reading_id"),
            "point",
            F.col("event_time").alias("first_seen"),
            F.col("last_time").alias("last_seen"),
            "readings",
            "current_speed",
        )
    )
