"""Traffic conditions over time: distributions, durations, transitions, episodes, closures and alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.functions import clock
from roadbeat.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    WINDOW,
    to_micros,
    micros_between,
)
from roadbeat.functions.numbers import floor_div
from roadbeat.functions.traffic import (
    CONGESTED_BELOW,
    STANDSTILL_BELOW,
    threshold_condition,
)
from roadbeat.operators.cleaning import road_class
from roadbeat.operators.sequences import (
    Ordering,
    readings_by_point,
    runs,
    time_slice,
    with_adaptive_slice,
    with_next,
    with_previous,
)
from roadbeat.sources.storage import stage

RAISED = "RAISED"
CLEARED = "CLEARED"


def with_traffic_condition(valid: DataFrame) -> DataFrame:
    """Add the threshold label as ``traffic_condition``."""
    return valid.withColumn(
        "traffic_condition", threshold_condition(F.col("congestion_ratio"))
    )


def compute_condition_distribution(valid: DataFrame) -> DataFrame:
    """Compute each traffic condition's share of readings per road class and UTC hour."""
    counts = (
        with_traffic_condition(valid)
        .groupBy(
            road_class().alias("frc"),
            clock.utc_hour("event_time").alias("hour"),
            "traffic_condition",
        )
        .agg(F.count("*").alias("readings"), F.count_distinct("point").alias("points"))
    )
    return counts.withColumn(
        "share",
        F.col("readings") / F.sum("readings").over(Window.partitionBy("frc", "hour")),
    )


def transitions(valid: DataFrame, max_gap: timedelta = WINDOW) -> DataFrame:
    """Compute condition transition probabilities from each point's consecutive readings at most ``max_gap`` apart."""
    counts = (
        with_next(
            with_traffic_condition(valid),
            readings_by_point(time_slice(valid)),
            "event_time",
            "traffic_condition",
        )
        .filter(micros_between("event_time", "next.event_time") <= to_micros(max_gap))
        .groupBy(
            F.col("traffic_condition").alias("from_condition"),
            F.col("next.traffic_condition").alias("to_condition"),
        )
        .agg(F.count("*").alias("transitions"))
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_condition"))
    return counts.withColumn("probability", F.col("transitions") / total_outgoing)


def held_seconds(valid: DataFrame, max_age: timedelta = WINDOW) -> DataFrame:
    """Sum seconds per point, UTC day and condition. Each reading applies until the next one, capped at ``max_age``."""
    start = F.unix_micros("event_time")
    end = F.col("end")
    day = F.col("day")
    days_spanned = F.sequence(
        clock.period_index("event_time", DAY), floor_div(end - 1, to_micros(DAY))
    )
    overlap_micros = F.least(end, (day + 1) * to_micros(DAY)) - F.greatest(
        start, day * to_micros(DAY)
    )
    return (
        with_next(
            with_traffic_condition(valid),
            readings_by_point(time_slice(valid)),
            "event_time",
        )
        .withColumn(
            "end", F.least(F.unix_micros("next.event_time"), start + to_micros(max_age))
        )
        .filter(end > start)
        .withColumn("day", F.explode(days_spanned))
        .groupBy(
            "point",
            F.date_from_unix_date(day.cast("int")).alias("event_date"),
            "traffic_condition",
        )
        .agg((F.sum(overlap_micros) / to_micros(SECOND)).alias("held_seconds"))
    )


def find_congested_windows(valid: DataFrame) -> DataFrame:
    """Return each point's 10-minute windows, keyed by ``window_no``, in which most readings are congested."""
    return (
        valid.groupBy("point", clock.period_index("event_time").alias("window_no"))
        .agg(
            (
                2 * F.count_if(F.col("congestion_ratio") < CONGESTED_BELOW)
                > F.count("*")
            ).alias("is_congested"),
            F.count("*").alias("readings"),
            F.min("congestion_ratio").alias("min_ratio"),
            F.max("delay_seconds").alias("max_delay"),
        )
        .filter("is_congested")
        .drop("is_congested")
    )


def find_congestion_episodes(valid: DataFrame) -> DataFrame:
    """Merge each point's consecutive congested windows into episodes with duration and severity metrics."""
    # Partitioning by point is safe: a point has at most 144 windows a day regardless of its polling rate.
    episode_id = F.col("window_no") - F.row_number().over(
        Window.partitionBy("point").orderBy("window_no")
    )
    return (
        find_congested_windows(valid)
        .withColumn("episode", episode_id)
        .groupBy("point", "episode")
        .agg(
            clock.period_start_from_index(F.min("window_no")).alias("episode_start"),
            clock.period_start_from_index(F.max("window_no") + 1).alias("episode_end"),
            (F.count("*") * (WINDOW // MINUTE)).alias("duration_minutes"),
            F.sum("readings").alias("readings"),
            F.min("min_ratio").alias("min_ratio"),
            F.max("max_delay").alias("max_delay"),
        )
        .drop("episode")
    )


def closures(readings: DataFrame, max_gap: timedelta = 3 * WINDOW) -> DataFrame:
    """Return each road closure's start time, last confirmed time and, if observed within ``max_gap``, reopening time.

    Takes raw readings: a closed road often reports zeros, which validation would reject.
    """
    reports = readings.select(
        "reading_id", F.trim("point").alias("point"), "event_time", "road_closure"
    ).filter(
        F.col("event_time").isNotNull()
        & F.col("road_closure").isNotNull()
        & (F.col("point") != "")
    )
    reports = _filter_reports_after_closure(
        stage(reports, "closure-reports"), max_gap
    ).distinct()
    # A closed reading within max_gap would have extended the run, so a next reading in that range must be open.
    is_reopened = micros_between("last_time", "next_time") <= to_micros(max_gap)
    return (
        runs(reports, ["road_closure"], max_gap)
        .filter("road_closure")
        .select(
            F.col("reading_id").alias("first_reading_id"),
            "point",
            F.col("event_time").alias("closed_from"),
            F.col("last_time").alias("last_closed_at"),
            F.when(is_reopened, F.col("next_time")).alias("reopened_at"),
            "readings",
        )
    )


def filter_alert_triggers(valid: DataFrame) -> DataFrame:
    """Return the readings that can raise or clear an ``alert``. Supports streaming input.

    A standstill raises the alert and only an uncongested reading clears it; this hysteresis prevents flapping.
    """
    ratio = F.col("congestion_ratio")
    alert = F.when(ratio < STANDSTILL_BELOW, RAISED).when(
        ratio >= CONGESTED_BELOW, CLEARED
    )
    return valid.select(
        "reading_id", "point", "event_time", alert.alias("alert"), ratio
    ).filter(alert.isNotNull())


def alert_changes(decisive: DataFrame) -> DataFrame:
    """Return the distinct :func:`filter_alert_triggers` rows that change a point's alert state (initially cleared)."""
    # Repartition once so that deduplication and sorting within slices share a shuffle.
    sliced = (
        with_adaptive_slice(decisive, "slice_no")
        .repartition("slice_no", "point")
        .distinct()
    )
    return (
        with_previous(
            sliced,
            Ordering(["point"], ["event_time", "reading_id"], F.col("slice_no")),
            "alert",
        )
        .filter(F.col("alert") != F.coalesce("previous.alert", F.lit(CLEARED)))
        .drop("previous", "slice_no")
    )


def _filter_reports_after_closure(reports: DataFrame, max_gap: timedelta) -> DataFrame:
    """Keep reports in periods up to ``max_gap`` after a closed report; only these can extend or end a closure."""
    duration = max(max_gap, MINUTE)
    period, next_period = (
        clock.period_index(ts, duration)
        for ts in ("event_time", clock.add_duration("event_time", duration))
    )
    closed_periods = (
        reports.filter("road_closure")
        .select(F.explode(F.array(period, next_period)).alias("period"), "point")
        .distinct()
    )
    filtered = reports.withColumn("period", period).join(
        stage(closed_periods, "closed-periods"), ["period", "point"], "left_semi"
    )
    return filtered.select(*reports.columns)
