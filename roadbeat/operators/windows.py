"""Speed, delay and congestion aggregates per point and event-time window."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.functions.clock import DAY, HOUR, WINDOW, format_duration, period_start
from roadbeat.functions.numbers import snap_to_zero, weighted_mean

FEATURES_SCHEMA = (
    "point string, window_start timestamp, window_end timestamp, avg_speed_10min double, avg_delay_10min double, "
    "avg_congestion_10min double, max_speed_10min double, min_speed_10min double, traffic_events_10min bigint"
)
# Partial aggregates used to compute window means. Unlike means, sums can be merged exactly with later rows.
SUMS = {
    "speed_sum": "double",
    "ratio_sum": "double",
    "delay_sum": "double",
    "delays": "bigint",
}
WINDOW_KEY = ("point", "window_start", "window_end")
ROLLUP_GRAINS = {"hour": HOUR, "day": DAY}


def window_features(
    cleaned: DataFrame, length: timedelta = WINDOW, keep_sums: bool = False
) -> DataFrame:
    """Aggregate batch or streaming readings into one feature row per point and non-empty, epoch-aligned window.

    With ``keep_sums``, the output includes the :data:`SUMS` columns required by :func:`merge_windows`.
    """
    totals = cleaned.groupBy(
        "point", F.window("event_time", format_duration(length))
    ).agg(
        F.sum("current_speed").alias("speed_sum"),
        F.sum("congestion_ratio").alias("ratio_sum"),
        F.sum(F.col("delay_seconds").cast("double")).alias("delay_sum"),
        F.count("delay_seconds").alias("delays"),
        F.max("current_speed").alias("max_speed_10min"),
        F.min("current_speed").alias("min_speed_10min"),
        F.count("*").alias("traffic_events_10min"),
    )
    return _with_means(_with_flat_window(totals), also=SUMS if keep_sums else ())


def merge_windows(partials: DataFrame, **aggregates: Column) -> DataFrame:
    """Merge partial aggregates into one row per point and window, including the sums and any extra ``aggregates``."""
    totals = partials.groupBy(*WINDOW_KEY).agg(
        *(F.sum(name).alias(name) for name in (*SUMS, "traffic_events_10min")),
        F.max("max_speed_10min").alias("max_speed_10min"),
        F.min("min_speed_10min").alias("min_speed_10min"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return _with_means(totals, also=[*SUMS, *aggregates])


def sliding_features(
    cleaned: DataFrame, length: timedelta = 3 * WINDOW, slide: timedelta = WINDOW
) -> DataFrame:
    """Compute smoothed features per point over sliding windows of ``length`` that start every ``slide``."""
    window = F.window("event_time", format_duration(length), format_duration(slide))
    smoothed = cleaned.groupBy("point", window).agg(
        F.count("*").alias("readings"),
        F.avg("current_speed").alias("avg_speed"),
        F.min("current_speed").alias("min_speed"),
        F.avg("congestion_ratio").alias("avg_ratio"),
    )
    return _with_flat_window(smoothed)


def roll_up(features: DataFrame) -> DataFrame:
    """Roll up each point's features by UTC hour and by day, weighting each window by its reading count."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start("window_start", duration).alias("period_start"),
        )
        for grain, duration in ROLLUP_GRAINS.items()
    ]
    weight = F.col("traffic_events_10min")
    means = [
        snap_to_zero(weighted_mean(f"{name}_10min", weight)).alias(name)
        for name in ("avg_speed", "avg_delay", "avg_congestion")
    ]
    return (
        features.select("*", F.inline(F.array(*periods)))
        .groupBy("point", "grain", "period_start")
        .agg(
            F.count("*").alias("window_rows"),
            F.sum(weight).alias("readings"),
            *means,
            F.max("max_speed_10min").alias("max_speed"),
            F.min("min_speed_10min").alias("min_speed"),
        )
    )


def _with_means(totals: DataFrame, also: Iterable[str]) -> DataFrame:
    return totals.select(
        *WINDOW_KEY,
        F.try_divide("speed_sum", "traffic_events_10min").alias("avg_speed_10min"),
        F.try_divide("delay_sum", "delays").alias("avg_delay_10min"),
        F.try_divide("ratio_sum", "traffic_events_10min").alias("avg_congestion_10min"),
        "max_speed_10min",
        "min_speed_10min",
        "traffic_events_10min",
        *also,
    )


def _with_flat_window(grouped: DataFrame) -> DataFrame:
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return grouped.select("point", *bounds, *grouped.drop("point", "window").columns)
