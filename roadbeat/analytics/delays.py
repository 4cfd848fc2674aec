"""Delay metrics: bottlenecks, peak hours and travel-time reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.analytics.register import build_point_lookup
from roadbeat.functions import clock
from roadbeat.functions.clock import HOUR, WINDOW
from roadbeat.functions.numbers import weighted_mean
from roadbeat.operators.quantiles import nearest_rank, value_counts, values_at_ranks
from roadbeat.sources.storage import stage


def compute_travel_time_reliability(valid: DataFrame) -> DataFrame:
    """Compute travel-time percentiles and travel-time, planning-time and buffer indices per point while it is open."""
    free_flow_sum = F.sum(F.col("free_flow_travel_time").cast("double")).alias(
        "free_flow_sum"
    )
    counts = value_counts(
        valid.filter(~F.col("road_closure")),
        ["point"],
        "current_travel_time",
        free_flow_sum,
    )
    counts = stage(counts, "travel-times")
    means = counts.groupBy("point").agg(
        weighted_mean("value", F.col("weight").cast("double")).alias("avg_seconds"),
        (F.sum("free_flow_sum") / F.sum("weight")).alias("free_flow_seconds"),
    )
    percentiles = values_at_ranks(
        counts,
        ["point"],
        {"p50_seconds": nearest_rank(50), "p95_seconds": nearest_rank(95)},
    )
    mean = F.col("avg_seconds")
    p95 = F.col("p95_seconds")
    free_flow = F.col("free_flow_seconds")
    return percentiles.join(means, "point").select(
        "point",
        "readings",
        mean,
        "p50_seconds",
        p95,
        (mean / free_flow).alias("travel_time_index"),
        (p95 / free_flow).alias("planning_time_index"),
        ((p95 - mean) / mean).alias("buffer_index"),
    )


def find_top_bottlenecks(
    valid: DataFrame, segments: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` points by mean delay per UTC day, with road names. Closed-road readings are excluded."""
    # Spark applies the rank limit within each task first, so no single task sorts all of a day's points.
    rank_window = Window.partitionBy("event_date").orderBy(F.desc("avg_delay"), "point")
    return (
        valid.filter(~F.col("road_closure"))
        .groupBy(clock.utc_date("event_time").alias("event_date"), "point")
        .agg(
            F.count("*").alias("readings"),
            F.avg("delay_seconds").alias("avg_delay"),
            F.max("delay_seconds").alias("max_delay"),
        )
        .withColumn("delay_rank", F.row_number().over(rank_window))
        .filter(F.col("delay_rank") <= top_n)
        .join(build_point_lookup(segments, "road_name"), "point", "left")
        .select(
            "event_date",
            "delay_rank",
            "point",
            "road_name",
            "readings",
            "avg_delay",
            "max_delay",
        )
    )


def find_peak_hours(valid: DataFrame) -> DataFrame:
    """Find the 60-minute span with the highest mean delay per point and UTC day, requiring readings in every window."""
    windows_per_hour = HOUR // WINDOW
    hour_window = (
        Window.partitionBy("point", "event_date")
        .orderBy("window_no")
        .rangeBetween(0, windows_per_hour - 1)
    )
    rank_window = Window.partitionBy("point", "event_date").orderBy(
        F.desc("avg_delay"), "peak_start"
    )
    reading_count = F.sum("readings").over(hour_window)
    window_stats = valid.groupBy(
        "point",
        clock.utc_date("event_time").alias("event_date"),
        clock.period_index("event_time").alias("window_no"),
    ).agg(
        F.count("*").alias("readings"),
        F.sum("delay_seconds").alias("delay_sum"),
        F.sum("current_speed").alias("speed_sum"),
    )
    return (
        window_stats.select(
            "point",
            "event_date",
            clock.period_start_from_index(F.col("window_no")).alias("peak_start"),
            reading_count.alias("readings"),
            (F.sum("delay_sum").over(hour_window) / reading_count).alias("avg_delay"),
            (F.sum("speed_sum").over(hour_window) / reading_count).alias("avg_speed"),
            F.count("*").over(hour_window).alias("windows"),
        )
        .filter(F.col("windows") == windows_per_hour)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .drop("windows", "place")
    )
