"""Lagged speed correlations and queue spillback between adjacent segments.

A feeder is an upstream segment that ends where a downstream segment starts, excluding U-turns. Segments are joined
on junction and time, only where both have readings, so the cost scales with the output size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.analytics.speeds import aggregate_window_speeds
from roadbeat.functions.clock import MINUTE, WINDOW, period_index
from roadbeat.functions.numbers import correlation, snap_to_zero
from roadbeat.functions.traffic import CONGESTED_BELOW, STANDSTILL_BELOW
from roadbeat.operators.sequences import MIN, SUM
from roadbeat.operators.trailing import totals_after
from roadbeat.sources.storage import stage


def as_upstream(segments: DataFrame) -> DataFrame:
    """Key segments by the ``junction`` at which they end."""
    return segments.select(
        "point",
        F.col("segment_id").alias("upstream_segment"),
        F.col("from_junction").alias("comes_from"),
        F.col("to_junction").alias("junction"),
    )


def as_downstream(segments: DataFrame) -> DataFrame:
    """Key segments by the ``junction`` at which they start."""
    return segments.select(
        "point",
        F.col("segment_id").alias("downstream_segment"),
        F.col("from_junction").alias("junction"),
        F.col("to_junction").alias("leads_to"),
    )


def is_feeder() -> Column:
    """Check whether an upstream segment feeds a downstream one at their junction. A self-loop never feeds itself."""
    return F.col("comes_from") != F.col("leads_to")


def compute_lag_correlations(
    valid: DataFrame,
    segments: DataFrame,
    lag_windows: Sequence[int] = (0, 1, 2),
    min_matches: int = 12,
) -> DataFrame:
    """Compute the Pearson correlation of a segment's 10-minute speeds with each feeder's, ``lag_windows`` later."""
    speeds = stage(aggregate_window_speeds(valid).drop("readings"), "window-speeds")
    downstream = (
        speeds.join(as_downstream(segments), "point")
        .withColumn("lag", F.explode(F.lit(list(lag_windows))))
        .withColumn("window_no", F.col("window_no") + F.col("lag"))
        .withColumnRenamed("avg_speed", "speed_ahead")
    )
    upstream = speeds.join(as_upstream(segments), "point").withColumnRenamed(
        "avg_speed", "speed_behind"
    )
    speed_correlation = snap_to_zero(correlation("speed_ahead", "speed_behind"))
    return (
        upstream.drop("point")
        .join(downstream.drop("point"), ["junction", "window_no"])
        .filter(is_feeder())
        .groupBy(
            "upstream_segment",
            "downstream_segment",
            (F.col("lag") * (WINDOW // MINUTE)).alias("lag_minutes"),
        )
        .agg(
            F.count("*").alias("matched_windows"),
            speed_correlation.alias("correlation"),
        )
        .filter(F.col("matched_windows") >= min_matches)
    )


def filter_congested_readings(valid: DataFrame) -> DataFrame:
    """Return congested readings with the columns needed for spillback detection. Supports streaming input."""
    congested = valid.filter(F.col("congestion_ratio") < CONGESTED_BELOW)
    return congested.select("reading_id", "point", "event_time", "congestion_ratio")


def detect_spillbacks(
    congested: DataFrame, segments: DataFrame, max_lag: timedelta = WINDOW
) -> DataFrame:
    """Match each distinct standstill reading to every feeder that was congested within ``max_lag`` after it.

    To avoid a range join, standstills are unioned into the feeder's readings as marker rows. A forward-looking
    aggregation then gives each marker the count and earliest timestamp of the readings that follow it.
    """
    congested = congested.distinct()
    bucket = period_index("event_time", max_lag)
    feeders = (
        congested.select(
            "point", F.explode(F.array(bucket - 1, bucket)).alias("bucket")
        )
        .distinct()
        .join(as_upstream(segments), "point")
    )
    candidates = (
        congested.filter(F.col("congestion_ratio") < STANDSTILL_BELOW)
        .join(as_downstream(segments), "point")
        .drop("point")
        .withColumn("bucket", bucket)
        .join(feeders, ["junction", "bucket"])
        .filter(is_feeder())
    )
    join_keys = ["event_time", "point"]
    timeline = (
        congested.select(*join_keys, F.col("event_time").alias("seen_at"))
        .unionByName(candidates.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            F.count("seen_at").alias("upstream_readings"),
            F.min("seen_at").alias("upstream_time"),
        )
    )
    upstream_stats = totals_after(
        timeline, max_lag, {"upstream_readings": SUM, "upstream_time": MIN}
    )
    return candidates.join(
        upstream_stats.filter(F.col("upstream_readings") > 0), join_keys
    ).select(
        "reading_id",
        "upstream_segment",
        "downstream_segment",
        "event_time",
        "upstream_time",
        "upstream_readings",
    )
