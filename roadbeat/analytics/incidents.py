"""Incident impact and alert evaluation based on the control room's incident log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.analytics.conditions import RAISED, alert_changes, filter_alert_triggers
from roadbeat.analytics.speeds import with_time_slot
from roadbeat.functions.clock import (
    SECOND,
    WINDOW,
    to_micros,
    micros_between,
    add_duration,
)
from roadbeat.operators.intervals import (
    Coverage,
    compute_coverage,
    aggregate_by_interval,
)
from roadbeat.operators.joins import join_aggregate
from roadbeat.operators.quantiles import medians, value_counts
from roadbeat.operators.sequences import MIN, SUM
from roadbeat.sources.schemas import UNKNOWN
from roadbeat.sources.storage import stage


def locate_valid_incidents(incident_log: DataFrame, segments: DataFrame) -> DataFrame:
    """Return distinct incidents with a positive duration and a known segment, adding the segment's ``point``."""
    incidents = (
        incident_log.filter(F.col("started_at") < F.col("cleared_at"))
        .drop("kind")
        .repartition("segment_id")
        .distinct()
    )
    return incidents.join(segments.select("segment_id", "point"), "segment_id")


def compute_incident_impact(
    valid: DataFrame, incident_log: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute the mean extra travel time during each incident relative to the baseline.

    A reading's baseline is its segment's median travel time for the same hour and day type, excluding all incidents.
    Duplicate readings are counted once.
    """
    slot_keys = ["point", "is_weekend", "hour"]
    incidents = stage(locate_valid_incidents(incident_log, segments), "incidents")
    readings = valid.select(
        "reading_id", "point", "event_time", "current_travel_time", "congestion_ratio"
    )
    coverage = compute_coverage(
        readings, incidents, "started_at", "cleared_at", once=True
    )
    readings = with_time_slot(coverage.events)
    baseline_counts = value_counts(
        readings.filter(~F.col("is_covered")), slot_keys, "current_travel_time"
    )
    readings = join_aggregate(
        readings,
        medians(baseline_counts, slot_keys, "norm").drop("readings"),
        slot_keys,
        "left",
    )
    aggregations = {
        "readings": (F.lit(1), SUM),
        "compared": (F.col("norm").isNotNull().cast("int"), SUM),
        "min_ratio": (F.col("congestion_ratio"), MIN),
        "extra": (F.col("current_travel_time") - F.col("norm"), SUM),
    }
    return aggregate_by_interval(
        Coverage(readings, coverage.intervals), aggregations
    ).select(
        *("incident_id", "segment_id", "started_at", "cleared_at"),
        F.zeroifnull("readings").alias("readings"),
        F.zeroifnull("compared").alias("compared_readings"),
        "min_ratio",
        F.try_divide("extra", "compared").alias("extra_seconds"),
    )


def evaluate_alerts(
    valid: DataFrame,
    incident_log: DataFrame,
    segments: DataFrame,
    lead_time: timedelta = WINDOW,
) -> DataFrame:
    """Evaluate standstill alerts per district: detected incidents, median detection latency and false alerts.

    Only incidents during which the segment was polled are included. An alert can match up to ``lead_time`` before
    the incident starts. Duplicate readings are counted once.
    """
    polls = valid.select("point", "event_time")
    poll_coverage = compute_coverage(
        polls,
        stage(locate_valid_incidents(incident_log, segments), "incidents"),
        "started_at",
        "cleared_at",
    )
    incidents = aggregate_by_interval(
        poll_coverage, {"readings": (F.lit(1), SUM)}
    ).filter(F.col("readings") > 0)
    incidents = stage(
        incidents.withColumn("watched_from", add_duration("started_at", -lead_time)),
        "polled-incidents",
    )
    alerts = stage(
        alert_changes(filter_alert_triggers(valid)).filter(F.col("alert") == RAISED),
        "alerts",
    )
    alert_coverage = compute_coverage(alerts, incidents, "watched_from", "cleared_at")

    district_lookup = segments.select(
        "segment_id", "point", F.coalesce("district", F.lit(UNKNOWN)).alias("district")
    )
    latency = micros_between("started_at", "first_alert") / to_micros(SECOND)
    detections = aggregate_by_interval(
        alert_coverage, {"first_alert": (F.col("event_time"), MIN)}
    ).join(district_lookup, "segment_id")
    detections = stage(
        detections.select(
            "district", F.when(latency < 0, 0.0).otherwise(latency).alias("wait")
        ),
        "detections",
    )
    incident_counts = detections.groupBy("district").agg(
        F.count("*").alias("incidents")
    )
    median_latencies = medians(
        value_counts(detections.dropna(), ["district"], "wait"),
        ["district"],
        "median_detection_seconds",
    )
    alert_counts = (
        alert_coverage.events.join(district_lookup, "point")
        .groupBy("district")
        .agg(
            F.count("*").alias("alerts"),
            F.count_if(~F.col("is_covered")).alias("false_alerts"),
        )
    )
    scorecard = district_lookup.select("district").distinct()
    for metrics in (
        incident_counts,
        median_latencies.withColumnRenamed("readings", "detected_incidents"),
        alert_counts,
    ):
        scorecard = scorecard.join(metrics, "district", "left")
    return scorecard.fillna(
        0, ["incidents", "detected_incidents", "alerts", "false_alerts"]
    )
