"""As-of joins: look up the latest reading for a point at a given timestamp."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadbeat.functions.clock import (
    to_micros,
    micros_between,
    period_index,
    add_duration,
)
from roadbeat.operators.sequences import time_slice
from roadbeat.sources.storage import stage

_RANGES_PER_POINT = 128


def latest_per_point(readings: DataFrame) -> DataFrame:
    """Return each point's latest reading, ties to the highest id. Partial aggregation drops most rows pre-shuffle."""
    other_cols = [
        name
        for name in readings.columns
        if name not in ("point", "event_time", "reading_id")
    ]
    latest = readings.groupBy("point").agg(
        F.max(F.struct("event_time", "reading_id", *other_cols)).alias("_latest")
    )
    return latest.select("point", "_latest.*").select(*readings.columns)


def prefilter_by_lookup_times(
    readings: DataFrame, lookups: DataFrame, time_col: str, max_age: timedelta
) -> DataFrame:
    """Filter the readings to the 10-minute slices that could match a lookup of their ``point`` at ``time_col``."""
    slices = F.sequence(
        period_index(add_duration(time_col, -max_age)), period_index(time_col)
    )
    lookup_slices = stage(
        lookups.select("point", F.explode(slices).alias("slice_no"))
        .dropna()
        .distinct(),
        "wanted-slices",
    )
    sliced = readings.withColumn("slice_no", period_index("event_time"))
    return sliced.join(lookup_slices, ["point", "slice_no"], "left_semi").drop(
        "slice_no"
    )


def prefilter_by_spans(
    readings: DataFrame, spans: DataFrame, max_age: timedelta
) -> DataFrame:
    """Keep the readings that could match a lookup within one of their point's ``[earliest, latest]`` spans.

    Neighbouring spans are merged to bound the ranges checked per point, so the result may include extra readings.
    """
    bounds = F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    ranges = (
        spans.groupBy("point", period_index("earliest").alias("period"))
        .agg(*bounds)
        .withColumn(
            "range_no",
            F.ntile(_RANGES_PER_POINT).over(
                Window.partitionBy("point").orderBy("period")
            ),
        )
        .groupBy("point", "range_no")
        .agg(*bounds)
        .select(
            F.col("point").alias("_point"),
            add_duration("earliest", -max_age).alias("_from"),
            "latest",
        )
    )
    in_range = (F.col("point") == F.col("_point")) & F.col("event_time").between(
        F.col("_from"), F.col("latest")
    )
    return readings.join(stage(ranges, "wanted-ranges"), in_range, "left_semi")


def build_timeline(readings: DataFrame, *columns: str) -> DataFrame:
    """Build the lookup table for :func:`with_latest_reading`, with ``columns`` as the payload.

    Each reading appears once, keyed by point and time slice. The last reading of each slice is also copied to the
    next slice and flagged ``is_carried``, so that it can be forward-filled into later slices.
    """
    payload_cols = ["event_time", "reading_id", *columns]
    sliced = (
        readings.select(
            "point",
            period_index("event_time", time_slice(readings)).alias("slice_no"),
            *payload_cols,
        )
        .distinct()
        .select(
            "point",
            "slice_no",
            F.struct(*payload_cols).alias("reading"),
            F.lit(False).alias("is_carried"),
        )
    )
    carried_forward = (
        sliced.groupBy("point", "slice_no")
        .agg(F.max("reading").alias("reading"))
        .withColumns({"slice_no": F.col("slice_no") + 1, "is_carried": F.lit(True)})
    )
    return stage(sliced.unionByName(carried_forward), "timeline")


def with_latest_reading(
    df: DataFrame, time_col: str, timeline: DataFrame, max_age: timedelta
) -> DataFrame:
    """Add ``reading``: the point's latest :func:`build_timeline` entry in ``[time_col - max_age, time_col]``.

    Ties go to the highest id, and rows without a match get null. Lookups and readings are unioned and sorted within
    each slice, so a hot point costs the sum of their row counts, whereas a range join would cost the product.
    """
    keys = ["point", "slice_no"]
    lookups = (
        df.select("point", time_col)
        .dropna()
        .distinct()
        .withColumn("slice_no", period_index(time_col, time_slice(timeline)))
    )
    slices = lookups.select(*keys).distinct()
    readings = (
        timeline.filter(~F.col("is_carried"))
        .join(slices, keys, "left_semi")
        .unionByName(_last_reading_before_slices(timeline, slices))
    )
    window = _cumulative_window(
        keys,
        F.coalesce(time_col, "reading.event_time"),
        F.col("reading.reading_id").asc_nulls_last(),
    )
    matches = (
        readings.unionByName(lookups, allowMissingColumns=True)
        .withColumn("reading", F.last("reading", ignorenulls=True).over(window))
        .filter(micros_between("reading.event_time", time_col) <= to_micros(max_age))
        .select("point", time_col, "reading")
    )
    return df.join(matches, ["point", time_col], "left")


def _last_reading_before_slices(timeline: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the last reading before each slice. The per-point window holds at most two rows per slice."""
    return (
        timeline.filter("is_carried")
        .unionByName(
            slices.withColumn("is_carried", F.lit(False)), allowMissingColumns=True
        )
        .withColumn(
            "reading",
            F.last("reading", True).over(
                _cumulative_window(["point"], "slice_no", F.desc("is_carried"))
            ),
        )
        .filter(~F.col("is_carried") & F.col("reading").isNotNull())
    )


def _cumulative_window(keys: list[str], *order_by: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
