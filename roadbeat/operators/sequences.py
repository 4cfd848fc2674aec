"""Skew-resistant window operations that avoid shuffling all rows of a key into one task.

A single hot point can account for a third of a feed, which rules out a window partitioned by point alone. Each
operation runs within short slices of the sort order, then merges the slices using at most two rows from each. A window
partition therefore holds either one slice or two rows per slice, regardless of how many rows the key has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadbeat.functions.clock import (
    HOUR,
    WINDOW,
    to_micros,
    micros_between,
    period_index,
)
from roadbeat.functions.numbers import add_present, floor_div
from roadbeat.operators.joins import stage_hot_keys

SLICE_SETTING = "spark.roadbeat.sliceSeconds"

_HOT_POINT_THRESHOLD = 1000
_COLD_POINT_SLICE = timedelta(days=1)
_POINT_BUCKETS = 32


class MergeableAggregate(NamedTuple):
    """A two-phase aggregate: ``over_rows`` computes a partial result and ``of_parts`` merges two of them."""

    over_rows: Callable[[Column], Column]
    of_parts: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, add_present)
MIN = MergeableAggregate(F.min, F.least)
MAX = MergeableAggregate(F.max, F.greatest)


@dataclass(frozen=True)
class Ordering:
    """A window specification: rows are partitioned by ``keys`` and sorted by ``order``, which must have no ties.

    ``slice_no`` splits each partition into slices and must be non-decreasing in that order. It only affects
    performance, not results.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_no: Column

    def in_slice(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.keys).orderBy(*self.order)

    def across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)


def time_slice(df: DataFrame) -> timedelta:
    """Return the maximum time range of one point's slice, from the session config (10 minutes by default)."""
    length = timedelta(
        seconds=float(
            df.sparkSession.conf.get(SLICE_SETTING, str(WINDOW.total_seconds()))
        )
    )
    if length <= timedelta(0):
        raise ValueError(f"{SLICE_SETTING} must be at least a microsecond.")
    return length


def find_hot_points(df: DataFrame, period: timedelta = HOUR) -> tuple[DataFrame, int]:
    """Return each ``point`` with more than 1,000 rows in any one ``period``, and the number of such points."""
    period_counts = df.groupBy("point", period_index("event_time", period)).count()
    return stage_hot_keys(
        period_counts.filter(F.col("count") > _HOT_POINT_THRESHOLD)
        .select("point")
        .distinct(),
        "busy-points",
    )


def count_rows_per_point(df: DataFrame, period: timedelta = HOUR) -> DataFrame:
    """Return each ``point`` with its total row count (``rows``) and its maximum count per ``period`` (``peak``)."""
    period_counts = df.groupBy("point", period_index("event_time", period)).count()
    return period_counts.groupBy("point").agg(
        F.sum("count").alias("rows"), F.max("count").alias("peak")
    )


def estimate_peak_load(df: DataFrame, period: timedelta = HOUR) -> tuple[int, int]:
    """Return the total row count and an upper bound on every ``peak`` from :func:`count_rows_per_point`.

    Points are hashed into a fixed number of buckets, so the shuffle size does not grow with the number of points.
    """
    bucket_counts = df.groupBy(
        F.pmod(F.hash("point"), F.lit(_POINT_BUCKETS)),
        period_index("event_time", period),
    ).count()
    row_count, peak = bucket_counts.agg(F.sum("count"), F.max("count")).first()
    return row_count or 0, peak or 0


def with_adaptive_slice(df: DataFrame, output_col: str) -> DataFrame:
    """Add a time slice index, using :func:`time_slice` for points from :func:`find_hot_points` and a day otherwise."""
    hot_points = find_hot_points(df)[0].withColumn("_is_busy", F.lit(True))
    hot_slice, cold_slice = (
        period_index("event_time", length)
        for length in (time_slice(df), _COLD_POINT_SLICE)
    )
    slice_no = F.when(F.col("_is_busy"), hot_slice).otherwise(cold_slice)
    return df.join(hot_points, "point", "left").select(
        *df.columns, slice_no.alias(output_col)
    )


def readings_by_point(slice_length: timedelta) -> Ordering:
    """Return an ordering of each point's readings by event time, then ID."""
    return Ordering(
        ["point"],
        ["event_time", "reading_id"],
        period_index("event_time", slice_length),
    )


def legs_by_route(legs_per_slice: int = 4096) -> Ordering:
    """Return an ordering of each route's legs by leg number."""
    return Ordering(
        ["route_id"], ["leg_no"], floor_div(F.col("leg_no"), legs_per_slice)
    )


def with_previous(df: DataFrame, ordering: Ordering, *columns: str) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the preceding row, null for a key's first row."""
    return _with_adjacent_row(
        df, ordering, "previous", F.struct(*columns), steps_back=1
    )


def with_next(df: DataFrame, ordering: Ordering, *columns: str) -> DataFrame:
    """Add ``next``: a struct of ``columns`` from the following row, null for a key's last row."""
    return _with_adjacent_row(df, ordering, "next", F.struct(*columns), steps_back=-1)


def with_preceding_aggregate(
    df: DataFrame,
    ordering: Ordering,
    output_col: str,
    value: Column,
    agg: MergeableAggregate = SUM,
) -> DataFrame:
    """Add the aggregate of ``value`` over the key's preceding rows, null if there are none. Keys must not be null."""
    slice_keys = ["_slice", *ordering.keys]
    sliced = df.withColumn("_slice", ordering.slice_no)
    preceding_slices = _preceding_frame(
        Window.partitionBy(*ordering.keys).orderBy("_slice")
    )
    prefix_aggs = (
        sliced.groupBy(*slice_keys)
        .agg(agg.over_rows(value).alias("_own"))
        .select(
            *slice_keys,
            agg.over_rows(F.col("_own")).over(preceding_slices).alias("_carried"),
        )
    )
    slice_agg = agg.over_rows(value).over(_preceding_frame(ordering.in_slice()))
    return sliced.join(prefix_aggs, slice_keys).select(
        *df.columns, agg.of_parts(F.col("_carried"), slice_agg).alias(output_col)
    )


def with_row_number(df: DataFrame, ordering: Ordering, output_col: str) -> DataFrame:
    """Add a 1-based row number within each key."""
    counted = with_preceding_aggregate(df, ordering, output_col, F.lit(1))
    return counted.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + 1)


def runs(
    readings: DataFrame,
    value_cols: Sequence[str],
    max_gap: timedelta | None = None,
    min_readings: int = 1,
    slice_length: timedelta | None = None,
) -> DataFrame:
    """Group each point's consecutive readings into runs (gaps and islands).

    A run ends when ``value_cols`` change or the gap between two readings exceeds ``max_gap``.

    Returns ``point``, the ``value_cols`` columns, the first reading's ``reading_id`` and ``event_time``, then
    ``last_time``, ``readings`` and ``next_time``, the time of the point's first reading after the run.
    """
    ordering = readings_by_point(slice_length or time_slice(readings))
    window = ordering.in_slice()
    values = F.struct(*value_cols)
    continues_run = values == F.lag(values).over(window)
    if max_gap is not None:
        continues_run &= micros_between(
            F.lag("last_time").over(window), "event_time"
        ) <= to_micros(max_gap)

    def merge_adjacent_runs(df: DataFrame, can_merge: Column) -> DataFrame:
        next_time = F.coalesce("next_time", F.lead("event_time").over(window))
        return (
            df.withColumns(
                {
                    "_starts": ~(can_merge & continues_run).eqNullSafe(True),
                    "next_time": next_time,
                }
            )
            .withColumn("_run", F.count_if("_starts").over(_cumulative_frame(window)))
            .withColumn("_place", F.row_number().over(window))
            .groupBy("_slice", "point", "_run", *value_cols)
            .agg(
                F.min_by("reading_id", "_place").alias("reading_id"),
                F.min("event_time").alias("event_time"),
                F.max("last_time").alias("last_time"),
                F.sum("readings").alias("readings"),
                F.max_by("next_time", "_place").alias("next_time"),
            )
        )

    initial_run_cols = {
        "last_time": F.col("event_time"),
        "readings": F.lit(1),
        "next_time": F.lit(None),
    }
    partial_runs = merge_adjacent_runs(
        readings.withColumns({"_slice": ordering.slice_no, **initial_run_cols}),
        can_merge=F.lit(True),
    )
    # Move each slice's first and last run into one null slice per point to merge them. Interior runs are complete.
    is_first_in_slice = F.col("_run") == 1
    is_boundary = is_first_in_slice | F.col("next_time").isNull()
    meets_min_length = F.col("readings") >= min_readings
    regrouped = partial_runs.filter(is_boundary | meets_min_length).withColumn(
        "_slice", F.when(~is_boundary, F.col("_slice"))
    )
    return (
        merge_adjacent_runs(regrouped, can_merge=is_first_in_slice)
        .filter(meets_min_length)
        .drop("_slice", "_run")
    )


def _with_adjacent_row(
    df: DataFrame, ordering: Ordering, output_col: str, value: Column, steps_back: int
) -> DataFrame:
    slice_window = ordering.in_slice()
    lagged = df.withColumn("_slice", ordering.slice_no).withColumns(
        {
            output_col: F.lag(value, steps_back).over(slice_window),
            "_is_far_end": F.lead(F.lit(True), steps_back).over(slice_window).isNull(),
        }
    )
    lacks_neighbour = F.col(output_col).isNull()
    boundary_rows = (
        lagged.filter(lacks_neighbour | F.col("_is_far_end"))
        .withColumn("_across", F.lag(value, steps_back).over(ordering.across_slices()))
        .filter(lacks_neighbour)
        .select(*df.columns, F.col("_across").alias(output_col))
    )
    return (
        lagged.filter(~lacks_neighbour)
        .select(*df.columns, output_col)
        .unionByName(boundary_rows)
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
