"""Match events to time intervals on the same point without materializing every event-interval pair.

A hot point can have thousands of overlapping intervals, some lasting years, so a range join would cost
O(intervals * events). Instead, interval boundaries split each point's timeline into numbered segments (``piece``),
and events are aggregated per segment. Points with few intervals use a range join against those segments. Points with
many intervals also pre-aggregate dyadic ranges (aligned blocks of 2, 4, 8, ... segments), so that any interval
decomposes into at most two ranges of each size, as in a segment tree.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.functions.clock import period_index
from roadbeat.operators.joins import join_aggregate, stage_hot_keys
from roadbeat.operators.sequences import (
    Ordering,
    MergeableAggregate,
    time_slice,
    with_preceding_aggregate,
)
from roadbeat.operators.validation import drop_copies
from roadbeat.sources.storage import stage

_MAX_SEARCH_INTERVALS = 256
_EVENTS_PER_SALT_BUCKET = 100_000

# Pack two counters into one running sum: interval starts in the upper 32 bits and ends in the lower 32 bits.
_START = 2**32


class Coverage(NamedTuple):
    """``events`` annotated with ``piece`` and ``is_covered``, and ``intervals`` with the segment range they span."""

    events: DataFrame
    intervals: DataFrame


def compute_coverage(
    events: DataFrame,
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    once: bool = False,
) -> Coverage:
    """Match events by ``event_time`` to the non-empty intervals ``[start_col, end_col)`` of the same ``point``.

    If ``once`` is set, the events must be readings and are deduplicated in the same shuffle that assigns segments.
    """
    hot_points = (
        intervals.groupBy("point")
        .count()
        .filter(F.col("count") > _MAX_SEARCH_INTERVALS)
        .select("point")
    )
    hot_points, hot_point_count = stage_hot_keys(hot_points, "crowded-points")
    if not hot_point_count:
        return _coverage_by_search(events, intervals, start_col, end_col, once)
    cold_inputs = (
        df.join(hot_points, "point", "left_anti") for df in (events, intervals)
    )
    cold = _coverage_by_search(*cold_inputs, start_col, end_col, once)
    events, intervals = (
        df.join(hot_points, "point", "left_semi") for df in (events, intervals)
    )
    hot = _coverage_by_sorting(
        stage(_deduplicate_readings(events) if once else events, "crowded-events"),
        intervals,
        start_col,
        end_col,
    )
    return Coverage(
        cold.events.unionByName(hot.events), cold.intervals.unionByName(hot.intervals)
    )


def aggregate_by_interval(
    coverage: Coverage, aggregates: Mapping[str, tuple[Column, MergeableAggregate]]
) -> DataFrame:
    """Return each interval with the named aggregates over its events, or nulls if it has no events."""
    merge_exprs = [
        agg.over_rows(F.col(name)).alias(name) for name, (_, agg) in aggregates.items()
    ]
    segment_aggs = (
        coverage.events.filter("is_covered")
        .groupBy("point", "piece")
        .agg(
            *(
                agg.over_rows(value).alias(name)
                for name, (value, agg) in aggregates.items()
            )
        )
    )
    # A generated row ID keeps duplicate intervals distinct. It is only used within the task that creates it.
    cold_intervals = coverage.intervals.filter(~F.col("is_crowded")).repartition(
        "point"
    )
    cold_intervals = cold_intervals.withColumn("_row", F.monotonically_increasing_id())
    in_range = (F.col("point") == F.col("_point")) & F.col("piece").between(
        F.col("first_piece"), F.col("end_piece") - 1
    )
    result = (
        cold_intervals.join(
            segment_aggs.withColumnRenamed("point", "_point"), in_range, "left"
        )
        .groupBy(*cold_intervals.columns)
        .agg(*merge_exprs)
    )
    result = result.drop("_row")
    hot_intervals = coverage.intervals.filter("is_crowded")
    if max_segments := hot_intervals.agg(
        F.max(F.col("end_piece") - F.col("first_piece"))
    ).first()[0]:
        hot_segment_aggs = segment_aggs.join(
            hot_intervals.select("point").distinct(), "point", "left_semi"
        )
        result = result.unionByName(
            _totals_by_runs(hot_segment_aggs, hot_intervals, max_segments, merge_exprs)
        )
    return result.drop("first_piece", "end_piece", "is_crowded")


def _deduplicate_readings(readings: DataFrame, *partition_cols: str) -> DataFrame:
    return drop_copies(readings, *partition_cols).drop("reading_id")


def _coverage_by_search(
    events: DataFrame, intervals: DataFrame, start_col: str, end_col: str, once: bool
) -> Coverage:
    """Compute coverage with a range join, salting hot points. A segment's ID is its start time in microseconds."""
    event_micros = F.unix_micros("event_time")
    num_salts = F.coalesce("_lanes", F.lit(1))
    salt_counts = events.groupBy("point").agg(
        F.ceil(F.count("*") / _EVENTS_PER_SALT_BUCKET).alias("_lanes")
    )
    hot_points, _ = stage_hot_keys(salt_counts.filter(F.col("_lanes") > 1), "lanes")
    salted = events.join(hot_points, "point", "left").select(
        *events.columns, F.pmod(F.xxhash64(event_micros), num_salts).alias("lane")
    )
    salted = salted.repartition("point", "lane")
    salted = _deduplicate_readings(salted, "lane") if once else salted

    intervals = intervals.withColumns(
        {"first_piece": F.unix_micros(start_col), "end_piece": F.unix_micros(end_col)}
    )
    window = Window.partitionBy("point").orderBy("piece")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segments = (
        intervals.repartition("point")
        .select(
            "point",
            F.posexplode(F.array("first_piece", "end_piece")).alias("_side", "piece"),
        )
        .withColumns(
            {
                "_open": F.sum(1 - 2 * F.col("_side")).over(cumulative_window),
                "_until": F.lead("piece").over(window),
            }
        )
        .filter((F.col("_open") > 0) & (F.col("piece") < F.col("_until")))
        .join(hot_points, "point", "left")
        .withColumn("_lane", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .select(F.col("point").alias("_point"), "_lane", "piece", "_until")
    )
    keys_match = (F.col("point") == F.col("_point")) & (F.col("lane") == F.col("_lane"))
    joined = salted.join(
        segments,
        keys_match
        & (F.col("piece") <= event_micros)
        & (event_micros < F.col("_until")),
        "left",
    )
    joined = joined.select(
        *salted.drop("lane").columns,
        "piece",
        F.col("piece").isNotNull().alias("is_covered"),
    )
    return Coverage(
        stage(joined, "placed-events"), intervals.withColumn("is_crowded", F.lit(False))
    )


def _coverage_by_sorting(
    events: DataFrame, intervals: DataFrame, start_col: str, end_col: str
) -> Coverage:
    """Compute coverage with a sweep line over boundaries and events. A segment's ID is the running boundary count."""
    instant_keys = ["event_time", "point"]
    boundaries = intervals.select(
        "point",
        F.stack(F.lit(2), start_col, F.lit(_START), end_col, F.lit(1).cast("bigint")),
    )
    boundary_counts = (
        events.select(*instant_keys)
        .unionByName(
            boundaries.toDF("point", "event_time", "marks"), allowMissingColumns=True
        )
        .groupBy(*instant_keys)
        .agg(F.zeroifnull(F.sum("marks")).alias("marks"))
    )
    ordering = Ordering(
        ["point"], ["event_time"], period_index("event_time", time_slice(events))
    )
    running_total = F.zeroifnull("earlier") + F.col("marks")
    start_count = F.shiftright(running_total, 32)
    end_count = running_total % _START
    segments = stage(
        with_preceding_aggregate(
            boundary_counts, ordering, "earlier", F.col("marks")
        ).select(
            *instant_keys,
            (start_count + end_count).alias("piece"),
            (start_count > end_count).alias("is_covered"),
        ),
        "pieces",
    )
    for time_col, segment_col in ((start_col, "first_piece"), (end_col, "end_piece")):
        segment_lookup = segments.select(
            "point",
            F.col("event_time").alias(time_col),
            F.col("piece").alias(segment_col),
        )
        intervals = intervals.join(segment_lookup, [time_col, "point"])
    return Coverage(
        events.join(segments, instant_keys),
        stage(intervals, "intervals").withColumn("is_crowded", F.lit(True)),
    )


def _totals_by_runs(
    segment_aggs: DataFrame,
    intervals: DataFrame,
    max_segments: int,
    merge_exprs: list[Column],
) -> DataFrame:
    interval_keys = ["point", "first_piece", "end_piece"]
    block_keys = ["point", "level", "run"]
    level = F.explode(F.sequence(F.lit(0), F.lit(max_segments.bit_length() - 1)))

    def get_block_index(segment: Column) -> Column:
        return F.call_function("shiftright", segment, F.col("level"))

    block_aggs = (
        segment_aggs.withColumn("level", level)
        .groupBy("point", "level", get_block_index(F.col("piece")).alias("run"))
        .agg(*merge_exprs)
    )
    # At each level, only the first and last block inside an interval can have a sibling that is not also inside it.
    first = get_block_index(F.col("first_piece") - 1) + 1
    last = get_block_index(F.col("end_piece")) - 1
    unpaired = F.array_compact(
        F.array(F.when(first % 2 == 1, first), F.when(last % 2 == 0, last))
    )
    interval_levels = (
        intervals.select(*interval_keys)
        .distinct()
        .withColumn("level", level)
        .filter(first <= last)
    )
    interval_aggs = (
        join_aggregate(
            interval_levels.withColumn("run", F.explode(unpaired)),
            block_aggs,
            block_keys,
        )
        .groupBy(*interval_keys)
        .agg(*merge_exprs)
    )
    return join_aggregate(intervals, interval_aggs, interval_keys, "left")
