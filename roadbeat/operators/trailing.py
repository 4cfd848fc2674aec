"""Rolling aggregates over the time window immediately before or after each timestamp."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from roadbeat.functions.clock import HOUR, WINDOW, to_micros
from roadbeat.functions.numbers import floor_div
from roadbeat.operators.frames import with_earlier_means
from roadbeat.operators.joins import stage_hot_keys
from roadbeat.operators.partitions import (
    repartition_by_row_count,
    task_count,
    max_rows_per_task,
)
from roadbeat.operators.sequences import (
    SUM,
    MergeableAggregate,
    estimate_peak_load,
    count_rows_per_point,
    time_slice,
)
from roadbeat.sources.storage import new_temp_path, write_with_metrics

TRAILING_COLUMNS = ("history_rows", "avg_speed_last10min", "avg_delay_last10min")

_MEASURES = ("current_speed", "delay_seconds")
_PERIODS_PER_BLOCK = 24
# Blocks are hash-partitioned, which balances the load only if a partition can hold many of the largest blocks.
_BLOCKS_PER_PARTITION = 8
_MIN_PARTITION_ROWS = 1000
_MAX_WINDOW_PEAK_ROWS = 2000


def totals_before(
    instants: DataFrame,
    span: timedelta,
    totals: Mapping[str, MergeableAggregate],
    count: int = 0,
) -> DataFrame:
    """Replace each column in ``totals`` with its aggregate over the point's rows in ``[t - span, t)``.

    ``instants`` must have one row per ``point`` and ``event_time``. An empty window yields null. ``count`` is an
    optional row count estimate used to size the partitions.
    """
    return _span_totals(
        instants, F.unix_micros("event_time"), to_micros(span), totals, count
    )


def totals_after(
    instants: DataFrame, span: timedelta, totals: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Like :func:`totals_before`, over ``(t, t + span]``."""
    return _span_totals(instants, -F.unix_micros("event_time"), to_micros(span), totals)


def with_trailing_features(cleaned: DataFrame, span: timedelta = WINDOW) -> DataFrame:
    """Add the point's reading count, mean speed and mean delay over ``[t - span, t)`` to each timestamped reading.

    The reading's own timestamp is excluded to avoid target leakage, since the model predicts its delay. Readings are
    shuffled once, with all their columns, into per-point time blocks sized for the hottest point. Only points that
    exceed the target partition size within a single period fall back to running totals.
    """
    readings = cleaned.filter(
        F.col("event_time").isNotNull() & F.col("point").isNotNull()
    )
    period = max(span, HOUR)
    row_count, peak = estimate_peak_load(readings, period)
    rows_per_task = max(
        row_count // task_count(readings, row_count), _MIN_PARTITION_ROWS
    )
    if peak <= min(
        rows_per_task, _MAX_WINDOW_PEAK_ROWS
    ) and row_count <= max_rows_per_task(readings):
        return _history_by_window(
            readings, row_count, span, _PERIODS_PER_BLOCK * period
        )
    if peak <= rows_per_task:
        periods_per_block = min(
            max(rows_per_task // (_BLOCKS_PER_PARTITION * peak), 1), _PERIODS_PER_BLOCK
        )
        return _history_by_frames(readings, row_count, span, periods_per_block * period)
    path = new_temp_path(readings.sparkSession, "loads")
    hot_point_stats = count_rows_per_point(readings, period).filter(
        F.col("peak") > rows_per_task
    )
    hot_point_stats, metrics = write_with_metrics(
        hot_point_stats, path, {"rows": F.sum("rows")}
    )
    if not (hot_row_count := metrics["rows"]):
        return _history_by_frames(readings, row_count, span, period)
    hot_points, _ = stage_hot_keys(hot_point_stats.select("point"), "busy-points")
    cold_df, hot_df = (
        readings.join(hot_points, "point", how).select(*cleaned.columns)
        for how in ("left_anti", "left_semi")
    )
    return _history_by_frames(
        cold_df, row_count - hot_row_count, span, period
    ).unionByName(_history_by_totals(hot_df, hot_row_count, span))


def _partition_into_blocks(
    readings: DataFrame, count: int, span: timedelta, block_length: timedelta
) -> DataFrame:
    """Repartition by point and time block, replicating each block's last ``span`` of readings into the next block."""
    event_micros = F.unix_micros("event_time")
    first_block, last_block = (
        floor_div(micros, to_micros(block_length))
        for micros in (event_micros, event_micros + to_micros(span))
    )
    return repartition_by_row_count(
        readings.withColumn("_block", F.explode(F.sequence(first_block, last_block))),
        count,
        "_block",
        "point",
    )


def _history_by_window(
    readings: DataFrame, count: int, span: timedelta, block_length: timedelta
) -> DataFrame:
    """Use a sliding window for small, unskewed inputs. Needs no Python worker, but recomputes each row's frame."""
    event_micros = F.unix_micros("event_time")
    # Spark sorts fastest on the first key, so lead with a hash that distinguishes all blocks.
    trailing_window = (
        Window.partitionBy("_hash", "_block", "point")
        .orderBy("_clock")
        .rangeBetween(-to_micros(span), -1)
    )
    agg_exprs = F.count("*"), *map(F.avg, _MEASURES)
    return (
        _partition_into_blocks(readings, count, span, block_length)
        .withColumns({"_hash": F.xxhash64("_block", "point"), "_clock": event_micros})
        .withColumns(
            {
                name: expr.over(trailing_window)
                for name, expr in zip(TRAILING_COLUMNS, agg_exprs)
            }
        )
        .filter(F.col("_block") == floor_div(event_micros, to_micros(block_length)))
        .select(*readings.columns, *TRAILING_COLUMNS)
    )


def _history_by_frames(
    readings: DataFrame, count: int, span: timedelta, block_length: timedelta
) -> DataFrame:
    """Sum each partition's window frames in bulk with Arrow, at a cost nearly independent of frame length."""
    feature_fields = map(
        StructField,
        TRAILING_COLUMNS,
        (LongType(), DoubleType(), DoubleType()),
        (False, True, True),
    )
    durations = {"span": to_micros(span), "block": to_micros(block_length)}
    add_history = partial(
        with_earlier_means, **durations, measures=_MEASURES, names=TRAILING_COLUMNS
    )
    return _partition_into_blocks(readings, count, span, block_length).mapInArrow(
        add_history, StructType([*readings.schema, *feature_fields])
    )


def _history_by_totals(readings: DataFrame, count: int, span: timedelta) -> DataFrame:
    """Pre-aggregate by point and timestamp before windowing, then join back. Spark can split the join if skewed."""
    agg_exprs = {
        "_rows": F.count("*"),
        "_speed_sum": F.sum("current_speed"),
        "_delays": F.count("delay_seconds"),
        "_delay_sum": F.sum(F.col("delay_seconds").cast("double")),
    }
    instants = readings.groupBy("point", "event_time").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    history = totals_before(
        instants, span, dict.fromkeys(agg_exprs, SUM), count
    ).select(
        "point",
        "event_time",
        F.coalesce("_rows", F.lit(0)).alias("history_rows"),
        F.try_divide("_speed_sum", "_rows").alias("avg_speed_last10min"),
        F.try_divide("_delay_sum", "_delays").alias("avg_delay_last10min"),
    )
    # Spark sorts fastest on the first key, so put the highest-cardinality join key first.
    return readings.join(history.hint("merge"), ["event_time", "point"]).select(
        *readings.columns, *TRAILING_COLUMNS
    )


def _span_totals(
    instants: DataFrame,
    time_micros: Column,
    span: int,
    totals: Mapping[str, MergeableAggregate],
    count: int = 0,
) -> DataFrame:
    """Compute rolling aggregates over ``[time_micros - span, time_micros)``.

    Every span is sliced identically, so the range consists of a prefix of the row's own slice, a suffix of the slice
    one span earlier, and the full slices in between. Each row is therefore replicated into the slice one span later,
    and the prefix and suffix are running aggregates in opposite directions. A sliding frame would be recomputed for
    every row, and subtracting running sums would propagate a single infinite or huge value into every later result.
    This approach is linear, and each window partition holds only two slices of one point.
    """
    slice_micros = to_micros(time_slice(instants))
    offset = F.pmod(time_micros, F.lit(span))
    is_replica = F.col("_visitor")
    slices_per_span = -(-span // slice_micros)
    slice_no = floor_div(time_micros, span) * slices_per_span + floor_div(
        offset, slice_micros
    )
    sliced = instants.withColumns({"_slice": slice_no, "_offset": offset})
    replicated = sliced.withColumn(
        "_visitor", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    replicated = replicated.withColumn(
        "_slice", F.col("_slice") + is_replica.cast("bigint") * slices_per_span
    )
    if count:
        replicated = repartition_by_row_count(replicated, 2 * count, "_slice", "point")
    slice_window = Window.partitionBy("_slice", "point").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_window = slice_window.orderBy("_offset")
    suffix_window = slice_window.orderBy(F.desc("_offset"), F.desc("_visitor"))
    suffix_exprs = {
        f"_tail_{name}": agg.over_rows(F.when(is_replica, F.col(name))).over(
            suffix_window
        )
        for name, agg in totals.items()
    }
    merge_exprs = {
        name: agg.of_parts(
            agg.over_rows(F.col(name)).over(prefix_window), F.col(f"_tail_{name}")
        )
        for name, agg in totals.items()
    }
    result = (
        replicated.withColumns(suffix_exprs)
        .filter(~is_replica)
        .withColumns(merge_exprs)
    )
    if slices_per_span > 1:
        result = _add_whole_slices(result, sliced, slices_per_span - 1, totals)
    return result.select(*instants.columns)


def _add_whole_slices(
    partial_aggs: DataFrame,
    sliced: DataFrame,
    count: int,
    totals: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Merge each row's partial aggregates with those of the point's ``count`` preceding slices."""
    preceding_slices = (
        Window.partitionBy("point").orderBy("_slice").rangeBetween(-count, -1)
    )
    agg_exprs = {name: agg.over_rows(F.col(name)) for name, agg in totals.items()}
    preceding_aggs = (
        sliced.groupBy("_slice", "point")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select(
            "_slice",
            "point",
            *(
                expr.over(preceding_slices).alias(f"_whole_{name}")
                for name, expr in agg_exprs.items()
            ),
        )
    )
    return partial_aggs.join(preceding_aggs, ["_slice", "point"]).withColumns(
        {
            name: agg.of_parts(F.col(name), F.col(f"_whole_{name}"))
            for name, agg in totals.items()
        }
    )
