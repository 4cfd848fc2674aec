"""Cluster adjacent congested segments into traffic jams, within and across time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.analytics.conditions import find_congested_windows
from roadbeat.functions.clock import period_start_from_index
from roadbeat.network.components import connected_components
from roadbeat.operators.joins import join_aggregate
from roadbeat.sources.storage import stage


def find_jam_clusters(valid_readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Cluster congested segments that share junctions per 10-minute window, keyed by the smallest segment id."""
    cells = _congested_cells(valid_readings, segments)
    return (
        connected_components(
            cells, _link_adjacent_cells(cells).hint("rebalance", "window_no")
        )
        .groupBy(
            period_start_from_index(F.col("window_no")).alias("window_start"),
            "component",
        )
        .agg(
            F.min("segment_id").alias("cluster_id"),
            F.count("*").alias("segments"),
            F.sum(F.greatest("length_m", F.lit(0))).alias("total_length_m"),
        )
        .drop("component")
    )


def track_jam_life_cycles(valid_readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Track jams by linking clusters that share a segment in consecutive windows. Merges and splits form one jam."""
    cells = _congested_cells(valid_readings, segments)
    previous_cells = cells.select(
        "segment_id",
        (F.col("window_no") + 1).alias("window_no"),
        F.col("node").alias("dst"),
    )
    temporal_links = cells.join(previous_cells, ["segment_id", "window_no"]).select(
        "window_no", F.col("node").alias("src"), "dst"
    )
    # Range-partition links by time so that most jams are fully merged within one task before the iterations start.
    membership = connected_components(
        cells,
        _link_adjacent_cells(cells)
        .unionByName(temporal_links)
        .repartitionByRange("window_no", "src"),
    )
    jam_stats = (
        membership.groupBy("component", "window_no")
        .agg(F.min("segment_id").alias("smallest"), F.count("*").alias("size"))
        .groupBy("component")
        .agg(
            period_start_from_index(F.min("window_no")).alias("jam_start"),
            F.min_by("smallest", "window_no").alias("origin_segment"),
            period_start_from_index(F.max("window_no") + 1).alias("jam_end"),
            F.sum("size").alias("segment_windows"),
            F.max("size").alias("peak_segments"),
        )
    )
    segment_counts = membership.groupBy("component").agg(
        F.count_distinct("segment_id").alias("segments")
    )
    return jam_stats.join(segment_counts, "component").select(
        "jam_start",
        "origin_segment",
        "jam_end",
        "segments",
        "segment_windows",
        "peak_segments",
    )


def _congested_cells(valid_readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Assign a unique ``node`` id to each congested (segment, window) cell. Staging keeps the generated ids stable."""
    roads = segments.select(
        "point", "segment_id", "from_junction", "to_junction", "length_m"
    )
    cells = (
        find_congested_windows(valid_readings)
        .select("point", "window_no")
        .join(roads, "point")
        .drop("point")
    )
    return stage(
        cells.withColumn("node", F.monotonically_increasing_id()), "congested-cells"
    )


def _link_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Link each cell to the smallest cell id per window and junction, connecting them without a pairwise self-join."""
    join_keys = ["window_no", "junction"]
    endpoints = cells.select(
        "window_no",
        F.explode(F.array("from_junction", "to_junction")).alias("junction"),
        "node",
    )
    min_nodes = endpoints.groupBy(*join_keys).agg(F.min("node").alias("dst"))
    return (
        join_aggregate(endpoints, min_nodes, join_keys)
        .select("window_no", F.col("node").alias("src"), "dst")
        .filter("src != dst")
    )
