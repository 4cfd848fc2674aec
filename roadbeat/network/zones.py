"""Cluster roads with correlated congestion into connected zones, for managing traffic by area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.functions.clock import WINDOW, period_index
from roadbeat.functions.numbers import correlation
from roadbeat.network import graph
from roadbeat.network.components import connected_components
from roadbeat.operators.iteration import IterationCheckpointer
from roadbeat.operators.joins import join_aggregate
from roadbeat.sources.storage import stage

_PERIOD = 3 * WINDOW
# Zones that share fewer periods than this get the default correlation, the baseline for any two roads with a rush hour.
_MIN_SHARED_PERIODS = 6
_DEFAULT_CORRELATION = 0.3
# Each kilometre of road between two zones subtracts 0.1 from their correlation.
_PENALTY_PER_METRE = 0.0001


def congestion_zones(
    junctions: DataFrame,
    segments: DataFrame,
    valid_readings: DataFrame,
    min_polled: int = 5,
) -> DataFrame:
    """Assign each segment to a zone, with the zone's total and polled segment counts and mean speed ratio.

    Every junction starts as a zone containing its outgoing segments. In each iteration, every zone with fewer than
    ``min_polled`` polled segments merges with the adjacent zone whose half-hourly speed ratios are most similar, as
    in Boruvka's algorithm. This at least halves the number of such zones, and stops when each is large enough or has
    no neighbour left. A zone's id is its smallest junction id.
    """
    spark = segments.sparkSession
    roads = segments.select("segment_id", "point", F.col("from_junction").alias("node"))
    series = stage(
        _ratio_series(valid_readings).join(roads, "point").drop("point"), "ratio-series"
    )
    mean_ratios = series.groupBy("segment_id").agg(F.avg("ratio").alias("ratio"))
    roads = stage(roads.drop("point").join(mean_ratios, "segment_id", "left"), "roads")
    links = graph.links_of(junctions, segments).select(
        "src", "dst", F.greatest("length_m", F.lit(0)).alias("length_m")
    )
    undirected_links = stage(graph.add_reverse_links(links), "ways")

    members = graph.nodes_of(junctions).withColumn("component", F.col("node"))
    member_checkpointer = IterationCheckpointer(spark)
    merge_checkpointer = IterationCheckpointer(spark)
    while True:
        polled_counts = (
            roads.join(members, "node")
            .groupBy("component")
            .agg(F.count("ratio"))
            .toDF("src", "polled")
        )
        zone_links = (
            graph.contract_components(undirected_links, members)
            .groupBy("src", "dst")
            .agg(F.min("length_m").alias("length_m"))
            .join(
                polled_counts.filter(F.col("polled") >= min_polled), "src", "left_anti"
            )
        )
        merges, n_merges = merge_checkpointer.save(
            _most_similar_neighbours(zone_links, series.join(members, "node"))
        )
        if not n_merges:
            return _with_zone(roads, members)
        components = connected_components(members.toDF("junction", "node"), merges)
        members, _ = member_checkpointer.save(
            components.select(F.col("junction").alias("node"), "component")
        )


def _ratio_series(valid_readings: DataFrame) -> DataFrame:
    """Average open-road ratios per point and period, capping each at 1 so a sensor spike cannot outweigh a jam."""
    return (
        valid_readings.filter(~F.col("road_closure"))
        .groupBy("point", period_index("event_time", _PERIOD).alias("period"))
        .agg(F.avg(F.least("congestion_ratio", F.lit(1.0))).alias("ratio"))
    )


def _most_similar_neighbours(zone_links: DataFrame, series: DataFrame) -> DataFrame:
    """For each zone, select the neighbour with the highest speed ratio correlation after the distance penalty."""
    zone_series = series.groupBy("component", "period").agg(F.avg("ratio"))
    has_enough_periods = F.count("*") >= _MIN_SHARED_PERIODS
    correlations = (
        zone_links.join(zone_series.toDF("src", "period", "own"), "src")
        .join(zone_series.toDF("dst", "period", "other"), ["dst", "period"])
        .groupBy("src", "dst")
        .agg(
            F.when(has_enough_periods, correlation("own", "other")).alias("correlation")
        )
    )
    distance = F.col("length_m") * _PENALTY_PER_METRE - F.coalesce(
        "correlation", F.lit(_DEFAULT_CORRELATION)
    )
    nearest = F.min_by("dst", F.struct(distance, "dst")).alias("dst")
    return (
        zone_links.join(correlations, ["src", "dst"], "left")
        .groupBy("src")
        .agg(nearest)
    )


def _with_zone(roads: DataFrame, members: DataFrame) -> DataFrame:
    """Return each segment's zone id and zone statistics. Segments leaving an unknown junction form their own zone."""
    zoned_roads = roads.join(members, "node", "left").withColumn(
        "zone_id", F.coalesce("component", "node")
    )
    zone_stats = zoned_roads.groupBy("zone_id").agg(
        F.count("*").alias("zone_segments"),
        F.count("ratio").alias("zone_polled_segments"),
        F.avg("ratio").alias("zone_ratio"),
    )
    return join_aggregate(zoned_roads, zone_stats, "zone_id").select(
        "segment_id", *zone_stats.columns
    )
