"""Plans that analyse the road network as a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadbeat.analytics.conditions import closures
from roadbeat.network import (
    centrality,
    components,
    graph,
    hubs,
    jams,
    routing,
    spreading,
    zones,
)
from roadbeat.network.centrality import Tolerance
from roadbeat.plans import context
from roadbeat.sources import tables


def network_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the road network."""
    return components.network_pieces(*_read_road_network(spark, data_dir))


def traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and flag the sinks, which have incoming but no outgoing edges."""
    return components.find_sink_components(*_read_road_network(spark, data_dir))


def junction_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each junction."""
    return centrality.page_rank(*_read_road_network(spark, data_dir))


def segment_betweenness(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Estimate each segment's betweenness centrality, the fraction of all fastest paths that use it.

    By default, all estimates are within an absolute error of 0.03 plus a relative error of 20%.
    """
    return centrality.betweenness(*_read_road_network(spark, data_dir), tolerance)


def nearest_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the morning-peak travel time to each junction from its nearest service hub."""
    return hubs.nearest_hubs(*_build_peak_network(spark, data_dir))


def fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest morning-peak route from each commute's origin to its destination."""
    return routing.fastest_routes(
        tables.ROUTES.read(spark, data_dir), *_build_peak_network(spark, data_dir)
    )


def route_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each drivable commute would save in the morning peak by taking the fastest route."""
    return routing.route_savings(
        *context.read_commute_tables(spark, data_dir),
        *_build_peak_network(spark, data_dir),
    )


def cut_off_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the junctions that each day's closures make unreachable from every service hub."""
    return hubs.cut_off_junctions(
        *_read_road_network(spark, data_dir), tables.READINGS.read(spark, data_dir)
    )


def closure_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest detour around each road closure, avoiding all other roads closed at that time."""
    return routing.detours(
        closures(tables.READINGS.read(spark, data_dir)),
        *_read_road_network(spark, data_dir),
    )


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected clusters of congested segments in each 10-minute window."""
    return jams.find_jam_clusters(
        context.valid(spark, data_dir), tables.SEGMENTS.read(spark, data_dir)
    )


def jam_life_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each traffic jam from its first window to its last and identify its origin."""
    return jams.track_jam_life_cycles(
        context.valid(spark, data_dir), tables.SEGMENTS.read(spark, data_dir)
    )


def spread_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a speed ratio for every segment by propagating ratios from the polled segments."""
    return spreading.spread_ratios(
        context.valid(spark, data_dir), tables.SEGMENTS.read(spark, data_dir)
    )


def congestion_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each segment to a connected zone of roads with co-occurring congestion."""
    return zones.congestion_zones(
        *_read_road_network(spark, data_dir), context.valid(spark, data_dir)
    )


def _read_road_network(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.JUNCTIONS.read(spark, data_dir), tables.SEGMENTS.read(spark, data_dir)


def _build_peak_network(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    junctions, segments = _read_road_network(spark, data_dir)
    return junctions, graph.with_peak_travel_time(
        graph.links_of(junctions, segments), context.valid(spark, data_dir)
    )
