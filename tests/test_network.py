"""Tests for network analyses against a brute-force reference, and for graph algorithms on worst-case topologies."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from roadbeat.network import components, graph, hubs, routing, spreading, zones
from roadbeat.network.centrality import Tolerance
from roadbeat.network.propagation import (
    REGION_SIZE_SETTING,
    as_seeds,
    least_values,
    with_regions,
)
from roadbeat.operators.validation import valid_readings
from roadbeat.plans import network
from roadbeat.sources import schemas
from tests.brute_force import ReferenceNetwork, find_components
from tests.comparison import assert_same_rows, collect_tuples
from tests.rows import BASE_TIME, make_df, make_reading, make_segment

REGIONAL_PLANS = [
    "traps",
    "segment_betweenness",
    "nearest_hubs",
    "cut_off_junctions",
    "spread_ratios",
]
ROUTE_PLANS = ["fastest_routes", "closure_detours"]
OTHER_PLANS = [
    "network_pieces",
    "junction_ranks",
    "jam_clusters",
    "jam_life_cycles",
    "route_savings",
]


def run_plan(spark, name, data_dir):
    """Run a network plan by name. Betweenness uses a tolerance tight enough to compare with exact values."""
    options = (
        {"tolerance": Tolerance(1e-6, 1e-6)} if name == "segment_betweenness" else {}
    )
    return getattr(network, name)(spark, data_dir, **options)


def make_road_network(spark, edges, hub_ids=()):
    junctions = [
        {"junction_id": node, "is_hub": node in hub_ids}
        for node in {node for edge in edges for node in edge}
    ]
    segments = [
        make_segment(segment_id, *edge) for segment_id, edge in enumerate(edges)
    ]
    return make_df(spark, schemas.JUNCTIONS, junctions), make_df(
        spark, schemas.SEGMENTS, segments
    )


@pytest.mark.parametrize("name", REGIONAL_PLANS + ROUTE_PLANS + OTHER_PLANS)
def test_plan_matches_brute_force(spark, on_both_table_sets, name):
    def check(data_dir: str) -> None:
        expected = getattr(ReferenceNetwork(data_dir), name)()
        assert expected
        assert_same_rows(run_plan(spark, name, data_dir), expected)

    on_both_table_sets(check)


@pytest.mark.parametrize("name", REGIONAL_PLANS + ROUTE_PLANS)
def test_results_are_independent_of_region_partitioning(
    spark, configure, odd_dir, name
):
    configure({REGION_SIZE_SETTING: 20})
    assert_same_rows(
        run_plan(spark, name, odd_dir), getattr(ReferenceNetwork(odd_dir), name)()
    )


def test_high_degree_junction_is_split_across_regions(spark, configure):
    configure({REGION_SIZE_SETTING: 100})
    junctions, segments = make_road_network(
        spark, [(0, node) for node in range(1, 1001)]
    )
    links = graph.links_of(junctions, segments.withColumn("point", F.lit("30,-44")))
    assert (
        max(
            size
            for _, size in collect_tuples(with_regions(links).groupBy("region").count())
        )
        < 200
    )


@pytest.fixture
def long_road(spark):
    """Build a northbound path of 3,000 links, partitioned into three regions based on the session's core count."""
    junctions, segments = make_road_network(
        spark, [(node, node + 1) for node in range(3000)], hub_ids=[0]
    )
    segments = segments.withColumn(
        "point", F.format_string("30.%04d,-44", "segment_id")
    )
    return (
        junctions,
        segments,
        graph.links_of(junctions, segments).withColumn(
            "seconds", F.col("base_seconds")
        ),
    )


def test_nearest_hubs_on_long_road_takes_one_pass_per_region(long_road, passes):
    junctions, _, weighted_links = long_road
    assert_same_rows(
        hubs.nearest_hubs(junctions, weighted_links),
        [(node, 0, 10 * node) for node in range(3001)],
    )
    assert len(passes) == 3 and max(passes) <= 5


def test_search_query_plan_does_not_grow_with_pass_count(spark, configure, long_road):
    junctions, _, weighted_links = long_road
    scan_counts = []
    for region_size in (1000, 500):
        configure({REGION_SIZE_SETTING: region_size})
        links = with_regions(weighted_links).withColumns(
            {"layer": F.lit(0), "cost": F.lit(1)}
        )
        reached = least_values(
            as_seeds(graph.nodes_of(junctions.filter("is_hub")), F.lit(0)), links
        )
        scan_counts.append(
            reached._jdf.queryExecution().optimizedPlan().collectLeaves().size()
        )
    assert scan_counts[0] == scan_counts[1]


def test_routing_on_long_road_takes_one_pass_per_region(spark, long_road, passes):
    junctions, segments, weighted_links = long_road
    routes = make_df(
        spark, schemas.ROUTES, [(1, 0, 3000), (2, 0, 7), (3, 2000, 10), (4, 5, 5)]
    )
    expected = [(1, 30_000, 3000), (2, 70, 7), (3, None, None), (4, 0, 0)]
    assert_same_rows(
        routing.fastest_routes(routes, junctions, weighted_links), expected
    )
    assert len(passes) == 1 + 2 * 3

    legs = make_df(
        spark,
        schemas.LEGS,
        [(1, segment_id + 1, segment_id) for segment_id in range(3000)],
    )
    assert_same_rows(
        routing.route_savings(routes, legs, segments, junctions, weighted_links),
        [(1, 30_000, 30_000, 0)],
    )
    assert len(passes) == 2 * (1 + 2 * 3)


def test_searches_for_nearby_and_unreachable_goals_stay_in_one_region(
    spark, long_road, passes
):
    junctions, _, weighted_links = long_road
    routes = make_df(spark, schemas.ROUTES, [(1, 0, 7), (2, 1, 0)])
    assert_same_rows(
        routing.fastest_routes(routes, junctions, weighted_links),
        [(1, 70, 7), (2, None, None)],
    )
    assert len(passes) == 1 + 2


def test_ratio_propagation_on_long_road_takes_one_pass_per_region(
    spark, long_road, passes
):
    _, segments, _ = long_road
    valid_df = valid_readings(
        make_df(spark, schemas.READINGS, [make_reading(1, point="30.0000,-44")])
    )
    assert_same_rows(
        spreading.spread_ratios(valid_df, segments), [(i, i, 0.55) for i in range(3000)]
    )
    assert len(passes) == 2 * 3


def test_closing_only_road_disconnects_its_end_junction(spark):
    junctions, segments = make_road_network(spark, [(0, 1)], hub_ids=[0])
    readings = make_df(
        spark,
        schemas.READINGS,
        [make_reading(1, point=segments.first().point, road_closure=True)],
    )
    assert_same_rows(
        hubs.cut_off_junctions(junctions, segments, readings), [(BASE_TIME.date(), 1)]
    )


def test_side_road_is_traversed_only_for_its_closure_dates(spark, monkeypatch):
    link_counts = []

    def least_values_spy(seeds, links):
        link_counts.append(links.count())
        return least_values(seeds, links)

    monkeypatch.setattr(hubs, "least_values", least_values_spy)
    days = range(1, 21)
    junctions, segments = make_road_network(
        spark, [edge for day in days for edge in [(0, day), (day, -day)]], hub_ids=[0]
    )
    entry_points = {
        segment.to_junction: segment.point
        for segment in segments.filter("from_junction = 0").collect()
    }
    closures = [
        make_reading(day, 24 * 60 * day, point=entry_points[day], road_closure=True)
        for day in days
    ]
    expected = [
        (BASE_TIME.date() + timedelta(day), node)
        for day in days
        for node in (day, -day)
    ]
    assert_same_rows(
        hubs.cut_off_junctions(
            junctions, segments, make_df(spark, schemas.READINGS, closures)
        ),
        expected,
    )
    assert_same_rows(
        hubs.cut_off_junctions(
            junctions, segments, make_df(spark, schemas.READINGS, [])
        ),
        [],
    )
    assert link_counts == [2 * len(days), 0]


def test_components_are_merged_across_chunks(spark):
    nodes = Random(3).sample(range(-500, 500), 120)
    chains = [nodes[:70], nodes[70:119], nodes[119:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    Random(4).shuffle(edges)
    membership = components.connected_components(
        make_df(spark, "node bigint", zip(nodes)),
        make_df(spark, "src bigint, dst bigint", edges),
        links_per_merge=5,
    )
    assert_same_rows(
        membership, [(node, min(chain)) for chain in chains for node in chain]
    )


def test_sampled_betweenness_is_within_error_bounds(spark, medium_dir):
    reference = ReferenceNetwork(medium_dir)
    loose_tolerance = Tolerance(absolute=0.2, relative=0.3)
    assert (
        loose_tolerance.draws(len(reference.segments))
        < len(reference.nodes)
        < loose_tolerance.draws(10**9)
    )
    estimates = dict(
        collect_tuples(network.segment_betweenness(spark, medium_dir, loose_tolerance))
    )
    for link, exact in reference.segment_betweenness():
        assert abs(estimates[link] - exact) <= 0.03 + 0.2 * exact
        assert exact > 0 or estimates[link] == 0


def test_zones_cover_the_network_and_are_connected(spark, data_dir):
    segments = {row.id: row for row in ReferenceNetwork(data_dir).segments}
    result = network.congestion_zones(spark, data_dir).collect()
    assert sorted(row.segment_id for row in result) == sorted(segments)

    segments_by_zone = defaultdict(list)
    for row in result:
        segments_by_zone[row.zone_id, row.zone_segments].append(
            segments[row.segment_id]
        )
    assert 1 < len(segments_by_zone) < len(segments) / 5
    for (_, size), zone in segments_by_zone.items():
        assert len(zone) == size
        assert (
            len(
                find_components(
                    zone, lambda segment, zone=zone: filter(segment.touches, zone)
                )
            )
            == 1
        )


def test_zones_split_where_peak_hour_changes(spark):
    junctions, segments = make_road_network(
        spark, [(node, node + 1) for node in range(14)]
    )
    rows = [
        make_reading(
            100 * segment.segment_id + hour,
            60 * hour,
            point=segment.point,
            current_speed=30.0 if hour == peak else 90.0,
        )
        for segment in segments.collect()
        for peak in [2 if segment.segment_id < 6 else 6]
        for hour in range(8)
    ]
    result = zones.congestion_zones(
        junctions, segments, valid_readings(make_df(spark, schemas.READINGS, rows))
    )
    assert_same_rows(
        result.select("segment_id", "zone_id"),
        [(i, 0 if i < 6 else 6) for i in range(14)],
    )
