"""Tests for routing on networks whose fan-out is too high for an exhaustive search per trip."""

from __future__ import annotations

from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadbeat.network import graph, kernels, routing
from roadbeat.network.propagation import REGION_SIZE_SETTING
from roadbeat.sources import schemas
from tests.comparison import assert_same_rows
from tests.rows import make_df, make_segment


@pytest.fixture
def tree(spark, configure):
    """Build a binary tree of two-way roads from junction n to 2n and 2n + 1, with each direction in its own region."""
    configure({REGION_SIZE_SETTING: 1022})
    outbound = [
        make_segment(node, node // 2, node, point="30,-44") for node in range(2, 1024)
    ]
    inbound = [
        make_segment(-node, node, node // 2, point="31,-44") for node in range(2, 1024)
    ]
    junctions = make_df(spark, schemas.JUNCTIONS, zip(range(1024)))
    segments = make_df(spark, schemas.SEGMENTS, outbound + inbound)
    return (
        junctions,
        segments,
        graph.links_of(junctions, segments).withColumn(
            "seconds", F.col("base_seconds")
        ),
    )


def test_paused_search_resumes_and_finds_exact_savings(spark, tree, passes):
    junctions, segments, weighted_links = tree
    segment_ids = [2, -2, *(2**depth - 1 for depth in range(2, 11))]
    routes = make_df(spark, schemas.ROUTES, [(1, 1, 1023)])
    legs = make_df(
        spark,
        schemas.LEGS,
        [(1, i, segment_id) for i, segment_id in enumerate(segment_ids, start=1)],
    )
    assert_same_rows(
        routing.route_savings(routes, legs, segments, junctions, weighted_links),
        [(1, 110, 90, 20)],
    )
    assert passes[1] < 700


def test_search_for_unreachable_goal_does_not_explore_entire_region(
    spark, tree, passes
):
    junctions, _, weighted_links = tree
    routes = make_df(spark, schemas.ROUTES, [(1, 1, 0)])
    assert_same_rows(
        routing.fastest_routes(routes, junctions, weighted_links), [(1, None, None)]
    )
    assert max(passes) < 300


def make_grid_edges(side_length: int) -> list[tuple[int, int]]:
    """Return bidirectional edges between adjacent nodes of a square grid. Node IDs are 100 * row + column."""
    nodes = {
        100 * row + column for row, column in product(range(side_length), repeat=2)
    }
    return [
        (node, node + step)
        for node in sorted(nodes)
        for step in (1, -1, 100, -100)
        if node + step in nodes
    ]


def get_paused_frontier_depths(goals: int) -> list[int]:
    """Return the hop counts of pending nodes for a search that starts next to a border with all its goals beyond it."""
    link_attrs = {"seconds": 10, "shut": None}
    border_flags = {
        (src, dst): {"src_is_border": src == 1, "dst_is_border": dst == 1}
        for src, dst in make_grid_edges(30)
    }
    links = pa.Table.from_pylist(
        [
            {"src": src, "dst": dst, **link_attrs, **flags}
            for (src, dst), flags in border_flags.items()
        ]
    )
    search = {
        "forward": True,
        "source": 0,
        "at": 0,
        "region": 0,
        "goals": goals,
        "bound": None,
    }
    source = {"node": 0, "cost": {"seconds": 0, "links": 0}, "is_new": True}
    labels = pa.Table.from_pylist([{**search, **source, "width": 64, "steps": 64}])
    return [
        row["cost"]["links"]
        for row in kernels.search_region(labels, links).to_pylist()
        if row["is_pending"]
    ]


def test_search_pauses_near_border_when_goal_is_in_another_region():
    assert 0 < max(get_paused_frontier_depths(goals=1), default=0) <= 12


def test_search_with_many_goals_traverses_region_without_pausing():
    assert not get_paused_frontier_depths(goals=20)


def test_searches_paused_near_border_find_exact_travel_times(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(routing, "_STEPS_PER_CORE", 0)
    edges = make_grid_edges(16)
    configure({REGION_SIZE_SETTING: len(edges) // 2})
    junctions = make_df(spark, schemas.JUNCTIONS, zip({src for src, _ in edges}))
    segments = make_df(
        spark,
        schemas.SEGMENTS,
        [make_segment(segment_id, *edge) for segment_id, edge in enumerate(edges)],
    )
    weighted_links = graph.links_of(junctions, segments).withColumn(
        "seconds", F.col("base_seconds")
    )
    routes = make_df(
        spark,
        schemas.ROUTES,
        [(1, 0, 1515), (2, 700, 815), (3, 1500, 15), (4, 707, 807)],
    )
    expected = [(1, 300, 30), (2, 160, 16), (3, 300, 30), (4, 10, 1)]
    assert_same_rows(
        routing.fastest_routes(routes, junctions, weighted_links), expected
    )
