"""Tests that betweenness stages only data crossing region boundaries, not a row per origin and junction."""

from __future__ import annotations

from roadbeat.network import centrality
from roadbeat.sources import schemas
from tests.comparison import assert_same_rows
from tests.rows import make_df, make_segment


def test_betweenness_does_not_stage_all_origin_junction_pairs(spark, staged):
    num_nodes = 100
    junctions = make_df(spark, schemas.JUNCTIONS, zip(range(num_nodes)))
    ring = make_df(
        spark,
        schemas.SEGMENTS,
        [make_segment(node, node, (node + 1) % num_nodes) for node in range(num_nodes)],
    )
    scores = centrality.betweenness(junctions, ring, centrality.Tolerance(1e-6, 1e-6))
    assert_same_rows(scores, [(link, 0.5) for link in range(num_nodes)])
    assert max(staged) <= num_nodes * spark.sparkContext.defaultParallelism


def test_betweenness_is_empty_for_network_without_links(spark):
    junctions = make_df(spark, schemas.JUNCTIONS, [(1,)])
    segments = make_df(spark, schemas.SEGMENTS, [])
    assert_same_rows(centrality.betweenness(junctions, segments), [])
