"""Tests for top-k vector search against a brute-force reference."""

from __future__ import annotations

import math
import random

import duckdb
import pytest

from roadbeat.llm import plans
from roadbeat.llm.search import exact_top_k, quantize_embeddings
from tests.comparison import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(vectors: dict[int, list[float]], k: int) -> list[tuple]:
    quantized = {
        key: [math.floor(1024 * x) for x in vector] for key, vector in vectors.items()
    }
    rows = []
    for query_id, query in quantized.items():
        scores = {
            key: sum(a * b for a, b in zip(query, candidate))
            for key, candidate in quantized.items()
            if key != query_id
        }
        top_k = sorted(
            (-max(1 - 2**63, min(score, 2**63 - 1)), key)
            for key, score in scores.items()
        )[:k]
        rows += [
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(top_k, 1)
        ]
    return rows


def test_top_k_matches_brute_force_with_multiple_tiles_and_ties(spark):
    rng = random.Random(0)
    vectors = {
        key: [rng.choice([-0.3, 0.0, 0.7]) for _ in range(3)]
        for key in rng.sample(range(-500, 500), 120)
    }
    df = quantize_embeddings(spark.createDataFrame(list(vectors.items()), SCHEMA))
    assert_same_rows(
        exact_top_k(df, df, k=7, tile_components=36, fan_in=3),
        brute_force_top_k(vectors, 7),
    )


@pytest.mark.parametrize("large", [1.0, 300_000.5, 1e12])
def test_top_k_handles_edge_case_vectors(spark, large):
    valid = {
        1: [large, 0.001],
        2: [large, 0.002],
        3: [-large],
        4: [],
        5: [0.5, 0.5, 0.5],
    }
    invalid = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    duplicates = [(1, valid[1]), (5, [0.6])]
    df = spark.createDataFrame(
        [*valid.items(), *invalid, *duplicates], SCHEMA
    ).selectExpr("*", "1 AS vector")
    vectors = quantize_embeddings(df).selectExpr("*", "1 AS shard", "2 AS score")
    assert_same_rows(exact_top_k(vectors, vectors), brute_force_top_k(valid, 10))


def test_top_k_is_empty_without_queries_or_other_candidates(spark):
    single_df, empty_df = (
        quantize_embeddings(spark.createDataFrame(rows, SCHEMA))
        for rows in ([(1, [1.0])], [])
    )
    assert [
        exact_top_k(*inputs).collect()
        for inputs in (
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
        )
    ] == [[]] * 3


def test_nearest_vectors_matches_duckdb_on_sample_embeddings(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(plans.EMBEDDINGS.path(medium_dir)).create_view(
            "embeddings"
        )
        expected = connection.sql(plans.NEAREST_VECTORS_SQL).fetchall()
    assert_same_rows(plans.nearest_vectors(spark, medium_dir), expected)
