"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadbeat.llm import near_duplicates, plans
from roadbeat.llm.arrays import lengths_to_offsets
from roadbeat.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
    jaccard_join,
)
from roadbeat.llm.set_join import BlockIndex, Pivot, SortedSets, SkippingJoin
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    collect_dicts,
    words_of,
)


def brute_force_clusters(
    texts: dict[int, str | None], similarity: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    shingle_size = similarity.words
    shingles = {
        doc_id: {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for doc_id, words in zip(texts, map(words_of, texts.values()))
    }
    component, n_links = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= similarity.percent * len(shingles[a] | shingles[b]):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            min_label, max_label = sorted([component[a], component[b]])
            component = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], n_links[doc_id])
        for doc_id in shingles
    ]


def make_near_duplicate_texts(seed: int) -> dict[int, str]:
    """Generate duplicates, chained edits, truncations, concatenations and shared passages, many near the threshold."""
    rng = random.Random(seed)

    def generate_words(count: int) -> list[str]:
        return [f"w{rng.randrange(500)}" for _ in range(count)]

    shared_passage = generate_words(60)
    texts = [generate_words(size) for size in (3, 9, 34, 67, 70, 131, 200)]
    texts += [shared_passage + generate_words(rng.randrange(25)) for _ in range(40)]
    while len(texts) < 400:
        words = list(rng.choice(texts[:7] if rng.random() < 0.5 else texts))
        for _ in range(rng.randrange(4)):
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[position : position + rng.randrange(4)] = generate_words(
                rng.randrange(4)
            )
        texts.append(words + (rng.choice(texts[:7]) if rng.random() < 0.05 else []))
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), map(" ".join, texts)))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 23), max_size=9), min_size=2, max_size=12),
    st.sampled_from([40, 75, 100]),
)
def test_block_index_and_pivot_pruning_have_no_false_negatives(changes, percent):
    records = sorted(({*range(12)} ^ change for change in changes), key=len)
    sets = SortedSets(
        np.array([item for record in records for item in record]),
        lengths_to_offsets(list(map(len, records))),
    )
    join = SkippingJoin(sets, percent)
    index = BlockIndex(sets, percent)
    pivot = Pivot(sets, percent)
    for i, record in enumerate(records):
        expected = [
            j
            for j in range(i)
            if 100 * len(record & records[j]) >= percent * len(record | records[j])
        ]
        assert set(expected) <= set(index.candidates(i))
        assert pivot.derived_overlaps(i).tolist() == [
            len(record & other) for other in records
        ]
        assert join.partners(i, np.ones(i, bool)).tolist() == expected


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(block_shingles=2000), SimilarityConfig(words=2, percent=55)],
)
def test_components_and_link_counts_match_brute_force(spark, similarity):
    texts = make_near_duplicate_texts(similarity.percent)
    joined_df = jaccard_join(
        make_documents(spark, list(texts.values()), list(texts)), similarity
    )
    assert_same_rows(joined_df, brute_force_clusters(texts, similarity))


def test_duplicate_clusters_match_brute_force(spark):
    texts = make_near_duplicate_texts(3)
    clusters_df = find_duplicate_clusters(
        make_documents(spark, list(texts.values()), list(texts)),
        SimilarityConfig(block_shingles=2000),
    )
    assert_same_rows(clusters_df, [row[:3] for row in brute_force_clusters(texts)])


def test_sample_corpus_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(plans.DOCUMENTS.path(medium_dir)).create_view(
            "documents"
        )
        expected = connection.sql(plans.LINKED_DOCUMENTS_SQL).fetchall()
    assert_same_rows(plans.linked_documents(spark, medium_dir), expected)


def test_large_near_duplicate_cluster_skips_tile_join(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "join_tile", None)
    shared_text = " ".join(f"w{i}" for i in range(80))
    joined_df = jaccard_join(
        make_documents(
            spark, [f"{shared_text} own{doc_id // 2}" for doc_id in range(6000)]
        )
    )
    assert_same_rows(joined_df, [(doc_id, 77, 0, 5999) for doc_id in range(6000)])


def test_large_cluster_without_central_document_skips_block_pairs(spark, monkeypatch):
    def build_and_count_tiles(*args, build_tiles=near_duplicates._tiles):
        row_counts.append(build_tiles(*args).count())
        return build_tiles(*args)

    row_counts, rng = [], random.Random(0)
    monkeypatch.setattr(near_duplicates, "_tiles", build_and_count_tiles)
    # Each text omits 3 of 20 words. Two texts match only if they have an omitted word in common.
    texts = [" ".join(rng.sample("abcdefghijklmnopqrst", 17)) for _ in range(4000)]
    clusters_df = find_duplicate_clusters(
        make_documents(spark, texts), SimilarityConfig(words=1, block_shingles=30_000)
    )
    assert_same_rows(clusters_df, [(doc_id, 17, 0) for doc_id in range(4000)])
    assert row_counts == [0]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    # Sharing 3 of 4 shingles exactly meets the threshold. ID 103 has conflicting rows; "one" has the lower digest.
    texts = ["a b c d e f g", "A B C D E F G H", "b c d e f g x", "one", "uno"]
    ids = [100, 101, 102, 103, 103]
    docs_df = make_edge_case_documents(spark, "n_shingles", "shingles", "row")
    docs_df = docs_df.unionByName(
        make_documents(spark, texts, ids), allowMissingColumns=True
    )
    expected = brute_force_clusters(
        {
            row["doc_id"]: row["text"]
            for row in collect_dicts(docs_df)[:-1]
            if row["doc_id"] is not None
        }
    )
    assert {(101, 4, 100, 1), (102, 3, 102, 0), (103, 1, 3, 2), (1, 0, 1, 0)} <= set(
        expected
    )
    assert_same_rows(jaccard_join(docs_df), expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row["doc_id"] for row in collect_dicts(deduplicated_df)) == sorted(
        {row[2] for row in expected}
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(jaccard_join(make_documents(spark, []))) == []
