"""Tests that fingerprint collision rates match the weighted Jaccard similarity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadbeat.llm.fingerprints import (
    NUM_SAMPLES,
    add_fingerprints,
    fingerprint,
    estimate_similarity,
    signatures,
)
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    collect_dicts,
    load_sample_documents,
    words_of,
)


def weighted_jaccard(first: str, second: str) -> float:
    first_weights, second_weights = (
        Counter(
            {
                word: 1 + math.log(count)
                for word, count in Counter(words_of(text)).items()
            }
        )
        for text in (first, second)
    )
    return (first_weights & second_weights).total() / (
        first_weights | second_weights
    ).total()


@pytest.mark.parametrize(
    "first, second",
    [
        ("a b c", "c B a"),
        ("a b c", "d e"),
        ("a b c", "b c d"),
        ("a", "a " * 20),
        ("a " * 9 + "b c c", "a b b b c c d"),
    ],
)
def test_collision_rate_matches_weighted_jaccard(first, second):
    first_sig, second_sig = (
        np.frombuffer(sig, ">u2")
        for sig in signatures(pa.array([first, second]), 2000).to_pylist()
    )
    expected = weighted_jaccard(first, second)
    assert (
        abs(np.mean(first_sig == second_sig) - expected)
        <= 3.5 * math.sqrt(expected * (1 - expected) / 2000) + 0.001
    )


def test_similarity_estimate_is_unbiased_on_sample_corpus(spark, small_dir):
    texts = [doc["text"] for doc in load_sample_documents(small_dir).values()]
    pairs = [(text, f"{text} {next_text}") for text, next_text in zip(texts, texts[1:])]
    estimates_df = spark.createDataFrame(pairs, "a string, b string").select(
        estimate_similarity(fingerprint("a"), fingerprint("b"))
    )
    errors = np.array(
        [
            row[0] - weighted_jaccard(*pair)
            for row, pair in zip(estimates_df.collect(), pairs)
        ]
    )
    assert abs(errors.mean()) < 0.025 and errors.std() < 0.6 / math.sqrt(NUM_SAMPLES)


def test_edge_case_fingerprints_match_single_text_signatures(spark):
    docs_df = make_edge_case_documents(spark, "fingerprint")
    rows = collect_dicts(add_fingerprints(docs_df))
    assert len(rows) == docs_df.count()
    for row in rows:
        assert (
            row["fingerprint"]
            == signatures(pa.array([row["text"] or ""]), NUM_SAMPLES)[0].as_py().hex()
        )
        assert (row["fingerprint"] == "0000" * NUM_SAMPLES) == (
            not words_of(row["text"])
        )
    assert collect_dicts(add_fingerprints(make_documents(spark, []))) == []
