"""Tests for the language model: token counts, gradients, normalization and held-out gain over a unigram baseline."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadbeat.llm import plans
from roadbeat.llm.language_model import (
    END_TOKEN,
    ModelConfig,
    load_language_model,
    save_language_model,
    score_texts,
    train_language_model,
)
from roadbeat.llm.log_bilinear import Network, Scorer
from roadbeat.llm.words import TokenizedBatch
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    collect_dicts,
    load_sample_documents,
    words_of,
)

TINY_SHAPE = ModelConfig(
    context=2, dimensions=4, output_tokens=3, input_tokens=5, classes=2, common_tokens=8
)


def reference_unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, float]]:
    counts = Counter(
        token for text in train_texts for token in [*words_of(text), END_TOKEN]
    )
    normalizer = counts.total() + len(counts) + 1
    counts_per_text = [
        [counts[t] for t in [*words_of(text), END_TOKEN]] for text in texts
    ]
    return [
        (
            len(row),
            sum(map(bool, row)),
            sum(math.log10((count + 1) / normalizer) for count in row),
        )
        for row in counts_per_text
    ]


def make_random_network(stddev: float) -> tuple[Network, np.ndarray]:
    unigram = np.array([0.1, 0.2, 0.3, 0.4])
    network = Network.initial(5, unigram, context=2, dimensions=3)
    return (
        network.with_values(
            np.random.default_rng(0).normal(0, stddev, len(network.flat()))
        ),
        unigram,
    )


@pytest.mark.parametrize("spread", [0.5, 8.0])
def test_network_probabilities_are_normalized(spread):
    network, _ = make_random_network(spread)
    contexts = np.random.default_rng(1).integers(0, 5, (10_000, 2))
    logits = (
        network.predictions(contexts) @ network.outputs.T + network.biases
    ).astype(float)
    log_probs = (
        Scorer(network)
        .log_probabilities(contexts.repeat(4, axis=0), np.arange(40_000) % 4)
        .reshape(-1, 4)
    )
    assert np.allclose(
        log_probs,
        logits - np.logaddexp.reduce(logits, axis=1)[:, None],
        atol=1e-6 * abs(logits).max(),
    )


def test_nce_gradient_matches_finite_differences():
    network, unigram = make_random_network(0.5)
    contexts = np.array([[0, 1], [1, 1], [4, 2], [3, 0]])
    targets = np.array([0, 2, 2, 3])
    noise = np.array([[1, 1, 3], [0, 2, 3]])

    def log_likelihood(params: np.ndarray) -> float:
        inputs, context_weights, outputs, biases = (
            part.astype(float) for part in network.with_values(params)
        )
        logits = (
            inputs[contexts].reshape(4, -1) @ context_weights @ outputs.T
            + biases
            - np.log(3 * unigram)
        )
        noise_logits = np.take_along_axis(logits, noise.repeat(2, axis=0), axis=1)
        return (
            -np.logaddexp(0, -logits[np.arange(4), targets]).sum()
            - np.logaddexp(0, noise_logits).sum()
        )

    weights = network.flat()
    numeric_grad = [
        (log_likelihood(weights + step) - log_likelihood(weights - step)) / 0.02
        for step in 0.01 * np.eye(len(weights))
    ]
    assert np.allclose(
        network.gradient(contexts, targets, noise, unigram).flat(),
        numeric_grad,
        atol=1e-3,
    )


def test_token_probabilities_sum_to_one_per_symbol(spark):
    words = [f"é{i}" for i in range(30) for _ in range(i)]
    vocabulary = train_language_model(
        make_documents(spark, [" ".join(words)]), TINY_SHAPE
    ).vocabulary
    counts = Counter([*words, END_TOKEN])
    all_tokens = TokenizedBatch(
        pa.array(list(counts)), np.arange(len(counts)), np.array([0, len(counts)])
    )
    seen_mass = np.bincount(
        vocabulary.symbols(all_tokens).targets, np.array(list(counts.values())) + 1
    )
    unseen_mass = [1] * TINY_SHAPE.classes + [0] * TINY_SHAPE.output_tokens
    assert len(vocabulary.tokens) == TINY_SHAPE.common_tokens and np.array_equal(
        seen_mass + unseen_mass, vocabulary.masses
    )


def test_sample_corpus_counts_are_exact_and_model_beats_unigram_baseline(
    spark, medium_dir
):
    docs = load_sample_documents(medium_dir)
    rows = collect_dicts(plans.scored_documents(spark, medium_dir))
    train_texts = [
        doc["text"]
        for doc_id, doc in docs.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    expected = reference_unigram_scores(
        train_texts, [docs[row["doc_id"]]["text"] for row in rows]
    )
    assert np.allclose(
        [(row["n_tokens"], row["n_known"], row["base_score"]) for row in rows],
        expected,
        rtol=1e-11,
    )
    assert len(rows) == len(docs) and rows[0]["train_tokens"] == sum(
        len(words_of(text)) + 1 for text in train_texts
    )
    held_out = [row for row in rows if row["held_out"]]
    gain = sum(row["score"] - row["base_score"] for row in held_out) / sum(
        row["n_tokens"] for row in held_out
    )
    assert len(held_out) == len(docs) - len(train_texts) and gain > 0.15


def test_model_learns_word_order(spark):
    model = train_language_model(
        make_documents(spark, [f"{i} " + "red green blue " * 300 for i in range(200)])
    )
    forward_row, reversed_row = collect_dicts(
        score_texts(
            make_documents(spark, ["red green blue " * 9, "blue green red " * 9]), model
        )
    )
    assert forward_row["base_score"] == pytest.approx(reversed_row["base_score"])
    assert 0 > forward_row["score"] > forward_row["base_score"] > reversed_row["score"]


def test_edge_case_scores_match_reference_with_large_rare_token_table(spark):
    docs_df = make_edge_case_documents(spark, "row", "score", "token")
    ids, texts = (
        [row[name] for row in collect_dicts(docs_df)] for name in ("doc_id", "text")
    )
    model = train_language_model(make_documents(spark, texts[2:-1]), TINY_SHAPE)
    assert model.rare.count() > 1000
    scored_rows = score_texts(docs_df, model).collect()
    expected = [
        (doc_id, *scores)
        for doc_id, scores in zip(ids, reference_unigram_scores(texts[2:-1], texts))
    ]
    assert_same_rows([row[:4] for row in scored_rows], expected)
    assert all(-math.inf < row["score"] < 0 for row in scored_rows)


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(make_documents(spark, []), TINY_SHAPE)
    (row,) = score_texts(make_documents(spark, ["two words"]), model).collect()
    assert row == (0, 3, 0, 0.0, pytest.approx(3 * math.log10(1 / TINY_SHAPE.classes)))
    assert collect_dicts(score_texts(make_documents(spark, []), model)) == []


@pytest.mark.parametrize("training", [[], ["a b c d e f g h i j k a b a", "a b"]])
def test_save_and_load_preserves_scores(spark, path, training):
    model = train_language_model(make_documents(spark, training), TINY_SHAPE)
    docs_df = make_documents(spark, ["a k unseen b", None])
    save_language_model(model, path("model"))
    assert_same_rows(
        score_texts(docs_df, load_language_model(spark, path("model"))),
        score_texts(docs_df, model),
    )
