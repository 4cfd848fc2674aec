"""Tests for the CRF against brute-force enumeration and for the language tagger on held-out documents."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from roadbeat.llm import plans
from roadbeat.llm.crf import forward_backward
from roadbeat.llm.language_id import (
    fit_tagger,
    identify_languages,
    filter_by_language_score,
    load_tagger,
    save_tagger,
)
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    collect_dicts,
    load_sample_documents,
)


@pytest.fixture(scope="module")
def tagger(spark, small_dir):
    return fit_tagger(plans.DOCUMENTS.read(spark, small_dir))


@pytest.fixture(scope="module")
def passages(medium_dir) -> dict[str, list[str]]:
    """Return a 40-word passage from the middle of the longest document in each language."""
    docs_by_length = sorted(
        load_sample_documents(medium_dir).values(), key=lambda doc: len(doc["text"])
    )
    return {doc["lang"]: doc["text"].split()[500:540] for doc in docs_by_length}


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(3, 11))
    transitions = rng.normal(size=(3, 3))
    offsets = np.array([0, 5, 5, 6, 11])
    expected = np.zeros_like(scores)
    for start, end in zip(offsets, offsets[1:]):
        for labels in map(
            np.array, product(range(3), repeat=end - start) if end > start else []
        ):
            positions = np.arange(start, end)
            expected[labels, positions] += np.exp(
                scores[labels, positions].sum()
                + transitions[labels[:-1], labels[1:]].sum()
            )
    assert np.allclose(
        forward_backward(scores, offsets, transitions)[0],
        expected / expected.sum(axis=0),
    )


def test_evidence_propagates_across_long_sequence():
    scores = np.zeros((2, 1001))
    scores[0, 500] = 30
    marginals, _ = forward_backward(
        scores, np.array([0, 1001]), np.log([[0.999, 0.001], [0.001, 0.999]])
    )
    assert np.allclose(
        marginals[0], 0.5 + 0.5 * 0.998 ** abs(np.arange(1001) - 500), atol=1e-4
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    docs = load_sample_documents(medium_dir)
    rows = collect_dicts(plans.predicted_languages(spark, medium_dir))
    is_correct = [
        row["lang_pred"] == docs[row["doc_id"]]["lang"]
        for row in rows
        if row["held_out"]
    ]
    assert len(rows) == len(docs) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert np.mean(is_correct) > 0.97 and all(0 < row["score"] <= 1 for row in rows)


def test_detects_language_switch(spark, tagger, passages):
    text = " ".join([*passages["de"], "42", *passages["es"][:20]])
    (row,) = collect_dicts(identify_languages(make_documents(spark, [text]), tagger))
    first, second = row["lang_spans"]
    assert (
        first["lang"],
        first["first_word"],
        second["lang"],
        second["last_word"],
    ) == ("de", 0, "es", 60)
    assert abs(first["last_word"] - 39) <= 2
    assert row["lang_pred"] == "de" and row["score"] == pytest.approx(2 / 3, abs=0.05)
    assert (
        np.diag(tagger.transitions).min()
        > tagger.transitions[~np.eye(4, dtype=bool)].max()
    )


def test_filter_drops_low_score_documents_and_fills_missing_labels(
    spark, tagger, passages
):
    texts = [
        " ".join(passages["fr"]),
        " ".join(passages["en"]),
        " ".join(sum(passages.values(), [])),
        "12 34",
        None,
    ]
    docs_df = make_documents(
        spark, texts, lang=[None, "en-GB", "en", "en", "en"]
    ).selectExpr("*", "1 AS prediction")
    filtered_df = filter_by_language_score(docs_df, tagger)
    assert filtered_df.columns == docs_df.columns
    assert [(row["doc_id"], row["lang"]) for row in collect_dicts(filtered_df)] == [
        (0, "fr"),
        (1, "en-GB"),
    ]


def test_edge_case_rows_are_tagged_only_if_text_contains_letters(spark, tagger):
    docs_df = make_edge_case_documents(spark, "score", "lang_pred", "fields")
    rows = collect_dicts(identify_languages(docs_df, tagger))
    assert len(rows) == docs_df.count()
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            (row["lang_pred"] != "und")
            == (row["score"] > 0)
            == bool(row["lang_spans"])
            == has_letter
        )
    assert collect_dicts(identify_languages(make_documents(spark, []), tagger)) == []


@pytest.mark.parametrize(
    "labels, expected", [([None, None, "de"], "und"), (["xx", None, "de"], "xx")]
)
def test_training_with_zero_or_one_language(spark, labels, expected):
    docs_df = make_documents(spark, ["some words", "other words", None], lang=labels)
    rows = collect_dicts(identify_languages(docs_df, fit_tagger(docs_df)))
    assert [row["lang_pred"] for row in rows] == [expected, expected, "und"]


@pytest.mark.parametrize("labels", [[None, None], ["xx", "yy"]])
def test_save_and_load_preserves_predictions(spark, path, labels):
    docs_df = make_documents(
        spark, ["some words " * 3, "otras palabras " * 3], lang=labels
    )
    fitted = fit_tagger(docs_df)
    save_tagger(spark, fitted, path("tagger"))
    loaded = load_tagger(spark, path("tagger"))
    assert collect_dicts(identify_languages(docs_df, loaded)) == collect_dicts(
        identify_languages(docs_df, fitted)
    )


def test_training_is_independent_of_row_order(spark, small_dir, tagger):
    refitted = fit_tagger(plans.DOCUMENTS.read(spark, small_dir).repartition(5))
    assert np.array_equal(refitted.weights, tagger.weights)
