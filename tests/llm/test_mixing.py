"""Tests for source mixing: target sizes against a reference implementation, sampling rates and rounding error."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadbeat.llm import plans
from roadbeat.llm.mixing import mix, plan_mix, assign_cyclic_weights
from roadbeat.llm.words import word_count
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    collect_dicts,
    load_sample_documents,
    words_of,
)


def reference_mix_targets(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    capped = {}
    while True:
        remaining, uncapped = (
            budget * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source in uncapped
            if targets[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_mix(rows: list[dict], weights: dict, budget: float, max_copies: int) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in group)
        for source, group in rows_by_source.items()
    }
    for source, target in reference_mix_targets(
        sizes, weights, budget, max_copies
    ).items():
        group = rows_by_source[source]
        assert {row["source_size"] for row in group} == {sizes[source]} and group[0][
            "target"
        ] == pytest.approx(target)
        assert sum(row["size"] * row["rate"] for row in group) == pytest.approx(
            target, rel=2e-5, abs=0.02
        )
        assert (
            abs(sum(row["size"] * row["copies"] for row in group) - target)
            <= max(row["size"] for row in group) / 2
        )
        assert all(
            abs(row["copies"] - row["rate"]) < 1 and row["copies"] <= max_copies
            for row in group
        )
        tilt_params = [
            math.log(row["rate"]) / row["size"]
            for row in group
            if 1e-200 < row["rate"] < max_copies
        ]
        assert not tilt_params or max(tilt_params) == pytest.approx(min(tilt_params))


def test_default_mix_matches_reference_on_sample_corpus(spark, medium_dir):
    docs = load_sample_documents(medium_dir)
    rows = collect_dicts(plans.mixed_sources(spark, medium_dir))
    assert len(rows) == len(docs) and all(
        row["size"] == len(words_of(docs[row["doc_id"]]["text"])) for row in rows
    )
    assert all(row["taken"] == row["size"] * row["copies"] for row in rows)
    assert_mix(
        rows,
        dict(zip(sorted({row["source"] for row in rows}), (5, 2, 1) * len(rows))),
        1.5,
        2,
    )


def test_mix_handles_skewed_and_unweighted_sources_deterministically(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 8000
        + ["shrunk"] * 1500
        + [None] * 3000
        + ["full"] * 20
        + ["unwanted"] * 50
        + ["lone"]
    )
    rows = [
        (doc_id, source, 70 if doc_id % 2 else int(rng.lognormvariate(4, 1.5)))
        for doc_id, source in enumerate(sources)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, source string, words int")
    weights = {"hot": 10.0, "shrunk": 0.05, None: 9.0, "full": 5.0, "lone": 0.0001}
    weights_df = spark.createDataFrame(
        list(weights.items()), "source string, weight double"
    )
    plan_rows = collect_dicts(
        plan_mix(docs_df, F.col("words"), weights_df, budget=1.2, max_copies=3)
    )
    assert_mix(plan_rows, weights | {"unwanted": 0}, 1.2, 3)

    mixed_df = mix(
        docs_df.repartition(7), F.col("words"), weights_df, budget=1.2, max_copies=3
    )
    assert mixed_df.columns == docs_df.columns
    copy_counts = Counter(row["doc_id"] for row in collect_dicts(mixed_df))
    assert all(copy_counts[row["doc_id"]] == row["copies"] for row in plan_rows)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = make_documents(spark, [""] * 6, source=[None, "😀", "～", "a", "B", "a"])
    assert dict(assign_cyclic_weights(docs_df, (5, 2, 1)).collect()) == {
        "B": 5,
        "a": 2,
        "～": 1,
        "😀": 5,
        None: 2,
    }


def test_edge_case_rows_are_capped_when_budget_exceeds_max_copies(spark):
    docs_df = make_edge_case_documents(
        spark, "size", "copies", "plan", "plan_size", "weight"
    )
    rows = collect_dicts(
        plan_mix(docs_df, word_count(), assign_cyclic_weights(docs_df, [1]), budget=5)
    )
    assert len(rows) == docs_df.count()
    for row in rows:
        assert (row["size"], row["plan"]) == (len(words_of(row["text"])), "extra")
        assert (row["copies"], row["target"]) == (
            2 * bool(row["size"]),
            2 * row["source_size"],
        )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_produces_no_copies(spark, texts):
    docs_df = make_documents(spark, texts)
    plan_df = plan_mix(docs_df, word_count(), assign_cyclic_weights(docs_df, [1]))
    assert plan_df.select("source_size", "target", "copies").collect() == [
        (0, 0.0, 0)
    ] * len(texts)
