"""Tests that vectorized batch scoring matches MLlib's per-row tree traversal, using synthetic data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadbeat.models import delay, evaluation
from roadbeat.models.delay import (
    INPUTS,
    LABEL,
    TRAINING_SCHEMA,
    BoostingParams,
    DelayModel,
)
from roadbeat.models.fitting import SEED, rmse
from roadbeat.sources.storage import stage
from tests.comparison import assert_same_rows
from tests.rows import DEFAULT_POINT, utc_time, make_df
from tests.test_physical_plans import get_final_plan

DEEP_BOOSTING = BoostingParams(trees=2, max_depth=7)


@pytest.fixture(scope="module")
def rows(spark):
    rng, records = random.Random(1), []
    for i in range(1500):
        speed = rng.choice([-1.0, -0.0, 0.0, rng.uniform(1, 70)])
        road_class = rng.randrange(4)
        hour = rng.randrange(24)
        trailing_avgs = rng.uniform(0, 70), rng.uniform(0, 200)
        label = round(
            trailing_avgs[1] + 90 * (speed < 0) - speed + 20 * road_class + 3 * hour
        )
        records.append(
            (
                i,
                DEFAULT_POINT,
                utc_time(i),
                speed,
                70.0,
                speed / 70,
                hour,
                f"FRC{road_class}",
                *trailing_avgs,
                label,
            )
        )
    return stage(make_df(spark, TRAINING_SCHEMA, records).coalesce(2), "rows")


@pytest.fixture(scope="module")
def model(rows):
    return DelayModel.fit(rows.filter("frc <> 'FRC0'"), DEEP_BOOSTING)


def test_vectorized_scoring_matches_pipeline_transform(model, rows):
    scored = model.score(rows)
    assert "ArrowEvalPython" in get_final_plan(scored)
    assert model.pipeline.stages[-1].trees[0].numNodes > 2 * 32
    assert_same_rows(scored, model.pipeline.transform(rows).select(scored.columns))


def test_permutation_importance_scores_all_rows_without_explode(model, rows):
    report = evaluation.permutation_importance(model, rows)
    assert "explode" not in get_final_plan(report)
    keyed_df = rows.withColumn("draw", F.rand(SEED))
    window = Window.orderBy("draw")
    errors = []
    for name in ("point", *(name.removesuffix("_index") for name in INPUTS)):
        permuted = keyed_df.withColumn(
            name, F.coalesce(F.lead(name).over(window), F.first(name).over(window))
        )
        errors.append(
            model.pipeline.transform(permuted).agg(rmse("prediction", LABEL)).first()[0]
        )
    expected = [
        (name, 1500, errors[0], error, error / errors[0])
        for name, error in zip(INPUTS, errors[1:])
    ]
    assert_same_rows(report.drop("feature_no"), expected)


def test_rmse_per_ensemble_size_matches_mllib(model, rows):
    examples = model.pipeline.transform(rows).withColumn(delay.WEIGHT, F.lit(1))
    mse_by_iteration = model.pipeline.stages[-1].evaluateEachIteration(
        examples, "squared"
    )
    assert [error**2 for error in model.errors_by_size(rows)] == pytest.approx(
        list(mse_by_iteration), rel=1e-9
    )


def test_tuning_aggregates_each_fold_once_for_all_depths(rows, path, monkeypatch):
    def spy_laid_out(cells, original=delay.laid_out):
        calls.append(cells)
        return original(cells)

    calls, cutoff = [], utc_time(1000)
    monkeypatch.setattr(delay, "laid_out", spy_laid_out)
    trials = evaluation.tune(
        rows, [cutoff], path("best.json"), depths=(1, 2), tree_counts=(1,)
    )
    assert len(calls) == 1
    expected = DelayModel.fit(
        evaluation.before(rows, cutoff), BoostingParams(1, 2)
    ).errors_by_size(evaluation.filter_since(rows, cutoff))
    assert_same_rows(trials.filter("max_depth = 2").select("rmse"), zip(expected))
