"""End-to-end tests for the model training plans. Small ensembles keep them fast."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from roadbeat.models import evaluation
from roadbeat.models.delay import INPUTS, LABEL, BoostingParams, filter_scorable
from roadbeat.models.fitting import rmse
from roadbeat.plans import models
from roadbeat.plans import shared_sql as sql
from tests.comparison import assert_matches_sql, collect_tuples, run_sql

SMALL_BOOSTING = BoostingParams(trees=3)
SINGLE_TREE_BOOSTING = BoostingParams(trees=1)


@pytest.mark.parametrize("plan", [models.fitted_delays, models.streamed_predictions])
def test_every_training_row_gets_a_prediction(spark, odd_dir, plan):
    scored = plan(spark, odd_dir, SINGLE_TREE_BOOSTING)
    inputs = scored.drop("prediction")
    assert_matches_sql(
        inputs,
        odd_dir,
        f"SELECT {', '.join(inputs.columns)} FROM ({models.TRAINING_TABLE_SQL})",
    )
    assert scored.filter("prediction IS NULL OR isnan(prediction)").isEmpty()


def test_message_predictions_beat_mean_baseline(spark, medium_dir):
    ((mean,),) = collect_tuples(
        run_sql(medium_dir, f"SELECT avg({LABEL}) FROM ({models.TRAINING_TABLE_SQL})")
    )
    scored = models.message_predictions(spark, medium_dir, SMALL_BOOSTING)
    model_rmse, baseline_rmse = scored.agg(
        rmse("prediction", LABEL), rmse(F.lit(mean), LABEL)
    ).first()
    assert model_rmse <= 0.8 * baseline_rmse


def test_scoring_stream_consumes_feature_writer_output(spark, odd_dir):
    scored = models.followed_folder_predictions(spark, odd_dir, SINGLE_TREE_BOOSTING)
    features = scored.drop("prediction")
    features_sql = f"SELECT *, hour(event_time)::INT AS hour FROM {sql.trailing_features_sql(sql.FEATURE_MESSAGES)}"
    assert_matches_sql(
        features, odd_dir, f"SELECT {', '.join(features.columns)} FROM ({features_sql})"
    )
    predicted = scored.filter(F.col("prediction").isNotNull())
    assert (
        filter_scorable(scored).count()
        == filter_scorable(predicted).count()
        == predicted.count()
        < scored.count()
    )


def test_tuning_reports_each_candidate_on_each_fold(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        evaluation, "tune", partial(evaluation.tune, depths=(1, 2), tree_counts=(1, 2))
    )
    trials = models.tuning_trials(spark, odd_dir).collect()
    assert (
        len({(trial.max_depth, trial.trees, trial.fold) for trial in trials})
        == len(trials)
        == 8
    )
    assert sum(trial.is_best for trial in trials) == 2


def test_importance_is_reported_for_each_feature_in_order(spark, odd_dir):
    report = models.input_importance(spark, odd_dir, SINGLE_TREE_BOOSTING)
    assert collect_tuples(report.select("feature_no", "feature_name")) == list(
        enumerate(INPUTS, start=1)
    )


@pytest.mark.parametrize(
    ("plan", "estimate", "examples"),
    [
        (models.delay_forecasts, "forecast_delay", models.DELAY_EXAMPLES_SQL),
        (models.level_forecasts, "predicted_level", models.LEVEL_EXAMPLES_SQL),
    ],
    ids=["delay", "level"],
)
def test_every_holdout_window_gets_a_forecast(spark, odd_dir, plan, estimate, examples):
    forecasts = plan(spark, odd_dir)
    assert_matches_sql(
        forecasts.filter(F.col(estimate).isNotNull()).drop(estimate), odd_dir, examples
    )
