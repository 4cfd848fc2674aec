"""Tests for the delay model. Boosting runs five Spark jobs per tree, so these tests use small ensembles."""

from __future__ import annotations

import math
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import functions as F

from roadbeat.errors import TooFewRowsError
from roadbeat.models import delay, evaluation
from roadbeat.models.delay import INPUTS, LABEL, BoostingParams, DelayModel
from roadbeat.models.fitting import error_report, rmse
from roadbeat.models.road_classes import RoadClassIndex
from roadbeat.models.serving import promote_if_better
from roadbeat.operators.cleaning import FEATURE_PROFILE
from roadbeat.operators.messages import parse_records
from roadbeat.operators.trailing import with_trailing_features
from roadbeat.plans import context, models
from roadbeat.plans.context import HOLDOUT_START
from roadbeat.sources import schemas, tables
from roadbeat.sources.sinks import FolderSink
from roadbeat.streaming import scoring
from roadbeat.streaming.running import BACKLOG
from tests.comparison import assert_same_rows, collect_tuples, run_sql
from tests.rows import make_df, make_reading

SMALL_BOOSTING = BoostingParams(trees=5)
STUMP_BOOSTING = BoostingParams(trees=1, max_depth=1)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("delay-model")


@pytest.fixture(scope="module")
def rows(spark, medium_dir, folder):
    return delay.write_training_table(
        tables.READINGS.read(spark, medium_dir), str(folder / "training")
    )


@pytest.fixture(scope="module")
def model(spark, rows, folder):
    return delay.train(
        spark, str(folder / "training"), str(folder / "model"), SMALL_BOOSTING
    )


@pytest.fixture(scope="module")
def stump(rows):
    return DelayModel.fit(rows, STUMP_BOOSTING)


def test_default_boosting_params():
    assert BoostingParams() == BoostingParams(
        trees=100, max_depth=5, step_size=0.1, bins=32
    )


def test_ensemble_matches_params_and_feature_order(model):
    *_, assembler, ensemble = model.pipeline.stages
    assert [name.removesuffix("_bin") for name in assembler.getInputCols()] == list(
        INPUTS
    )
    assert [tree.depth for tree in ensemble.trees] == [5] * SMALL_BOOSTING.trees
    assert ensemble.treeWeights[1:] == [0.1] * (SMALL_BOOSTING.trees - 1)
    assert " in {" not in ensemble.toDebugString


def test_fit_on_weighted_cells_matches_fit_on_unaggregated_rows(model, rows):
    indexer, binning, assembler, _ = model.pipeline.stages
    binned = binning.transform(indexer.transform(rows))
    without_metadata = binned.select(
        *((F.col(name) + 0).alias(name) for name in assembler.getInputCols()), LABEL
    )
    examples = assembler.transform(without_metadata).withColumn(delay.WEIGHT, F.lit(1))
    expected = (
        SMALL_BOOSTING.regressor()
        .fit(examples)
        .transform(examples)
        .agg(rmse("prediction", LABEL))
        .first()[0]
    )
    assert model.score(rows).agg(rmse("prediction", LABEL)).first()[0] == pytest.approx(
        expected, rel=0.01
    )


def test_binning_preserves_accuracy_of_gbt_on_raw_features(rows):
    params = BoostingParams(trees=15)
    examples = VectorAssembler(inputCols=INPUTS, outputCol="features").transform(
        RoadClassIndex.fit(rows).apply(rows)
    )
    reference = GBTRegressor(
        labelCol=LABEL, maxIter=params.trees, maxDepth=5, stepSize=0.1, seed=1
    ).fit(examples)
    binned_rmse, reference_rmse = (
        scored.agg(rmse("prediction", LABEL)).first()[0]
        for scored in (
            DelayModel.fit(rows, params).score(rows),
            reference.transform(examples),
        )
    )
    assert binned_rmse <= 1.02 * reference_rmse


def test_saved_model_scores_as_mllib_pipeline(model, rows, folder):
    scored = PipelineModel.load(str(folder / "model")).transform(rows)
    assert_same_rows(
        scored.select("reading_id", "prediction"),
        model.score(rows).select("reading_id", "prediction"),
    )


def test_rmse_is_at_most_half_of_label_stddev(model, rows):
    model_rmse, label_stddev = (
        model.score(rows).agg(rmse("prediction", LABEL), F.stddev_pop(LABEL)).first()
    )
    assert model_rmse <= 0.5 * label_stddev
    assert model.errors_by_size(rows)[-1] == pytest.approx(model_rmse)


def test_save_overwrites_existing_model_and_preserves_predictions(
    spark, model, stump, rows, path
):
    stump.save(spark, path("model"))
    old_model = DelayModel.load(spark, path("model"))
    model.save(spark, path("model"))
    scored = old_model.score(
        model.score(DelayModel.load(spark, path("model")).score(rows, "reloaded")),
        "older",
    )
    mismatches = scored.agg(
        *(
            F.count_if(F.col(name) != F.col("prediction"))
            for name in ("reloaded", "older")
        )
    ).first()
    assert mismatches[0] == 0 < mismatches[1]


def test_scoring_handles_unseen_values_and_skips_incomplete_rows(spark, model):
    inputs = dict.fromkeys(INPUTS, 1) | {"frc": "FRC2"}
    overrides = [
        {"frc": "NEW"},
        {"current_speed": 1e300},
        {"hour": None},
        {"congestion_ratio": math.inf},
    ]
    unlabelled = [
        {**inputs, **override, "reading_id": reading_id}
        for reading_id, override in enumerate(overrides)
    ]
    scored = model.score(
        make_df(spark, delay.TRAINING_SCHEMA, unlabelled).drop(LABEL)
    ).collect()
    assert (
        sorted(row.reading_id for row in scored if math.isfinite(row.prediction))
        == [0, 1]
        and len(scored) == 2
    )
    all_rows = model.score_all(
        make_df(spark, delay.TRAINING_SCHEMA, unlabelled)
    ).select("reading_id", "prediction")
    assert_same_rows(
        all_rows,
        [*((row.reading_id, row.prediction) for row in scored), (2, None), (3, None)],
    )


def test_fit_raises_without_complete_rows(spark):
    with pytest.raises(TooFewRowsError):
        DelayModel.fit(make_df(spark, delay.TRAINING_SCHEMA, [{"reading_id": 1}]))


def test_road_classes_are_indexed_in_code_point_order(spark):
    known = ["", "A", "a", "Ａ", "\U0001f697"]
    index = RoadClassIndex.fit(make_df(spark, "frc string", zip(reversed(known * 2))))
    classes = [*known, "B"]
    assert_same_rows(
        index.apply(make_df(spark, "frc string", zip(classes))),
        zip(classes, map(float, range(6))),
    )


def test_with_hour_uses_given_time_zone(spark):
    readings = make_df(spark, schemas.READINGS, [make_reading(1, 3 * 60)])
    assert [
        delay.with_hour(readings, zone).first().hour
        for zone in ("UTC", "America/New_York")
    ] == [3, 22]


def test_file_stream_scoring_matches_batch(spark, model, rows, folder, path):
    for split_df in (
        evaluation.before(rows, HOLDOUT_START),
        evaluation.filter_since(rows, HOLDOUT_START),
    ):
        split_df.write.parquet(path("features"), "append")
        stream_args = path("features"), FolderSink(path("output")), path("checkpoint")
        scoring.start_feature_scoring(
            spark, str(folder / "model"), *stream_args, trigger=BACKLOG
        ).awaitTermination()
    streamed = spark.read.parquet(path("output"))
    assert_same_rows(streamed, model.score(rows).select(*streamed.columns))


def test_message_stream_scoring_matches_batch(spark, model, odd_dir, folder, path):
    log = context.message_log(odd_dir)
    paths = path("output"), path("checkpoint")
    streamed = scoring.start_message_scoring(
        spark, str(folder / "model"), log, *paths, trigger=BACKLOG
    ).finish()
    batch = delay.with_hour(
        with_trailing_features(FEATURE_PROFILE.clean(parse_records(log.read(spark))))
    )
    assert streamed.count() > 500
    assert_same_rows(
        streamed, model.score(batch.dropna(subset=[LABEL])).select(*streamed.columns)
    )


def test_model_beats_mean_baseline_on_holdout(spark, medium_dir):
    scored = models.holdout_predictions(spark, medium_dir, boosting=SMALL_BOOSTING)
    is_holdout = "event_time >= '2025-03-13'"
    aggregates = (
        f"avg({LABEL}) FILTER (NOT {is_holdout}), count(*) FILTER ({is_holdout})"
    )
    expected_sql = f"SELECT {aggregates} FROM ({models.TRAINING_TABLE_SQL})"
    assert_same_rows(
        scored.groupBy("baseline").count(),
        collect_tuples(run_sql(medium_dir, expected_sql)),
    )

    report = error_report(
        scored, LABEL, ["prediction", "baseline"], by=["frc", "hour"]
    ).collect()
    (overall,) = [row for row in report if row.frc is None and row.hour is None]
    assert (
        overall.prediction_mae < overall.prediction_rmse <= 0.8 * overall.baseline_rmse
    )
    assert sum(row.rows for row in report) == 3 * overall.rows


def test_tuning_saves_candidate_with_lowest_mean_rmse(spark, rows, path):
    trials = evaluation.tune(
        rows, models.FOLD_STARTS, path("best.json"), depths=(1, 3), tree_counts=(1, 3)
    ).collect()
    fold_rmses = {}
    for trial in trials:
        fold_rmses.setdefault((trial.trees, trial.max_depth), []).append(trial.rmse)
    best = min(fold_rmses, key=lambda candidate: fmean(fold_rmses[candidate]))
    fold_sizes = {trial.fold: (trial.train_rows, trial.test_rows) for trial in trials}

    assert len(trials) == 8 and all(
        trial.rmse < trial.baseline_rmse for trial in trials
    )
    assert [(trial.trees, trial.max_depth) for trial in trials if trial.is_best] == [
        best,
        best,
    ]
    assert sum(fold_sizes[1]) == fold_sizes[2][0] and sum(fold_sizes[2]) == rows.count()
    assert evaluation.load_settings(spark, path("best.json")) == BoostingParams(*best)


def test_permutation_importance_reflects_only_used_features(model, stump, rows):
    importance = {
        row.feature_name: row.importance
        for row in evaluation.permutation_importance(model, rows).collect()
    }
    assert list(importance) == list(INPUTS)
    assert (
        min(importance["congestion_ratio"], importance["avg_delay_last10min"])
        > importance["hour"]
    )

    *unused, used = sorted(
        row.importance
        for row in evaluation.permutation_importance(stump, rows).collect()
    )
    assert unused == pytest.approx([1.0] * 6) and used > 1.1


def test_promotes_only_better_model_and_survives_failed_save(
    spark, model, stump, rows, path, monkeypatch
):
    def count_served_trees() -> int:
        return DelayModel.load(spark, path("served")).pipeline.stages[-1].getNumTrees

    stump.save(spark, path("served"))
    assert not promote_if_better(stump, path("served"), rows)
    # With the GBT writer removed, the save fails after the other pipeline stages have been written.
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(GBTRegressionModel, "write", None)
        model.save(spark, path("served"))
    assert count_served_trees() == STUMP_BOOSTING.trees
    assert promote_if_better(model, path("served"), rows)
    assert count_served_trees() == SMALL_BOOSTING.trees


def test_train_overwrites_served_model_and_keeps_training_table_time_zone(
    spark, model, path
):
    model.save(spark, path("served"))
    readings = make_df(spark, schemas.READINGS, [make_reading(i, i) for i in range(3)])
    delay.write_training_table(readings, path("training"), "America/New_York")
    delay.train(spark, path("training"), path("served"), STUMP_BOOSTING)
    served = DelayModel.load(spark, path("served"))
    assert (served.pipeline.stages[-1].getNumTrees, served.zone) == (
        STUMP_BOOSTING.trees,
        "America/New_York",
    )


def test_refresh_serves_model_with_lower_rmse(spark, odd_dir):
    scored = models.refreshed_predictions(spark, odd_dir, boosting=STUMP_BOOSTING)
    old_rmse, new_rmse = scored.agg(
        rmse("old_prediction", LABEL), rmse("new_prediction", LABEL)
    ).first()
    best_col = "new_prediction" if new_rmse < old_rmse else "old_prediction"
    outcomes = scored.select(
        "promoted", F.col("served_prediction") == F.col(best_col)
    ).distinct()
    assert_same_rows(outcomes, [(new_rmse < old_rmse, True)])
