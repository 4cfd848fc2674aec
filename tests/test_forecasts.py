"""Tests for forecasting, clustering and incident detection. Predictions are evaluated on holdout days."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from roadbeat.analytics.speeds import DAY_PART_COLUMNS
from roadbeat.models import forecast, incidents, patterns
from roadbeat.models.fitting import error_report
from roadbeat.operators.cleaning import FEATURE_PROFILE
from roadbeat.operators.validation import valid_readings
from roadbeat.operators.windows import window_features
from roadbeat.plans import context, models
from roadbeat.plans.context import HOLDOUT_START
from roadbeat.sources import schemas, tables
from tests.comparison import assert_matches_sql, assert_same_rows, collect_tuples
from tests.rows import utc_time, make_df, make_reading, make_segment

MINUTES_PER_DAY = 24 * 60


def test_delay_forecast_beats_persistence_and_mean_baselines(spark, medium_dir, path):
    features = window_features(context.feature_readings(spark, medium_dir))
    forecasts = forecast.forecast_delays(features, HOLDOUT_START, path("model"))
    assert_matches_sql(
        forecasts.drop("forecast_delay", "mean_delay"),
        medium_dir,
        models.DELAY_EXAMPLES_SQL,
    )
    errors = error_report(
        forecasts, "actual_delay", ["forecast_delay", "current_delay", "mean_delay"]
    ).first()
    assert errors.forecast_delay_rmse < min(
        errors.current_delay_rmse, errors.mean_delay_rmse
    )


def test_level_forecast_is_no_worse_than_persistence_baseline(spark, medium_dir, path):
    forecasts = forecast.forecast_levels(
        context.valid(spark, medium_dir), HOLDOUT_START, path("model")
    )
    assert_matches_sql(
        forecasts.drop("predicted_level"), medium_dir, models.LEVEL_EXAMPLES_SQL
    )
    predictions = F.col("predicted_level"), F.col("current_level"), F.lit("FREE_FLOW")
    accuracies = (
        F.avg((prediction == F.col("actual_level")).cast("int"))
        for prediction in predictions
    )
    model_accuracy, persistence_accuracy, majority_accuracy = forecasts.agg(
        *accuracies
    ).first()
    assert (
        model_accuracy > majority_accuracy
        and model_accuracy >= persistence_accuracy - 0.01
    )
    assert (
        forecast.confusion_counts(forecasts).agg(F.sum("windows")).first()[0]
        == forecasts.count()
    )
    assert RandomForestClassificationModel.load(path("model")).numClasses == 4


@pytest.mark.parametrize(
    "examples",
    [
        lambda readings: forecast.delay_examples(
            window_features(FEATURE_PROFILE.clean(readings))
        ),
        lambda readings: forecast.level_examples(valid_readings(readings)),
    ],
    ids=["delay", "level"],
)
def test_features_do_not_leak_future_data(spark, odd_dir, examples):
    cutoff = HOLDOUT_START + timedelta(hours=8)
    readings = tables.READINGS.read(spark, odd_dir)

    def perturb_future(name: str):
        should_perturb = (F.col("event_time") >= F.lit(cutoff)) & F.col(name).between(
            1, 1000
        )
        return F.when(should_perturb, F.col(name) + 7).otherwise(F.col(name))

    def collect_past_features(df) -> list[tuple]:
        past_df = examples(df).where(F.col("window_start") < F.lit(cutoff))
        return collect_tuples(
            past_df.select("point", "window_start", vector_to_array("features"))
        )

    perturbed = readings.withColumns(
        {
            name: perturb_future(name)
            for name in ("current_speed", "current_travel_time")
        }
    )
    expected = collect_past_features(readings)
    assert expected and np.isfinite([row[2] for row in expected]).all()
    assert_same_rows(collect_past_features(perturbed), expected)


def test_four_clusters_explain_daily_profile_variance(spark, medium_dir):
    clustered = models.day_shape_clusters(spark, medium_dir)
    assert_matches_sql(clustered.drop("cluster_no"), medium_dir, models.DAY_SHAPES_SQL)
    points = clustered.toArrow().to_pandas()
    profiles = points[list(DAY_PART_COLUMNS)]
    within_cluster_sse = (
        ((profiles - profiles.groupby(points.cluster_no).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(points.cluster_no) == {0, 1, 2, 3}
    assert (
        within_cluster_sse
        <= 0.55 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("ratios", [[], [0.5, 0.5], [0.5, 0.9, 0.5]])
def test_cluster_count_is_capped_at_distinct_profile_count(spark, path, ratios):
    schema = ", ".join(
        ["point string", *(f"{part} double" for part in DAY_PART_COLUMNS)]
    )
    profiles = make_df(
        spark, schema, [(str(i), ratio, 1.0, 1.0) for i, ratio in enumerate(ratios)]
    )
    assignments = collect_tuples(
        patterns.cluster_day_shapes(profiles, path("centres")).select(
            "morning_ratio", "cluster_no"
        )
    )
    assert len(assignments) == len(ratios)
    assert (
        len(set(assignments))
        == len(set(ratios))
        == spark.read.parquet(path("centres")).count()
    )


def test_distinguishes_synthetic_crashes_from_rush_hour(spark, path):
    rng = Random(2)
    segments = [make_segment(i, i, i + 1) for i in range(12)]
    rows, crashes = [], set()
    for segment in segments:
        for day in (0, 1, 2, 3, 4, 7, 8, 9, 10, 11):
            crash_window = rng.choice([3, 4, 19, 20]) if rng.random() < 0.3 else None
            for window in range(24):
                minute = day * MINUTES_PER_DAY + 6 * 60 + 10 * window
                speed = min(100.0, 40 + 10 * abs(window - 12) + rng.uniform(-3, 3))
                if window == crash_window:
                    speed = rng.uniform(25, 45)
                    crashes.add(
                        (segment["segment_id"], utc_time(minute).replace(tzinfo=None))
                    )
                rows.append(
                    make_reading(
                        len(rows), minute, point=segment["point"], current_speed=speed
                    )
                )

    valid = valid_readings(make_df(spark, schemas.READINGS, rows))
    scored = incidents.detect_incidents(
        valid, make_df(spark, schemas.SEGMENTS, segments), HOLDOUT_START, path("model")
    )
    holdout_crashes = [
        crash for crash in crashes if crash[1] >= HOLDOUT_START.replace(tzinfo=None)
    ]
    assert scored.count() > 5 * len(holdout_crashes) > 0
    assert_same_rows(
        scored.where("is_flagged").select("segment_id", "window_start"), holdout_crashes
    )


def test_incident_detection_beats_random_baseline(spark, medium_dir):
    report = incidents.detection_report(
        models.detected_incidents(spark, medium_dir)
    ).first()
    assert report.precision > 2 * report.incidents / report.windows
    assert report.recall > 0.5
