"""Per-point forecasts of the delay 30 minutes ahead and the congestion level in the next window.

Features use only the calendar and the current and earlier windows. Models are trained on examples whose outcome
precedes a split time, and forecast the examples from that time on.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.functions.clock import (
    WINDOW,
    period_index,
    add_duration,
    period_start_from_index,
)
from roadbeat.functions.traffic import CONGESTION_LEVELS, congestion_level
from roadbeat.models import series
from roadbeat.models.fitting import FOREST, feature_vector, laid_out
from roadbeat.sources.storage import stage

DELAY_HORIZON_WINDOWS = 3


def delay_examples(
    features_df: DataFrame, horizon: int = DELAY_HORIZON_WINDOWS
) -> DataFrame:
    """Build each window's ``current_delay``, ``features`` and future ``actual_delay`` from the feature table."""
    delay = F.col("current_delay")
    windows_df = (
        features_df.filter(F.col("avg_delay_10min").isNotNull())
        .withColumns(
            {
                "window_no": period_index("window_start"),
                "current_delay": F.col("avg_delay_10min"),
            }
        )
        .transform(series.with_calendar)
        .withColumn("usual_delay", series.seasonal_mean("current_delay"))
    )
    # The seasonal mean at the forecast horizon uses only earlier days, so it does not leak future data.
    seasonal_at_horizon = series.value_at_offset("usual_delay", horizon)
    features = feature_vector(
        *series.CALENDAR,
        delay,
        "avg_congestion_10min",
        F.col("max_speed_10min") - F.col("min_speed_10min"),
        delay - series.value_at_offset("current_delay", -1),
        delay - series.rolling_mean("current_delay", 4),
        delay - series.expanding_mean("current_delay"),
        delay - F.col("usual_delay"),
        seasonal_at_horizon - delay,
        seasonal_at_horizon - F.col("usual_delay"),
    )
    actual = series.value_at_offset("current_delay", horizon).alias("actual_delay")
    return windows_df.select("point", "window_start", delay, actual, features).filter(
        F.col("actual_delay").isNotNull()
    )


def forecast_delays(
    features_df: DataFrame,
    split: datetime,
    model_path: str,
    horizon: int = DELAY_HORIZON_WINDOWS,
) -> DataFrame:
    """Fit and save a random forest, then add its ``forecast_delay`` to the examples from ``split`` on.

    The model predicts the change in delay, so without a signal the forecast falls back to the current value.
    ``mean_delay``, the mean outcome of the training examples, is included as a baseline.
    """
    train_df, test_df = _train_test_split(
        delay_examples(features_df, horizon), split, horizon
    )
    delay_change = (F.col("actual_delay") - F.col("current_delay")).alias("label")
    model = RandomForestRegressor(**FOREST).fit(
        laid_out(train_df.select("features", delay_change))
    )
    model.write().overwrite().save(model_path)
    forecast = (F.col("current_delay") + F.col("prediction")).alias("forecast_delay")
    baseline = F.lit(train_df.agg(F.avg("actual_delay")).first()[0]).alias("mean_delay")
    return model.transform(test_df).select(
        *test_df.drop("features").columns, forecast, baseline
    )


def level_examples(valid_df: DataFrame) -> DataFrame:
    """Build each window's ``current_level`` and ``features``, with the next window's level as ``actual_level``."""
    ratio = F.col("ratio")
    last_ratio = F.col("last_ratio")
    windows_df = (
        valid_df.groupBy("point", period_index("event_time").alias("window_no"))
        .agg(
            (F.sum("current_speed") / F.sum("free_flow_speed")).alias("ratio"),
            F.max_by("congestion_ratio", F.struct("event_time", "reading_id")).alias(
                "last_ratio"
            ),
        )
        .transform(series.with_calendar)
        .withColumns(
            {
                "current_level": congestion_level(ratio),
                "usual_ratio": series.seasonal_mean("ratio"),
            }
        )
    )
    next_seasonal_ratio = series.value_at_offset("usual_ratio", 1)
    seasonal_change = F.zeroifnull(next_seasonal_ratio - F.col("usual_ratio"))
    trend = F.zeroifnull(ratio - series.value_at_offset("ratio", -1))
    features = feature_vector(
        *series.CALENDAR,
        _level_index("current_level"),
        ratio,
        last_ratio,
        ratio + seasonal_change,
        (ratio + last_ratio + seasonal_change + trend) / 2,
        trend,
        seasonal_change,
        F.coalesce(next_seasonal_ratio, ratio),
    )
    actual = series.value_at_offset("current_level", 1).alias("actual_level")
    start = period_start_from_index(F.col("window_no")).alias("window_start")
    return windows_df.select("point", start, "current_level", actual, features).filter(
        F.col("actual_level").isNotNull()
    )


def forecast_levels(valid_df: DataFrame, split: datetime, model_path: str) -> DataFrame:
    """Fit and save a random forest, then add its ``predicted_level`` to the examples from ``split`` on."""
    train_df, test_df = _train_test_split(level_examples(valid_df), split, horizon=1)
    examples = laid_out(
        train_df.select("features", _level_index("actual_level").alias("label"))
    )
    model = RandomForestClassifier(**FOREST).fit(examples)
    model.write().overwrite().save(model_path)
    predicted = F.lit(list(CONGESTION_LEVELS))[F.col("prediction").cast("int")].alias(
        "predicted_level"
    )
    return model.transform(test_df).select(*test_df.drop("features").columns, predicted)


def confusion_counts(forecasts: DataFrame) -> DataFrame:
    """Count the windows for each pair of actual and predicted level."""
    return forecasts.groupBy("actual_level", "predicted_level").agg(
        F.count("*").alias("windows")
    )


def _train_test_split(
    examples: DataFrame, split: datetime, horizon: int
) -> tuple[DataFrame, DataFrame]:
    examples = stage(examples, "forecast-examples")
    train_df = examples.filter(
        add_duration("window_start", horizon * WINDOW) < F.lit(split)
    )
    return train_df, examples.filter(F.col("window_start") >= F.lit(split))


def _level_index(level_col: str) -> Column:
    return F.array_position(F.lit(list(CONGESTION_LEVELS)), F.col(level_col)) - 1
