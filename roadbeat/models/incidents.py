"""Distinguish crashes and other sudden incidents from recurring rush-hour congestion.

Labels are derived from historical data, so no incident log is needed: congestion is an incident if the point is far
slower than at the same time on other days. That baseline is not a model feature. The model uses the last 30 minutes
of a segment and its neighbours, so it also works on roads that have no history yet.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.functions.clock import period_index, period_start_from_index
from roadbeat.functions.traffic import CONGESTED_BELOW
from roadbeat.models import series
from roadbeat.models.fitting import FOREST, feature_vector, laid_out
from roadbeat.operators.joins import join_aggregate
from roadbeat.sources.storage import stage

# Congestion is labelled an incident when the speed ratio is below this fraction of its baseline.
INCIDENT_RATIO_THRESHOLD = 0.6

_SEGMENT_INPUTS = (
    *series.CALENDAR,
    "ratio",
    "swing",
    "recent_swing",
    "fall_1",
    "fall_2",
    "fall_3",
)

# Join keys per direction: (the segment's junction column, the neighbour's matching junction column).
_NEIGHBOUR_JOIN_KEYS = {
    "behind": ("from_junction", "to_junction"),
    "ahead": ("to_junction", "from_junction"),
}


def congestion_examples(
    valid_df: DataFrame, segments: DataFrame, split: datetime
) -> DataFrame:
    """Build ``features`` and the ``is_incident`` label for each congested window of an open segment.

    The label's baseline is computed from other days before ``split``. If there are none, the label is null.
    """
    endpoints_df = segments.select(
        "point", "segment_id", "from_junction", "to_junction"
    )
    windows_df = stage(
        _labelled_windows(valid_df, split).join(endpoints_df, "point"),
        "labelled-windows",
    )
    examples = windows_df.filter(F.col("ratio") < CONGESTED_BELOW)
    neighbour_features = []
    for direction, (segment_key, neighbour_key) in _NEIGHBOUR_JOIN_KEYS.items():
        junction_stats_df = windows_df.groupBy(
            F.col(neighbour_key).alias(segment_key), "window_no"
        ).agg(
            F.avg("ratio").alias(f"ratio_{direction}"),
            F.max("fall_1").alias(f"fall_{direction}"),
        )
        examples = join_aggregate(
            examples, junction_stats_df, [segment_key, "window_no"], "left"
        )
        neighbour_features += [
            F.col(f"ratio_{direction}") - F.col("ratio"),
            f"fall_{direction}",
        ]
    features = feature_vector(*_SEGMENT_INPUTS, *neighbour_features)
    return examples.select(
        "segment_id", "window_start", "ratio", "is_incident", features
    )


def detect_incidents(
    valid_df: DataFrame, segments: DataFrame, split: datetime, model_path: str
) -> DataFrame:
    """Train on the windows before ``split``, save the model, and score every congested window from then on.

    A random forest regressor on a 0/1 label estimates ``incident_probability`` and works even when the training data
    contains no incidents. ``is_flagged`` is true when the probability is at least 0.5.
    """
    examples = stage(
        congestion_examples(valid_df, segments, split), "congestion-examples"
    )
    is_train = F.col("window_start") < F.lit(split)
    train_df = (
        examples.filter(is_train)
        .select("features", F.col("is_incident").cast("double").alias("label"))
        .dropna()
    )
    model = RandomForestRegressor(**FOREST, predictionCol="incident_probability").fit(
        laid_out(train_df)
    )
    model.write().overwrite().save(model_path)
    scored_df = model.transform(examples.filter(~is_train)).drop("features")
    return scored_df.withColumn("is_flagged", F.col("incident_probability") >= 0.5)


def detection_report(scored_df: DataFrame) -> DataFrame:
    """Compute the precision and recall of ``is_flagged`` over the labelled windows."""
    true_positives = F.count_if(F.col("is_flagged") & F.col("is_incident"))
    return scored_df.filter(F.col("is_incident").isNotNull()).agg(
        F.count("*").alias("windows"),
        F.count_if("is_incident").alias("incidents"),
        F.try_divide(true_positives, F.count_if("is_flagged")).alias("precision"),
        F.try_divide(true_positives, F.count_if("is_incident")).alias("recall"),
    )


def _labelled_windows(valid_df: DataFrame, split: datetime) -> DataFrame:
    ratio = F.col("ratio")
    train_ratio = F.when(F.col("window_start") < F.lit(split), ratio)
    seasonal_window = Window.partitionBy("point", *series.CALENDAR)
    baseline_ratio = F.try_divide(
        F.sum(train_ratio).over(seasonal_window) - F.zeroifnull(train_ratio),
        F.count(train_ratio).over(seasonal_window)
        - train_ratio.isNotNull().cast("int"),
    )
    return (
        valid_df.filter(~F.col("road_closure"))
        .groupBy("point", period_index("event_time").alias("window_no"))
        .agg(
            F.avg("congestion_ratio").alias("ratio"),
            (F.max("congestion_ratio") - F.min("congestion_ratio")).alias("swing"),
        )
        .transform(series.with_calendar)
        .withColumn("window_start", period_start_from_index(F.col("window_no")))
        .withColumns(
            {
                "is_incident": ratio < INCIDENT_RATIO_THRESHOLD * baseline_ratio,
                "recent_swing": series.rolling_mean("swing", 4),
                **{
                    f"fall_{lag}": series.value_at_offset("ratio", -lag) - ratio
                    for lag in (1, 2, 3)
                },
            }
        )
    )
