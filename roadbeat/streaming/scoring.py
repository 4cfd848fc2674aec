"""Streaming delay predictions from a saved model, which is loaded once at job startup."""

from __future__ import annotations

import posixpath
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadbeat.models.delay import LABEL, TRAINING_SCHEMA, DelayModel, with_hour
from roadbeat.sources.message_log import MessageLog
from roadbeat.sources.schemas import LOG_POSITION
from roadbeat.sources.sinks import Sink
from roadbeat.sources.tables import stream_parquet
from roadbeat.streaming.history import HISTORY_TRIGGER, start_trailing_features
from roadbeat.streaming.ordered import OrderedQuery
from roadbeat.streaming.running import (
    DEFAULT_LATENESS,
    ZERO_INTERVAL_TRIGGER,
    Trigger,
    start,
)

# A message's log position and its model features.
LIVE_FEATURES_SCHEMA = (
    "topic string, partition_id int, msg_offset bigint, point string, event_time timestamp, current_speed double, "
    "free_flow_speed double, congestion_ratio double, hour int, frc string, avg_speed_last10min double, "
    "avg_delay_last10min double"
)
_NON_FEATURE_COLUMNS = ("traffic_condition",)


def start_feature_scoring(
    spark: SparkSession,
    model_path: str,
    features_path: str,
    sink: Sink,
    checkpoint: str | None = None,
    *,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Score the files of a training table as they arrive, ignoring the label column."""
    features = stream_parquet(spark, features_path, TRAINING_SCHEMA).drop(LABEL)
    scored = DelayModel.load(spark, model_path).score(features)
    return start(
        scored.select("reading_id", "point", "event_time", "prediction"),
        sink,
        checkpoint,
        trigger,
    )


def start_message_scoring(
    spark: SparkSession,
    model_path: str,
    log: MessageLog,
    output_path: str,
    checkpoint: str,
    *,
    lateness: timedelta = DEFAULT_LATENESS,
    trigger: Trigger = HISTORY_TRIGGER,
) -> OrderedQuery:
    """Parse and clean live messages, add trailing features, and append the predicted and observed delay."""
    model = DelayModel.load(spark, model_path)

    def score(df: DataFrame) -> DataFrame:
        scored = model.score(with_hour(df, model.zone).filter(F.col(LABEL).isNotNull()))
        return scored.select(*LOG_POSITION, "point", "event_time", LABEL, "prediction")

    return start_trailing_features(
        spark,
        log,
        output_path,
        checkpoint,
        then=score,
        without=_NON_FEATURE_COLUMNS,
        lateness=lateness,
        trigger=trigger,
    )


def start_feature_writer(
    spark: SparkSession,
    log: MessageLog,
    output_path: str,
    checkpoint: str,
    *,
    lateness: timedelta = DEFAULT_LATENESS,
    trigger: Trigger = HISTORY_TRIGGER,
) -> OrderedQuery:
    """Append each cleaned message's model features to a folder that :func:`start_folder_scoring` can stream from."""

    def select_features(df: DataFrame) -> DataFrame:
        return with_hour(df).select(
            *(column_ddl.split()[0] for column_ddl in LIVE_FEATURES_SCHEMA.split(","))
        )

    return start_trailing_features(
        spark,
        log,
        output_path,
        checkpoint,
        then=select_features,
        without=_NON_FEATURE_COLUMNS,
        lateness=lateness,
        trigger=trigger,
    )


def start_folder_scoring(
    spark: SparkSession,
    model_path: str,
    features_path: str,
    sink: Sink,
    checkpoint: str | None = None,
    *,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Score every row appended by :func:`start_feature_writer`.

    The two jobs can start in either order. Rows with a missing feature get a null prediction.
    """
    model = DelayModel.load(spark, model_path)
    # Use a glob because it is allowed to match nothing yet, whereas a plain folder path must already exist.
    features = stream_parquet(
        spark, posixpath.join(features_path, "step=*"), LIVE_FEATURES_SCHEMA
    )
    return start(
        model.score_all(with_hour(features, model.zone)), sink, checkpoint, trigger
    )
