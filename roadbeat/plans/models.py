"""Plans that train, apply and evaluate the models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.analytics.speeds import compute_day_part_ratios
from roadbeat.functions.clock import utc_midnight
from roadbeat.models import delay, drift, evaluation, forecast, incidents, patterns
from roadbeat.models.delay import INPUTS, LABEL, BoostingParams, DelayModel
from roadbeat.models.fitting import error_report
from roadbeat.models.road_classes import RoadClassIndex
from roadbeat.models.serving import promote_if_better
from roadbeat.operators.cleaning import FEATURE_PROFILE
from roadbeat.operators.concurrency import run_concurrently
from roadbeat.operators.messages import parse_records
from roadbeat.operators.windows import window_features
from roadbeat.plans import context
from roadbeat.plans import shared_sql as sql
from roadbeat.plans.context import HOLDOUT_START
from roadbeat.session import ARROW_BATCH_SETTINGS, unless_set
from roadbeat.sources import tables
from roadbeat.sources.sinks import FolderSink
from roadbeat.sources.storage import write_table
from roadbeat.streaming import scoring
from roadbeat.streaming.running import BACKLOG

FOLD_STARTS = (utc_midnight(2025, 3, 10), HOLDOUT_START)
FIRST_TRAINING_END = utc_midnight(2025, 3, 8)


def indexed_road_classes(
    spark: SparkSession, data_dir: str, split: datetime = HOLDOUT_START
) -> DataFrame:
    """Fit the road-class index on readings before ``split``, save and reload it, and apply it to all road classes."""
    (index_path,) = context.make_scratch_paths(spark, "index")
    readings = context.feature_readings(spark, data_dir)
    RoadClassIndex.fit(evaluation.before(readings, split)).save(index_path)
    index = RoadClassIndex.load(spark, index_path)
    class_counts = index.apply(
        readings.groupBy("frc").agg(F.count("*").alias("readings"))
    )
    return class_counts.select(
        "frc",
        "frc_index",
        (F.col("frc_index") < index.size).alias("is_known"),
        "readings",
    )


INDEXED_ROAD_CLASSES_SQL = f"""
SELECT frc, if(is_known, sum(is_known::INT) OVER (ORDER BY frc) - 1, sum(is_known::INT) OVER ())::DOUBLE AS frc_index,
       is_known, readings
FROM (
    SELECT frc, coalesce(min(event_time) < '2025-03-13', false) AS is_known, count(*) AS readings
    FROM {sql.FEATURE_READINGS} GROUP BY 1)
"""


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delay model's training table and return it with a feature array in model input order."""
    examples = _prepare_training_table(spark, data_dir)
    features = F.array(*(F.col(name).cast("double") for name in INPUTS)).alias(
        "features"
    )
    frc_pos = INPUTS.index("frc_index")
    indexed = RoadClassIndex.fit(examples).apply(examples)
    return indexed.select(
        "reading_id",
        "point",
        "event_time",
        *INPUTS[:frc_pos],
        "frc",
        *INPUTS[frc_pos:],
        features,
        LABEL,
    )


TRAINING_TABLE_SQL = f"""
SELECT * EXCLUDE (delay_seconds),
       [current_speed, free_flow_speed, congestion_ratio, hour, frc_index, avg_speed_last10min, avg_delay_last10min]
           AS features, delay_seconds
FROM (
    SELECT reading_id, point, event_time, current_speed, free_flow_speed, congestion_ratio,
           hour(event_time)::INT AS hour, frc, (dense_rank() OVER (ORDER BY frc) - 1)::DOUBLE AS frc_index,
           avg_speed_last10min, avg_delay_last10min, delay_seconds
    FROM {sql.trailing_features_sql(sql.FEATURE_READINGS)}
    WHERE isfinite(current_speed) AND isfinite(free_flow_speed) AND isfinite(congestion_ratio)
      AND isfinite(avg_speed_last10min) AND isfinite(avg_delay_last10min) AND delay_seconds IS NOT NULL)
"""


def fitted_delays(
    spark: SparkSession, data_dir: str, boosting: BoostingParams = BoostingParams()
) -> DataFrame:
    """Train, save and reload the delay model, and return its prediction for every training row."""
    training_path, model_path = _train(spark, data_dir, boosting)
    scored = DelayModel.load(spark, model_path).score(
        delay.read_training_table(spark, training_path)
    )
    return scored.select("reading_id", "point", "event_time", LABEL, "prediction")


def streamed_predictions(
    spark: SparkSession, data_dir: str, boosting: BoostingParams = BoostingParams()
) -> DataFrame:
    """Train and save the delay model, then score the training table as a file stream."""
    training_path, model_path = _train(spark, data_dir, boosting)
    return context.run_backlog(
        spark, scoring.start_feature_scoring, model_path, training_path
    )


def message_predictions(
    spark: SparkSession, data_dir: str, boosting: BoostingParams = BoostingParams()
) -> DataFrame:
    """Train the delay model on the archive, then score all available messages in the live log."""
    _, model_path = _train(spark, data_dir, boosting)
    log = context.message_log(data_dir)
    paths = context.make_scratch_paths(spark, "output", "checkpoint")
    return scoring.start_message_scoring(
        spark, model_path, log, *paths, trigger=BACKLOG
    ).finish()


def followed_folder_predictions(
    spark: SparkSession, data_dir: str, boosting: BoostingParams = BoostingParams()
) -> DataFrame:
    """Run the feature writer and the scorer concurrently, sharing only a directory, until all input is processed."""
    _, model_path = _train(spark, data_dir, boosting)
    features_path, output_path, writer_checkpoint, scorer_checkpoint = (
        context.make_scratch_paths(spark, "features", "output", "writer", "scorer")
    )
    scoring_query = scoring.start_folder_scoring(
        spark, model_path, features_path, FolderSink(output_path), scorer_checkpoint
    )
    try:
        scoring.start_feature_writer(
            spark,
            context.message_log(data_dir),
            features_path,
            writer_checkpoint,
            trigger=BACKLOG,
        ).finish()
        scoring_query.processAllAvailable()
    finally:
        scoring_query.stop()
    return spark.read.parquet(output_path)


def holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    split: datetime = HOLDOUT_START,
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Score the holdout set and write error metrics overall, by road class and by hour."""
    scored_path, report_path = context.make_scratch_paths(spark, "scored", "errors")
    scored = evaluation.score_holdout(
        _prepare_training_table(spark, data_dir), split, boosting
    )
    with unless_set(spark, ARROW_BATCH_SETTINGS):
        scored = write_table(
            scored.select("reading_id", "frc", "hour", LABEL, "baseline", "prediction"),
            scored_path,
        )
    write_table(
        error_report(scored, LABEL, ["prediction", "baseline"], by=["frc", "hour"]),
        report_path,
    )
    return scored


def tuning_trials(
    spark: SparkSession, data_dir: str, fold_starts: Sequence[datetime] = FOLD_STARTS
) -> DataFrame:
    """Backtest tree depths and tree counts on time-ordered folds and save the best hyperparameters."""
    return evaluation.tune(
        _prepare_training_table(spark, data_dir),
        fold_starts,
        *context.make_scratch_paths(spark, "settings.json"),
    )


def input_importance(
    spark: SparkSession, data_dir: str, boosting: BoostingParams = BoostingParams()
) -> DataFrame:
    """Compute the permutation importance of each feature of the delay model."""
    examples = _prepare_training_table(spark, data_dir)
    return evaluation.permutation_importance(
        DelayModel.fit(examples, boosting), examples
    )


def refreshed_predictions(
    spark: SparkSession,
    data_dir: str,
    old_until: datetime = FIRST_TRAINING_END,
    new_until: datetime = HOLDOUT_START,
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Run a champion/challenger promotion and score the holdout set with the old, retrained and served models."""
    examples = _prepare_training_table(spark, data_dir)
    fit_args = [
        (evaluation.before(examples, cutoff), boosting)
        for cutoff in (old_until, new_until)
    ]
    champion, challenger = run_concurrently(spark, DelayModel.fit, fit_args)
    holdout = evaluation.filter_since(examples, new_until)
    (model_path,) = context.make_scratch_paths(spark, "served")
    champion.save(spark, model_path)
    promoted = promote_if_better(challenger, model_path, holdout)
    models_by_column = {
        "old_prediction": champion,
        "new_prediction": challenger,
        "served_prediction": DelayModel.load(spark, model_path),
    }
    for prediction_col, model in models_by_column.items():
        holdout = model.score(holdout, prediction_col)
    return holdout.select(
        "reading_id", LABEL, *models_by_column, F.lit(promoted).alias("promoted")
    )


def delay_forecasts(
    spark: SparkSession, data_dir: str, split: datetime = HOLDOUT_START
) -> DataFrame:
    """Forecast each point's delay 30 minutes ahead and write error metrics for the model and two baselines."""
    model_path, report_path = context.make_scratch_paths(spark, "model", "errors")
    forecasts = forecast.forecast_delays(
        window_features(context.feature_readings(spark, data_dir)), split, model_path
    )
    write_table(
        error_report(
            forecasts, "actual_delay", ["forecast_delay", "current_delay", "mean_delay"]
        ),
        report_path,
    )
    return forecasts.drop("mean_delay")


DELAY_EXAMPLES_SQL = f"""
WITH windows AS (SELECT * FROM {sql.window_features_sql(sql.FEATURE_READINGS)} WHERE avg_delay_10min IS NOT NULL)
SELECT point, own.window_start, own.avg_delay_10min AS current_delay, later.avg_delay_10min AS actual_delay
FROM windows own JOIN windows later USING (point)
WHERE later.window_start = own.window_start + INTERVAL 30 MINUTE AND own.window_start >= '2025-03-13'
"""


def level_forecasts(
    spark: SparkSession, data_dir: str, split: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict each point's next congestion level and write the confusion matrix."""
    model_path, report_path = context.make_scratch_paths(spark, "model", "confusion")
    forecasts = forecast.forecast_levels(
        context.valid(spark, data_dir), split, model_path
    )
    write_table(forecast.confusion_counts(forecasts), report_path)
    return forecasts


LEVEL_EXAMPLES_SQL = f"""
WITH windows AS (
    SELECT *, {sql.THRESHOLD_LABEL} AS level FROM (
        SELECT point, window_start, sum(current_speed) / sum(free_flow_speed) AS congestion_ratio, false AS road_closure
        FROM {sql.VALID_READINGS} GROUP BY 1, 2))
SELECT point, own.window_start, own.level AS current_level, later.level AS actual_level
FROM windows own JOIN windows later USING (point)
WHERE later.window_start = own.window_start + INTERVAL 10 MINUTE AND own.window_start >= '2025-03-13'
"""


def day_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster points by their weekday congestion profile and save the centroids."""
    day_part_ratios = compute_day_part_ratios(context.valid(spark, data_dir))
    return patterns.cluster_day_shapes(
        day_part_ratios, *context.make_scratch_paths(spark, "centres")
    )


DAY_SHAPES_SQL = f"""
SELECT point, coalesce(avg(ratio) FILTER (hour IN (6, 7, 8, 9)), avg(ratio)) AS morning_ratio,
       coalesce(avg(ratio) FILTER (hour IN (16, 17, 18, 19)), avg(ratio)) AS evening_ratio,
       coalesce(avg(ratio) FILTER (hour NOT IN (6, 7, 8, 9, 16, 17, 18, 19)), avg(ratio)) AS other_ratio
FROM (SELECT *, congestion_ratio AS ratio FROM {sql.VALID_READINGS} WHERE NOT is_weekend AND NOT closed) GROUP BY 1
"""


def detected_incidents(
    spark: SparkSession, data_dir: str, split: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict whether each congested window in the holdout set is an incident, and write precision and recall."""
    model_path, report_path = context.make_scratch_paths(spark, "model", "quality")
    segments = tables.SEGMENTS.read(spark, data_dir)
    scored = incidents.detect_incidents(
        context.valid(spark, data_dir), segments, split, model_path
    )
    write_table(incidents.detection_report(scored), report_path)
    return scored


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of live speeds and ratios against the archive."""
    live_readings = FEATURE_PROFILE.clean(
        parse_records(tables.MESSAGES.read(spark, data_dir))
    )
    return drift.stability_indices(
        context.feature_readings(spark, data_dir), live_readings
    )


INPUT_DRIFT_SQL = f"""
WITH sides AS (
    SELECT false AS is_live, current_speed, free_flow_speed, congestion_ratio FROM {sql.FEATURE_READINGS}
    UNION ALL SELECT true, current_speed, free_flow_speed, congestion_ratio FROM {sql.FEATURE_MESSAGES}),
seen AS (UNPIVOT sides ON current_speed, free_flow_speed, congestion_ratio INTO NAME feature_name VALUE amount),
bins AS (
    SELECT feature_name, unnest(range(10)) AS bin, if(feature_name = 'congestion_ratio', 1, 100) AS unit
    FROM (SELECT unnest(['current_speed', 'free_flow_speed', 'congestion_ratio']) AS feature_name)),
counts AS (
    SELECT bins.feature_name, count(*) FILTER (NOT is_live) AS was, count(*) FILTER (is_live) AS now
    FROM bins LEFT JOIN seen ON seen.feature_name = bins.feature_name
     AND (bin = 0 OR amount >= bin * unit / 10) AND (bin = 9 OR amount < (bin + 1) * unit / 10)
    GROUP BY bins.feature_name, bin),
shares AS (
    SELECT *, (was + 1) / (sum(was) OVER feature + 10) AS a, (now + 1) / (sum(now) OVER feature + 10) AS b
    FROM counts WINDOW feature AS (PARTITION BY feature_name))
SELECT feature_name, sum(was)::BIGINT AS archive_rows, sum(now)::BIGINT AS live_rows,
       sum((b - a) * ln(b / a)) AS stability_index
FROM shares GROUP BY 1
"""


def _prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay.write_training_table(
        tables.READINGS.read(spark, data_dir),
        *context.make_scratch_paths(spark, "training"),
    )


def _train(
    spark: SparkSession, data_dir: str, boosting: BoostingParams
) -> tuple[str, str]:
    """Write the training table, train the delay model, and return the paths of both."""
    training_path, model_path = context.make_scratch_paths(spark, "training", "model")
    delay.write_training_table(tables.READINGS.read(spark, data_dir), training_path)
    delay.train(spark, training_path, model_path, boosting)
    return training_path, model_path
