"""Plans that publish, parse and clean readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.json_text import decode_utf8
from roadbeat.jobs import archive, publishing
from roadbeat.operators import cleaning, responses
from roadbeat.plans import context
from roadbeat.plans import shared_sql as sql
from roadbeat.sources import tables
from roadbeat.sources.deliveries import split_deliveries
from roadbeat.sources.message_log import FolderLog, StartPosition
from roadbeat.sources.schemas import LOG_POSITION
from roadbeat.sources.sinks import FolderSink
from roadbeat.streaming import ingest
from roadbeat.streaming.running import BACKLOG

RESPONSE_READINGS_SQL = f"""(
    SELECT response_id, point, status_code, fetched_at AS event_time,
           CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
                WHEN doc IS NULL THEN 'invalid_json' ELSE 'ok' END AS outcome,
           coalesce({sql.json_number("$.flowSegmentData.currentSpeed")}, 0) AS current_speed,
           coalesce({sql.json_number("$.flowSegmentData.freeFlowSpeed")}, 0) AS free_flow_speed,
           coalesce({sql.json_int("$.flowSegmentData.currentTravelTime")}, 0) AS current_travel_time,
           coalesce({sql.json_int("$.flowSegmentData.freeFlowTravelTime")}, 0) AS free_flow_travel_time,
           coalesce({sql.json_number("$.flowSegmentData.confidence")}, 0) AS confidence,
           coalesce({sql.json_boolean("$.flowSegmentData.roadClosure")}, false) AS road_closure,
           CASE WHEN json_type(doc, '$.flowSegmentData.frc') = 'VARCHAR' THEN doc ->> '$.flowSegmentData.frc'
                ELSE 'UNKNOWN' END AS frc
    FROM (SELECT *, {sql.strict_json("body")} AS doc FROM {sql.RESPONSES})
)"""


def _double_json_sql(column: str) -> str:
    """Build SQL that serializes a double as in a JSON message. Only valid for values that need no exponent."""
    return f"""
        CASE WHEN isnan({column}) THEN '"NaN"' WHEN {column} = 'inf'::DOUBLE THEN '"Infinity"'
             WHEN {column} = '-inf'::DOUBLE THEN '"-Infinity"' ELSE {column}::VARCHAR END
    """


_PAYLOAD_SQL = f"""
    '{{' || concat_ws(',',
        '"point":' || to_json(point), '"currentSpeed":' || {_double_json_sql("current_speed")},
        '"freeFlowSpeed":' || {_double_json_sql("free_flow_speed")}, '"currentTravelTime":' || current_travel_time,
        '"freeFlowTravelTime":' || free_flow_travel_time, '"confidence":' || {_double_json_sql("confidence")},
        '"roadClosure":' || road_closure, '"frc":' || to_json(frc)) || '}}'
"""


def published_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid responses as keyed JSON messages, quarantine the failures, and return the message log."""
    topic_path, failures_path = context.make_scratch_paths(spark, "topic", "failures")
    log = FolderLog(topic_path)
    publishing.publish_responses(
        tables.RESPONSES.read(spark, data_dir), log, failures_path
    )
    return _select_messages(log.read(spark), "response_id").withColumnRenamed(
        "event_time", "fetched_at"
    )


PUBLISHED_RESPONSES_SQL = f"""
SELECT response_id, point AS message_key, {_PAYLOAD_SQL} AS message_value, event_time AS fetched_at
FROM {RESPONSE_READINGS_SQL} WHERE outcome = 'ok'
"""


def response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failed responses, and return every response's outcome, speeds and travel times."""
    raw_responses = tables.RESPONSES.read(spark, data_dir)
    publishing.check_responses(
        raw_responses, *context.make_scratch_paths(spark, "failures")
    )
    return responses.summarize_responses(raw_responses)


RESPONSE_SUMMARY_SQL = f"""
SELECT response_id, point, status_code, outcome,
       CASE WHEN outcome = 'ok' THEN current_speed END AS current_speed,
       CASE WHEN outcome = 'ok' THEN free_flow_speed END AS free_flow_speed,
       CASE WHEN outcome = 'ok' THEN current_travel_time END AS current_travel_time,
       CASE WHEN outcome = 'ok' THEN free_flow_travel_time END AS free_flow_travel_time
FROM {RESPONSE_READINGS_SQL}
"""


def replayed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw archived readings as keyed JSON messages and return the message log."""
    log = FolderLog(*context.make_scratch_paths(spark, "topic"))
    publishing.replay_readings(tables.READINGS.read(spark, data_dir), log)
    return _select_messages(log.read(spark), "reading_id")


REPLAYED_READINGS_SQL = f"""
SELECT reading_id, point AS message_key, {_PAYLOAD_SQL} AS message_value, event_time FROM {sql.READINGS}
"""


def typed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full message log and parse it into typed readings with topic, partition and offset."""
    return context.run_backlog(
        spark, ingest.start_ingest, context.message_log(data_dir)
    )


TYPED_MESSAGES_SQL = f"SELECT * EXCLUDE (landed_at) FROM {sql.PARSED}"


def cleaned_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log through the cleaning job from the earliest offsets."""
    return context.run_backlog(
        spark,
        ingest.start_cleaning,
        context.message_log(data_dir),
        first_start=StartPosition.EARLIEST,
    )


def cleaned_from_latest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = context.LOG_CUTOFFS,
) -> DataFrame:
    """Start the cleaning job from the latest offsets, then stop it and resume from its checkpoint.

    The first batch is written before the job starts and is skipped. The second arrives while it is running. Each
    later batch arrives while it is stopped and is processed on restart.
    """
    topic_path, output_path, checkpoint_path = context.make_scratch_paths(
        spark, "topic", "output", "checkpoint"
    )
    job_args = (spark, FolderLog(topic_path), FolderSink(output_path), checkpoint_path)
    backlog_batch, live_batch, *downtime_batches = split_deliveries(
        tables.MESSAGES.read(spark, data_dir), cutoffs
    )

    backlog_batch.write.parquet(topic_path)
    query = ingest.start_cleaning(*job_args, first_start=StartPosition.LATEST)
    try:
        live_batch.write.parquet(topic_path, "append")
        query.processAllAvailable()
    finally:
        query.stop()
    for batch in downtime_batches:
        batch.write.parquet(topic_path, "append")
        ingest.start_cleaning(
            *job_args, first_start=StartPosition.LATEST, trigger=BACKLOG
        ).awaitTermination()
    return spark.read.parquet(output_path).select(
        *LOG_POSITION,
        "message_key",
        "point",
        "event_time",
        "congestion_ratio",
        "delay_seconds",
        "traffic_condition",
    )


def deduplicated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream with bounded state and return the metadata of each output record."""
    records = context.run_backlog(
        spark, ingest.start_deduplication, context.message_log(data_dir)
    )
    key_col = decode_utf8("msg_key").alias("message_key")
    size_col = F.length("msg_value").alias("value_bytes")
    return records.select(*LOG_POSITION, key_col, size_col, "event_time")


DEDUPLICATED_RECORDS_SQL = f"""
SELECT DISTINCT topic, partition_id, msg_offset, decode(msg_key) AS message_key,
       octet_length(msg_value)::INT AS value_bytes, event_time
FROM {sql.RECORDS}
"""


def normalized_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize strings and fill missing values in each archived reading, adding a count of the filled fields."""
    readings = tables.READINGS.read(spark, data_dir).drop("landed_at")
    return cleaning.normalize(
        readings.withColumn("filled_fields", cleaning.filled_field_count())
    )


_COUNTED_SQL = f"""(
    SELECT * EXCLUDE (landed_at), list_sum([
        point IS NULL, coalesce(isnan(current_speed), true), coalesce(isnan(free_flow_speed), true),
        current_travel_time IS NULL, free_flow_travel_time IS NULL, coalesce(isnan(confidence), true),
        road_closure IS NULL, frc IS NULL]::INT[])::INT AS filled_fields
    FROM {sql.READINGS}
)"""
NORMALIZED_READINGS_SQL = f"SELECT * FROM {sql.normalized_sql(_COUNTED_SQL)}"


def labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that pass the feature job's filters, with speed ratio, delay and threshold label."""
    return context.feature_readings(spark, data_dir).drop("landed_at")


LABELLED_READINGS_SQL = f"SELECT * EXCLUDE (landed_at) FROM {sql.FEATURE_READINGS}"


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into valid and quarantine tables and return each reading's validation result."""
    paths = context.make_scratch_paths(spark, "valid", "quarantine")
    load_result = archive.load_validated(tables.READINGS.read(spark, data_dir), *paths)
    all_readings = load_result.valid.unionByName(load_result.quarantined)
    return all_readings.select(
        "reading_id", F.trim("point").alias("point"), "event_date", "verdict", "copies"
    )


VALIDATED_LOAD_SQL = f"""
SELECT reading_id, trim(point, ' ') AS point, event_time::DATE AS event_date,
       CASE WHEN event_time IS NULL THEN 'no_time'
            WHEN (trim(point, ' ') <> '') IS NOT TRUE THEN 'no_point'
            WHEN (isfinite(current_speed) AND current_speed >= 0) IS NOT TRUE THEN 'bad_speed'
            WHEN (isfinite(free_flow_speed) AND free_flow_speed > 0) IS NOT TRUE THEN 'bad_free_flow_speed'
            WHEN (current_travel_time > 0 AND free_flow_travel_time > 0) IS NOT TRUE THEN 'bad_travel_time'
            WHEN (isfinite(confidence) AND confidence BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_confidence'
            ELSE 'valid' END AS verdict,
       count(*) AS copies
FROM {sql.READINGS} GROUP BY 1, 2, 3, 4
"""


def _select_messages(records: DataFrame, id_column: str) -> DataFrame:
    return records.select(
        F.col("msg_offset").alias(id_column),
        F.col("msg_key").cast("string").alias("message_key"),
        F.col("msg_value").cast("string").alias("message_value"),
        "event_time",
    )
