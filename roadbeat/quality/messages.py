"""Data quality checks for the message log: rejected payloads, schema drift, offset gaps, resends and hot keys."""

from __future__ import annotations

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.functions.clock import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    period_index,
    utc_date,
)
from roadbeat.functions.json_text import is_strict_json, member_types, decode_utf8
from roadbeat.operators.cleaning import (
    CLEAN_PROFILE,
    FEATURE_PROFILE,
    fault_conditions,
    normalize,
)
from roadbeat.operators.messages import payload_text, with_reading
from roadbeat.operators.sequences import Ordering, with_previous
from roadbeat.sources.schemas import LOG_POSITION, READING_COLUMNS, READING_FIELDS

UNREADABLE = "unreadable"
_OFFSET_BUCKET_BITS = 20


def find_rejected_records(records: DataFrame) -> DataFrame:
    """Return records the cleaning or feature job would reject, with the first failed check. Supports streaming."""
    is_unreadable = reduce(
        operator.and_, (F.col(name).isNull() for name in READING_COLUMNS)
    )
    readings = normalize(with_reading(records).withColumn(UNREADABLE, is_unreadable))
    reject_conditions = {UNREADABLE: F.col(UNREADABLE), **fault_conditions()}
    return readings.select(
        *records.columns,
        F.coalesce(
            *(F.when(condition, name) for name, condition in reject_conditions.items())
        ).alias("reason"),
        (~CLEAN_PROFILE.keeps()).alias("dropped_by_clean"),
        (~FEATURE_PROFILE.keeps()).alias("dropped_by_features"),
    ).filter(F.col("reason").isNotNull())


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Count records per day, top-level field name and JSON type to detect new, misspelt and retyped fields.

    Only distinct records whose payload is a strictly valid JSON object are counted. For duplicate field names, the
    last occurrence is used. Records are aggregated by payload schema first, so only the few schemas are exploded.
    """
    text = F.col("text")
    schema_counts = (
        records.withColumn("text", payload_text())
        .filter(is_strict_json(text))
        .select(
            *LOG_POSITION, "event_time", F.to_json(member_types(text)).alias("shape")
        )
        .distinct()
        .groupBy(utc_date("event_time").alias("event_date"), "shape")
        .agg(F.count("*").alias("records"), F.min("event_time").alias("first_seen"))
    )
    fields = F.posexplode(
        F.from_json("shape", "array<struct<field_name:string,json_type:string>>")
    )
    is_known = F.col("field_name").isin([field.json_name for field in READING_FIELDS])
    return (
        schema_counts.select("*", fields.alias("place", "field"))
        .groupBy(*schema_counts.columns, F.col("field.field_name").alias("field_name"))
        .agg(F.max_by("field.json_type", "place").alias("json_type"))
        .groupBy("event_date", "field_name", "json_type", is_known.alias("is_known"))
        .agg(F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"))
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return each range of missing offsets between consecutive records of a topic partition."""
    offset = F.col("msg_offset")
    previous_offset = F.col("previous.msg_offset")
    by_partition = Ordering(
        ["topic", "partition_id"],
        ["msg_offset"],
        F.shiftright(offset, _OFFSET_BUCKET_BITS),
    )
    observed_offsets = records.select(*LOG_POSITION, "landed_at").distinct()
    return (
        with_previous(observed_offsets, by_partition, "msg_offset", "landed_at")
        .filter(previous_offset + 1 < offset)
        .select(
            "topic",
            "partition_id",
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            F.try_subtract(offset - 1, previous_offset).alias("missing_records"),
            F.col("previous.landed_at").alias("landed_before"),
            F.col("landed_at").alias("landed_after"),
        )
    )


def find_resent_records(
    records: DataFrame, max_gap: timedelta = 5 * SECOND
) -> DataFrame:
    """Return records that duplicate the topic, key and payload of another record at most ``max_gap`` earlier.

    The default is half the usual polling interval, so an unchanged reading is not mistaken for a resend. Payloads
    are compared by SHA-256 digest to avoid shuffling them.
    """
    order_cols = ["event_time", "partition_id", "msg_offset"]
    by_content = Ordering(
        ["topic", "msg_key", "digest"], order_cols, period_index("event_time", MINUTE)
    )
    digests = (
        records.filter(F.col("msg_value").isNotNull())
        .select(
            "topic",
            "msg_key",
            F.unhex(F.sha2("msg_value", 256)).alias("digest"),
            *order_cols,
        )
        .distinct()
    )
    gap_micros = micros_between("previous.event_time", "event_time")
    return (
        with_previous(digests, by_content, *order_cols)
        .filter(gap_micros <= to_micros(max_gap))
        .select(
            *LOG_POSITION,
            F.col("previous.partition_id").alias("previous_partition_id"),
            F.col("previous.msg_offset").alias("previous_offset"),
            (gap_micros / to_micros(SECOND)).alias("gap_seconds"),
        )
    )


def find_heavy_hitters(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return keys with at least ``min_share`` of all keyed rows, using memory independent of key cardinality.

    A Misra-Gries pass finds at most ``2 / min_share`` candidates, including every heavy hitter. A second pass counts
    the candidates exactly.
    """
    keys = records.filter(F.col("msg_key").isNotNull()).select(
        decode_utf8("msg_key").alias("message_key")
    )
    candidates = keys.freqItems(["message_key"], min_share / 2).first()[0]
    candidate_key = F.when(F.col("message_key").isin(candidates), F.col("message_key"))
    # All other keys are grouped under null, so the unpartitioned window has at most len(candidates) + 1 rows.
    return (
        keys.groupBy(candidate_key.alias("message_key"))
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.sum("estimated_rows").over(Window.partitionBy()))
        .filter(
            F.col("message_key").isNotNull()
            & (F.col("estimated_rows") / F.col("total_rows") >= min_share)
        )
    )
