"""Factories for test input rows. All points, timestamps and payloads are synthetic."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadbeat.sources.schemas import READING_FIELDS

BASE_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)
DEFAULT_POINT = "30.1,-44.9"
DEFAULT_FIELDS = {
    "point": DEFAULT_POINT,
    "current_speed": 55.0,
    "free_flow_speed": 100.0,
    "current_travel_time": 120,
    "free_flow_travel_time": 60,
    "confidence": 0.9,
    "road_closure": False,
    "frc": "FRC2",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc_time(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def naive_time(minutes: float) -> datetime:
    """Return :func:`utc_time` as a timezone-naive datetime, as used in row comparisons."""
    return utc_time(minutes).replace(tzinfo=None)


def make_reading(reading_id: int, minutes: float = 0, **overrides) -> dict:
    return {
        "reading_id": reading_id,
        **DEFAULT_FIELDS,
        "event_time": utc_time(minutes),
        "landed_at": utc_time(minutes),
        **overrides,
    }


def make_payload_fields(**overrides) -> dict:
    values = {**DEFAULT_FIELDS, **overrides}
    return {field.json_name: values[field.column] for field in READING_FIELDS}


def make_record(offset: int, minutes: float = 0, **overrides) -> dict:
    """Build a message log record. ``overrides`` can set both payload fields and record columns."""
    return {
        "msg_key": (overrides.get("point") or DEFAULT_POINT).encode(),
        "msg_value": json.dumps(make_payload_fields(**overrides)).encode(),
        "topic": "road_flow",
        "partition_id": 0,
        "msg_offset": offset,
        "event_time": utc_time(minutes),
        "landed_at": utc_time(minutes),
        **overrides,
    }


def make_response(response_id: int, minutes: float = 0, **overrides) -> dict:
    """Build a raw API response row. ``overrides`` can set both body fields and response columns."""
    body = json.dumps({"flowSegmentData": make_payload_fields(**overrides)})
    row = {
        "response_id": response_id,
        "point": DEFAULT_POINT,
        "status_code": 200,
        "body": body,
        "fetched_at": utc_time(minutes),
    }
    return {**row, **overrides}


def make_segment(segment_id: int, src: int, dst: int, **overrides) -> dict:
    edge = {"segment_id": segment_id, "from_junction": src, "to_junction": dst}
    return {
        **edge,
        "point": f"30.{src:04d},-44.{dst:04d}",
        "length_m": 100,
        "base_seconds": 10,
        **overrides,
    }


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing columns become null and extra dict keys are ignored."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_parquet_file(
    table_dir: str, schema: str, rows: Iterable[dict | tuple]
) -> None:
    """Atomically add a file to a Parquet directory, so a running stream never reads a partial file."""
    os.makedirs(table_dir, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(schema, rows), os.path.join(table_dir, f"_{name}"))
    os.rename(os.path.join(table_dir, f"_{name}"), os.path.join(table_dir, name))
