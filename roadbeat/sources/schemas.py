"""Schema definitions for the message payload and the input tables."""

from __future__ import annotations

from typing import NamedTuple

UNKNOWN = "UNKNOWN"


class Field(NamedTuple):
    """One field of a reading."""

    column: str
    json_name: str
    sql_type: str
    default: str | float | int | bool


# Payload fields in serialization order, with defaults for missing values.
READING_FIELDS = (
    Field("point", "point", "string", UNKNOWN),
    Field("current_speed", "currentSpeed", "double", 0.0),
    Field("free_flow_speed", "freeFlowSpeed", "double", 0.0),
    Field("current_travel_time", "currentTravelTime", "int", 0),
    Field("free_flow_travel_time", "freeFlowTravelTime", "int", 0),
    Field("confidence", "confidence", "double", 0.0),
    Field("road_closure", "roadClosure", "boolean", False),
    Field("frc", "frc", "string", UNKNOWN),
)
READING_COLUMNS = tuple(field.column for field in READING_FIELDS)

LOG_POSITION = ("topic", "partition_id", "msg_offset")

_READING_DDL = ", ".join(f"{field.column} {field.sql_type}" for field in READING_FIELDS)

READINGS = (
    f"reading_id bigint, {_READING_DDL}, event_time timestamp, landed_at timestamp"
)
RECORDS = (
    "msg_key binary, msg_value binary, topic string, partition_id int, msg_offset bigint, "
    "event_time timestamp, landed_at timestamp"
)
RESPONSES = "response_id bigint, point string, status_code int, body string, fetched_at timestamp"
JUNCTIONS = "junction_id bigint, latitude double, longitude double, is_hub boolean"
SEGMENTS = (
    "segment_id bigint, point string, from_junction bigint, to_junction bigint, "
    "road_name string, district string, road_class string, length_m int, base_seconds int"
)
ROUTES = "route_id bigint, origin_junction bigint, destination_junction bigint, depart_at timestamp"
LEGS = "route_id bigint, leg_no int, segment_id bigint"
INCIDENTS = "incident_id bigint, segment_id bigint, started_at timestamp, cleared_at timestamp, kind string"
