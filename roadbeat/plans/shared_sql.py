"""DuckDB SQL fragments shared by several plans. Subqueries reference the source tables by name."""

from __future__ import annotations

THRESHOLD_LABEL = """
    CASE WHEN road_closure THEN 'CLOSED' WHEN congestion_ratio < 0.3 THEN 'STAND STILL'
         WHEN congestion_ratio < 0.6 THEN 'HEAVY' WHEN congestion_ratio < 0.9 THEN 'MODERATE' ELSE 'FREE_FLOW' END
"""

BANDED_LABEL = """
    CASE WHEN road_closure THEN 'CLOSED' WHEN congestion_ratio BETWEEN 0.20 AND 0.49 THEN 'MODERATE'
         WHEN congestion_ratio BETWEEN 0.50 AND 0.80 THEN 'HEAVY'
         WHEN congestion_ratio BETWEEN 0.81 AND 1.00 THEN 'STAND STILL' ELSE 'FREE_FLOW' END
"""

WINDOW_START = "time_bucket(INTERVAL 10 MINUTE, event_time)"
POINT_WINDOW = "(PARTITION BY point ORDER BY event_time, reading_id)"


def _with_utc_timestamps(table: str, *timestamp_cols: str) -> str:
    """Build a subquery that converts columns to naive UTC timestamps, regardless of the connection's time zone."""
    replacements = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in timestamp_cols
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


READINGS = _with_utc_timestamps("flow_readings", "event_time", "landed_at")
RECORDS = _with_utc_timestamps("flow_messages", "event_time", "landed_at")
RESPONSES = _with_utc_timestamps("flow_responses", "fetched_at")
ROUTES = _with_utc_timestamps("commute_routes", "depart_at")
INCIDENTS = _with_utc_timestamps("road_incidents", "started_at", "cleared_at")


def strict_json(column: str) -> str:
    """Build a SQL expression that returns ``column`` if it is strictly valid JSON, and NULL otherwise.

    DuckDB's ``json_valid`` alone would also accept NaN, Infinity and trailing commas.
    """
    masked_json = rf"""regexp_replace({column}, '"([^"\\]|\\.)*"', '0', 'g')"""
    invalid_pattern = r"(?i)nan|inf|,\s*[\]}]"
    return f"CASE WHEN json_valid({column}) AND NOT regexp_matches({masked_json}, '{invalid_pattern}') THEN {column} END"


def json_number(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (doc ->> '{path}')::DOUBLE END"


def json_int(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(doc ->> '{path}' AS INT) END"


def json_boolean(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') = 'BOOLEAN' THEN (doc ->> '{path}') = 'true' END"


def _payload_double(path: str) -> str:
    non_finite = f"CASE WHEN (doc ->> '{path}') IN ('NaN', 'Infinity', '-Infinity') THEN (doc ->> '{path}')::DOUBLE END"
    return f"coalesce({json_number(path)}, {non_finite})"


PAYLOADS = f"(SELECT *, {strict_json('text')} AS doc FROM (SELECT *, TRY(decode(msg_value)) AS text FROM {RECORDS}))"

PARSED = f"""(
    SELECT decode(msg_key) AS message_key, doc ->> '$.point' AS point,
           {_payload_double("$.currentSpeed")} AS current_speed,
           {_payload_double("$.freeFlowSpeed")} AS free_flow_speed,
           {json_int("$.currentTravelTime")} AS current_travel_time,
           {json_int("$.freeFlowTravelTime")} AS free_flow_travel_time,
           {_payload_double("$.confidence")} AS confidence,
           {json_boolean("$.roadClosure")} AS road_closure,
           doc ->> '$.frc' AS frc, topic, partition_id, msg_offset, event_time, landed_at
    FROM {PAYLOADS}
)"""


def normalized_sql(source: str) -> str:
    return f"""(
        SELECT * REPLACE (
            coalesce(trim(point, ' '), 'UNKNOWN') AS point,
            if(NOT isnan(current_speed), current_speed, 0) AS current_speed,
            if(NOT isnan(free_flow_speed), free_flow_speed, 0) AS free_flow_speed,
            coalesce(current_travel_time, 0) AS current_travel_time,
            coalesce(free_flow_travel_time, 0) AS free_flow_travel_time,
            if(NOT isnan(confidence), confidence, 0) AS confidence,
            coalesce(road_closure, false) AS road_closure,
            coalesce(upper(trim(frc, ' ')), 'UNKNOWN') AS frc)
        FROM {source}
    )"""


def _cleaned_sql(source: str, predicate: str, label_expr: str) -> str:
    return f"""(
        SELECT *, current_speed / free_flow_speed AS congestion_ratio,
               TRY_CAST(current_travel_time::BIGINT - free_flow_travel_time AS INT) AS delay_seconds,
               {label_expr} AS traffic_condition
        FROM {normalized_sql(source)}
        WHERE free_flow_speed > 0 AND confidence BETWEEN 0 AND 1 AND {predicate}
    )"""


def apply_feature_rules(source: str) -> str:
    return _cleaned_sql(source, "free_flow_travel_time > 0", THRESHOLD_LABEL)


FEATURE_READINGS = apply_feature_rules(READINGS)
FEATURE_MESSAGES = apply_feature_rules(PARSED)
BANDED_MESSAGES = _cleaned_sql(PARSED, "current_speed >= 0", BANDED_LABEL)


def window_features_sql(cleaned_source: str, extra_aggregates: str = "") -> str:
    return f"""(
        SELECT point, {WINDOW_START} AS window_start, {WINDOW_START} + INTERVAL 10 MINUTE AS window_end,
               avg(current_speed) AS avg_speed_10min, avg(delay_seconds) AS avg_delay_10min,
               avg(congestion_ratio) AS avg_congestion_10min, max(current_speed) AS max_speed_10min,
               min(current_speed) AS min_speed_10min, count(*) AS traffic_events_10min, {extra_aggregates}
        FROM {cleaned_source} WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
    )"""


def finalized_windows_sql(cleaned_source: str) -> str:
    return f"""(
        WITH kept AS {cleaned_source}
        SELECT * FROM {window_features_sql("kept")}
        WHERE window_end <= (SELECT max(event_time) FROM kept) - INTERVAL 10 MINUTE
    )"""


def trailing_features_sql(cleaned_source: str) -> str:
    return f"""(
        SELECT *, count(*) OVER past AS history_rows, avg(current_speed) OVER past AS avg_speed_last10min,
               avg(delay_seconds) OVER past AS avg_delay_last10min
        FROM {cleaned_source} WHERE event_time IS NOT NULL
        WINDOW past AS (
            PARTITION BY point ORDER BY epoch_us(event_time) RANGE BETWEEN 600000000 PRECEDING AND 1 PRECEDING)
    )"""


VALID_READINGS = f"""(
    SELECT DISTINCT reading_id, trim(point, ' ') AS point, current_speed, free_flow_speed, current_travel_time,
           free_flow_travel_time, confidence, coalesce(road_closure, false) AS closed,
           coalesce(upper(trim(frc, ' ')), 'UNKNOWN') AS frc, event_time, event_time::DATE AS event_date,
           hour(event_time)::INT AS hour, isodow(event_time) > 5 AS is_weekend, {WINDOW_START} AS window_start,
           current_speed / free_flow_speed AS congestion_ratio,
           current_travel_time - free_flow_travel_time AS delay_seconds, {THRESHOLD_LABEL} AS traffic_condition
    FROM {READINGS}
    WHERE event_time IS NOT NULL AND trim(point, ' ') <> '' AND isfinite(current_speed) AND current_speed >= 0
      AND isfinite(free_flow_speed) AND free_flow_speed > 0 AND current_travel_time > 0 AND free_flow_travel_time > 0
      AND isfinite(confidence) AND confidence BETWEEN 0 AND 1
)"""
