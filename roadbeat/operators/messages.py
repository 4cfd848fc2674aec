"""Serialize and deserialize readings as JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.functions.json_text import is_strict_json, decode_utf8
from roadbeat.sources.schemas import (
    LOG_POSITION,
    READING_COLUMNS,
    READING_FIELDS,
    Field,
)

PAYLOAD_SCHEMA = ", ".join(
    f"{field.json_name} {field.sql_type}" for field in READING_FIELDS
)

_DOUBLES_AS_TEXT = ", ".join(
    f"{field.json_name} string"
    for field in READING_FIELDS
    if field.sql_type == "double"
)
# Spark's parser also accepts these strings as infinities, but the message format does not.
_INFINITY_ALIASES = ("+INF", "-INF", "+Infinity")


def payload_json() -> Column:
    """Serialize a reading as compact JSON. Null fields are omitted; NaN and infinities are quoted."""
    fields = F.struct(
        *(F.col(field.column).alias(field.json_name) for field in READING_FIELDS)
    )
    return F.to_json(fields, {"ignoreNullFields": "true"})


def payload_text() -> Column:
    """Decode a record's payload as a string, or return null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def to_messages(
    readings: DataFrame, id_column: str = "reading_id", time_column: str = "event_time"
) -> DataFrame:
    """Convert each reading to a message keyed by point, in the message log's input schema. No cleaning is applied."""
    return readings.select(
        F.col(id_column).alias("message_id"),
        F.col("point").alias("message_key"),
        payload_json().alias("message_value"),
        F.col(time_column).alias("event_time"),
    )


def with_reading(records: DataFrame) -> DataFrame:
    """Parse each record's payload and add its eight typed fields as columns.

    A missing or mistyped field becomes null without affecting the others. If the payload is not a JSON object, all
    eight are null.
    """
    text = F.col("_text")
    needs_check = F.col("_doubtful")
    # Reading a quoted "NaN" requires lenient parsing, which also accepts an unquoted NaN or Infinity and trailing
    # text. The expensive strict check only runs on the few payloads that could contain these.
    parsed = F.from_json(
        F.when(~needs_check | is_strict_json(text), text),
        PAYLOAD_SCHEMA,
        {"allowSingleQuotes": "false"},
    )
    raw_doubles = F.from_json(F.when(needs_check, text), _DOUBLES_AS_TEXT)
    # A generator blocks predicate pushdown. With a projection, each pushed-down filter would parse the payload again.
    parse_generator = F.inline(F.array(F.struct(parsed, raw_doubles))).alias(
        "_parsed", "_spelled"
    )
    fields = (
        _correct_parsed_field(field).alias(field.column) for field in READING_FIELDS
    )
    # Generators do not eliminate common subexpressions, so compute the shared inputs first.
    decoded = records.withColumn("_text", payload_text()).withColumn(
        "_doubtful", _needs_parse_check(text)
    )
    return decoded.select("*", parse_generator).select(*records.columns, *fields)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records into typed readings with key, log position and time. Nothing is trimmed, imputed or dropped."""
    key = decode_utf8("msg_key").alias("message_key")
    return with_reading(records).select(
        key, *READING_COLUMNS, *LOG_POSITION, "event_time"
    )


def _needs_parse_check(text: Column) -> Column:
    """Return whether ``text`` may contain a NaN or an infinity, or does not end at its first closing brace."""
    # Slicing by bytes is much faster than slicing by characters.
    prefix = F.substring(text.cast("binary"), 1, F.octet_length(text) - 1).cast(
        "string"
    )
    has_unexpected_end = ~text.endswith("}") | prefix.contains("}")
    return (
        text.contains("NaN")
        | text.contains("I")
        | text.contains("\\u")
        | has_unexpected_end
    )


def _correct_parsed_field(field: Field) -> Column:
    """Return a parsed field, corrected for differences between Spark's parser and the message format."""
    value = F.col("_parsed")[field.json_name]
    if field.sql_type == "double":
        return F.when(
            F.col("_spelled")[field.json_name].isin(*_INFINITY_ALIASES), None
        ).otherwise(value)
    if field.sql_type == "string":
        # The parser reformats numbers with a fraction or exponent (1.50 becomes 1.5), so recover the original literal.
        literal = F.regexp_extract(
            "_text", rf'"{field.json_name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1
        )
        is_reformatted = (
            ~value.contains(",")
            & value.contains(".")
            & (literal.try_cast("double").cast("string") == value)
        )
        return F.when(is_reformatted, literal).otherwise(value)
    return value
