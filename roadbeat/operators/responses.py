"""Classify raw traffic API responses, parse their readings and convert them to messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.functions.json_text import STRICT_JSON_OPTIONS, is_strict_json, json_type
from roadbeat.operators.messages import to_messages
from roadbeat.sources.schemas import READING_FIELDS, Field

OK = "ok"
HTTP_ERROR = "http_error"
INVALID_JSON = "invalid_json"

# The JSON key that holds the reading in a response body. The point comes from the request, not the body.
FLOW_MEMBER = "flowSegmentData"
BODY_FIELDS = tuple(field for field in READING_FIELDS if field.column != "point")
SUMMARY_COLUMNS = (
    "current_speed",
    "free_flow_speed",
    "current_travel_time",
    "free_flow_travel_time",
)


def classify_response() -> Column:
    """Return ``ok`` or ``invalid_json`` for status 200, depending on the body, and ``http_error`` otherwise."""
    is_http_ok = F.col("status_code").eqNullSafe(200)
    return (
        F.when(~is_http_ok, HTTP_ERROR)
        .when(is_strict_json(F.col("body")), OK)
        .otherwise(INVALID_JSON)
    )


def with_body_fields(responses: DataFrame) -> DataFrame:
    """Add the seven body fields as columns, using defaults for missing, null or mistyped values."""
    # Parse string fields as variants. Spark would otherwise coerce a number to a string where we want the default.
    fields_ddl = ",".join(
        f"{field.json_name}:{field.sql_type.replace('string', 'variant')}"
        for field in BODY_FIELDS
    )
    flow = F.from_json(
        "body", f"{FLOW_MEMBER} struct<{fields_ddl}>", STRICT_JSON_OPTIONS
    )[FLOW_MEMBER]

    def get_value_or_default(field: Field) -> Column:
        value = F.col("_flow")[field.json_name]
        if field.sql_type == "string":
            value = F.when(json_type(value) == "string", value.cast("string"))
        return F.coalesce(value, F.lit(field.default)).alias(field.column)

    return responses.withColumn("_flow", flow).select(
        *responses.columns, *map(get_value_or_default, BODY_FIELDS)
    )


def response_messages(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Convert each valid response to a message. With ``strict``, an invalid body with status 200 fails the job."""
    is_valid = is_strict_json(F.col("body"))
    if strict:
        error_message = F.format_string(
            "Response %d has status 200 but no valid JSON body.", "response_id"
        )
        is_valid = F.assert_true(
            classify_response() != INVALID_JSON, error_message
        ).isNull()
    valid_responses = responses.filter((F.col("status_code") == 200) & is_valid)
    return to_messages(
        with_body_fields(valid_responses),
        id_column="response_id",
        time_column="fetched_at",
    )


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that produce no message, with all original columns plus ``outcome``."""
    return responses.withColumn("outcome", classify_response()).filter(
        F.col("outcome") != OK
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and the parsed body fields to each response. The raw body is kept only for failures."""
    parsed = with_body_fields(responses.withColumn("outcome", classify_response()))
    return parsed.withColumn("body", F.when(F.col("outcome") != OK, F.col("body")))


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return each response's outcome and, if it is ``ok``, the current and free-flow speeds and travel times."""
    measures = (
        F.when(F.col("outcome") == OK, F.col(name)).alias(name)
        for name in SUMMARY_COLUMNS
    )
    return parse_responses(responses).select(
        "response_id", "point", "status_code", "outcome", *measures
    )
