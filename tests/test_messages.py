"""Tests for converting responses to messages and messages to typed readings. The malformed payloads are synthetic."""

from __future__ import annotations

import json
import math
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadbeat.functions.json_text import is_strict_json
from roadbeat.operators.messages import parse_records, to_messages
from roadbeat.operators.responses import response_messages, summarize_responses
from roadbeat.quality.messages import profile_payload_fields
from roadbeat.sources import schemas
from roadbeat.sources.message_log import FolderLog
from roadbeat.sources.schemas import READING_COLUMNS, READING_FIELDS
from tests.comparison import assert_same_rows, collect_tuples
from tests.rows import DEFAULT_POINT, make_df, make_reading, make_record, make_response

PAYLOAD_CASES = [
    (
        b'{"point":"a","currentSpeed":5,"extra":{"frc":"x"}}',
        {"point": "a", "current_speed": 5.0},
    ),
    (b' { "frc" : "b" , "p\\u006fint" : " a " } ', {"point": " a ", "frc": "b"}),
    (b'{"point":"a","CurrentSpeed":5,"freeFlowSpeed":"1.5"}', {"point": "a"}),
    (
        b'{"currentSpeed":"NaN","confidence":"-Infinity"}',
        {"current_speed": math.nan, "confidence": -math.inf},
    ),
    (
        b'{"currentTravelTime":2.0,"freeFlowTravelTime":3000000000,"frc":3}',
        {"frc": "3"},
    ),
    (
        b'{"currentSpeed":"+INF","freeFlowSpeed":"-INF","confidence":"+Infinity","frc":"-INF"}',
        {"frc": "-INF"},
    ),
    (
        b'{"currentSpeed":"+\\u0049NF","confidence":"Infinity"}',
        {"confidence": math.inf},
    ),
    (b'{"frc":1.50,"point" : 1e3}', {"frc": "1.50", "point": "1e3"}),
    (b'{"extra":{"frc":2.50},"frc":"1.5"}', {"frc": "1.5"}),
    (b'{"confidence":{"score":1},"roadClosure":true}', {"road_closure": True}),
    (b'{"roadClosure":"true","currentTravelTime":-7}', {"current_travel_time": -7}),
    *(
        (malformed, {})
        for malformed in (
            None,
            b"",
            b"42",
            b'[{"point":"a"}]',
            b'{"point":"a","frc":"b',
            b'{"point":"\xff"}',
        )
    ),
    *(
        (malformed, {})
        for malformed in (
            b"{'point':'a'}",
            b'{"point":"a"} x',
            b'{"point":"a","confidence":NaN}',
        )
    ),
]

STRATEGIES_BY_TYPE = {
    "string": st.text(),
    "double": st.floats(),
    "int": st.integers(-(2**31), 2**31 - 1),
    "boolean": st.booleans(),
}
READING_STRATEGY = st.tuples(
    *(st.none() | STRATEGIES_BY_TYPE[field.sql_type] for field in READING_FIELDS)
)


def test_invalid_fields_and_malformed_payloads_parse_as_null(spark):
    records = [
        make_record(offset, msg_value=payload)
        for offset, (payload, _) in enumerate(PAYLOAD_CASES)
    ]
    parsed = parse_records(make_df(spark, schemas.RECORDS, records)).select(
        "msg_offset", *READING_COLUMNS
    )
    expected = [
        (offset, *map(fields.get, READING_COLUMNS))
        for offset, (_, fields) in enumerate(PAYLOAD_CASES)
    ]
    assert_same_rows(parsed, expected)


def test_infers_field_types_despite_duplicate_nested_key(spark):
    types = {
        "point": "string",
        "x": "object",
        "n": "number",
        "q": "string",
        'a"b': "array",
        "t": "boolean",
        "": "null",
    }
    long_text = '\\"' * 50_000
    payload = f'{{"point":"{long_text}","x":{{"a":1,"a":2}},"n":1e999,"q":"12","a\\"b":[],"t":"x","t":false,"":null}}'
    fields = profile_payload_fields(
        make_df(spark, schemas.RECORDS, [make_record(1, msg_value=payload.encode())])
    )
    assert_same_rows(fields.select("field_name", "json_type"), types.items())


def test_invalid_utf8_key_decodes_with_replacement_character(spark):
    parsed = parse_records(
        make_df(
            spark,
            schemas.RECORDS,
            [make_record(1, msg_key=b"a\xff"), make_record(2, msg_key=None)],
        )
    )
    assert_same_rows(parsed.select("message_key"), [("a�",), (None,)])


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(READING_STRATEGY, min_size=20, max_size=40))
def test_serialization_round_trip(spark, values):
    readings = make_df(
        spark,
        schemas.READINGS,
        [(reading_id, *row) for reading_id, row in enumerate(values)],
    )
    parsed = parse_records(FolderLog("unused").from_messages(to_messages(readings)))
    assert repr(
        collect_tuples(parsed.orderBy("msg_offset").select(*READING_COLUMNS))
    ) == repr(values)


def test_messages_are_compact_and_omit_nulls(spark):
    rows = [
        make_reading(1),
        {},
        {"point": "é\t", "current_speed": 1e7, "confidence": math.nan},
    ]
    assert [
        row.message_value
        for row in to_messages(make_df(spark, schemas.READINGS, rows)).collect()
    ] == [
        '{"point":"30.1,-44.9","currentSpeed":55.0,"freeFlowSpeed":100.0,"currentTravelTime":120,'
        '"freeFlowTravelTime":60,"confidence":0.9,"roadClosure":false,"frc":"FRC2"}',
        "{}",
        '{"point":"é\\t","currentSpeed":1.0E7,"confidence":"NaN"}',
    ]


def test_is_strict_json_matches_python_parser_on_fuzzed_input(spark):
    def reject_constant(constant: str):
        raise ValueError(constant)

    def is_valid(text: str) -> bool:
        try:
            json.loads(text, parse_constant=reject_constant)
        except ValueError:
            return False
        return True

    rng = Random(1)
    seed_texts = [
        '{"a":{"b":[1,-2.5e3,"x\\n"],"_seal":null},"_seal":"c","d":true}',
        '[{"a":1},[],"s"]',
        ' "text" ',
        "12",
    ]
    texts = set(seed_texts)
    while len(texts) < 4000:
        text = rng.choice(seed_texts)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice([*"{}[],:\"'\\ \t0", "", "NaN"])
                + text[pos + rng.randrange(2) :]
            )
        texts.add(text)
    checked = make_df(spark, "text string", zip(texts)).withColumn(
        "valid", is_strict_json(F.col("text"))
    )
    assert_same_rows(checked, [(text, is_valid(text)) for text in texts])


def test_missing_and_mistyped_response_fields_use_defaults(spark):
    mistyped = {
        "currentSpeed": "NaN",
        "freeFlowSpeed": "55",
        "currentTravelTime": 2.0,
        "roadClosure": 1,
        "frc": 3,
    }
    bodies = [
        "{}",
        "[]",
        "null",
        '{"flowSegmentData":"none"}',
        json.dumps({"flowSegmentData": mistyped}),
    ]
    responses = make_df(
        spark,
        schemas.RESPONSES,
        [make_response(i, body=body) for i, body in enumerate(bodies)],
    )
    defaults = {field.json_name: field.default for field in READING_FIELDS} | {
        "point": DEFAULT_POINT
    }
    expected = json.dumps(defaults, separators=(",", ":"))
    assert [row.message_value for row in response_messages(responses).collect()] == [
        expected
    ] * len(bodies)


def test_failed_responses_have_null_measures(spark):
    rows = [
        make_response(1),
        make_response(2, status_code=403),
        make_response(3, status_code=None),
        make_response(4, body='{"a":1'),
    ]
    summary = summarize_responses(make_df(spark, schemas.RESPONSES, rows))
    assert_same_rows(
        summary.select("response_id", "outcome", "current_speed"),
        [
            (1, "ok", 55.0),
            (2, "http_error", None),
            (3, "http_error", None),
            (4, "invalid_json", None),
        ],
    )
