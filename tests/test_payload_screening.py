"""Tests for detecting payloads that need strict validation. The malformed payloads are synthetic."""

from __future__ import annotations

from roadbeat.operators.messages import parse_records
from roadbeat.sources import schemas
from roadbeat.sources.storage import stage
from tests.comparison import assert_same_rows
from tests.rows import make_df, make_record
from tests.test_physical_plans import get_final_plan

VALID_PAYLOADS = {
    '{"point":"é"}': "é",
    '{"point":"}"}': "}",
    '{"point":"a"}\n': "a",
    '{"x":{},"point":"a"}': "a",
}
MALFORMED_PAYLOADS = [
    "",
    "}",
    '{"point":"a"',
    '{"point":"a"}}',
    '{"point":"a"}é',
    '{"point":"a"}{"point":"b"}',
]


def test_payload_is_screened_once_regardless_of_trailing_characters(spark):
    expected_points = VALID_PAYLOADS | dict.fromkeys(MALFORMED_PAYLOADS)
    records = [
        make_record(offset, msg_value=payload.encode())
        for offset, payload in enumerate(expected_points)
    ]
    parsed = parse_records(stage(make_df(spark, schemas.RECORDS, records), "records"))
    assert_same_rows(
        parsed.select("msg_offset", "point"), enumerate(expected_points.values())
    )
    assert get_final_plan(parsed).count(", NaN)") == 1
