"""Tests for detecting road closures from the surrounding readings."""

from __future__ import annotations

from roadbeat.analytics import conditions
from roadbeat.operators.sequences import runs
from roadbeat.sources import schemas
from tests.comparison import assert_same_rows
from tests.rows import DEFAULT_POINT, make_df, naive_time, make_reading


def test_sorts_only_readings_near_closures(spark, monkeypatch):
    input_counts = []

    def spy_on_runs(df, *args):
        input_counts.append(df.count())
        return runs(df, *args)

    monkeypatch.setattr(conditions, "runs", spy_on_runs)
    closed_rows = [
        make_reading(minute, minute, road_closure=True)
        for minute in (500, 502, 509, 539)
    ]
    open_rows = [
        make_reading(minute, minute) for minute in (*range(500), 501, *range(569, 1000))
    ]
    assert_same_rows(
        conditions.closures(
            make_df(spark, schemas.READINGS, closed_rows + closed_rows + open_rows)
        ),
        [
            (500, DEFAULT_POINT, naive_time(500), naive_time(500), naive_time(501), 1),
            (502, DEFAULT_POINT, naive_time(502), naive_time(539), naive_time(569), 3),
        ],
    )
    assert input_counts[0] < 50
