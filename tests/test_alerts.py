"""Tests for standstill alert state transitions at high and low polling rates."""

from __future__ import annotations

from roadbeat.analytics.conditions import (
    CLEARED,
    RAISED,
    alert_changes,
    filter_alert_triggers,
)
from roadbeat.operators.validation import filter_valid
from roadbeat.sources import schemas
from tests.comparison import assert_same_rows
from tests.rows import make_df, make_reading
from tests.test_physical_plans import get_final_plan


def test_deduplication_and_ordering_share_a_shuffle(spark):
    rows, expected = [], []
    for first_id, point, interval_minutes in (
        (0, "busy", 1 / 60),
        (10_000, "quiet", 5),
    ):
        for poll in range(1500):
            is_slow = poll // 100 % 2 == 0
            rows.append(
                make_reading(
                    first_id + poll,
                    poll * interval_minutes,
                    point=point,
                    current_speed=5.0 if is_slow else 90.0,
                )
            )
            if poll % 100 == 0:
                expected.append((first_id + poll, RAISED if is_slow else CLEARED))
    changes = alert_changes(
        filter_alert_triggers(
            filter_valid(make_df(spark, schemas.READINGS, rows + rows[::50]))
        )
    )
    assert_same_rows(changes.select("reading_id", "alert"), expected)
    assert "hashpartitioning(reading_id" not in get_final_plan(changes)
    assert get_final_plan(changes).count("- Exchange hashpartitioning") == 2
