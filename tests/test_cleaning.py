"""Tests for null filling, filtering, labelling and windowing on hand-written rows."""

from __future__ import annotations

import math

import pytest

from roadbeat.operators.cleaning import CLEAN_PROFILE, FEATURE_PROFILE, normalize
from roadbeat.operators.windows import window_features
from roadbeat.sources import schemas, tables
from tests.comparison import assert_same_rows, collect_tuples
from tests.rows import DEFAULT_POINT, make_df, naive_time, make_reading

# (reading overrides, banded label, threshold label). Free-flow speed defaults to 100. A None label means dropped.
LABEL_CASES = [
    ({"current_speed": None}, "FREE_FLOW", "STAND STILL"),
    ({"current_speed": math.nan}, "FREE_FLOW", "STAND STILL"),
    ({"current_speed": -1.0}, None, "STAND STILL"),
    ({"current_speed": 20.0}, "MODERATE", "STAND STILL"),
    ({"current_speed": 30.0}, "MODERATE", "HEAVY"),
    ({"current_speed": 49.0}, "MODERATE", "HEAVY"),
    ({"current_speed": 49.5}, "FREE_FLOW", "HEAVY"),
    ({"current_speed": 50.0}, "HEAVY", "HEAVY"),
    ({"current_speed": 60.0}, "HEAVY", "MODERATE"),
    ({"current_speed": 80.0}, "HEAVY", "MODERATE"),
    ({"current_speed": 80.5}, "FREE_FLOW", "MODERATE"),
    ({"current_speed": 81.0}, "STAND STILL", "MODERATE"),
    ({"current_speed": 90.0}, "STAND STILL", "FREE_FLOW"),
    ({"current_speed": 100.0}, "STAND STILL", "FREE_FLOW"),
    ({"current_speed": 110.0}, "FREE_FLOW", "FREE_FLOW"),
    ({"road_closure": True}, "CLOSED", "CLOSED"),
    ({"road_closure": None}, "HEAVY", "HEAVY"),
    ({"road_closure": True, "free_flow_speed": 0.0}, None, None),
    ({"free_flow_speed": math.nan}, None, None),
    ({"free_flow_travel_time": None}, "HEAVY", None),
    ({"confidence": None}, "HEAVY", "HEAVY"),
    ({"confidence": 1.0}, "HEAVY", "HEAVY"),
    ({"confidence": -0.1}, None, None),
    ({"confidence": 1.1}, None, None),
]


@pytest.mark.parametrize(
    ("profile", "place"), [(CLEAN_PROFILE, 1), (FEATURE_PROFILE, 2)]
)
def test_filters_and_labels_boundary_values(spark, profile, place):
    readings = make_df(
        spark,
        schemas.READINGS,
        [
            make_reading(reading_id, **case[0])
            for reading_id, case in enumerate(LABEL_CASES)
        ],
    )
    expected = [
        (reading_id, case[place])
        for reading_id, case in enumerate(LABEL_CASES)
        if case[place]
    ]
    assert_same_rows(
        profile.clean(readings).select("reading_id", "traffic_condition"), expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_delay_may_be_negative_and_is_null_on_overflow(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rows = [
        make_reading(1),
        make_reading(2, current_travel_time=None),
        make_reading(3, current_travel_time=-(2**31)),
    ]
    cleaned = FEATURE_PROFILE.clean(make_df(spark, schemas.READINGS, rows))
    assert_same_rows(
        cleaned.select("reading_id", "delay_seconds"), [(1, 60), (2, -60), (3, None)]
    )


def test_normalize_trims_only_spaces_and_preserves_empty_strings(spark):
    rows = [
        make_reading(1, point=" a\t", frc=" frc2 "),
        make_reading(2, point="  ", frc="ü "),
        make_reading(3, point=None, frc=None),
    ]
    assert_same_rows(
        normalize(make_df(spark, schemas.READINGS, rows)).select("point", "frc"),
        [("a\t", "FRC2"), ("", "Ü "), ("UNKNOWN", "UNKNOWN")],
    )


def test_normalize_is_idempotent(spark, odd_dir):
    normalized = normalize(tables.READINGS.read(spark, odd_dir))
    assert_same_rows(normalize(normalized), normalized)


def test_windows_are_half_open_and_average_per_row_ratios(spark):
    rows = [
        make_reading(1, 0, current_speed=10.0, free_flow_speed=20.0),
        make_reading(2, 9.999, current_speed=100.0, current_travel_time=60),
        make_reading(3, 10),
        make_reading(4, event_time=None),
    ]
    assert_same_rows(
        window_features(FEATURE_PROFILE.clean(make_df(spark, schemas.READINGS, rows))),
        [
            (
                DEFAULT_POINT,
                naive_time(0),
                naive_time(10),
                55.0,
                30.0,
                0.75,
                100.0,
                10.0,
                2,
            ),
            (
                DEFAULT_POINT,
                naive_time(10),
                naive_time(20),
                55.0,
                60.0,
                0.55,
                55.0,
                55.0,
                1,
            ),
        ],
    )


def test_windows_count_all_rows_with_event_time(spark, small_dir):
    cleaned = FEATURE_PROFILE.clean(tables.READINGS.read(spark, small_dir))
    columns = [
        "min_speed_10min",
        "avg_speed_10min",
        "max_speed_10min",
        "traffic_events_10min",
    ]
    windows = collect_tuples(window_features(cleaned).select(*columns))
    assert all(
        min_speed <= avg_speed <= max_speed
        for min_speed, avg_speed, max_speed, _ in windows
    )
    assert (
        sum(row[-1] for row in windows) == cleaned.dropna(subset=["event_time"]).count()
    )
