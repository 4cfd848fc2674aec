"""Boundary tests for each report, with hand-computed expected results."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest

from roadbeat.plans import audits, commutes, conditions, incidents, models, speeds
from roadbeat.sources import tables
from tests.comparison import assert_same_rows
from tests.rows import (
    BASE_TIME,
    DEFAULT_POINT,
    utc_time,
    append_parquet_file,
    naive_time,
    make_reading,
    make_record,
    make_segment,
)

MINUTES_PER_DAY = 24 * 60
SECOND = 1 / 60


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a plan on the given rows, keyed by table name in :mod:`roadbeat.sources.tables`."""

    def run(plan, **rows_by_name):
        rows_by_table = {
            getattr(tables, name.upper()): rows for name, rows in rows_by_name.items()
        }
        for table in tables.ALL:
            append_parquet_file(
                table.path(str(tmp_path)), table.schema, rows_by_table.get(table, [])
            )
        return plan(spark, str(tmp_path))

    return run


def test_condition_duration_is_capped_at_ten_minutes_and_split_at_midnight(report):
    rows = [
        make_reading(1, MINUTES_PER_DAY - 30),
        make_reading(2, MINUTES_PER_DAY - 4),
        make_reading(3, MINUTES_PER_DAY - 4, road_closure=True),
    ]
    monday = BASE_TIME.date()
    tuesday = BASE_TIME.date() + timedelta(days=1)
    assert_same_rows(
        report(conditions.held_seconds, readings=rows),
        [
            (DEFAULT_POINT, monday, "HEAVY", 600.0),
            (DEFAULT_POINT, monday, "CLOSED", 240.0),
            (DEFAULT_POINT, tuesday, "CLOSED", 360.0),
        ],
    )


def test_peak_hour_tie_picks_earliest_full_hour_within_day(report):
    rows = [
        make_reading(minute, minute)
        for minute in range(MINUTES_PER_DAY - 70, MINUTES_PER_DAY, 10)
    ] + [make_reading(0, MINUTES_PER_DAY, current_travel_time=999)]
    assert_same_rows(
        report(conditions.peak_hours, readings=rows),
        [
            (
                DEFAULT_POINT,
                BASE_TIME.date(),
                naive_time(MINUTES_PER_DAY - 70),
                6,
                60,
                55,
            )
        ],
    )


def test_anomaly_must_exceed_five_median_absolute_deviations(report):
    observed = [44.0, 49.0, 49.0, 49.0, 50.0, 50.0, 51.0, 51.0, 51.0, 55.0]
    rows = [make_reading(i, i, current_speed=speed) for i, speed in enumerate(observed)]
    assert_same_rows(
        report(speeds.anomalies, readings=rows),
        [(0, DEFAULT_POINT, naive_time(0), 44.0, 50.0, 1.0, -6.0)],
    )


def test_interpolates_gap_of_six_windows_but_not_seven(report):
    rows = [
        make_reading(1, 0, current_speed=0.0),
        make_reading(2, 70, current_speed=70.0),
        make_reading(3, 150, current_speed=9.0),
    ]
    interpolated = [
        (DEFAULT_POINT, naive_time(minute), 0, float(minute), True)
        for minute in range(10, 70, 10)
    ]
    observed = [
        (DEFAULT_POINT, naive_time(minute), 1, speed, False)
        for minute, speed in ((0, 0.0), (70, 70.0), (150, 9.0))
    ]
    assert_same_rows(
        report(speeds.gap_filled_speeds, readings=rows), interpolated + observed
    )


def test_offset_gaps_are_reported_only_between_offsets_in_same_partition(report):
    rows = [
        make_record(5, 1),
        make_record(6, 2),
        make_record(6, 2),
        make_record(9, 3),
        make_record(7, 4, partition_id=1),
    ]
    assert_same_rows(
        report(audits.missing_offsets, messages=rows),
        [("road_flow", 0, 7, 8, 2, naive_time(2), naive_time(3))],
    )


def test_resend_must_be_within_five_seconds_of_previous_message(report):
    rows = [
        make_record(1, 0),
        make_record(2, 5 * SECOND),
        make_record(3, 10 * SECOND),
        make_record(4, 15.5 * SECOND),
    ]
    expected = [("road_flow", 0, 2, 0, 1, 5.0), ("road_flow", 0, 3, 0, 2, 5.0)]
    assert_same_rows(report(audits.resent_messages, messages=rows), expected)


def test_each_leg_uses_reading_as_of_entry_time_even_after_outlier(report, passes):
    max_int32 = 2**31 - 1
    far_future = datetime(2090, 1, 1, tzinfo=timezone.utc)
    readings = [
        make_reading(1, -30, point="a", current_travel_time=600),
        make_reading(2, 10, point="b", current_travel_time=45),
        make_reading(3, 10 + SECOND, point="b", current_travel_time=max_int32),
        make_reading(
            4, point="a", current_travel_time=max_int32, event_time=far_future
        ),
    ]
    result = report(
        commutes.arrival_times,
        readings=readings,
        segments=[make_segment(1, 0, 1, point="a"), make_segment(2, 1, 2, point="b")],
        routes=[
            (1, 0, 2, utc_time(0)),
            (2, 0, 2, utc_time(SECOND)),
            (3, 0, 2, utc_time(20)),
        ],
        legs=[(1, 1, 1), (1, 2, 2), (2, 1, 1), (2, 2, None), (3, 1, 2), (3, 2, 1)],
    )
    latest_arrival = naive_time(20) + timedelta(seconds=max_int32 + 10)
    assert_same_rows(
        result,
        [
            (1, 2, 645, naive_time(10.75)),
            (2, 1, 10, None),
            (3, 2, max_int32 + 10, latest_arrival),
        ],
    )
    assert passes == [6, 4, 2]


def test_drift_assigns_boundary_value_to_upper_bin(report):
    archive = [make_reading(1, current_speed=49.9)]
    live = [make_record(1, current_speed=50.0)]
    expected_drift = 2 * math.log(2) / 11
    assert_same_rows(
        report(models.input_drift, readings=archive, messages=live),
        [
            ("current_speed", 1, 1, expected_drift),
            ("free_flow_speed", 1, 1, 0.0),
            ("congestion_ratio", 1, 1, expected_drift),
        ],
    )


def test_ingestion_lag_deduplicates_redeliveries_and_reports_clock_skew(report):
    rows = [
        make_record(offset, 60 - lag, landed_at=utc_time(60))
        for offset, lag in enumerate([-1, 2, 3, 90])
    ]
    expected = [("road_flow", 0, naive_time(60), 4, -60.0, 120.0, 5400.0, 5400.0)]
    assert_same_rows(report(audits.landing_lags, messages=rows + rows[-1:]), expected)


def test_readings_conflict_only_if_they_differ_at_same_timestamp(report):
    rows = [
        make_reading(1, 0),
        make_reading(2, 0, confidence=0.1),
        make_reading(3, 1),
        make_reading(4, 1, road_closure=True),
    ]
    assert_same_rows(
        report(audits.conflicts, readings=rows),
        [(DEFAULT_POINT, naive_time(1), 2, 55.0, 55.0, 120, 120, True)],
    )


def test_registered_travel_time_has_ten_percent_tolerance(report):
    within_tolerance = make_segment(
        1, 0, 1, point="a", road_class=" frc2", base_seconds=66
    )
    result = report(
        audits.register_agreement,
        readings=[make_reading(1, point="a"), make_reading(2, point="b")],
        segments=[within_tolerance, make_segment(2, 0, 1, point="b", base_seconds=67)],
    )
    assert_same_rows(
        result.select("segment_id", "class_differs", "time_differs"),
        [(1, False, False), (2, True, True)],
    )


def test_route_is_drivable_only_if_legs_connect_origin_to_destination(report):
    result = report(
        audits.route_faults,
        segments=[make_segment(1, 0, 1), make_segment(2, 1, 2), make_segment(3, 5, 2)],
        routes=[(route_id, 0, 2) for route_id in range(1, 5)],
        legs=[
            (1, 1, 1),
            (1, 9, 2),
            (2, 1, 1),
            (2, 2, 3),
            (3, 1, 1),
            (3, 2, None),
            (3, 3, 2),
        ],
    )
    assert_same_rows(
        result.select("route_id", "legs", "unknown_legs", "breaks", "is_drivable"),
        [
            (1, 2, 0, 0, True),
            (2, 2, 0, 1, False),
            (3, 3, 1, 0, False),
            (4, 0, 0, 0, False),
        ],
    )


def test_incident_interval_includes_start_and_excludes_end(report):
    travel_times = {0: 100, 10: 300, 19: 200, 20: 120}
    result = report(
        incidents.impact,
        readings=[
            make_reading(minute, minute, current_travel_time=seconds)
            for minute, seconds in travel_times.items()
        ],
        segments=[make_segment(1, 0, 1, point=DEFAULT_POINT)],
        incidents=[
            (1, 1, utc_time(10), utc_time(20)),
            (2, 1, utc_time(11), utc_time(12)),
            (3, 1, utc_time(0), utc_time(0)),
        ],
    )
    assert_same_rows(
        result.drop("started_at", "cleared_at"),
        [(1, 1, 2, 2, 0.55, 140.0), (2, 1, 0, 0, None, None)],
    )


def test_alert_may_precede_incident_by_up_to_ten_minutes(report):
    observed = {0: 5.0, 15: 90.0, 99: 5.0, 115: 5.0}
    result = report(
        incidents.alert_scorecard,
        readings=[
            make_reading(minute, minute, current_speed=speed)
            for minute, speed in observed.items()
        ],
        segments=[
            make_segment(1, 0, 1, point=DEFAULT_POINT),
            make_segment(2, 0, 1, district="Quiet"),
        ],
        incidents=[
            (1, 1, utc_time(10), utc_time(20)),
            (2, 1, utc_time(110), utc_time(120)),
            (3, 1, utc_time(100), utc_time(105)),
        ],
    )
    assert_same_rows(
        result, [("UNKNOWN", 2, 1, 0.0, 2, 1), ("Quiet", 0, 0, None, 0, 0)]
    )


def test_subcorridor_is_reported_only_if_shared_by_more_routes(report):
    segments_by_route = {
        1: range(300),
        2: range(300),
        3: range(300),
        4: [7, 8, 9, 7, 8, 9],
    }
    legs = [
        (route_id, i, segment_id)
        for route_id, segment_ids in segments_by_route.items()
        for i, segment_id in enumerate(segment_ids, start=1)
    ]
    expected = [(1, 1, 300, list(range(300)), 3), (1, 8, 3, [7, 8, 9], 4)]
    assert_same_rows(report(commutes.shared_corridors, legs=legs), expected)
