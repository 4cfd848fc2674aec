"""Tests for the operators that split hot keys, checked against plain Python reference implementations."""

from __future__ import annotations

import math
import statistics
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from roadbeat.analytics.register import build_point_lookup, match_nearest_segments
from roadbeat.operators import asof, quantiles, sequences
from roadbeat.operators.cleaning import FEATURE_PROFILE
from roadbeat.operators.trailing import (
    totals_after,
    totals_before,
    with_trailing_features,
)
from roadbeat.sources import schemas
from tests.comparison import assert_same_rows
from tests.rows import (
    DEFAULT_POINT,
    utc_time,
    make_df,
    naive_time,
    make_reading,
    make_segment,
)

MICROSECOND = 1 / 60_000_000
SLICE_LENGTHS = [timedelta(seconds=1), timedelta(minutes=7), timedelta(days=30)]


@pytest.fixture(scope="module")
def polls() -> list[tuple]:
    """Return sorted (point, minute, id, speed) tuples, with many tied timestamps and some before 1970."""
    rng = Random(5)
    minutes = [*range(60), *range(100, 400, 10), -(10**8), -(10**8) - 3]
    ids = rng.sample(range(10_000), 400)
    speeds = [1.0, 1.0, 1.0, 2.0]
    return sorted(
        (rng.choice("aaab"), rng.choice(minutes), id_, rng.choice(speeds))
        for id_ in ids
    )


def make_readings_df(spark, polls):
    rows = [
        make_reading(id_, minute, point=point, current_speed=speed)
        for point, minute, id_, speed in polls
    ]
    return make_df(spark, schemas.READINGS, Random(6).sample(rows, len(rows)))


def group_by_point(polls) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(polls, key=lambda poll: poll[0])]


@pytest.mark.parametrize("slice_length", SLICE_LENGTHS)
def test_lag_lead_and_row_number_are_independent_of_slice_length(
    spark, polls, slice_length
):
    ordering = sequences.readings_by_point(slice_length)
    readings = make_readings_df(spark, polls)
    id_lists = [[poll[2] for poll in group] for group in group_by_point(polls)]
    assert_same_rows(
        sequences.with_previous(readings, ordering, "reading_id").select(
            "reading_id", "previous.*"
        ),
        [pair for ids in id_lists for pair in zip(ids, [None, *ids])],
    )
    assert_same_rows(
        sequences.with_next(readings, ordering, "reading_id").select(
            "reading_id", "next.*"
        ),
        [pair for ids in id_lists for pair in zip(ids, [*ids[1:], None])],
    )
    assert_same_rows(
        sequences.with_row_number(readings, ordering, "place").select(
            "place", "reading_id"
        ),
        [pair for ids in id_lists for pair in enumerate(ids, start=1)],
    )


@pytest.mark.parametrize("slice_length", SLICE_LENGTHS)
def test_runs_are_independent_of_slice_length(spark, polls, slice_length):
    expected = []
    for group in group_by_point(polls):
        runs = []
        for poll in group:
            if runs and runs[-1][-1][3] == poll[3] and poll[1] - runs[-1][-1][1] <= 10:
                runs[-1].append(poll)
            else:
                runs.append([poll])
        for run, next_run in zip(runs, [*runs[1:], None]):
            point, minute, id_, speed = run[0]
            next_time = next_run and naive_time(next_run[0][1])
            expected.append(
                (
                    point,
                    speed,
                    id_,
                    naive_time(minute),
                    naive_time(run[-1][1]),
                    len(run),
                    next_time,
                )
            )
    result = sequences.runs(
        make_readings_df(spark, polls),
        ["current_speed"],
        timedelta(minutes=10),
        1,
        slice_length,
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("slice_length", SLICE_LENGTHS)
def test_rolling_totals_are_independent_of_slice_length(
    spark, configure, polls, slice_length
):
    def sum_speeds(point: str, start: int, end: int) -> float | None:
        return (
            sum(
                poll[3]
                for poll in polls
                if poll[0] == point and start <= poll[1] <= end
            )
            or None
        )

    configure({sequences.SLICE_SETTING: str(slice_length.total_seconds())})
    speed_sums = (
        make_readings_df(spark, polls)
        .groupBy("point", "event_time")
        .agg(F.sum("current_speed").alias("speeds"))
    )
    keys = {poll[:2] for poll in polls}
    for totals_fn, start, end in ((totals_before, -10, -1), (totals_after, 1, 10)):
        assert_same_rows(
            totals_fn(speed_sums, timedelta(minutes=10), {"speeds": sequences.SUM}),
            [
                (
                    point,
                    naive_time(minute),
                    sum_speeds(point, minute + start, minute + end),
                )
                for point, minute in keys
            ],
        )


@pytest.mark.parametrize("slice_length", SLICE_LENGTHS)
def test_asof_join_is_independent_of_slice_length_and_stores_readings_at_most_twice(
    spark, configure, polls, slice_length
):
    def get_latest_id(point: str, minute: int) -> int | None:
        return next(
            (
                poll[2]
                for poll in polls[::-1]
                if poll[0] == point and 0 <= minute - poll[1] <= 15
            ),
            None,
        )

    configure({sequences.SLICE_SETTING: str(slice_length.total_seconds())})
    keys = [
        (point, minute)
        for point in "abc"
        for minute in (*range(-5, 420, 3), -(10**8) + 1)
    ]
    lookups = make_df(
        spark,
        "point string, asked_at timestamp",
        [(point, utc_time(minute)) for point, minute in keys],
    )
    timeline = asof.build_timeline(make_readings_df(spark, polls))
    assert timeline.count() <= 2 * len(polls)
    result = asof.with_latest_reading(
        lookups, "asked_at", timeline, timedelta(minutes=15)
    )
    assert_same_rows(
        result.select("point", "asked_at", "reading.reading_id"),
        [
            (point, naive_time(minute), get_latest_id(point, minute))
            for point, minute in keys
        ],
    )


def test_rejects_zero_slice_length(spark, configure):
    configure({sequences.SLICE_SETTING: "0"})
    with pytest.raises(ValueError, match=sequences.SLICE_SETTING):
        sequences.time_slice(spark.range(1))


def test_medians_and_percentiles_are_exact(spark):
    rng = Random(8)
    groups = {
        "one": [3.0],
        "two": [-1e300, 1e300],
        "equal": [5.0] * 9,
        "narrow": [50 + rng.random() / 100 for _ in range(500)],
        "wide": [rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-5, 5) for _ in range(301)],
    }
    df = make_df(
        spark,
        "name string, amount double",
        [(name, value) for name in groups for value in groups[name]],
    )
    counts = quantiles.value_counts(df, ["name"], "amount")
    assert_same_rows(
        quantiles.medians(counts, ["name"], "median"),
        [
            (name, len(values), statistics.median(values))
            for name, values in groups.items()
        ],
    )
    assert_same_rows(
        quantiles.values_at_ranks(
            counts, ["name"], {"p95": quantiles.nearest_rank(95)}
        ).drop("readings"),
        [
            (name, sorted(values)[math.ceil(95 * len(values) / 100) - 1])
            for name, values in groups.items()
        ],
    )


def test_trailing_window_is_half_open_and_recovers_from_infinite_value(spark):
    rows = [
        make_reading(1, 3, current_speed=math.inf),
        make_reading(2, 13, current_speed=10.0),
        make_reading(3, 13, current_speed=30.0, current_travel_time=-(2**31)),
        make_reading(4, 13 + MICROSECOND),
        make_reading(5, 14, point="elsewhere"),
    ]
    trailing = with_trailing_features(
        FEATURE_PROFILE.clean(make_df(spark, schemas.READINGS, rows))
    )
    assert_same_rows(
        trailing.select(
            "reading_id", "history_rows", "avg_speed_last10min", "avg_delay_last10min"
        ),
        [
            (1, 0, None, None),
            (2, 1, math.inf, 60.0),
            (3, 1, math.inf, 60.0),
            (4, 2, 20.0, 60.0),
            (5, 0, None, None),
        ],
    )


def test_asof_join_max_age_is_inclusive(spark):
    max_age = timedelta(minutes=30)
    spans = make_df(
        spark,
        "point string, earliest timestamp, latest timestamp",
        [(DEFAULT_POINT, utc_time(8), utc_time(101))],
    )
    readings = make_df(
        spark,
        schemas.READINGS,
        [make_reading(1, 9), make_reading(2, 9), make_reading(3, 100)],
    )
    timeline = asof.build_timeline(asof.prefilter_by_spans(readings, spans, max_age))
    expected_ids = {9 - MICROSECOND: None, 9: 2, 39: 2, 39 + MICROSECOND: None, 101: 3}
    lookups = make_df(
        spark,
        "point string, asked_at timestamp",
        [(DEFAULT_POINT, utc_time(minute)) for minute in expected_ids]
        + [(DEFAULT_POINT,)],
    )
    assert_same_rows(
        asof.with_latest_reading(lookups, "asked_at", timeline, max_age).select(
            "asked_at", "reading.reading_id"
        ),
        [(naive_time(minute), id_) for minute, id_ in expected_ids.items()]
        + [(None, None)],
    )


def test_prefilter_drops_readings_between_distant_spans(spark):
    span_rows = [
        (DEFAULT_POINT, utc_time(start), utc_time(start + 10))
        for start in (100, 105, 900)
    ]
    spans = make_df(
        spark, "point string, earliest timestamp, latest timestamp", span_rows
    )
    readings = make_df(
        spark,
        schemas.READINGS,
        [make_reading(minute, minute) for minute in range(1000)],
    )
    filtered_df = asof.prefilter_by_spans(readings, spans, timedelta(minutes=30))
    assert_same_rows(
        filtered_df.select("reading_id"), zip([*range(70, 116), *range(870, 911)])
    )


def test_segment_matching_handles_pole_and_antimeridian_and_breaks_ties_by_lowest_id(
    spark,
):
    segment_points = [
        "89.9995,0",
        "0,179.9999",
        "5.0,5",
        "5,5.00",
        "20.00179,20",
        "40.00181,40",
    ]
    expected_ids = {
        "89.9995,180": 0,
        "0,-179.9999": 1,
        " 5,5": 2,
        "20,20": 4,
        "40,40": None,
    }
    expected_ids["90.0000000000000000001,0"] = None
    segments = [
        make_segment(segment_id, 0, 0, point=point)
        for segment_id, point in enumerate(segment_points)
    ]
    readings = make_df(
        spark,
        schemas.READINGS,
        [make_reading(1, point=point) for point in expected_ids],
    )
    matched = match_nearest_segments(
        readings, make_df(spark, schemas.SEGMENTS, segments)
    )
    assert_same_rows(
        matched.select("point", "segment_id"),
        [(point.strip(), id_) for point, id_ in expected_ids.items()],
    )


def test_point_lookup_deduplicates_segments_that_share_a_point(spark):
    rows = [
        make_segment(2, 0, 1, road_name="Second"),
        make_segment(1, 0, 1, road_name="First"),
    ]
    assert_same_rows(
        build_point_lookup(make_df(spark, schemas.SEGMENTS, rows), "road_name").drop(
            "point"
        ),
        [("First",)],
    )
