"""Tests for trailing-window features on low-volume points (single shuffle) and high-volume points."""

from __future__ import annotations

import re
from datetime import timedelta
from statistics import fmean

import pytest

from roadbeat.models import delay
from roadbeat.operators.cleaning import FEATURE_PROFILE
from roadbeat.operators.partitions import TASK_ROWS_SETTING
from roadbeat.operators.trailing import TRAILING_COLUMNS, with_trailing_features
from roadbeat.sources import schemas
from tests.comparison import assert_same_rows
from tests.rows import make_df, make_reading
from tests.test_physical_plans import get_final_plan


@pytest.mark.parametrize("span", [600, 3 * 86_400])
def test_trailing_window_spans_midnight_for_high_and_low_volume_points(spark, span):
    rows, expected = [], []
    for point, seconds in {
        "busy": range(-1100, 200),
        "quiet": [*range(-1200, 1200, 60), 0, -600, 200_000],
    }.items():
        for second in seconds:
            window_speeds = [
                other_second % 97
                for other_second in seconds
                if second - span <= other_second < second
            ]
            expected.append(
                (len(rows), len(window_speeds), fmean(window_speeds), 60.0)
                if window_speeds
                else (len(rows), 0, None, None)
            )
            rows.append(
                make_reading(
                    len(rows), second / 60, point=point, current_speed=second % 97.0
                )
            )
    cleaned_df = FEATURE_PROFILE.clean(make_df(spark, schemas.READINGS, rows))
    trailing_df = with_trailing_features(cleaned_df, timedelta(seconds=span))
    assert_same_rows(trailing_df.select("reading_id", *TRAILING_COLUMNS), expected)


def test_trailing_features_use_one_shuffle_for_low_volume_points(spark):
    cleaned_df = FEATURE_PROFILE.clean(
        make_df(
            spark,
            schemas.READINGS,
            [make_reading(minute, minute) for minute in range(30)],
        )
    )
    assert (
        get_final_plan(with_trailing_features(cleaned_df)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_training_rows_use_one_shuffle_for_low_volume_points(spark):
    training_df = delay.training_rows(
        make_df(
            spark,
            schemas.READINGS,
            [make_reading(minute, minute) for minute in range(30)],
        )
    )
    assert get_final_plan(training_df).count("Exchange hashpartitioning") == 1
    assert_same_rows(
        training_df.select("reading_id", "avg_delay_last10min"),
        [(minute, 60.0) for minute in range(1, 30)],
    )


@pytest.mark.parametrize(
    ("minutes_apart", "key"), [(1, "_block"), (1 / 60, "_slice")], ids=["quiet", "busy"]
)
def test_shuffle_partitions_scale_with_training_row_count(
    spark, configure, minutes_apart, key
):
    configure({TASK_ROWS_SETTING: 100})
    readings_df = make_df(
        spark,
        schemas.READINGS,
        [
            make_reading(reading_id, reading_id * minutes_apart)
            for reading_id in range(1200)
        ],
    )
    training_df = delay.training_rows(readings_df)
    assert (
        int(
            re.search(
                rf"Exchange hashpartitioning\({key}#.*?, (\d+)\)",
                get_final_plan(training_df),
            )[1]
        )
        >= 12
    )
    assert_same_rows(
        training_df.select("reading_id", "avg_delay_last10min"),
        [(reading_id, 60.0) for reading_id in range(1, 1200)],
    )
