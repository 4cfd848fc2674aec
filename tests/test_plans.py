"""Tests that plans match their reference SQL, or satisfy their invariants when there is no SQL equivalent."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from datetime import timedelta
from typing import Any

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import StreamingQuery

from roadbeat.operators.sequences import SLICE_SETTING
from roadbeat.plans import areas, ingest, speeds
from roadbeat.plans import shared_sql as sql
from roadbeat.plans.catalog import all_plans, get_plan_sql
from roadbeat.sources.storage import stage
from tests.comparison import assert_matches_sql, collect_tuples, run_sql

PLANS_WITH_SQL = {
    name: plan for name, plan in all_plans().items() if get_plan_sql(plan)
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture
def unscalable_operators(spark, monkeypatch) -> set[str]:
    """Record unscalable physical operators in any DataFrame the test writes or collects, or any stream it awaits."""
    found = set()

    def spy_on(cls: type, method: str, explain: Callable[[Any], str]) -> None:
        def run_and_inspect(self, *args, original=getattr(cls, method), **kwargs):
            result = original(self, *args, **kwargs)
            physical_plan = explain(self)
            found.update(
                operator
                for operator in UNSCALABLE_OPERATORS
                if operator in physical_plan
            )
            return result

        monkeypatch.setattr(cls, method, run_and_inspect)

    spy_on(
        type(spark.range(0)),
        "toArrow",
        lambda df: df._jdf.queryExecution().simpleString(),
    )
    spy_on(
        DataFrameWriter,
        "parquet",
        lambda writer: writer._df._jdf.queryExecution().simpleString(),
    )
    spy_on(
        StreamingQuery,
        "awaitTermination",
        lambda query: query._jsq.explainInternal(False),
    )
    return found


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(
    spark, on_both_table_sets, unscalable_operators, name
):
    def check(data_dir: str) -> None:
        plan = PLANS_WITH_SQL[name]
        result = plan(spark, data_dir).toArrow()
        assert result.num_rows > 0
        assert_matches_sql(result, data_dir, get_plan_sql(plan))

    on_both_table_sets(check)
    assert not unscalable_operators


@pytest.mark.parametrize(
    "name",
    [
        "features.trailing_history",
        "commutes.times_at_departure",
        "conditions.closures",
        "incidents.impact",
    ],
)
def test_shorter_time_slices_do_not_change_results(spark, configure, odd_dir, name):
    configure({SLICE_SETTING: "7"})
    assert_matches_sql(
        PLANS_WITH_SQL[name](spark, odd_dir),
        odd_dir,
        get_plan_sql(PLANS_WITH_SQL[name]),
    )


def test_cross_join_is_detected_when_result_is_staged(spark, unscalable_operators):
    stage(spark.range(2).crossJoin(spark.range(2).toDF("other")), "pairs").toArrow()
    assert unscalable_operators


@pytest.mark.parametrize(
    ("plan", "first_landing"),
    [
        (ingest.cleaned_messages, "2000-01-01"),
        (ingest.cleaned_from_latest, "2025-03-18"),
    ],
)
def test_cleaning_deduplicates_to_one_intact_row_per_key(
    spark, data_dir, plan, first_landing
):
    result = plan(spark, data_dir).drop("processed_at").toArrow()
    columns = ", ".join(result.column_names)
    candidates = run_sql(
        data_dir,
        f"SELECT {columns} FROM {sql.BANDED_MESSAGES} WHERE landed_at >= '{first_landing}'",
    )

    assert set(map(repr, collect_tuples(result))) <= set(
        map(repr, collect_tuples(candidates))
    )
    actual_keys, expected_keys = (
        collect_tuples(table.select(["message_key", "msg_offset", "point"]))
        for table in (result, candidates)
    )
    assert len(actual_keys) == len(set(actual_keys))
    assert set(actual_keys) == set(expected_keys)


def test_percentiles_are_observed_speeds_within_one_percent_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for frc, hour, speed in collect_tuples(
        run_sql(data_dir, f"SELECT frc, hour, current_speed FROM {sql.VALID_READINGS}")
    ):
        groups[frc, hour].append(speed)
    result = collect_tuples(speeds.class_percentiles(spark, data_dir))

    assert sorted(row[:2] for row in result) == sorted(groups)
    for frc, hour, reading_count, *estimates in result:
        values = groups[frc, hour]
        assert reading_count == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.15, 0.5, 0.85), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * reading_count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * reading_count - 1
            )


def test_active_point_estimates_are_within_five_percent(spark, data_dir):
    valid_rows = collect_tuples(
        run_sql(
            data_dir,
            f"SELECT event_date, point, congestion_ratio < 0.6 FROM {sql.VALID_READINGS}",
        )
    )
    result = collect_tuples(areas.active_points(spark, data_dir))

    assert sorted(row[0] for row in result) == sorted({day for day, _, _ in valid_rows})
    for report_date, reading_count, *estimates in result:
        assert reading_count == sum(day == report_date for day, _, _ in valid_rows)
        exact_counts = [
            len(
                {
                    point
                    for day, point, congested in valid_rows
                    if start_date <= day <= report_date and (congested or any_speed)
                }
            )
            for start_date in (report_date, report_date - timedelta(days=6))
            for any_speed in (True, False)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
