"""Tests for physical plan properties that determine performance on large and skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from roadbeat.operators.cleaning import FEATURE_PROFILE
from roadbeat.operators.joins import join_aggregate
from roadbeat.operators.messages import parse_records
from roadbeat.operators.trailing import with_trailing_features
from roadbeat.operators.windows import window_features
from roadbeat.plans import conditions, context, speeds
from roadbeat.sources import storage, tables


def get_final_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def hot_rows(spark, configure):
    """Build rows where a third share one point and timestamp, and lower the AQE thresholds so this counts as skew."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 60_000, numPartitions=8).select(
        (key % 500).cast("string").alias("point"),
        F.timestamp_seconds(key).alias("event_time"),
        F.sin("id").alias("current_speed"),
        F.hash("id").alias("delay_seconds"),
    )


def test_filters_do_not_reparse_payload(spark, small_dir):
    cleaned = FEATURE_PROFILE.clean(
        parse_records(tables.MESSAGES.read(spark, small_dir))
    )
    assert get_final_plan(cleaned).count("StructField(freeFlowSpeed,DoubleType") == 1


def test_window_features_use_one_shuffle_with_partial_aggregation(spark, small_dir):
    plan = get_final_plan(window_features(context.feature_readings(spark, small_dir)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan


def test_validation_uses_pushdown_and_hash_deduplication(spark, configure, small_dir):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    plan = get_final_plan(context.valid(spark, small_dir))
    assert (
        "GreaterThan(free_flow_speed,0.0)"
        in re.search(r"PushedFilters: \[.*?\]", plan)[0]
    )
    assert not re.search(r"ReadSchema: .*(frc|landed_at)", plan)
    assert "SortAggregate" not in plan


def test_daily_ranking_applies_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_final_plan(conditions.worst_bottlenecks(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "plan",
    [
        conditions.transitions,
        conditions.closures,
        conditions.reliability,
        speeds.typical_profile,
    ],
)
def test_multi_branch_reports_scan_archive_once(
    spark, configure, monkeypatch, small_dir, plan
):
    def write_table_spy(df, path, write=storage.write_table):
        executed_plans.append(get_final_plan(df))
        return write(df, path)

    executed_plans = []
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    monkeypatch.setattr(storage, "write_table", write_table_spy)
    executed_plans.append(get_final_plan(plan(spark, small_dir)))
    assert "".join(executed_plans).count(tables.READINGS.name) == 1


def test_join_aggregate_uses_skew_join_for_hot_key(hot_rows):
    assert "skew=true" in get_final_plan(
        join_aggregate(hot_rows, hot_rows.groupBy("point").count(), "point")
    )


def test_trailing_features_use_skew_join_for_hot_timestamp(hot_rows):
    assert "skew=true" in get_final_plan(with_trailing_features(hot_rows))
