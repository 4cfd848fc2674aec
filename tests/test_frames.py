"""Tests for trailing averages vectorized over each partition, using synthetic readings."""

from __future__ import annotations

import math
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadbeat.functions.clock import to_micros
from roadbeat.models import delay
from roadbeat.operators.partitions import TASK_ROWS_SETTING, repartition_by_row_count
from roadbeat.operators.trailing import TRAILING_COLUMNS, with_trailing_features
from roadbeat.session import PARQUET_TIMESTAMP_SETTINGS, ARROW_BATCH_SETTINGS
from roadbeat.sources import schemas
from tests.comparison import assert_same_rows
from tests.rows import make_df, make_reading
from tests.test_physical_plans import get_final_plan


def make_polls(spark, num_rows, point, epoch_seconds):
    edge_values = F.array(*map(F.lit, (math.inf, 1e300, None)))
    return spark.range(num_rows).select(
        "id",
        point.cast("string").alias("point"),
        F.timestamp_seconds(epoch_seconds).alias("event_time"),
        F.when(F.col("id") % 997 == 0, F.get(edge_values, F.col("id") % 3))
        .otherwise(2 + F.sin("id"))
        .alias("current_speed"),
        F.when(F.col("id") % 7 > 0, F.hash("id")).alias("delay_seconds"),
    )


def reference_trailing_features(df, span=timedelta(minutes=10)):
    window = (
        Window.partitionBy("point")
        .orderBy(F.unix_micros("event_time"))
        .rangeBetween(-to_micros(span), -1)
    )
    aggregates = F.count("*"), F.avg("current_speed"), F.avg("delay_seconds")
    return df.withColumns(
        {name: agg.over(window) for name, agg in zip(TRAILING_COLUMNS, aggregates)}
    )


def test_hot_key_within_task_row_limit_needs_no_extra_scan_or_shuffle(spark, configure):
    configure({TASK_ROWS_SETTING: 3000})
    df = make_polls(
        spark,
        12_000,
        F.when(F.col("id") < 1500, -1).otherwise(F.col("id") % 300),
        F.col("id"),
    )
    trailing = with_trailing_features(df)
    plan = get_final_plan(trailing)
    assert (plan.count("Range ("), plan.count("Exchange hashpartitioning")) == (1, 1)
    assert "MapInArrow" in plan
    assert_same_rows(trailing, reference_trailing_features(df))


@pytest.mark.parametrize(
    "span", [timedelta(minutes=10), timedelta(hours=7), timedelta(days=36_500)]
)
def test_matches_range_window_across_blocks_with_ties_and_edge_values(
    spark, configure, span
):
    configure({TASK_ROWS_SETTING: 10_000})
    df = make_polls(spark, 30_000, F.col("id") % 700, F.hash("id") % 30 * 120)
    assert_same_rows(
        with_trailing_features(df, span), reference_trailing_features(df, span)
    )


def test_task_row_limit_holds_with_too_few_shuffle_partitions(spark, configure):
    configure({TASK_ROWS_SETTING: 1000, "spark.sql.shuffle.partitions": "1"})
    partition_sizes = (
        repartition_by_row_count(spark.range(3000), 3000, "id")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] <= 1000


def test_default_session_writes_timestamp_statistics_and_leaves_config_unchanged(
    spark, configure, path
):
    configure(PARQUET_TIMESTAMP_SETTINGS)
    spark.conf.unset(*PARQUET_TIMESTAMP_SETTINGS)
    delay.write_training_table(
        make_df(spark, schemas.READINGS, [make_reading(1, 1), make_reading(2, 2)]),
        path("training"),
    )
    (file,) = Path(path("training")).glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(2).statistics.has_min_max
    assert not any(
        spark.conf.get(name, None)
        for name in PARQUET_TIMESTAMP_SETTINGS | ARROW_BATCH_SETTINGS
    )
