"""Size shuffle partitions by row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

TASK_ROWS_SETTING = "spark.roadbeat.rowsPerTask"
DEFAULT_TASK_ROWS = 2_000_000


def task_count(df: DataFrame, row_count: int) -> int:
    """Return the number of tasks needed to fit ``row_count`` rows in memory, rounded up to a multiple of the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(row_count / (cores * max_rows_per_task(df))))


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys`` into partitions small enough to sort without spilling.

    AQE can coalesce these partitions but never splits them, so it only picks the count when all rows fit in one task.
    """
    if row_count > max_rows_per_task(df):
        return df.repartition(task_count(df, row_count), *keys)
    return df.repartition(*keys)


def max_rows_per_task(df: DataFrame) -> int:
    """Return the maximum number of rows that one task may hold in memory."""
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
