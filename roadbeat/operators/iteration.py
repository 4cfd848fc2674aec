"""Iterative DataFrame computations that checkpoint every iteration to shared storage."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from itertools import cycle
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.sources.storage import new_temp_path, write_with_metrics


class IterationCheckpointer:
    """Checkpoint loop state to two alternating temporary tables.

    Losing an executor costs at most the current iteration, query plans do not grow, and storage is limited to two
    checkpoints. An iteration may only read the previous checkpoint, because older ones are overwritten.
    """

    def __init__(self, spark: SparkSession) -> None:
        root = new_temp_path(spark, "loop")
        self._paths = cycle([posixpath.join(root, "even"), posixpath.join(root, "odd")])

    def save(
        self, state: DataFrame, metric: Column | None = None
    ) -> tuple[DataFrame, Any]:
        """Write ``state`` and return a scan of it with a metric observed during the write (row count by default)."""
        metric_exprs = {"measure": F.count("*") if metric is None else metric}
        checkpoint, metrics = write_with_metrics(state, next(self._paths), metric_exprs)
        return checkpoint, metrics["measure"]


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` until it marks no row as ``changed``. There is no iteration limit."""
    checkpointer = IterationCheckpointer(state.sparkSession)
    while True:
        state, changed_count = checkpointer.save(step(state), F.count_if("changed"))
        if not changed_count:
            return state.drop("changed")


def iterate_until_keys_converge(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], key: str
) -> DataFrame:
    """Like :func:`iterate_until_converged`, for rows that only affect other rows with the same ``key``.

    As soon as none of a key's rows change, they are appended to the result table and excluded from later iterations.
    """
    spark = state.sparkSession
    checkpointer = IterationCheckpointer(spark)
    converged_path = new_temp_path(spark, "settled")
    while True:
        checkpoint, changed_count = checkpointer.save(
            step(state), F.count_if("changed")
        )
        df = checkpoint.drop("changed")
        changed_keys = checkpoint.filter("changed").select(key)
        df.join(changed_keys, key, "left_anti").write.parquet(converged_path, "append")
        if not changed_count:
            return spark.read.schema(df.schema).parquet(converged_path)
        state = df.join(changed_keys, key, "left_semi")
