"""Shared model utilities for preparing training data and computing error metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.errors import TooFewRowsError
from roadbeat.functions.numbers import as_double, is_finite
from roadbeat.operators.partitions import task_count
from roadbeat.sources.storage import stage_and_count

SEED = 20

# A random forest's trees are trained together, so a fit takes roughly one pass over the data per tree level.
FOREST = {
    "numTrees": 30,
    "maxDepth": 8,
    "minInstancesPerNode": 10,
    "featureSubsetStrategy": "0.5",
    "seed": SEED,
}

_ROWS_PER_TASK = 20_000
# Below this many rows per core, scheduling overhead dominates the cost of a pass.
_ROWS_PER_ACTIVE_CORE = 50_000


def feature_vector(*cols: Column | str) -> Column:
    """Build the MLlib ``features`` column, replacing null and non-finite values with 0."""
    values = F.array(*map(as_double, cols))
    imputed = F.transform(
        values, lambda value: F.when(is_finite(value), value).otherwise(0.0)
    )
    return array_to_vector(imputed).alias("features")


def laid_out(examples: DataFrame) -> DataFrame:
    """Materialize the training rows and coalesce them to a partition count that suits the row count.

    Training makes hundreds of short passes, so the overhead of near-empty tasks would dominate. If an executor is
    lost, its rows are reread from the staged table instead of being recomputed.
    """
    staged_df, row_count = stage_and_count(examples, "examples")
    if not row_count:
        raise TooFewRowsError("There are no complete rows to learn from.")
    return staged_df.coalesce(math.ceil(row_count / _ROWS_PER_TASK))


def repartition_evenly(staged_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition :func:`laid_out` rows evenly across cores and sort each partition by the unique key ``key_cols``.

    Small inputs are returned unchanged. A scan packs small files into partitions by size, which leaves cores idle in
    every pass. Sorting makes consecutive rows follow the same tree path and keeps the order deterministic when a
    partition is recomputed.
    """
    row_count = staged_df.count()
    if (
        row_count
        <= _ROWS_PER_ACTIVE_CORE
        * staged_df.sparkSession.sparkContext.defaultParallelism
    ):
        return staged_df
    return staged_df.repartition(
        task_count(staged_df, row_count), *key_cols
    ).sortWithinPartitions(*key_cols)


def rmse(prediction_col: Column | str, label_col: str) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg(F.pow(_error(prediction_col, label_col), 2)))


def error_report(
    scored_df: DataFrame,
    label_col: str,
    prediction_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the RMSE and MAE of each prediction column in a single pass.

    The grand total row has nulls in the ``by`` columns. Every other row covers one value of one ``by`` column.
    The data is pre-aggregated because grouping sets duplicate their input once per set.
    """
    partial_aggs = [F.count("*").alias("_rows")]
    metrics = [F.sum("_rows").alias("rows")]
    for name in prediction_cols:
        error, (count_col, sq_col, abs_col) = _error(name, label_col), (
            f"_{name}_{suffix}" for suffix in ("n", "squares", "sizes")
        )
        partial_aggs += [
            F.count(error).alias(count_col),
            F.sum(error * error).alias(sq_col),
            F.sum(F.abs(error)).alias(abs_col),
        ]
        mse, mae = (
            F.try_divide(F.sum(sum_col), F.sum(count_col))
            for sum_col in (sq_col, abs_col)
        )
        metrics += [F.sqrt(mse).alias(f"{name}_rmse"), mae.alias(f"{name}_mae")]
    aggregated_df = scored_df.groupBy(*by).agg(*partial_aggs)
    if not by:
        return aggregated_df.agg(*metrics)
    return aggregated_df.groupingSets([[], *([name] for name in by)], *by).agg(*metrics)


def _error(prediction_col: Column | str, label_col: str) -> Column:
    return as_double(prediction_col) - as_double(label_col)
