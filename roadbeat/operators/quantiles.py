"""Exact medians and percentiles without holding a group in memory.

Rows are first counted per distinct value. The counts are then summed into narrow histogram buckets to find the
bucket containing a target rank, and only that bucket is sorted. A task processes either a group's buckets or one
bucket's values.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.functions.numbers import floor_div

# Log-scale buckets are about 1.6% wide, so fewer than 100,000 of them cover all finite doubles.
_BUCKETS_PER_LOG_UNIT = 64

Rank = Callable[[Column], Column]


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count rows per group and value. Returns ``keys``, ``value``, the count as ``weight``, and ``extra_aggs``.

    Keys and values must not be null or NaN.
    """
    return df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        F.count("*").alias("weight"), *extra_aggs
    )


def nearest_rank(percent: int) -> Rank:
    """Return a function that computes a percentile's rank among n values: ``ceil(percent * n / 100)``."""
    return lambda size: floor_div(size * percent + 99, 100)


def values_at_ranks(
    counts: DataFrame, keys: Sequence[str], ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return the size (``readings``) and the value at each 1-based rank for each :func:`value_counts` group."""
    value, size = F.col("value"), F.col("readings")
    bucket = F.signum(value) * F.floor(
        F.log1p(F.abs(value.cast("double"))) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed = counts.withColumn("_band", bucket)

    def sum_preceding_weights(*order_by: str, partition_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("weight").over(window), F.lit(0))

    def contains_rank(rank: Rank) -> Column:
        return (rank(size) - F.col("_before")).between(1, F.col("weight"))

    target_buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("_before", sum_preceding_weights("_band", partition_by=keys))
        .withColumn("readings", F.sum("weight").over(Window.partitionBy(*keys)))
        .filter(reduce(operator.or_, map(contains_rank, ranks.values())))
        .drop("weight")
    )
    return (
        bucketed.join(target_buckets, [*keys, "_band"])
        .withColumn(
            "_before",
            F.col("_before")
            + sum_preceding_weights("value", partition_by=[*keys, "_band"]),
        )
        .groupBy(*keys)
        .agg(
            F.max(size).alias("readings"),
            *(
                F.max(F.when(contains_rank(rank), value)).alias(name)
                for name, rank in ranks.items()
            ),
        )
    )


def medians(counts: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Return ``readings`` and the median per :func:`value_counts` group, averaging the middle two for even sizes."""
    middle_ranks = {
        "_low": lambda size: floor_div(size + 1, 2),
        "_high": lambda size: floor_div(size, 2) + 1,
    }
    median = F.col("_low") / 2 + F.col("_high") / 2
    return values_at_ranks(counts, keys, middle_ranks).select(
        *keys, "readings", median.alias(output_col)
    )
