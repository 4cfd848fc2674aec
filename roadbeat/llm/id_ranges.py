"""Range partitioning on ``doc_id``, for processing rows in ID order.

Unlike Spark's built-in range partitioning, the boundaries are known before the shuffle and are computed without
evaluating any other column. The driver collects one row per range, which is one row per task.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.llm.columns import map_in_batches

# Sentinel for null IDs, chosen so that they sort first.
NULL_ID = -(2**63)


class IdRanges(NamedTuple):
    """The maximum ID and total row weight of each non-empty range, in ascending ID order. Null IDs sort first."""

    last_ids: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, weight: Column, weight_per_range: int) -> IdRanges:
        """Compute ranges with roughly equal row counts, at least one per core if the data allows it."""
        df = df.select(_doc_id_sort_key().alias("doc_id"), weight.alias("weight"))
        total_weight = df.agg(F.sum("weight")).first()[0] or 0
        n_ranges = max(
            -(-total_weight // weight_per_range),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        quantiles = F.lit(np.arange(1, n_ranges + 1) / n_ranges)
        bounds = (
            df.agg(F.percentile_approx("doc_id", quantiles, 10 * n_ranges)).first()[0]
            or []
        )
        range_stats = (
            df.select("*", _range_index(np.array(bounds[:-1], np.int64)).alias("place"))
            .groupBy("place")
            .agg(F.max("doc_id").alias("last_id"), F.sum("weight").alias("weight"))
            .toArrow()
            .sort_by("place")
        )
        return cls(range_stats["last_id"].to_numpy(), range_stats["weight"].to_numpy())

    def number(self) -> Column:
        """Return the zero-based range index of each row's ``doc_id``."""
        return _range_index(self.last_ids)

    def numbers(self, ids: pa.Array) -> pa.Array:
        """Return the zero-based range index of each ID in an Arrow array, for use inside a task."""
        return _find_range_indices(self.last_ids, ids)


def _doc_id_sort_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID))


def _range_index(bounds: np.ndarray) -> Column:
    return map_in_batches(
        _doc_id_sort_key(), lambda: partial(_find_range_indices, bounds), "int"
    )


def _find_range_indices(bounds: np.ndarray, ids: pa.Array) -> pa.Array:
    return pa.array(bounds.searchsorted(ids.fill_null(NULL_ID).to_numpy()), pa.int32())
