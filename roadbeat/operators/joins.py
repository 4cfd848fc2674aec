"""Helpers for joins on skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadbeat.sources.storage import stage_and_count

_MAX_BROADCAST_KEYS = 10_000


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with an aggregate on the same key, in a way that lets Spark split a hot key.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly from a shuffle. An
    aggregate is already partitioned by its key and would be joined without one, so it is rebalanced first.
    """
    return df.join(agg_df.hint("rebalance"), on, how)


def stage_hot_keys(hot_keys: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Stage and count hot keys. Small key sets get a broadcast hint, since a shuffle join on them would be skewed."""
    staged, key_count = stage_and_count(hot_keys, label)
    return (
        staged.hint("broadcast") if key_count <= _MAX_BROADCAST_KEYS else staged
    ), key_count
