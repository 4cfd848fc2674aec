"""Approximate quantiles for tables too large to sketch every value. All test data is synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadbeat.models import delay
from roadbeat.models.delay import INPUTS, LABEL, BoostingParams, DelayModel
from roadbeat.operators.sketches import approximate_quantiles

LARGE_ROW_COUNT = 1_200_000
ERROR = 0.0002
QUANTILE_LEVELS = np.linspace(0, 1, 101).tolist()


@pytest.mark.parametrize("partitions", [1, 7])
def test_quantiles_are_within_rank_error(spark, partitions):
    column_exprs = {
        "rising": F.col("id"),
        "tied": F.col("id") % 3,
        "long_tail": F.exp(10 * F.randn(1)),
    }
    df = (
        spark.range(2 * LARGE_ROW_COUNT, numPartitions=partitions)
        .filter(F.col("id") < LARGE_ROW_COUNT)
        .withColumns(column_exprs)
        .drop("id")
    )
    column_quantiles = approximate_quantiles(
        df, LARGE_ROW_COUNT, df.columns, QUANTILE_LEVELS, ERROR
    )
    for sorted_values, quantiles in zip(
        map(np.sort, df.toArrow().columns), column_quantiles, strict=True
    ):
        min_ranks, max_ranks = (
            sorted_values.searchsorted(quantiles, side) / LARGE_ROW_COUNT
            for side in ("left", "right")
        )
        assert np.all(
            (min_ranks - ERROR <= QUANTILE_LEVELS)
            & (QUANTILE_LEVELS <= max_ranks + ERROR)
        )
        assert (quantiles[0], quantiles[-1]) == (sorted_values[0], sorted_values[-1])


def test_small_table_matches_builtin_approx_quantile(spark):
    df = spark.range(60_000, numPartitions=1).select(F.sin("id").alias("wave"))
    assert approximate_quantiles(
        df, 60_000, ["wave"], QUANTILE_LEVELS, ERROR
    ) == df.approxQuantile(["wave"], QUANTILE_LEVELS, ERROR)


def test_large_fit_sketches_a_sample_and_trains_on_all_rows(spark, monkeypatch):
    numeric_features = {
        name: (F.col("id") % 20).cast("double")
        for name in INPUTS
        if name != "frc_index"
    }
    training_df = spark.range(LARGE_ROW_COUNT, numPartitions=4).withColumns(
        {**numeric_features, "frc": F.lit("FRC1"), LABEL: F.col("id") % 20}
    )

    def spy_approx_quantile(df, *args, original=type(training_df).approxQuantile):
        sketched_row_counts.append(df.count())
        return original(df, *args)

    def spy_laid_out(cells_df, original=delay.laid_out):
        training_totals.append(cells_df.agg(F.count("*"), F.sum(delay.WEIGHT)).first())
        return original(cells_df)

    sketched_row_counts, training_totals = [], []
    monkeypatch.setattr(type(training_df), "approxQuantile", spy_approx_quantile)
    monkeypatch.setattr(delay, "laid_out", spy_laid_out)
    DelayModel.fit(training_df, BoostingParams(trees=1, max_depth=1))
    assert 0 < sum(sketched_row_counts) < LARGE_ROW_COUNT / 10
    assert training_totals == [(20, LARGE_ROW_COUNT)]
