"""Tests for how training data is partitioned before fitting, using synthetic data."""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from roadbeat.models.delay import INPUTS, LABEL, BoostingParams, DelayModel
from roadbeat.models.fitting import repartition_evenly, laid_out

NUM_CELLS = 240_000


def test_large_training_set_is_partitioned_evenly_across_cores(
    spark, configure, monkeypatch
):
    def spy_fit(regressor, examples, original=GBTRegressor.fit):
        partition_sizes.extend(
            row["count"]
            for row in examples.groupBy(F.spark_partition_id()).count().collect()
        )
        return original(regressor, examples)

    partition_sizes = []
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.openCostInBytes": "4m"}
    )
    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    numeric_cols = [name for name in INPUTS if name != "frc_index"]
    features = {
        name: (F.shiftright("id", 3 * i) % 8).cast("double")
        for i, name in enumerate(numeric_cols)
    }
    df = spark.range(NUM_CELLS).withColumns(
        {**features, "frc": F.lit("FRC1"), LABEL: F.col("id") % 8}
    )
    DelayModel.fit(df, BoostingParams(trees=1, max_depth=1))
    assert (len(partition_sizes), sum(partition_sizes)) == (
        spark.sparkContext.defaultParallelism,
        NUM_CELLS,
    )
    assert max(partition_sizes) < 1.05 * min(partition_sizes)


def test_small_input_is_not_repartitioned(spark):
    df = laid_out(spark.range(1000))
    assert repartition_evenly(df, ["id"]) is df
