"""Holdout evaluation, hyperparameter tuning and feature importance for the delay model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime
from itertools import product, zip_longest
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.errors import TooFewRowsError
from roadbeat.models.delay import (
    INPUTS,
    LABEL,
    BoostingParams,
    DelayModel,
    filter_labelled,
)
from roadbeat.models.fitting import SEED, rmse
from roadbeat.operators.concurrency import run_concurrently
from roadbeat.operators.partitions import repartition_by_row_count
from roadbeat.sources import storage

_ROWS_PER_SHUFFLED_DECK = 50_000


class Trial(NamedTuple):
    """The result of one hyperparameter combination on one fold."""

    max_depth: int
    trees: int
    fold: int
    train_rows: int
    test_rows: int
    baseline_rmse: float
    rmse: float


TRIALS_SCHEMA = "max_depth int, trees int, fold int, train_rows bigint, test_rows bigint, baseline_rmse double, rmse double"


def before(rows: DataFrame, cutoff: datetime) -> DataFrame:
    return rows.filter(F.col("event_time") < F.lit(cutoff))


def filter_since(rows: DataFrame, cutoff: datetime) -> DataFrame:
    return rows.filter(F.col("event_time") >= F.lit(cutoff))


def score_holdout(
    rows: DataFrame, split: datetime, boosting: BoostingParams = BoostingParams()
) -> DataFrame:
    """Fit on the rows before ``split``. Return the rest with a ``prediction`` and the training mean as ``baseline``."""
    train_df = before(rows, split)
    model = DelayModel.fit(train_df, boosting)
    return model.score(
        filter_since(rows, split).withColumn(
            "baseline", F.lit(train_df.agg(F.avg(LABEL)).first()[0])
        )
    )


def tune(
    rows: DataFrame,
    fold_starts: Sequence[datetime],
    settings_path: str,
    depths: Sequence[int] = (3, 5),
    tree_counts: Sequence[int] = (20, 100),
) -> DataFrame:
    """Grid search depth and tree count, save the best hyperparameters and return all trials with ``is_best``.

    Each fold trains on all rows before its start and tests up to the next fold's start. The lowest mean RMSE is
    selected, with ties broken by fewer trees, then lower depth. Boosting is additive, so one fit per depth and fold
    covers all tree counts.
    """
    folds = list(enumerate(zip_longest(fold_starts, fold_starts[1:]), start=1))

    def backtest(fold: int, start: datetime, end: datetime | None) -> list[Trial]:
        train_df = before(rows, start)
        test_df = filter_since(rows if end is None else before(rows, end), start)
        train_rows, mean_label = train_df.agg(F.count("*"), F.avg(LABEL)).first()
        test_rows, baseline_rmse = test_df.agg(
            F.count("*"), rmse(F.lit(mean_label), LABEL)
        ).first()
        if not test_rows:
            raise TooFewRowsError(f"Fold {fold} has no rows to test on.")
        models = DelayModel.fit_depths(
            train_df, depths, BoostingParams(max(tree_counts))
        )
        rmse_by_depth = {
            depth: model.errors_by_size(test_df) for depth, model in zip(depths, models)
        }
        return [
            Trial(
                depth,
                num_trees,
                fold,
                train_rows,
                test_rows,
                baseline_rmse,
                rmse_by_depth[depth][num_trees - 1],
            )
            for depth, num_trees in product(depths, tree_counts)
        ]

    spark = rows.sparkSession
    fold_args = [(fold, *bounds) for fold, bounds in folds]
    trials = [
        trial
        for fold_trials in run_concurrently(spark, backtest, fold_args)
        for trial in fold_trials
    ]
    _, best_num_trees, best_depth = min(
        (
            fmean(
                trial.rmse
                for trial in trials
                if (trial.trees, trial.max_depth) == candidate
            ),
            *candidate,
        )
        for candidate in product(tree_counts, depths)
    )
    storage.write_note(
        spark, settings_path, asdict(BoostingParams(best_num_trees, best_depth))
    )
    is_best = (F.col("trees") == best_num_trees) & (F.col("max_depth") == best_depth)
    return spark.createDataFrame(trials, TRIALS_SCHEMA).withColumn("is_best", is_best)


def load_settings(spark: SparkSession, settings_path: str) -> BoostingParams:
    """Load the hyperparameters saved by :func:`tune`."""
    settings = storage.read_metadata(spark, settings_path)
    if settings is None:
        raise FileNotFoundError(f"There are no tuned settings at {settings_path}.")
    return BoostingParams(**settings)


def permutation_importance(model: DelayModel, rows: DataFrame) -> DataFrame:
    """Compute the model's RMSE with each feature in turn permuted across the training ``rows``.

    Rows are randomly assigned to buckets of bounded size. Each bucket is put in random order and the feature values
    are circularly shifted by one row. This permutes all rows with a single Spark shuffle, and each row is equally
    likely to receive any other row's value. A task scores all variants of a bucket and returns only their errors.
    """
    leaf_table = model.leaves

    def score_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("draw")
        binned = leaf_table.ranges(bucket.select(INPUTS).columns)
        labels = np.asarray(bucket[LABEL])
        # Variant 0 is the unpermuted baseline.
        variants = [
            binned,
            *(
                [*binned[:i], np.roll(binned[i], -1), *binned[i + 1 :]]
                for i in range(len(binned))
            ),
        ]
        sse = [
            np.square(leaf_table.predict(variant) - labels).sum()
            for variant in variants
        ]
        return pa.table({"rows": [bucket.num_rows], "squares": [sse]})

    def variant_rmse(variant: int) -> Column:
        return F.sqrt(F.sum(F.col("squares")[variant]) / F.sum("rows"))

    # Materialize the random values so that a retried task assigns rows to the same buckets.
    randomized_df = model.indexed(filter_labelled(rows)).select(
        *INPUTS, LABEL, F.rand(SEED).alias("draw")
    )
    staged_df, count = storage.stage_and_count(randomized_df, "draws")
    num_buckets = max(1, math.ceil(count / _ROWS_PER_SHUFFLED_DECK))
    bucketed_df = repartition_by_row_count(
        staged_df.withColumn("deck", F.floor(F.col("draw") * num_buckets)),
        count,
        "deck",
    )
    results = [
        F.struct(
            F.lit(feature_no).alias("feature_no"),
            F.lit(name).alias("feature_name"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("training_rows"),
            variant_rmse(0).alias("model_rmse"),
            variant_rmse(feature_no).alias("shuffled_rmse"),
        )
        for feature_no, name in enumerate(INPUTS, start=1)
    ]
    return (
        bucketed_df.groupBy("deck")
        .applyInArrow(score_bucket, "rows bigint, squares array<double>")
        .agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
        .withColumn("importance", F.try_divide("shuffled_rmse", "model_rmse"))
    )
