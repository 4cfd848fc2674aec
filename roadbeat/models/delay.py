"""Gradient-boosted tree model that predicts a reading's delay from its speeds and recent history."""

from __future__ import annotations

import math
import operator
import posixpath
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.errors import TooFewRowsError
from roadbeat.functions.clock import local_hour
from roadbeat.functions.numbers import as_double, is_finite
from roadbeat.models.fitting import SEED, repartition_evenly, laid_out
from roadbeat.models.leaves import LeafTable
from roadbeat.models.road_classes import RoadClassIndex
from roadbeat.operators.cleaning import FEATURE_PROFILE
from roadbeat.operators.concurrency import run_concurrently
from roadbeat.operators.sketches import approximate_quantiles
from roadbeat.operators.trailing import with_trailing_features
from roadbeat.session import (
    PARQUET_TIMESTAMP_SETTINGS,
    ARROW_BATCH_SETTINGS,
    unless_set,
)
from roadbeat.sources import storage

# Feature columns, in feature vector order.
INPUTS = (
    "current_speed",
    "free_flow_speed",
    "congestion_ratio",
    "hour",
    "frc_index",
    "avg_speed_last10min",
    "avg_delay_last10min",
)
LABEL = "delay_seconds"
WEIGHT = "weight"

_BINNED = {name: f"{name}_bin" for name in INPUTS if name not in ("hour", "frc_index")}
# The most predictive features, which the trees tend to split on first.
_FIRST_SPLITS = (_BINNED["congestion_ratio"], _BINNED["avg_delay_last10min"])
# The metadata file that lists the stages of a saved MLlib pipeline.
_MANIFEST = "metadata/part-00000"

# The road class is stored as a string because each model encodes it with its own index.
TRAINING_SCHEMA = (
    "reading_id bigint, point string, event_time timestamp, current_speed double, free_flow_speed double, "
    "congestion_ratio double, hour int, frc string, avg_speed_last10min double, avg_delay_last10min double, "
    "delay_seconds int"
)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters of the tree ensemble."""

    trees: int = 100
    max_depth: int = 5
    step_size: float = 0.1
    bins: int = 32

    def regressor(self) -> GBTRegressor:
        params = {
            "maxIter": self.trees,
            "maxDepth": self.max_depth,
            "stepSize": self.step_size,
            "maxBins": self.bins,
        }
        return GBTRegressor(
            labelCol=LABEL, weightCol=WEIGHT, lossType="squared", seed=SEED, **params
        )


@dataclass(frozen=True)
class DelayModel:
    """A standard MLlib pipeline that indexes ``frc`` and assembles :data:`INPUTS`, plus the time zone of ``hour``."""

    pipeline: PipelineModel
    zone: str = "UTC"

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        boosting: BoostingParams = BoostingParams(),
        zone: str = "UTC",
    ) -> DelayModel:
        """Fit a model on all complete rows of a training table.

        Trees split only on bin boundaries, so under squared loss, rows with identical bins are equivalent to one row
        with their mean label, weighted by their count. The table is therefore pre-aggregated by bin once, and the
        hundreds of boosting passes read the aggregate, whose size levels off as the table grows.
        """
        return cls.fit_depths(rows, [boosting.max_depth], boosting, zone)[0]

    @classmethod
    def fit_depths(
        cls,
        rows: DataFrame,
        depths: Sequence[int],
        boosting: BoostingParams = BoostingParams(),
        zone: str = "UTC",
    ) -> list[DelayModel]:
        """Like :meth:`fit`, but fit one model per depth. All fits share the depth-independent pre-aggregation."""
        labelled_df = filter_labelled(_drop_unused_columns(rows))
        path = storage.new_temp_path(rows.sparkSession, "class-sizes")
        classes, stats = storage.write_with_metrics(
            labelled_df.groupBy("frc").count(), path, {"rows": F.sum("count")}
        )
        if not stats["rows"]:
            raise TooFewRowsError("There are no complete rows to learn from.")
        indexer = RoadClassIndex.fit(classes).as_stage()
        bucketizer = _build_bucketizer(labelled_df, stats["rows"], boosting.bins)
        assembler = VectorAssembler(
            inputCols=[_BINNED.get(name, name) for name in INPUTS], outputCol="features"
        )
        # Clear the ML metadata so that the bins are treated as continuous rather than categorical.
        group_cols = [
            F.col(name).alias(name, metadata={"ml_attr": {}})
            for name in assembler.getInputCols()
        ]
        aggregated_df = (
            bucketizer.transform(indexer.transform(labelled_df))
            .groupBy(*group_cols)
            .agg(F.avg(LABEL).alias(LABEL), F.count("*").alias(WEIGHT))
        )
        sort_cols = sorted(
            assembler.getInputCols(), key=lambda name: name not in _FIRST_SPLITS
        )
        train_df = assembler.transform(
            repartition_evenly(laid_out(aggregated_df), sort_cols)
        )
        fit_args = [
            (replace(boosting, max_depth=depth).regressor(), train_df)
            for depth in depths
        ]
        ensembles = run_concurrently(rows.sparkSession, GBTRegressor.fit, fit_args)
        return [
            cls(PipelineModel([indexer, bucketizer, assembler, ensemble]), zone)
            for ensemble in ensembles
        ]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DelayModel:
        return cls(
            PipelineModel.load(path),
            storage.read_metadata(spark, posixpath.join(path, _MANIFEST))["zone"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model in the format ``PipelineModel.load(path)`` expects, replacing any existing model.

        The new stages are written alongside the existing ones before the manifest is replaced, so a complete model
        can be loaded at any time, even after an interrupted save.
        """
        stages = self.pipeline.stages
        manifest_path = posixpath.join(path, _MANIFEST)
        existing_manifest = storage.read_metadata(spark, manifest_path)
        for index, stage in enumerate(stages):
            if (
                not existing_manifest
                or stage.uid not in existing_manifest["paramMap"]["stageUids"]
            ):
                stage.write().overwrite().save(
                    posixpath.join(path, "stages", f"{index}_{stage.uid}")
                )
        manifest = {
            "class": "org.apache.spark.ml.PipelineModel",
            "timestamp": time.time_ns() // 1_000_000,
            "sparkVersion": spark.version,
            "uid": self.pipeline.uid,
            "paramMap": {"stageUids": [stage.uid for stage in stages]},
            "defaultParamMap": {},
            "zone": self.zone,
        }
        storage.replace_metadata(spark, manifest_path, manifest)

    @cached_property
    def leaves(self) -> LeafTable:
        """The pipeline's bins and trees as a lookup table for batch scoring, avoiding MLlib's per-row traversal."""
        _, bucketizer, _, ensemble = self.pipeline.stages
        splits = dict(zip(bucketizer.getInputCols(), bucketizer.getSplitsArray()))
        return LeafTable(ensemble, [splits.get(name) for name in INPUTS])

    def indexed(self, rows: DataFrame) -> DataFrame:
        """Add ``frc_index`` using the model's road class index."""
        return self.pipeline.stages[0].transform(rows)

    def score(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the predicted delay, dropping rows with missing features. Needs no label and supports streaming."""
        return self.indexed(filter_scorable(rows)).select(
            *rows.columns, self._estimate().alias(output_col)
        )

    def score_all(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`score`, but keep rows with missing features and give them a null ``prediction``."""
        return self.indexed(rows).select(
            *rows.columns, F.when(_is_scorable(), self._estimate()).alias("prediction")
        )

    def errors_by_size(self, rows: DataFrame) -> list[float]:
        """Compute the RMSE on ``rows`` after each boosting iteration, in a single pass."""
        leaf_table = self.leaves

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *features, labels = batch.columns
                sse = leaf_table.squared_errors(
                    leaf_table.ranges(features), np.asarray(labels)
                )
                yield pa.record_batch({"rows": [batch.num_rows], "squares": [sse]})

        rmse_by_tree = dict(
            self.indexed(filter_labelled(rows))
            .select(*INPUTS, LABEL)
            .mapInArrow(sum_squared_errors, "rows bigint, squares array<double>")
            .select("rows", F.posexplode("squares").alias("tree", "squares"))
            .groupBy("tree")
            .agg(F.sqrt(F.sum("squares") / F.sum("rows")))
            .collect()
        )
        return [
            rmse_by_tree.get(tree, math.nan)
            for tree in range(self.pipeline.stages[-1].getNumTrees)
        ]

    def _estimate(self) -> Column:
        leaf_table = self.leaves

        @F.arrow_udf("double")
        def predict_delay(*features: pa.Array) -> pa.Array:
            return pa.array(leaf_table.predict(leaf_table.ranges(features)))

        return predict_delay(*map(as_double, INPUTS))


def with_hour(rows: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add the local ``hour`` of ``event_time`` in ``zone``, recording the time zone in the column metadata."""
    return rows.withColumn("hour", local_hour("event_time", zone)).withMetadata(
        "hour", {"zone": zone}
    )


def filter_scorable(rows: DataFrame) -> DataFrame:
    """Return the rows whose features are all non-null and finite."""
    return rows.filter(_is_scorable())


def filter_labelled(rows: DataFrame) -> DataFrame:
    """Apply :func:`filter_scorable` and also drop rows with a null or NaN in any other column."""
    return filter_scorable(rows).dropna()


def training_rows(readings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Build complete :data:`TRAINING_SCHEMA` rows from raw readings. Incomplete rows still feed trailing features."""
    cleaned = FEATURE_PROFILE.clean(readings)
    columns = [field.split()[0] for field in TRAINING_SCHEMA.split(",")]
    rows = with_trailing_features(
        cleaned.select(*(name for name in columns if name in cleaned.columns))
    )
    return filter_labelled(with_hour(rows, zone).select(*columns))


def write_training_table(
    readings: DataFrame, path: str, zone: str = "UTC"
) -> DataFrame:
    """Write :func:`training_rows` to a directory read by both training and streaming inference."""
    with unless_set(
        readings.sparkSession, ARROW_BATCH_SETTINGS | PARQUET_TIMESTAMP_SETTINGS
    ):
        return storage.write_table(training_rows(readings, zone), path)


def read_training_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRAINING_SCHEMA).parquet(path)


def train(
    spark: SparkSession,
    training_path: str,
    model_path: str,
    boosting: BoostingParams = BoostingParams(),
) -> DelayModel:
    """Fit a model on the full training table and save it with the time zone the table was written in."""
    zone = spark.read.parquet(training_path).schema["hour"].metadata.get("zone", "UTC")
    model = DelayModel.fit(read_training_table(spark, training_path), boosting, zone)
    model.save(spark, model_path)
    return model


def _is_scorable() -> Column:
    return reduce(
        operator.and_,
        (is_finite(name) for name in INPUTS if name != "frc_index"),
        F.col("frc").isNotNull(),
    )


def _drop_unused_columns(rows: DataFrame) -> DataFrame:
    """Drop the columns not used in training, unless they contain nulls or NaNs for :func:`filter_labelled` to filter.

    Parquet statistics usually answer this check without a scan, and every training pass then skips the widest columns.
    """
    unused = {
        name: dtype
        for name, dtype in rows.dtypes
        if name not in (*INPUTS, "frc", LABEL)
    }
    null_checks = [F.isnull(name) for name in unused] + [
        F.isnan(name) for name in unused if unused[name] in ("float", "double")
    ]
    return (
        rows
        if null_checks and rows.filter(reduce(operator.or_, null_checks)).count()
        else rows.drop(*unused)
    )


def _build_bucketizer(rows: DataFrame, count: int, bins: int) -> Bucketizer:
    """Build quantile bins that are finer in both tails, where long delays occur. Duplicate quantiles waste no bins."""
    probabilities = (1 - np.cos(np.linspace(0, math.pi, 8 * bins + 1))) / 2
    splits = []
    for quantiles in approximate_quantiles(
        rows, count, list(_BINNED), probabilities.tolist(), 0.0002
    ):
        values = np.unique(quantiles)
        indices = np.linspace(0, len(values) - 1, bins + 1)[1:-1].round().astype(int)
        bin_edges = values[1:] if len(values) <= bins else values[indices]
        splits.append(
            [-math.inf, *(bin_edges if len(bin_edges) else values).tolist(), math.inf]
        )
    return Bucketizer(
        splitsArray=splits, inputCols=list(_BINNED), outputCols=list(_BINNED.values())
    )
