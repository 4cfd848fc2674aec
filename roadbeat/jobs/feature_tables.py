"""Maintain the stored 10-minute feature tables: backfill, merge late deliveries, compact and roll up."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from roadbeat.errors import CompactionError
from roadbeat.functions.clock import utc_date
from roadbeat.operators import windows
from roadbeat.operators.cleaning import FEATURE_PROFILE
from roadbeat.sources import storage

DAY_COLUMN = "feature_date"

_SUMS_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in windows.SUMS.items()
)
_MERGED_SCHEMA = f"{windows.FEATURES_SCHEMA}, {_SUMS_SCHEMA}, first_delivery int, last_delivery int, {DAY_COLUMN} date"


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table written by a batch or streaming job."""
    return spark.read.schema(windows.FEATURES_SCHEMA).parquet(path)


def backfill_features(readings_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with features computed from all raw readings, including late arrivals."""
    return storage.write_table(
        windows.window_features(FEATURE_PROFILE.clean(readings_df)), path
    )


def write_rollups(
    spark: SparkSession, features_path: str, rollups_path: str
) -> DataFrame:
    """Write hourly and daily rollups to ``rollups_path``, partitioned by ``grain``."""
    return storage.write_table(
        windows.roll_up(read_features(spark, features_path)),
        rollups_path,
        split_by="grain",
    )


def compact_features(
    spark: SparkSession, source_path: str, target_path: str
) -> DataFrame:
    """Compact small files into a table partitioned by date, then verify its row count and checksum.

    Rebalancing sizes the files: small partitions share a task and large ones are split. The source is not modified.
    """
    if storage.paths_overlap(spark, source_path, target_path):
        raise ValueError(
            f"Compacting into {target_path} would disturb its source, {source_path}."
        )
    source_df = read_features(spark, source_path)
    sorted_df = (
        source_df.withColumn(DAY_COLUMN, utc_date("window_start"))
        .hint("rebalance", DAY_COLUMN)
        .sortWithinPartitions(DAY_COLUMN, "point", "window_start")
    )
    compacted_df = storage.write_table(sorted_df, target_path, split_by=DAY_COLUMN)
    source_checksum = _compute_checksum(source_df)
    target_checksum = _compute_checksum(compacted_df.select(*source_df.columns))
    if source_checksum != target_checksum:
        raise CompactionError(
            f"{source_path} has {source_checksum}, but {target_path} has {target_checksum}."
        )
    return compacted_df


def summarize_by_day(compacted_df: DataFrame) -> DataFrame:
    """Compute counts and the speed range for each date in a compacted table."""
    return compacted_df.groupBy(DAY_COLUMN).agg(
        F.count("*").alias("window_rows"),
        F.count_distinct("point").alias("points"),
        F.sum("traffic_events_10min").alias("readings"),
        F.min("min_speed_10min").alias("min_speed"),
        F.max("max_speed_10min").alias("max_speed"),
    )


@dataclass(frozen=True)
class MergedFeatureTable:
    """A feature table built incrementally from numbered deliveries of raw readings, in any order and however late.

    The ``windows`` folder is a regular feature table, partitioned by date, that also stores the sums needed to
    recompute its means. A merge overwrites only the affected partitions. These are fully staged first, so a merge
    interrupted during the commit is completed by the next call.
    """

    spark: SparkSession
    root: str

    def read(self) -> DataFrame:
        """Return the features, with the first and last delivery that contributed to each window."""
        return self._scan("windows").drop(*windows.SUMS, DAY_COLUMN)

    def merge(self, readings_df: DataFrame, delivery_id: int) -> None:
        """Upsert a delivery's feature windows. Merging the same ``delivery_id`` again is a no-op."""
        self._swap_in_prepared()
        if self._is_merged(delivery_id):
            return
        features_df = windows.window_features(
            FEATURE_PROFILE.clean(readings_df), keep_sums=True
        ).withColumns(
            {
                "first_delivery": F.lit(delivery_id),
                "last_delivery": F.lit(delivery_id),
                DAY_COLUMN: utc_date("window_start"),
            }
        )
        if storage.exists(self.spark, self._path("windows")):
            features_df = self._with_stored_days(features_df)
        storage.write_table(features_df, self._path("prepared"))
        storage.write_note(
            self.spark, self._path("prepared.json"), {"delivery": delivery_id}
        )
        self._swap_in_prepared()

    def _with_stored_days(self, incoming_df: DataFrame) -> DataFrame:
        """Merge incoming windows with stored rows for the same dates, collecting the dates for partition pruning."""
        temp_path = storage.new_temp_path(self.spark, "delivered-windows")
        incoming_df, metrics = storage.write_with_metrics(
            incoming_df, temp_path, {"days": F.collect_set(DAY_COLUMN)}
        )
        return windows.merge_windows(
            incoming_df.unionByName(
                self._scan("windows").filter(F.col(DAY_COLUMN).isin(metrics["days"]))
            ),
            first_delivery=F.min("first_delivery"),
            last_delivery=F.max("last_delivery"),
        ).withColumn(DAY_COLUMN, utc_date("window_start"))

    def _swap_in_prepared(self) -> None:
        staged_metadata = storage.read_metadata(self.spark, self._path("prepared.json"))
        if staged_metadata is None or self._is_merged(staged_metadata["delivery"]):
            return
        writer = (
            self._scan("prepared")
            .hint("rebalance", DAY_COLUMN)
            .write.partitionBy(DAY_COLUMN)
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._path("windows")
        )
        storage.write_note(
            self.spark, self._receipt(staged_metadata["delivery"]), staged_metadata
        )

    def _is_merged(self, delivery_id: int) -> bool:
        return storage.exists(self.spark, self._receipt(delivery_id))

    def _receipt(self, delivery_id: int) -> str:
        return self._path(f"receipts/{delivery_id}.json")

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(_MERGED_SCHEMA).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return posixpath.join(self.root, name)


def _compute_checksum(df: DataFrame) -> Row:
    """Return the row count and exact sum of row hashes, both independent of row order and file layout."""
    checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(28,0)"))
    return df.agg(F.count("*").alias("rows"), checksum.alias("checksum")).first()
