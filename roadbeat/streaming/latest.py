"""Maintain a table of each point's current traffic condition with streaming upserts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadbeat.analytics.conditions import with_traffic_condition
from roadbeat.operators.asof import latest_per_point
from roadbeat.operators.validation import filter_valid
from roadbeat.sources.storage import BlueGreenFolder, write_table
from roadbeat.streaming.running import HALF_MINUTE_TRIGGER, Trigger, start

CONDITION_COLUMNS = (
    "point",
    "reading_id",
    "event_time",
    "current_speed",
    "congestion_ratio",
    "delay_seconds",
    "traffic_condition",
)


@dataclass(frozen=True)
class LatestTable:
    """A table of the latest row per point. Upserts take a maximum, so they are idempotent and order-independent."""

    spark: SparkSession
    root: str

    def read(self) -> DataFrame:
        """Return the current snapshot. It stays readable through the next upsert, but not the one after."""
        version = BlueGreenFolder(self.spark, self.root).current()
        if version is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.root} yet.")
        return self.spark.read.parquet(version.path)

    def upsert(self, df: DataFrame) -> None:
        """Merge ``df`` into the table, keeping the latest row per point."""
        folder = BlueGreenFolder(self.spark, self.root)
        current_version = folder.current()
        if current_version:
            df = df.unionByName(
                self.spark.read.schema(df.schema).parquet(current_version.path)
            )
        next_version = folder.successor(current_version)
        write_table(latest_per_point(df), next_version.path)
        folder.commit(next_version)

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(
            lambda batch_df, _batch_id: self.upsert(batch_df)
        )


def start_latest_conditions(
    readings: DataFrame,
    table: LatestTable,
    checkpoint: str,
    *,
    trigger: Trigger = HALF_MINUTE_TRIGGER,
) -> StreamingQuery:
    """Upsert the traffic condition of each valid reading in a raw stream. Older readings never overwrite newer ones."""
    return start(
        with_traffic_condition(filter_valid(readings)).select(*CONDITION_COLUMNS),
        table,
        checkpoint,
        trigger,
    )
