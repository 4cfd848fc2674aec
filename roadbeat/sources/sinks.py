"""Append-only sinks for streaming queries."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from roadbeat.functions.clock import utc_date


class Sink(Protocol):
    """Protocol for objects that configure a ``DataStreamWriter``. Message logs also implement it."""

    def writer(self, df: DataFrame, /) -> DataStreamWriter: ...


@dataclass(frozen=True)
class FolderSink:
    """An exactly-once Parquet sink, optionally partitioned by the UTC ``day`` of a timestamp column."""

    path: str
    split_by_day_of: str | None = None

    def writer(self, df: DataFrame) -> DataStreamWriter:
        if self.split_by_day_of is None:
            writer = df.writeStream
        else:
            writer = df.withColumn(
                "day", utc_date(self.split_by_day_of)
            ).writeStream.partitionBy("day")
        return writer.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class ConsoleSink:
    """A stdout sink for monitoring a job. Values are printed in full unless ``truncate`` is set."""

    truncate: bool = False
    rows_shown: int = 20

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("console").options(
            truncate=self.truncate, numRows=self.rows_shown
        )
