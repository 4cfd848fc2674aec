"""The input tables, each stored as ``<name>.parquet`` (a file or a directory) in one data directory."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadbeat.sources import schemas, storage


@dataclass(frozen=True)
class Table:
    """A named Parquet table with an explicit schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return posixpath.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return stream_parquet(spark, self.path(data_dir), self.schema)


READINGS = Table("flow_readings", schemas.READINGS)
MESSAGES = Table("flow_messages", schemas.RECORDS)
RESPONSES = Table("flow_responses", schemas.RESPONSES)
JUNCTIONS = Table("road_junctions", schemas.JUNCTIONS)
SEGMENTS = Table("road_segments", schemas.SEGMENTS)
ROUTES = Table("commute_routes", schemas.ROUTES)
LEGS = Table("route_legs", schemas.LEGS)
INCIDENTS = Table("road_incidents", schemas.INCIDENTS)

ALL = (READINGS, MESSAGES, RESPONSES, JUNCTIONS, SEGMENTS, ROUTES, LEGS, INCIDENTS)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet directory, picking up files as they appear, or replay a single Parquet file."""
    if storage.is_file(spark, path):
        # The streaming file source rejects a single file path but accepts a glob that matches it.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, "{" + file_name + "}")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
