"""The message log, backed by a Kafka topic or by a Parquet directory that emulates one.

Both backends return records with the ``schemas.RECORDS`` schema. Both accept batch or streaming DataFrames of
messages with the columns ``message_id``, ``message_key``, ``message_value`` and ``event_time``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadbeat.session import get_fixed_partition_count
from roadbeat.sources import schemas, storage
from roadbeat.sources.tables import stream_parquet

DEFAULT_TOPIC = "road_flow"
# The Kafka header that holds a message's event time, as decimal microseconds since the epoch.
EVENT_TIME_HEADER = "event_time_us"

_FILE_PATH_COLUMN = "_metadata.file_path"


class StartPosition(str, Enum):
    """Where a job starts reading on its first run. Later runs resume from the checkpoint."""

    EARLIEST = "earliest"
    LATEST = "latest"


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed log. Requires Spark's Kafka connector on the classpath; ``options`` are passed through to it."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, start: StartPosition) -> dict[str, str]:
        subscription_options = {
            "subscribe": self.topic,
            "startingOffsets": StartPosition(start).value,
        }
        return {**self._connection(), **subscription_options, "includeHeaders": "true"}

    def write_options(self) -> dict[str, str]:
        return {**self._connection(), "topic": self.topic}

    def stream(
        self,
        spark: SparkSession,
        start: StartPosition = StartPosition.EARLIEST,
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Stream the topic's records. The connector itself stores the starting offsets in the job's checkpoint."""
        # Messages are keyed by point, so a hot key skews one partition. minPartitions splits it across several tasks.
        reader = spark.readStream.format("kafka").option(
            "minPartitions", get_fixed_partition_count(spark)
        )
        return self.to_records(reader.options(**self.read_options(start)).load())

    def append(self, messages: DataFrame) -> None:
        self.from_messages(messages).write.format("kafka").options(
            **self.write_options()
        ).save()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self.from_messages(messages)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )

    @staticmethod
    def to_records(kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka source rows to log records.

        The event time comes from the header, falling back to the Kafka timestamp. ``landed_at`` is the processing time.
        """
        header = F.try_element_at(
            F.filter("headers", lambda header: header["key"] == EVENT_TIME_HEADER),
            F.lit(-1),
        )
        header_time = F.timestamp_micros(
            header["value"].cast("string").try_cast("bigint")
        )
        return kafka_df.select(
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            "topic",
            F.col("partition").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.coalesce(header_time, "timestamp").alias("event_time"),
            F.current_timestamp().alias("landed_at"),
        )

    @staticmethod
    def from_messages(messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka sink rows.

        Kafka assigns the offset and sets the timestamp to the publish time, so the event time is stored in a header.
        """
        encoded_time = F.unix_micros("event_time").cast("string").cast("binary")
        headers = F.array(
            F.struct(F.lit(EVENT_TIME_HEADER).alias("key"), encoded_time.alias("value"))
        ).alias("headers")
        return messages.select(
            F.col("message_key").alias("key"),
            F.col("message_value").alias("value"),
            headers,
        )

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}


@dataclass(frozen=True)
class FolderLog:
    """A Parquet-backed log. Reads all topics unless ``topic`` is set.

    Write to a directory either with :meth:`append` or from a single stream. Once a stream has written to it, Spark
    reads only the files committed by that stream.
    """

    path: str
    topic: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._of_topic(spark.read.schema(schemas.RECORDS).parquet(self.path))

    def stream(
        self,
        spark: SparkSession,
        start: StartPosition = StartPosition.EARLIEST,
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Stream the directory's records. ``LATEST`` skips the files that already exist when the job first starts."""
        records = stream_parquet(
            spark, self.path, schemas.RECORDS, self.files_per_batch
        )
        skipped_files = self._skipped_files(spark, StartPosition(start), checkpoint)
        if skipped_files is not None:
            records = (
                records.select("*", _FILE_PATH_COLUMN)
                .join(skipped_files, "file_path", "left_anti")
                .drop("file_path")
            )
        return self._of_topic(records)

    def append(self, messages: DataFrame) -> None:
        self.from_messages(messages).write.mode("append").parquet(self.path)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self.from_messages(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def from_messages(self, messages: DataFrame) -> DataFrame:
        """Convert messages to log records.

        The message ID is used as the offset, so consumers treat a message published twice as a redelivery.
        """
        return messages.select(
            F.col("message_key").cast("binary").alias("msg_key"),
            F.col("message_value").cast("binary").alias("msg_value"),
            F.lit(self.topic or DEFAULT_TOPIC).alias("topic"),
            F.lit(0).alias("partition_id"),
            F.col("message_id").alias("msg_offset"),
            "event_time",
            F.current_timestamp().alias("landed_at"),
        )

    def _of_topic(self, records: DataFrame) -> DataFrame:
        return (
            records
            if self.topic is None
            else records.filter(F.col("topic") == self.topic)
        )

    def _skipped_files(
        self, spark: SparkSession, start: StartPosition, checkpoint: str | None
    ) -> DataFrame | None:
        """Return the files to skip, if any. They are determined on the first run and persisted in the checkpoint."""
        if checkpoint is None and start is StartPosition.EARLIEST:
            return None
        state_dir = checkpoint or storage.new_temp_path(spark, "start")
        metadata_path = posixpath.join(state_dir, "first_start.json")
        files_path = posixpath.join(state_dir, "skipped_files")
        metadata = storage.read_metadata(spark, metadata_path)
        if metadata is None:
            if start is StartPosition.LATEST:
                storage.write_table(
                    self.read(spark).select(_FILE_PATH_COLUMN).distinct(), files_path
                )
            metadata = {"start": start.value}
            storage.write_note(spark, metadata_path, metadata)
        return (
            spark.read.parquet(files_path)
            if StartPosition(metadata["start"]) is StartPosition.LATEST
            else None
        )


MessageLog = KafkaLog | FolderLog
