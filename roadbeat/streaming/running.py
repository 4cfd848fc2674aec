"""Start streaming queries with a checkpoint, a trigger and the Spark settings needed for large state."""

from __future__ import annotations

import threading
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadbeat.functions.clock import format_duration
from roadbeat.session import (
    SHUFFLE_PARTITIONS_KEY,
    get_fixed_partition_count,
    unless_set,
)
from roadbeat.sources.sinks import Sink
from roadbeat.sources.storage import new_temp_path

# A trigger is either a micro-batch interval or BACKLOG (availableNow): process all available data, then stop.
Trigger = timedelta | Literal["backlog"]
BACKLOG: Trigger = "backlog"
ZERO_INTERVAL_TRIGGER: Trigger = timedelta(0)
HALF_MINUTE_TRIGGER: Trigger = timedelta(seconds=30)

# Default allowed lateness, relative to the latest event time seen.
DEFAULT_LATENESS = timedelta(minutes=10)

# Keep state off-heap with changelog checkpointing. Merge sessions before the shuffle to reduce skew from hot keys.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_QUERY_START_LOCK = threading.Lock()


def start(
    df: DataFrame, sink: Sink, checkpoint: str | None, trigger: Trigger
) -> StreamingQuery:
    """Start appending ``df`` to ``sink``. The caller owns the query. Without a checkpoint, each run starts fresh."""
    checkpoint = checkpoint or new_temp_path(df.sparkSession, "checkpoint")
    trigger_options = (
        {"availableNow": True}
        if trigger == BACKLOG
        else {"processingTime": format_duration(trigger)}
    )
    writer = (
        sink.writer(df)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
    )
    spark = df.sparkSession
    defaults = {
        **_STATE_STORE_SETTINGS,
        SHUFFLE_PARTITIONS_KEY: str(get_fixed_partition_count(spark)),
    }
    with _QUERY_START_LOCK, unless_set(spark, defaults):
        return writer.start()
