"""Default dates, input loaders and helpers shared by the plans."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadbeat.functions.clock import utc_midnight
from roadbeat.operators.cleaning import FEATURE_PROFILE
from roadbeat.operators.validation import valid_readings
from roadbeat.sources import tables
from roadbeat.sources.message_log import FolderLog
from roadbeat.sources.sinks import FolderSink
from roadbeat.sources.storage import new_temp_path
from roadbeat.streaming.running import BACKLOG

logger = logging.getLogger(__name__)

# Ingestion-time cutoffs that split the archive and the log into delivery batches.
ARCHIVE_CUTOFFS = (utc_midnight(2025, 3, 8), utc_midnight(2025, 3, 13))
LOG_CUTOFFS = (utc_midnight(2025, 3, 18), utc_midnight(2025, 3, 19))

# For holdout evaluation, models are trained on events before this time.
HOLDOUT_START = utc_midnight(2025, 3, 13)


def valid(
    spark: SparkSession, data_dir: str, with_road_class: bool = False
) -> DataFrame:
    """Return the deduplicated valid readings from the archive."""
    return valid_readings(tables.READINGS.read(spark, data_dir), with_road_class)


def feature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive and apply the feature job's cleaning rules."""
    return FEATURE_PROFILE.clean(tables.READINGS.read(spark, data_dir))


def read_commute_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the routes, legs and segments tables, in that order."""
    return [
        table.read(spark, data_dir)
        for table in (tables.ROUTES, tables.LEGS, tables.SEGMENTS)
    ]


def message_log(data_dir: str) -> FolderLog:
    """Return the ingested message log, including all topics."""
    return FolderLog(tables.MESSAGES.path(data_dir))


def make_scratch_paths(spark: SparkSession, *names: str) -> list[str]:
    """Return one path per name under a new scratch directory."""
    root = new_temp_path(spark, "run")
    logger.info("Writing %s under %s", ", ".join(names), root)
    return [posixpath.join(root, name) for name in names]


def run_backlog(
    spark: SparkSession, start_job: Callable[..., StreamingQuery], *inputs, **options
) -> DataFrame:
    """Run a streaming job over all available input, writing to a new directory, and return its output."""
    output, checkpoint = make_scratch_paths(spark, "output", "checkpoint")
    start_job(
        spark, *inputs, FolderSink(output), checkpoint, trigger=BACKLOG, **options
    ).awaitTermination()
    return spark.read.parquet(output)
