"""Load archived raw readings into a validated, deduplicated table for reporting."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.clock import utc_date
from roadbeat.operators.validation import VALID, filter_valid, validation_status
from roadbeat.sources import schemas
from roadbeat.sources.storage import write_table


class LoadedArchive(NamedTuple):
    """DataFrames backed by a load's two output tables. Every distinct reading is in exactly one of them."""

    valid: DataFrame
    quarantined: DataFrame


def load_validated(
    readings_df: DataFrame, valid_path: str, quarantine_path: str
) -> LoadedArchive:
    """Deduplicate readings, write valid ones partitioned by date, and quarantine the rest with their raw values.

    Both tables include the validation status (``verdict``) and occurrence count (``copies``). Both are overwritten,
    so the load is idempotent. Each write filters before it shuffles, so a row is shuffled for only one of them.
    """
    validated_df = (
        readings_df.groupBy(*readings_df.columns)
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {"verdict": validation_status(), "event_date": utc_date("event_time")}
        )
    )
    is_valid = F.col("verdict") == VALID
    valid_df = (
        validated_df.filter(is_valid)
        .withColumn("point", F.trim("point"))
        .hint("rebalance", "event_date")
    )
    return LoadedArchive(
        write_table(valid_df, valid_path, split_by="event_date"),
        write_table(validated_df.filter(~is_valid), quarantine_path),
    )


def read_validated(spark: SparkSession, valid_path: str) -> DataFrame:
    """Read the validated table as report input. It has no duplicates, so reports avoid a deduplication shuffle."""
    return filter_valid(
        spark.read.schema(f"{schemas.READINGS}, event_date date").parquet(valid_path)
    )
