"""Publish landed responses and archived readings to the message log, and validate the service's responses."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.errors import InvalidResponseError
from roadbeat.operators.messages import to_messages
from roadbeat.operators.responses import (
    HTTP_ERROR,
    INVALID_JSON,
    OK,
    parse_responses,
    failed_responses,
)
from roadbeat.sources.message_log import MessageLog
from roadbeat.sources.storage import exists, new_temp_path, write_with_metrics

logger = logging.getLogger(__name__)


class FailureCounts(NamedTuple):
    """Counts of failed responses, by cause."""

    http_errors: int
    invalid_bodies: int

    @property
    def total(self) -> int:
        return self.http_errors + self.invalid_bodies


def check_responses(responses_df: DataFrame, failures_path: str) -> FailureCounts:
    """Append failed responses, with status and body, to a table partitioned by ``outcome``, and return their counts.

    Responses quarantined by an earlier run are counted, but not appended again.
    """
    _, failure_counts = _quarantine_failures(
        failed_responses(responses_df), responses_df.columns, failures_path
    )
    return failure_counts


def publish_responses(
    responses_df: DataFrame, log: MessageLog, failures_path: str, strict: bool = False
) -> FailureCounts:
    """Publish a message for each valid response and quarantine the rest, scanning the bodies only once.

    HTTP errors never fail the job. With ``strict``, an invalid body raises before anything is published.
    """
    parsed_df, failure_counts = _quarantine_failures(
        parse_responses(responses_df), responses_df.columns, failures_path
    )
    if strict and failure_counts.invalid_bodies:
        raise InvalidResponseError(
            f"{failure_counts.invalid_bodies} responses have no valid body; see {failures_path}."
        )
    log.append(
        to_messages(
            parsed_df.filter(F.col("outcome") == OK),
            id_column="response_id",
            time_column="fetched_at",
        )
    )
    return failure_counts


def replay_readings(readings_df: DataFrame, log: MessageLog) -> None:
    """Republish archived readings unchanged so the streaming jobs can reprocess them."""
    log.append(to_messages(readings_df))


def _quarantine_failures(
    classified_df: DataFrame, output_columns: list[str], failures_path: str
) -> tuple[DataFrame, FailureCounts]:
    """Materialize responses classified by ``outcome``, and append any new failures to ``failures_path``."""
    spark = classified_df.sparkSession
    outcome = F.col("outcome")
    metrics = {
        "http_errors": F.count_if(outcome == HTTP_ERROR),
        "invalid_bodies": F.count_if(outcome == INVALID_JSON),
    }
    staged_df, metric_values = write_with_metrics(
        classified_df, new_temp_path(spark, "checked-responses"), metrics
    )
    failed_df = staged_df.filter(outcome != OK).select(*output_columns, "outcome")
    if exists(spark, failures_path):
        existing_df = spark.read.schema("response_id bigint").parquet(failures_path)
        failed_df = failed_df.join(existing_df, "response_id", "left_anti")
    failed_df.write.partitionBy("outcome").parquet(failures_path, "append")
    failure_counts = FailureCounts(**metric_values)
    if failure_counts.total:
        logger.info(
            "%d error statuses and %d invalid bodies are set aside in %s",
            *failure_counts,
            failures_path,
        )
    return staged_df, failure_counts
