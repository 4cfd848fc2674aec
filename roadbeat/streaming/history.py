"""Streaming queries with an event-time lookback or lookahead.

Each produces the same results as its batch equivalent; see :mod:`roadbeat.streaming.ordered`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.analytics.conditions import RAISED, alert_changes, filter_alert_triggers
from roadbeat.analytics.neighbours import filter_congested_readings, detect_spillbacks
from roadbeat.functions.clock import MINUTE, WINDOW
from roadbeat.operators.asof import latest_per_point
from roadbeat.operators.cleaning import FEATURE_PROFILE
from roadbeat.operators.messages import parse_records
from roadbeat.operators.trailing import with_trailing_features
from roadbeat.operators.validation import filter_valid
from roadbeat.sources.message_log import MessageLog
from roadbeat.sources.schemas import LOG_POSITION
from roadbeat.streaming.ordered import OrderedQuery, OrderedRule, start_ordered_query
from roadbeat.streaming.running import DEFAULT_LATENESS, Trigger

# Each micro-batch rereads the last 10 minutes of history, so the trigger interval should not be much shorter.
HISTORY_TRIGGER: Trigger = 2 * MINUTE


def start_trailing_features(
    spark: SparkSession,
    log: MessageLog,
    path: str,
    checkpoint: str,
    *,
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
    without: Sequence[str] = (),
    lateness: timedelta = DEFAULT_LATENESS,
    trigger: Trigger = HISTORY_TRIGGER,
) -> OrderedQuery:
    """Start a query that appends each cleaned message with its trailing 10-minute features.

    ``then`` post-processes the output and must preserve the log position columns. Columns listed in ``without`` are
    neither stored in state nor passed to ``then``.
    """
    cleaned = FEATURE_PROFILE.clean(parse_records(log.stream(spark))).drop(*without)
    pruned = cleaned.drop(
        "message_key",
        "current_travel_time",
        "free_flow_travel_time",
        "confidence",
        "road_closure",
    )
    rule = OrderedRule(
        lambda df: then(with_trailing_features(df)),
        lookback=WINDOW,
        row_key=LOG_POSITION,
    )
    return start_ordered_query(pruned, rule, path, checkpoint, lateness, trigger)


def start_standstill_alerts(
    readings: DataFrame,
    path: str,
    checkpoint: str,
    *,
    lateness: timedelta = DEFAULT_LATENESS,
    trigger: Trigger = HISTORY_TRIGGER,
) -> OrderedQuery:
    """Start a query on raw readings that appends a row whenever a point's standstill alert is raised or cleared."""

    def get_active_alerts(df: DataFrame) -> DataFrame:
        return latest_per_point(df).filter(F.col("alert") == RAISED)

    rule = OrderedRule(alert_changes, carry=get_active_alerts)
    return start_ordered_query(
        filter_alert_triggers(filter_valid(readings)),
        rule,
        path,
        checkpoint,
        lateness,
        trigger,
    )


def start_spillback_detection(
    readings: DataFrame,
    segments: DataFrame,
    path: str,
    checkpoint: str,
    *,
    lateness: timedelta = DEFAULT_LATENESS,
    trigger: Trigger = HISTORY_TRIGGER,
) -> OrderedQuery:
    """Start a query that appends each standstill followed within 10 minutes by congestion on an upstream segment."""
    rule = OrderedRule(
        lambda df: detect_spillbacks(df, segments, WINDOW), lookahead=WINDOW
    )
    return start_ordered_query(
        filter_congested_readings(filter_valid(readings)),
        rule,
        path,
        checkpoint,
        lateness,
        trigger,
    )
