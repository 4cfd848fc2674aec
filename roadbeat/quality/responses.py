"""Health metrics for the traffic API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.functions.clock import HOUR, period_start
from roadbeat.operators.responses import INVALID_JSON, OK, classify_response

TOO_MANY_REQUESTS = 429


def compute_hourly_health(responses: DataFrame) -> DataFrame:
    """Count distinct requests per point and UTC hour, broken down into five mutually exclusive outcomes."""
    status = F.col("status_code")
    outcome = F.col("outcome")
    outcome_conditions = {
        "usable": outcome == OK,
        "invalid_json": outcome == INVALID_JSON,
        "throttled": status == TOO_MANY_REQUESTS,
        "no_answer": status.isNull(),
        "other_errors": ~status.isin(200, TOO_MANY_REQUESTS),
    }
    # Classify before deduplicating to avoid shuffling response bodies.
    requests = responses.select(
        "response_id",
        F.trim("point").alias("point"),
        period_start("fetched_at", HOUR).alias("hour_start"),
        "status_code",
        classify_response().alias("outcome"),
    ).distinct()
    return (
        requests.groupBy("point", "hour_start")
        .agg(
            F.count("*").alias("requests"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in outcome_conditions.items()
            ),
        )
        .withColumn("usable_share", F.col("usable") / F.col("requests"))
    )
