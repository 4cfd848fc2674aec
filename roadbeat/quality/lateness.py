"""Ingestion lag metrics and audits of the late data that the feature job's watermark drops."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    WINDOW,
    to_micros,
    micros_between,
    period_index,
    period_start,
    add_duration,
)
from roadbeat.operators.cleaning import FEATURE_PROFILE
from roadbeat.operators.messages import with_reading
from roadbeat.operators.quantiles import nearest_rank, value_counts, values_at_ranks
from roadbeat.operators.sequences import MAX, Ordering, with_preceding_aggregate
from roadbeat.sources.deliveries import delivery_number
from roadbeat.sources.schemas import LOG_POSITION
from roadbeat.sources.storage import stage

ALLOWED_LATENESS_MINUTES = (0, 5, 10, 30, 60, 360, 1440)


def compute_ingestion_lag(records: DataFrame) -> DataFrame:
    """Compute exact percentiles of ingestion lag in seconds, per topic partition and UTC ingestion hour.

    Increasing lag means a producer is falling behind. Negative lag means its clock is ahead.
    """
    group_cols = ["topic", "partition_id", "hour_start"]
    lags = (
        records.select(*LOG_POSITION, "event_time", "landed_at")
        .distinct()
        .withColumn("hour_start", period_start("landed_at", HOUR))
        .withColumn(
            "lag", micros_between("event_time", "landed_at") / to_micros(SECOND)
        )
    )
    ranks = {
        "min_lag_seconds": lambda _size: F.lit(1),
        "p50_lag_seconds": nearest_rank(50),
        "p99_lag_seconds": nearest_rank(99),
        "max_lag_seconds": nearest_rank(100),
    }
    return values_at_ranks(
        value_counts(lags, group_cols, "lag"), group_cols, ranks
    ).withColumnRenamed("readings", "records")


def find_late_records(
    records: DataFrame, cutoffs: Sequence[datetime], lateness: timedelta = WINDOW
) -> DataFrame:
    """Return the full records that the feature job drops as late when the log is split into deliveries at ``cutoffs``.

    ``mark`` is a delivery's watermark: the maximum event time of the cleaned records in earlier deliveries, minus
    ``lateness``. A record is late if its window ends at or before it. ``copies`` counts its occurrences in the log.
    """
    cleaned = FEATURE_PROFILE.clean(with_reading(records)).withColumn(
        "delivery", delivery_number(cutoffs)
    )
    prior_max_exprs = [
        F.max(F.when(F.col("delivery") < delivery, F.unix_micros("event_time")))
        for delivery in range(1, len(cutoffs) + 2)
    ]
    prior_max_micros = (
        cleaned.filter(F.col("delivery") <= len(cutoffs)).agg(*prior_max_exprs).first()
    )
    watermarks = F.array(
        *(
            F.timestamp_micros(F.lit(micros).cast("bigint") - to_micros(lateness))
            for micros in prior_max_micros
        )
    )
    return (
        cleaned.withColumns(
            {
                "window_start": period_start("event_time"),
                "mark": F.element_at(watermarks, F.col("delivery")),
            }
        )
        .filter(add_duration("window_start", WINDOW) <= F.col("mark"))
        .groupBy(*records.columns, "point", "window_start", "delivery", "mark")
        .agg(F.count("*").alias("copies"))
    )


def compute_loss_by_allowed_lateness(
    readings: DataFrame, lateness_minutes: Sequence[int] = ALLOWED_LATENESS_MINUTES
) -> DataFrame:
    """Count the distinct readings that each allowed lateness would drop when replayed in ingestion order.

    A reading is dropped if its window ends at or before the maximum event time ingested earlier, minus the lateness.
    """
    window_counts = (
        readings.filter(F.col("event_time").isNotNull())
        .select("reading_id", "event_time", "landed_at")
        .distinct()
        .groupBy(
            "landed_at",
            add_duration(period_start("event_time"), WINDOW).alias("window_end"),
        )
        .agg(F.count("*").alias("readings"), F.max("event_time").alias("newest"))
    )
    window_counts = stage(window_counts, "landed-windows")
    max_event_times = window_counts.groupBy("landed_at").agg(
        F.max("newest").alias("newest")
    )
    ingestion_order = Ordering([], ["landed_at"], period_index("landed_at"))
    high_watermarks = with_preceding_aggregate(
        max_event_times, ingestion_order, "high_mark", F.col("newest"), MAX
    ).drop("newest")

    lateness_micros = micros_between("window_end", "high_mark")
    loss_aggs = [
        F.struct(
            F.lit(minutes).alias("allowance_minutes"),
            F.zeroifnull(F.sum("readings")).alias("readings"),
            F.zeroifnull(
                F.sum(
                    F.when(
                        lateness_micros >= minutes * to_micros(MINUTE),
                        F.col("readings"),
                    )
                )
            ).alias("lost_readings"),
        )
        for minutes in lateness_minutes
    ]
    return (
        window_counts.join(high_watermarks, "landed_at")
        .agg(F.array(*loss_aggs).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("lost_share", F.try_divide("lost_readings", "readings"))
    )
