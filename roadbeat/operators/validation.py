"""Strict validation: readings are either accepted as is or rejected. No values are imputed."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.functions.numbers import is_finite
from roadbeat.functions.traffic import congestion_ratio, delay_seconds

VALID = "valid"


def validation_rules() -> dict[str, Column]:
    """Return the ordered checks a reading must pass, keyed by rejection reason. Null and NaN fail every check."""
    return {
        "no_time": F.col("event_time").isNotNull(),
        "no_point": F.trim("point") != "",
        "bad_speed": is_finite("current_speed") & (F.col("current_speed") >= 0),
        "bad_free_flow_speed": is_finite("free_flow_speed")
        & (F.col("free_flow_speed") > 0),
        "bad_travel_time": (F.col("current_travel_time") > 0)
        & (F.col("free_flow_travel_time") > 0),
        "bad_confidence": F.col("confidence").between(0.0, 1.0),
    }


def validation_status() -> Column:
    """Return the name of a raw reading's first failed check, or ``valid``."""
    failures = (
        F.when(~condition.eqNullSafe(True), reason)
        for reason, condition in validation_rules().items()
    )
    return F.coalesce(*failures, F.lit(VALID))


def filter_valid(readings: DataFrame) -> DataFrame:
    """Keep rows that pass every check, trim ``point``, and add the congestion ratio and delay.

    Duplicates are retained, and a null ``road_closure`` is treated as open. Also supports streaming DataFrames.
    """
    return readings.filter(
        reduce(operator.and_, validation_rules().values())
    ).withColumns(
        {
            "point": F.trim("point"),
            "road_closure": F.col("road_closure").eqNullSafe(True),
            "congestion_ratio": congestion_ratio(),
            "delay_seconds": delay_seconds(),
        }
    )


def drop_copies(readings: DataFrame, *placed_by: str) -> DataFrame:
    """Deduplicate readings by ``reading_id``.

    Duplicates match in every column, so extra key columns do not change the result. Including the string columns lets
    Spark use hash aggregation instead of sorting, and filters on point, time or closure are still pushed down to the
    scan. Duplicates are combined map-side before the shuffle, and unused measure columns are pruned. If the input is
    already partitioned by columns on which duplicates match, pass them as ``placed_by`` to avoid another shuffle.
    """
    dedup_keys = (
        "reading_id",
        "point",
        "frc",
        "event_time",
        "road_closure",
        *placed_by,
    )
    return readings.dropDuplicates(
        [name for name in dedup_keys if name in readings.columns]
    )


def valid_readings(readings: DataFrame, with_road_class: bool = False) -> DataFrame:
    """Return deduplicated valid readings for the traffic reports. Keeps ``frc`` only if ``with_road_class`` is set."""
    unused_cols = ["landed_at"] if with_road_class else ["landed_at", "frc"]
    return drop_copies(filter_valid(readings.drop(*unused_cols)))
