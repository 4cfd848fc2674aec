"""Lenient cleaning: normalize strings, fill missing values, drop rows that a profile rejects and label the rest.

Defaults are filled before filtering, so a missing speed counts as a standstill and a missing travel time as a negative
delay. Reports that cannot tolerate this use :mod:`roadbeat.operators.validation` instead.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.functions.traffic import (
    banded_condition,
    congestion_ratio,
    delay_seconds,
    threshold_condition,
)
from roadbeat.sources.schemas import READING_FIELDS, UNKNOWN, Field


def road_class() -> Column:
    """Return ``frc`` trimmed and upper-cased, or ``UNKNOWN`` if null."""
    return F.coalesce(F.upper(F.trim("frc")), F.lit(UNKNOWN))


def filled_field_count() -> Column:
    """Count the fields of a raw reading that :func:`normalize` would fill with defaults."""
    return sum(_is_missing(field).cast("int") for field in READING_FIELDS)


def normalize(readings: DataFrame) -> DataFrame:
    """Trim spaces, upper-case the road class and fill null or NaN fields with their defaults. Idempotent."""
    trimmed = readings.withColumns({"point": F.trim("point"), "frc": road_class()})
    return trimmed.fillna({field.column: field.default for field in READING_FIELDS})


def fault_conditions() -> dict[str, Column]:
    """Return the predicate for each data quality fault of a normalized reading, most severe first."""
    return {
        "bad_free_flow_speed": F.col("free_flow_speed") <= 0,
        "bad_confidence": ~F.col("confidence").between(0.0, 1.0),
        "negative_speed": F.col("current_speed") < 0,
        "bad_free_flow_time": F.col("free_flow_travel_time") <= 0,
    }


@dataclass(frozen=True)
class CleaningProfile:
    """The faults that a job tolerates, and how it labels a speed ratio."""

    tolerated: frozenset[str]
    condition: Callable[[Column], Column]

    def keeps(self) -> Column:
        """Return a predicate that is true if a normalized reading has no faults other than tolerated ones."""
        return reduce(
            operator.and_,
            (
                ~has_fault
                for name, has_fault in fault_conditions().items()
                if name not in self.tolerated
            ),
        )

    def clean(self, readings: DataFrame) -> DataFrame:
        """Normalize and filter, then add ``congestion_ratio``, ``delay_seconds`` and ``traffic_condition``."""
        return (
            normalize(readings)
            .filter(self.keeps())
            .withColumns(
                {
                    "congestion_ratio": congestion_ratio(),
                    "delay_seconds": delay_seconds(),
                }
            )
            .withColumn("traffic_condition", self.condition(F.col("congestion_ratio")))
        )


CLEAN_PROFILE = CleaningProfile(
    tolerated=frozenset({"bad_free_flow_time"}), condition=banded_condition
)
FEATURE_PROFILE = CleaningProfile(
    tolerated=frozenset({"negative_speed"}), condition=threshold_condition
)


def _is_missing(field: Field) -> Column:
    value = F.col(field.column)
    return (
        value.isNull() | F.isnan(value)
        if field.sql_type == "double"
        else value.isNull()
    )
