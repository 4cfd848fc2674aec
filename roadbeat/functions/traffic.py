"""Speed ratio, delay and the two congestion classification schemes for readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOSED = "CLOSED"
STAND_STILL = "STAND STILL"
HEAVY = "HEAVY"
MODERATE = "MODERATE"
FREE_FLOW = "FREE_FLOW"

STANDSTILL_BELOW = 0.3
CONGESTED_BELOW = 0.6
MODERATE_BELOW = 0.9

# Threshold classification: use the first level whose exclusive upper bound exceeds the ratio.
THRESHOLDS = {
    STAND_STILL: STANDSTILL_BELOW,
    HEAVY: CONGESTED_BELOW,
    MODERATE: MODERATE_BELOW,
}
CONGESTION_LEVELS = (*THRESHOLDS, FREE_FLOW)

# Banded classification: the inclusive ratio range for each level.
BANDS = {MODERATE: (0.20, 0.49), HEAVY: (0.50, 0.80), STAND_STILL: (0.81, 1.00)}


def congestion_ratio() -> Column:
    """Return the unclamped ratio of observed to free-flow speed. Lower means slower."""
    return F.try_divide("current_speed", "free_flow_speed")


def delay_seconds() -> Column:
    """Return observed minus free-flow travel time. The result may be negative and is null on 32-bit overflow."""
    return F.try_subtract("current_travel_time", "free_flow_travel_time")


def congestion_level(ratio: Column) -> Column:
    """Classify congestion on an open road by applying thresholds to its speed ratio."""
    return F.coalesce(
        *(F.when(ratio < bound, level) for level, bound in THRESHOLDS.items()),
        F.lit(FREE_FLOW),
    )


def threshold_condition(ratio: Column) -> Column:
    """Return the default condition label: ``CLOSED`` for a closed road, otherwise :func:`congestion_level`."""
    return F.when(F.col("road_closure"), CLOSED).otherwise(congestion_level(ratio))


def banded_condition(ratio: Column) -> Column:
    """Return the banded condition label that consumers of the cleaned stream expect.

    The bands treat a higher ratio as more congested, so a road at full speed is ``STAND STILL``. A ratio below,
    between or above the bands is ``FREE_FLOW``. New code should use :func:`threshold_condition`.
    """
    band_labels = (
        F.when(ratio.between(low, high), level) for level, (low, high) in BANDS.items()
    )
    return F.coalesce(
        F.when(F.col("road_closure"), CLOSED), *band_labels, F.lit(FREE_FLOW)
    )
