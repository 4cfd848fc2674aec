"""Numeric helpers that behave the same with ANSI mode on or off."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(value: Column | str) -> Column:
    """Cast a column, given as an expression or by name, to double."""
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def is_finite(value: Column | str) -> Column:
    """Check whether ``value`` is neither NaN nor infinite. Returns null for null input."""
    number = as_double(value)
    return (number > -math.inf) & (number < math.inf)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def add_present(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls as SQL's ``sum`` does."""
    return F.coalesce(left + right, left, right)


def weighted_mean(value: str, weight: Column) -> Column:
    """Aggregate function: return the weighted mean of rows with a non-null value and weight, or null if none exist."""
    return F.try_divide(
        F.sum(F.col(value) * weight), F.sum(F.when(F.col(value).isNotNull(), weight))
    )


def correlation(x_col: str, y_col: str) -> Column:
    """Aggregate function: return the Pearson correlation; null for a constant column, where ``F.corr`` divides by zero."""
    both_vary = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    return F.when(
        both_vary,
        F.try_divide(
            F.covar_pop(x_col, y_col), F.stddev_pop(x_col) * F.stddev_pop(y_col)
        ),
    )


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Round values within ``tolerance`` of zero to zero, removing floating-point cancellation error."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)
