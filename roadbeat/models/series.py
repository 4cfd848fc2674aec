"""Time series features for data with one row per ``point`` and 10-minute ``window_no``.

A point has at most 144 rows per day regardless of polling frequency, so partitioning windows by point is safe here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.functions.clock import DAY, WINDOW, is_weekend, period_start_from_index

CALENDAR = ("time_of_day", "is_weekend")


def with_calendar(series: DataFrame) -> DataFrame:
    """Add ``time_of_day`` (the window's index within its UTC day) and ``is_weekend`` (Saturday or Sunday)."""
    window_no = F.col("window_no")
    return series.withColumns(
        {
            "time_of_day": F.pmod(window_no, F.lit(DAY // WINDOW)),
            "is_weekend": is_weekend(period_start_from_index(window_no)),
        }
    )


def value_at_offset(value_col: str, offset: int) -> Column:
    """Return ``value_col`` exactly ``offset`` windows later (earlier if negative), or null if there is no such row."""
    return F.max(value_col).over(
        Window.partitionBy("point").orderBy("window_no").rangeBetween(offset, offset)
    )


def rolling_mean(value_col: str, num_windows: int) -> Column:
    """Return the mean of ``value_col`` over the last ``num_windows`` windows, including the current one."""
    return F.avg(value_col).over(
        Window.partitionBy("point")
        .orderBy("window_no")
        .rangeBetween(1 - num_windows, 0)
    )


def expanding_mean(value_col: str) -> Column:
    """Return the mean of ``value_col`` over the point's current and all earlier windows."""
    return F.avg(value_col).over(Window.partitionBy("point").orderBy("window_no"))


def seasonal_mean(value_col: str) -> Column:
    """Return the mean of ``value_col`` at this time of day on earlier days of the same type (weekday or weekend).

    Requires the columns added by :func:`with_calendar`.
    """
    seasonal_window = Window.partitionBy("point", *CALENDAR).orderBy("window_no")
    return F.avg(value_col).over(
        seasonal_window.rowsBetween(Window.unboundedPreceding, -1)
    )
