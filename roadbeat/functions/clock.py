"""Epoch-aligned periods and the UTC calendar.

Everything is arithmetic on microseconds since the epoch, so no result depends on the session's time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadbeat.functions.numbers import floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
WINDOW = timedelta(minutes=10)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(span: timedelta) -> int:
    """The length of ``span`` in microseconds."""
    return span // timedelta(microseconds=1)


def format_duration(span: timedelta) -> str:
    """``span`` in the form that windows, watermarks and triggers take."""
    return f"{to_micros(span)} microseconds"


def utc_midnight(year: int, month: int, day: int) -> datetime:
    """The instant that opens a UTC day."""
    return datetime(year, month, day, tzinfo=timezone.utc)


def add_duration(time: Column | str, span: timedelta) -> Column:
    """The instant ``span`` after ``time``."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(span))


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """Microseconds from ``earlier`` to ``later``."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def period_index(time: Column | str, span: timedelta = WINDOW) -> Column:
    """The number of the period that holds ``time``; adjacent periods differ by one."""
    return floor_div(F.unix_micros(time), to_micros(span))


def period_start_from_index(number: Column, span: timedelta = WINDOW) -> Column:
    """The instant that opens the period with this number."""
    return F.timestamp_micros(number * to_micros(span))


def period_start(time: Column | str, span: timedelta = WINDOW) -> Column:
    """The instant that opens the period holding ``time``."""
    return period_start_from_index(period_index(time, span), span)


def utc_date(time: Column | str) -> Column:
    """The UTC day of ``time``."""
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """The UTC hour of ``time``, 0 to 23."""
    return F.pmod(period_index(time, HOUR), F.lit(24)).cast("int")


def local_hour(time: Column | str, zone: str) -> Column:
    """The hour on the clocks of ``zone``, 0 to 23."""
    return utc_hour(time if zone == "UTC" else F.from_utc_timestamp(time, zone))


def is_weekend(time: Column | str) -> Column:
    """Whether ``time`` falls on a UTC Saturday or Sunday."""
    return F.weekday(utc_date(time)) >= 5


def week_start(time: Column | str) -> Column:
    """The Monday of the UTC week that holds ``time``."""
    day = utc_date(time)
    return F.date_sub(day, F.weekday(day))
