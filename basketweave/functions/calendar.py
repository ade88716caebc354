"""UTC date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    date_sub,
    lit,
    next_day,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div_duration(microseconds: Column, duration: timedelta) -> Column:
    """Floor-divide ``microseconds`` by ``duration`` using exact integer arithmetic."""
    divisor = lit(to_micros(duration))
    return call_function("div", microseconds - pmod(microseconds, divisor), divisor)


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp. Adding an interval would count days in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div_duration(unix_micros(timestamp), timedelta(days=1)).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return next_day(date_sub(utc_day(timestamp), 7), "Mon")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_day_start(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), UTC)


def in_date_range(ts_col: str, start: date, end: date) -> Column:
    """Check whether the UTC date is in ``[start, end]``, using a range predicate that allows file skipping."""
    return (col(ts_col) >= utc_day_start(start)) & (
        col(ts_col) <= datetime.combine(end, time.max, UTC)
    )
