"""Date and timestamp expressions. All use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    extract,
    floor,
    format_string,
    lit,
    trunc,
    unix_micros,
    unix_seconds,
    weekofyear,
)

MICROSECONDS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def utc_month_key(timestamp: Column | str) -> Column:
    """Format a timestamp's UTC month as ``yyyyMM``."""
    return date_format(utc_date(timestamp), "yyyyMM")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROSECONDS_PER_SECOND


def iso_week_key(date: Column | str) -> Column:
    """Format a date as its ISO week, such as ``2025-W19``."""
    return format_string("%d-W%02d", extract(lit("YEAROFWEEK"), date), weekofyear(date))
