"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

Spark's ``date_trunc`` and ``unix_*`` functions convert to the session time zone first, which shifts
timestamps that fall in a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    expr,
    hour,
    lit,
    make_dt_interval,
    unix_micros,
)


def day_of(timestamp: Column) -> Column:
    return timestamp.cast("date")


def month_of(timestamp: Column) -> Column:
    """Return the calendar month as a ``yyyy-MM`` string."""
    return date_format(day_of(timestamp), "yyyy-MM")


def hour_start(timestamp: Column) -> Column:
    return day_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def to_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return lit("1970-01-01").cast("timestamp_ntz") + unix_micros(timestamp) * expr(
        "INTERVAL 1 MICROSECOND"
    )
