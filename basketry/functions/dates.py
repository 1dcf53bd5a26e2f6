"""Date and timestamp expressions over TIMESTAMP_NTZ columns.

Differences use `timestamp_diff` in microseconds, which works on wall-clock
timestamps without going through a time zone, then scale to days or hours
keeping fractions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

# Sentinel written for a missing lifecycle timestamp.
FAR_FUTURE = "2099-12-31 00:00:00"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    """end - start in microseconds, as a long."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def days_between(start: Column | str, end: Column | str) -> Column:
    """end - start in days with fractions (86,400 seconds per day)."""
    return micros_between(start, end).cast("double") / MICROS_PER_DAY


def hours_between(start: Column | str, end: Column | str) -> Column:
    """end - start in hours with fractions."""
    return micros_between(start, end).cast("double") / MICROS_PER_HOUR


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's calendar month, as a DATE."""
    return F.trunc(F.to_date(col_of(ts)), "month")


def months_apart(first_month: Column | str, later_month: Column | str) -> Column:
    """Whole calendar months from one month start to another."""
    a, b = col_of(first_month), col_of(later_month)
    return ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("int")


def iso_weekday(ts: Column | str) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return (F.weekday(col_of(ts)) + 1).cast("int")


def stamp_load_date(df, load_date: Column):
    """Add one constant `load_date` column to every row."""
    return df.withColumn("load_date", load_date.cast("date"))


def fill_missing(ts: Column | str, sentinel: str = FAR_FUTURE) -> Column:
    """A missing timestamp becomes the far-future sentinel."""
    return F.coalesce(col_of(ts), F.lit(sentinel).cast("timestamp_ntz"))
