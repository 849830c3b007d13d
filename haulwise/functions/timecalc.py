"""Calendar arithmetic on zone-less timestamps.

Elapsed hours and minutes are counted as calendar *boundaries crossed*
(10:59 to 11:01 is one hour), weeks start on Sunday with week 1 holding 1 January, and
"now" is always an explicit argument. All helpers here work on timestamp_ntz wall-clock
values and do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: str | dt.datetime) -> Column:
    """A timestamp_ntz literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def parse_ts(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def parse_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_boundaries(start: Column, end: Column) -> Column:
    """Calendar days crossed from start to end (end's date minus start's date)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def hour_boundaries(start: Column, end: Column) -> Column:
    """Hour boundaries crossed from start to end, as a bigint."""
    return (day_boundaries(start, end).cast("bigint") * 24
            + F.hour(end) - F.hour(start)).cast("bigint")


def minute_boundaries(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from start to end, as a bigint."""
    return (hour_boundaries(start, end) * 60 + F.minute(end) - F.minute(start)).cast("bigint")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from start to end, as a bigint."""
    def of_day(at: Column) -> Column:
        return (F.hour(at) * 3600 + F.minute(at) * 60).cast("bigint") * 1_000_000 + (F.extract(F.lit("SECOND"), at) * 1_000_000).cast("bigint")

    return F.datediff(end, start).cast("bigint") * 86_400_000_000 + of_day(end) - of_day(start)


def add_days(col: Column, days: int | Column) -> Column:
    days = days if isinstance(days, Column) else F.lit(days)
    return F.timestamp_add("DAY", days, col)


def add_hours(col: Column, hours: int | Column) -> Column:
    hours = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_add("HOUR", hours, col)


def week_of_year(d: Column) -> Column:
    """Week number with weeks starting on Sunday and week 1 holding 1 January."""
    first = F.trunc(F.to_date(d), "year")
    return ((F.dayofyear(d) + F.dayofweek(first) - 2) / 7).cast("int") + 1


def weekday_name(d: Column) -> Column:
    """English full weekday name (Monday ... Sunday)."""
    return F.date_format(d, "EEEE")
