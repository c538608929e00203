"""Date and time arithmetic. Times of day are HHMM integers, such as 1630."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def weekday_name(date: Column) -> Column:
    """Return the full English name of the day of the week."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(date))


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or Sunday, or false if it is null."""
    return F.coalesce(F.weekday(date) >= WEEKDAYS.index("Saturday"), F.lit(False))


def week_start(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date, "week")


def weeks_since(date: Column, start: datetime.date) -> Column:
    """Return the date's week index, where week 0 begins on ``start``."""
    return F.floor(F.datediff(date, F.lit(start)) / 7).cast("int")


def month_index(date: Column) -> Column:
    """Return a sequential index of the date's calendar month."""
    return F.year(date) * 12 + F.month(date) - 1


def quarter_index(date: Column) -> Column:
    """Return a sequential index of the date's calendar quarter."""
    return F.year(date) * 4 + F.quarter(date) - 1


def interval_floor_div(interval: Column, unit: datetime.timedelta) -> Column:
    """Return the integer quotient of ``interval`` divided by ``unit``."""
    return F.call_function("div", interval, F.lit(unit))


def time_bucket(timestamp: Column, duration: datetime.timedelta) -> Column:
    """Return the timestamp's fixed-width bucket index, independent of the session time zone."""
    return interval_floor_div(
        timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"), duration
    )


def day_period(time: Column) -> Column:
    """Bucket a time into night, morning, afternoon or evening, clamping out-of-range values."""
    return (
        F.when(time < 600, "night")
        .when(time < 1200, "morning")
        .when(time < 1800, "afternoon")
        .otherwise("evening")
    )


def hour_of(time: Column) -> Column:
    """Extract the hour from an HHMM value, truncating toward zero, without validating it."""
    return F.call_function("div", time, F.lit(100))


def is_valid_time(time: Column) -> Column:
    """Return whether the value is a valid 24-hour HHMM time."""
    return time.between(0, 2359) & (time % 100 < 60)


def minute_of_day(time: Column) -> Column:
    """Convert a valid HHMM time to minutes since midnight."""
    return hour_of(time) * 60 + time % 100
