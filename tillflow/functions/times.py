"""Date, hour and interval expressions for epoch times, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.values import as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
SECOND_US = 1_000_000

HOURS = tuple(f"{hour:02d}" for hour in range(24))


def interval_index(value: Column | str, length: Column | int) -> Column:
    """Return the index of the fixed-width interval containing `value`; index 0 is [0, length)."""
    return F.floor(as_column(value) / length)


def day_of(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(interval_index(millis, DAY_MS).cast("int"))


def hour_of(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a zero-padded UTC hour, from '00' to '23'."""
    return F.lpad(
        F.pmod(interval_index(millis, HOUR_MS), F.lit(24)).cast("string"), 2, "0"
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return day_of(F.unix_millis(timestamp))


def to_local_millis(millis: Column | str, time_zone: str) -> Column:
    """Shift epoch milliseconds so that `day_of` and `hour_of` return values in `time_zone`."""
    if time_zone == "UTC":
        return as_column(millis)
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(millis), time_zone))


def day_start_millis(day: date) -> int:
    """Return midnight UTC at the start of `day` in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def age_on(day: Column | str, birthday: Column | str) -> Column:
    """Return the age in 365-day years, truncated toward zero, to match the shop's reporting."""
    return (F.datediff(day, birthday) / 365).cast("int")


def collect_distinct_days(day: Column | str) -> Column:
    """Collect distinct dates as `yyyy-MM-dd` strings so calendar conversions cannot shift them."""
    return F.collect_set(day).cast("array<string>")
