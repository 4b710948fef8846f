"""Parse typed values from the strings sent by the shop's source systems.

A value is valid only if the entire string matches the expected format. Invalid values parse to null
and never raise, regardless of ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(14,2)"

_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = _DAY + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_AMOUNT = r"-?[0-9]{1,12}(?:\.[0-9]{1,2})?"
_QUANTITY = r"[0-9]{1,6}"
_EPOCH_MILLIS = r"[0-9]{1,13}"

# A masked phone number keeps this many leading characters, followed by a fixed-length mask.
PHONE_VISIBLE_CHARS = 4
PHONE_MASK = "*********"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def parse_day(text: Column | str) -> Column:
    """Parse `yyyy-MM-dd` as a date."""
    return _null_unless_matches(text, _DAY).try_cast("date")


def parse_time_day(text: Column | str) -> Column:
    """Parse the date part of `yyyy-MM-dd HH:mm:ss` without time zone conversion."""
    return _null_unless_matches(text, _TIME).try_cast("date")


def parse_time(text: Column | str) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as a UTC timestamp, regardless of the session time zone."""
    return F.concat(_null_unless_matches(text, _TIME), F.lit("Z")).try_cast("timestamp")


def parse_amount(text: Column | str) -> Column:
    """Parse a monetary amount as an exact decimal, so that sums don't depend on row order."""
    return _null_unless_matches(text, _AMOUNT).try_cast(MONEY)


def parse_quantity(text: Column | str) -> Column:
    """Parse a non-negative quantity as a bigint."""
    return _null_unless_matches(text, _QUANTITY).try_cast("bigint")


def parse_epoch_millis(text: Column | str) -> Column:
    """Parse epoch milliseconds as a bigint."""
    return _null_unless_matches(text, _EPOCH_MILLIS).try_cast("bigint")


def mask_phone(phone: Column | str) -> Column:
    """Mask all but the prefix of a phone number, also hiding its length. Nulls are preserved."""
    return F.concat(F.substring(phone, 1, PHONE_VISIBLE_CHARS), F.lit(PHONE_MASK))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def money_total(amount: Column | str) -> Column:
    """Sum decimal amounts and cast the total to double for reporting."""
    return sum_or_zero(amount).cast("double")


def change_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change from `previous` to `current`, or null if `previous` is 0."""
    return F.try_divide(
        ((current - previous) * 100).cast("double"), previous.cast("double")
    )
