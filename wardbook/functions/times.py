"""Date and ``timestamp_ntz`` helpers. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd or MM/dd/yyyy; year 0000 is invalid.
_DATE_PATTERN = r"(?:(?!0000)\d{4}-\d\d-\d\d|\d\d/\d\d/(?!0000)\d{4})"
# HH:mm, or HH:mm:ss with up to six fractional digits.
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` or ``MM/dd/yyyy`` date; anything else becomes null."""
    return _parse(text, _DATE_PATTERN, "date")


def parse_time(text: Column) -> Column:
    """Parse a date with an optional time after a space or ``T``; anything else becomes null."""
    return _parse(text, f"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?", "timestamp_ntz")


def _parse(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text that matches ``pattern``. The cast rejects invalid dates but is lenient on format."""
    text = F.trim(text)
    year, month, day = (F.substring(text, *span) for span in ((7, 4), (1, 2), (4, 2)))
    reordered = F.concat(F.concat_ws("-", year, month, day), F.substr(text, F.lit(11)))
    iso_text = F.when(text.contains("/"), reordered).otherwise(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), iso_text.try_cast(data_type))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.ffffff``.

    ``date_format`` would shift times that fall in a daylight saving gap in the session time zone.
    """
    text = timestamp.cast("string")
    fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 6, "0")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)


def timestamp_literal(value: datetime) -> Column:
    """Return a wall-clock datetime as a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Return fractional minutes from ``start`` to ``end``, negative if ``end`` is earlier."""
    return micros_between(start, end) / 60e6


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(timestamp.cast("date"), "month")


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def age_on(dob: Column, as_of: date | None = None) -> Column:
    """Return the age in completed years on ``as_of``, which defaults to today.

    A 29 February birthday is treated as 1 March in non-leap years.
    """
    as_of = as_of or date.today()
    is_before_birthday = (
        F.month(dob) * 100 + F.dayofmonth(dob) > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(dob) - is_before_birthday.cast("int")
