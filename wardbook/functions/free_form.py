"""Free-form timestamp parsing for sources with no agreed format."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.notations import to_24_hour, parse_month
from wardbook.functions.times import parse_time

_MAX_TEXT_LENGTH = 200
_MONTH_PATTERN = (
    "(?:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    "|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)"
)
# Weekday names, ordinal suffixes and filler words, none of which affect the parsed value.
_FILLER_PATTERN = (
    r"\b(?:(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?|at|on|of|the)\b\.?"
    r"|(?<=\d)(?:st|nd|rd|th)\b"
)
_COMPACT_TIME_PATTERN = r"(?<=\A\d{8})[t ]?(\d\d)(\d\d)(\d\d)?(?!\d)"
# Captures hour, minute, seconds and AM/PM marker, then matches an optional time zone.
_TIME_PATTERN = (
    r"(?:(?<=\d)t|(?<![\d:]))(\d\d?)(?=[:h]\d| ?[ap]\.?m\b)(?:[:h](\d\d?))?"
    r"(?::(\d\d?(?:\.\d{1,6})?)?(?:(?<=\.\d{6})\d+)?)?(?!\d)(?: ?([ap])\.?m\b\.?)?"
    r"(?: ?(?:z|utc|gmt|[ecmp][sd]t|ces?t)\b)?(?: ?[+-](?:[01]?\d|2[0-3])(?::?[0-5]\d)?(?!\d))?"
)
_YEAR = r"(?<y>\d{4})"
_DAY = r"(?<d>\d\d?)"
_NAME = f"(?<m>{_MONTH_PATTERN})"
_ANY_YEAR, _GAP = r"(?<y>\d{4}|\d\d)", r"[ ./,'-]"
# Maps each date pattern to a replacement that normalizes it to "year month day".
_DATE_REWRITES = {
    rf"{_YEAR}(?<m>\d\d)(?<d>\d\d)": "${y} ${m} ${d}",
    rf"{_YEAR}{_GAP}+(?<m>\d\d?|{_MONTH_PATTERN}){_GAP}+{_DAY}": "${y} ${m} ${d}",
    rf"{_NAME}{_GAP}*{_DAY}{_GAP}+{_ANY_YEAR}": "${y} ${m} ${d}",
    rf"{_DAY}{_GAP}*{_NAME}{_GAP}*{_ANY_YEAR}": "${y} ${m} ${d}",
    rf"{_NAME}{_GAP}*{_YEAR}": "${y} ${m} 1",
    rf"{_YEAR}[ /-](?<m>{_MONTH_PATTERN}|(?<! )\d\d?)": "${y} ${m} 1",
    rf"(?<m>\d\d?)[/-]{_YEAR}": "${y} ${m} 1",
}
_MONTH_FIRST_PATTERN = rf"(?<m>0?\d|1[0-2])([ ./-]){_DAY}\2{_ANY_YEAR}"
_DAY_FIRST_PATTERN = rf"{_DAY}([ ./-])(?<m>0?\d|1[0-2])\2{_ANY_YEAR}"


def parse_any_time(
    text: Column, day_first: bool = False, first_year: int = 1969
) -> Column:
    """Parse a free-form timestamp, such as ``5 Jan 2026 3pm`` or ``20260105T1500``.

    Ambiguous dates are parsed month first unless ``day_first`` is set. Two-digit years map to the
    100 years starting at ``first_year``. The day defaults to 1 and the time to midnight. Any time
    zone is dropped, keeping the wall-clock time. Returns null if the text has no year or month,
    is not a valid timestamp, or contains unrecognized content.
    """
    numeric_patterns = (
        (_DAY_FIRST_PATTERN, _MONTH_FIRST_PATTERN)
        if day_first
        else (_MONTH_FIRST_PATTERN, _DAY_FIRST_PATTERN)
    )
    rewrites = {**dict.fromkeys(numeric_patterns, "${y} ${m} ${d}"), **_DATE_REWRITES}

    def normalize_text(raw: Column) -> Column:
        cleaned = F.regexp_replace(
            F.regexp_replace(F.lower(raw), _FILLER_PATTERN, " "), r"(?U)\s+", " "
        )
        return F.regexp_replace(F.trim(cleaned), _COMPACT_TIME_PATTERN, " $1:$2:$3")

    def extract_date_fields(date_text: Column) -> Column:
        anchored = {
            rf"\A{pattern}\z": replacement for pattern, replacement in rewrites.items()
        }
        candidates = (
            F.when(date_text.rlike(p), F.regexp_replace(date_text, p, r))
            for p, r in anchored.items()
        )
        return F.split(F.coalesce(*candidates), " ")

    def extract_fields(normalized: Column) -> Column:
        date_text = F.btrim(
            F.array_join(F.split(normalized, _TIME_PATTERN, 2), " "), F.lit(" ,.")
        )
        time_fields = F.array(
            [
                F.regexp_extract(normalized, _TIME_PATTERN, group)
                for group in range(1, 5)
            ]
        )
        return F.concat(_let(date_text, extract_date_fields), time_fields)

    def build_timestamp(fields: Column) -> Column:
        year, month, day, hour, minute, seconds, am_pm = (fields[i] for i in range(7))
        hour, minute, seconds = (
            F.concat(F.lit("0"), field) for field in (hour, minute, seconds)
        )
        year_int = year.cast("int")
        expanded_year = first_year + F.pmod(year_int - first_year, 100)
        return F.try_make_timestamp_ntz(
            F.when(F.length(year) == 2, expanded_year).when(year_int > 0, year_int),
            parse_month(month),
            day.cast("int"),
            F.when(am_pm == "", hour.cast("int")).otherwise(
                to_24_hour(hour.cast("int"), am_pm)
            ),
            minute.cast("int"),
            F.when(seconds.cast("double") < 60, seconds.cast("decimal(8,6)")),
        )

    fallback_text = F.when(F.length(text) <= _MAX_TEXT_LENGTH, text)
    return F.coalesce(
        parse_time(text),
        _let(_let(normalize_text(fallback_text), extract_fields), build_timestamp),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
