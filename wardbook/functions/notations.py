"""Date and time parsing for sources that declare their format."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
# Regex for each supported format token.
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMM": "[a-z]{3}",
    **{letter: r"\d\d?" for letter in "MdHh"},
    **{letter * 2: r"\d\d" for letter in "MdHhm"},
    "ss": r"[0-5]\d",
    "a": "[ap]m",
}
_TOKEN_PATTERN = re.compile(r"'([^']+)'|([A-Za-z])\2*|.", re.DOTALL)


def parse_with_format(text: Column, fmt: str) -> Column:
    """Read a real time that wholly matches a notation such as ``MMM d, yyyy h:mm a``; else null.

    ``M``, ``d``, ``H`` and ``h`` take one or two digits, and two when doubled, as ``mm`` and
    ``ss`` do. ``MMM`` is an English month, ``h`` runs from 1 to 12 and needs ``a`` for AM or PM,
    and letters in single quotes stand for themselves. Case and outer spaces are ignored.
    """
    letters, pattern = _compile_format(fmt)

    def build_timestamp(matched_text: Column) -> Column:
        fields = {
            c: F.regexp_extract(matched_text, pattern, group)
            for group, c in enumerate(letters, 1)
        }
        year, day, hour, minute, second = (
            fields.get(c, F.lit(0)).cast("int") for c in "ydHms"
        )
        if "h" in fields:
            hour = to_24_hour(fields["h"].cast("int"), fields["a"])
        return F.try_make_timestamp_ntz(
            year, parse_month(fields["M"]), day, hour, minute, second
        )

    # A lambda keeps field extraction out of the generated code, which many formats would bloat.
    return F.when(
        F.trim(text).rlike(pattern),
        F.transform(F.array(F.trim(text)), build_timestamp)[0],
    )


def parse_month(month: Column) -> Column:
    """Parse digits or an English month name into a month number, or 0 if it is neither."""
    month_from_name = F.array_position(
        F.lit(_MONTHS), F.lower(F.substring(month, 1, 3))
    )
    return F.coalesce(month.try_cast("int"), month_from_name.cast("int"))


def to_24_hour(hour: Column, am_pm: Column) -> Column:
    """Convert an hour from 1 to 12 to 24-hour time. ``am_pm`` must start with ``a`` or ``p``."""
    return F.when(
        hour.between(1, 12), hour % 12 + 12 * F.lower(am_pm).startswith("p").cast("int")
    )


def _compile_format(fmt: str) -> tuple[str, str]:
    """Return the format's field letters in order, and a regex with a capture group for each."""
    letters, pattern = "", ""
    for token in _TOKEN_PATTERN.finditer(fmt):
        if not token[2]:
            pattern += re.escape(token[1] or token[0])
        elif token[0] in _FIELD_PATTERNS and token[2] not in letters:
            letters = letters + token[2]
            pattern = f"{pattern}({_FIELD_PATTERNS[token[0]]})"
        else:
            raise ValueError(
                f"{token[0]!r} is unknown or repeated in the notation {fmt!r}"
            )
    if set("yMd") - set(letters) or ("h" in letters) != ("a" in letters):
        raise ValueError(f"The notation {fmt!r} leaves its day or its hour open")
    return letters, rf"(?i)\A{pattern}\z"
