"""Numeric string parsing and exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.
_NUMBER_PATTERN = r"\A *+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
# Fast path for the formats nearly all keys use: 1234 or 1234.0.
_PLAIN_KEY_PATTERN = r"\A\d{1,18}(?:\.0)?\z"
_BIGINT_DIGITS = 19


def is_number(text: Column) -> Column:
    return text.rlike(_NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a number as a double. Words, decimal commas and other invalid input become null."""
    return F.when(is_number(text), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a bigint with no decimal point or exponent; anything else becomes null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_key(text: Column) -> Column:
    """Parse a key such as ``10``, ``10.0`` or ``1e1`` as an exact bigint, or return null."""
    # A lambda keeps the large, rarely needed slow path out of the generated code.
    # Inlining it for several columns produces a method too large for the JVM to compile.
    slow_path = F.transform(F.array(text), _shift_decimal_point)[0]
    fast_path = F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(text.rlike(_PLAIN_KEY_PATTERN), fast_path).when(
        is_number(text), slow_path
    )


def _shift_decimal_point(number: Column) -> Column:
    """Convert to bigint with string operations, as double or decimal rounding could merge keys."""
    sign, digits, power = _significant_digits(number)
    expanded = F.concat(sign, digits, F.repeat(F.lit("0"), power.try_cast("int")))
    fits_bigint = (power >= 0) & (F.length(digits) + power <= _BIGINT_DIGITS)
    return F.when(digits == "", 0).when(fits_bigint, expanded.try_cast("bigint"))


def key_status(text: Column) -> Column:
    """Classify the input to :func:`parse_key` as missing, whole, fractional or unreadable."""
    _, _, power = _significant_digits(text)
    return (
        F.when(text.isNull(), "missing")
        .when(parse_key(text).isNotNull(), "whole")
        .when(is_number(text) & (power < 0), "fractional")
        .otherwise("unreadable")
    )


def _significant_digits(text: Column) -> tuple[Column, Column, Column]:
    """Split a number into its sign, digits without leading or trailing zeros, and power of ten."""
    sign, int_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in range(1, 5)
    )
    digits = F.regexp_extract(F.concat(int_part, fraction), r"\A\d*[1-9]", 0)
    shift = F.when(exponent != "", exponent.try_cast("double")).otherwise(0.0)
    return (
        sign,
        F.btrim(digits, F.lit("0")),
        shift + F.length(int_part) - F.length(digits),
    )


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark treats NaN as the largest value, but here it means missing."""
    return F.when(~F.isnan(value), value)


def exact_quotient(total: Column, count: Column) -> Column:
    """Return ``total / count`` for a total with two decimal places, or null if the count is 0.

    The result has enough scale to round the same way as the true quotient. Spark's ``avg`` keeps
    only six decimal places, which would cause double rounding.
    """
    return F.try_divide(total.cast("decimal(22,2)"), count.cast("decimal(19,0)"))


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` to two decimal places, rounding half away from zero."""
    return F.round(exact_quotient(total, count), 2).cast("decimal(18,2)")


def id_range_bucket(key: Column) -> Column:
    """Return the id range bucket that a key is stored in. Null maps to the same bucket as 0.

    Bucket width grows with the square root of the id, up to 2^26 ids, so bucket count and size
    both grow slowly: 14 buckets for 200,000 ids, 1,000 for a billion. Bucket numbers wrap at
    16,384, which caps the count even for sparse ids.
    """
    key = F.coalesce(key, F.lit(0)).cast("bigint")
    magnitude = F.when(key < 0, F.bitwise_not(key)).otherwise(key)
    return (
        (F.floor(F.sqrt(magnitude) / 32) + F.shiftright(magnitude, 26)) % 16_384
    ).cast("int")
