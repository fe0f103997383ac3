import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import evaluate
from wardbook.functions import numbers


def key_and_status(text):
    return F.struct(numbers.parse_key(text), numbers.key_status(text))


def test_keys_are_never_rounded_or_truncated(spark):
    cases = {
        "10": (10, "whole"),
        "10.0": (10, "whole"),
        " +1e1 ": (10, "whole"),
        "1000e-2": (10, "whole"),
        ".5E1": (5, "whole"),
        "-0.0": (0, "whole"),
        "0e99999999999999999999": (0, "whole"),
        "9007199254740993.0": (2**53 + 1, "whole"),
        "9223372036854775807": (2**63 - 1, "whole"),
        "-9223372036854775808.000": (-(2**63), "whole"),
        "10.5": (None, "fractional"),
        "10." + "0" * 60 + "1": (None, "fractional"),
        "1e-99999999999999999999": (None, "fractional"),
        "9223372036854775808": (None, "unreadable"),
        "1e99999999999999999999": (None, "unreadable"),
        None: (None, "missing"),
    }
    invalid_inputs = ["ten", "1,5", ".", "e5", "1e", "1 0", "\t1", "1\n", "١"]
    cases |= dict.fromkeys(invalid_inputs, (None, "unreadable"))
    assert evaluate(spark, key_and_status, list(cases)) == list(cases.values())


NUMBER_PATTERN = r"[+-]?([019]{1,20}\.?[005]{0,4}|\.[05]{1,3})(e[+-]?[012][0-9]?)?"


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.from_regex(NUMBER_PATTERN, fullmatch=True), min_size=40))
def test_parsed_keys_match_exact_fractions(spark, texts):
    def expected(value: Fraction) -> tuple:
        if value.denominator > 1:
            return None, "fractional"
        return (
            (int(value), "whole") if -(2**63) <= value < 2**63 else (None, "unreadable")
        )

    assert evaluate(spark, key_and_status, texts) == [
        expected(Fraction(Decimal(t))) for t in texts
    ]


def test_parse_number_accepts_only_decimal_and_scientific_notation(spark):
    cases = {" 1.5 ": 1.5, "-.5e1": -5.0, "7.": 7.0, "1e999": math.inf}
    cases |= dict.fromkeys(["1,5", "1.5d", "0x10", "Infinity", "NaN", "", None])
    assert evaluate(spark, numbers.parse_number, list(cases)) == list(cases.values())


def test_mean_is_rounded_once_half_away_from_zero(spark):
    cases = {
        (100, 20_001): "0.00",
        (201, 200): "1.01",
        (-201, 200): "-1.01",
        (2, 3): "0.67",
    }
    quotients = [*cases, (5, 0)]
    result = evaluate(
        spark, lambda q: numbers.rounded_mean(q[0], q[1]), quotients, "array<bigint>"
    )
    assert result == [*map(Decimal, cases.values()), None]
