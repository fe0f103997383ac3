import sys
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import evaluate
from wardbook.functions.text import WHITESPACE_CODE_POINTS, strip, tidy_name, title_case


def test_names_are_stripped_and_title_cased(spark):
    # All names are synthetic.
    cases = {
        " o'KRAL-vek 3rd ": "O'Kral-Vek 3Rd",
        "\tjo  ann MD\n": "Jo  Ann Md",
        "a1b c_d": "A1B C_D",
        "\N{IDEOGRAPHIC SPACE}ИВАН\N{NO-BREAK SPACE}петров\x85": "Иван\N{NO-BREAK SPACE}Петров",
        "e\N{COMBINING ACUTE ACCENT}LISE": "E\N{COMBINING ACUTE ACCENT}Lise",
        "line \n break": "Line \n Break",
        "カa😀b": "カA😀B",
        "ǆURO ßa ﬁn": "ǅuro Ssa Fin",
        "ΟΔΟΣ": "Οδος",
        "$1 \\x": "$1 \\X",
        " \t ": "",
        None: None,
    }
    assert evaluate(spark, tidy_name, list(cases)) == list(cases.values())


def test_whitespace_matches_unicode_definition(spark):
    separators = {
        c for c in range(sys.maxunicode) if unicodedata.category(chr(c))[0] == "Z"
    }
    assert set(WHITESPACE_CODE_POINTS) == separators | {*b"\t\n\x0b\x0c\r\x85"}
    padding = "".join(map(chr, WHITESPACE_CODE_POINTS))
    assert evaluate(spark, strip, [f"{padding}a{padding}b{padding}"]) == [
        f"a{padding}b"
    ]


def test_long_name_is_normalized_without_truncation(spark):
    name = "aB " * 50_000 + " " * 100_000 + "z" * 100_000
    assert evaluate(spark, tidy_name, [name]) == [name.title()]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(" \n-'.3aZéÉñßǆǅŉİıЖжア😀\N{COMBINING TILDE}"), min_size=60))
def test_title_case_matches_python(spark, texts):
    assert evaluate(spark, title_case, texts) == [text.title() for text in texts]
