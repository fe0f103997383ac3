from datetime import date, datetime
from functools import partial

import pytest
from dateutil import parser
from pyspark.sql import functions as F

from tests.support import evaluate, executed_plan, rows_of, settings
from wardbook.functions import times
from wardbook.functions.free_form import parse_any_time
from wardbook.functions.notations import parse_with_format
from wardbook.plans.cleaning import parse_partner_times
from wardbook.plans.workspace import partner_appointments

UNPARSEABLE_VALUES = [
    "invalid_date",
    "2023-02-29",
    "02/30/2024",
    "13/01/2024",
    "0000-01-01",
    "2024-1-5",
    "2024",
    "20240105",
    "\t2024-01-05",
    "2024-01-05\n",
    "２０２４-01-05",
    "2024-01-05 24:00",
    "2024-01-05 10:60",
    "2024-01-05 23:59:60",
    "2024-01-05 10",
    "2024-01-05  10:00",
    "2024-01-05T",
    "2024-01-05 10:00:00.",
    "2024-01-05 10:00:00.1234567",
    "2024-01-05 10:00:00Z",
    "now",
    "",
    None,
]


def test_parse_date_accepts_iso_and_us_formats(spark):
    texts = [
        "2024-02-29",
        " 02/29/2024 ",
        "0001-01-01",
        "12/31/9999",
        "2024-02-29 10:00",
    ]
    expected = [date(2024, 2, 29), date(2024, 2, 29), date.min, date.max, None]
    assert evaluate(spark, times.parse_date, texts) == expected


def test_parse_time_accepts_all_supported_formats(spark):
    cases = {
        "2026-01-02": datetime(2026, 1, 2),
        "01/02/2026 09:05": datetime(2026, 1, 2, 9, 5),
        " 01/02/2026T23:59:59 ": datetime(2026, 1, 2, 23, 59, 59),
        "2026-01-02T00:00:00.5": datetime(2026, 1, 2, 0, 0, 0, 500_000),
        "2026-01-02 09:05:01.000007": datetime(2026, 1, 2, 9, 5, 1, 7),
    }
    assert evaluate(spark, times.parse_time, list(cases)) == list(cases.values())


@pytest.mark.parametrize("parse", [times.parse_date, times.parse_time])
def test_unparseable_values_return_null(spark, parse):
    assert evaluate(spark, parse, UNPARSEABLE_VALUES) == [None] * len(
        UNPARSEABLE_VALUES
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_results_are_independent_of_session_time_zone(spark, zone):
    def derive_time_fields(text):
        end = times.parse_time(text)
        minutes = times.minutes_between(
            times.timestamp_literal(datetime(2026, 3, 8, 1)), end
        )
        month_columns = times.format_month(end), times.truncate_to_month(end)
        return F.struct(minutes, times.format_timestamp(end), *month_columns)

    with settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = evaluate(
            spark, derive_time_fields, ["2026-03-08 02:30:30.6", "2026-03-01", None]
        )
    assert list(map(tuple, actual)) == [
        (90.51, "2026-03-08 02:30:30.600000", "2026-03", date(2026, 3, 1)),
        (-10140.0, "2026-03-01 00:00:00.000000", "2026-03", date(2026, 3, 1)),
        (None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("day", "ages"),
    [(date(2025, 2, 28), [0, 25, -1, None]), (date(2025, 3, 1), [1, 25, 0, None])],
)
def test_age_counts_completed_years(spark, day, ages):
    birth_dates = [date(2024, 2, 29), date(2000, 2, 28), date(2025, 3, 1), None]
    assert (
        evaluate(spark, lambda dob: times.age_on(dob, day), birth_dates, "date") == ages
    )


def test_free_form_timestamps_round_trip_across_formats(spark):
    timestamps = [datetime(2026, 3, 8, 2, 30), datetime(1999, 12, 31, 23, 59)]
    formats = [
        "%Y-%m-%d %H:%M",
        "%d %b %Y %I:%M%p",
        "%A, %B %d, %Y at %H:%M",
        "%Y%m%dT%H%M",
        "%Y/%m/%d %H:%M:%S",
        "%m-%d-%Y %Hh%M",
        "%Y-%m-%dT%H:%M:%S+05:00",
        "%a %b %d %H:%M:%S %Y",
    ]
    cases = [(ts.strftime(fmt), ts) for ts in timestamps for fmt in formats]
    texts, expected = zip(*cases)
    assert evaluate(spark, parse_any_time, texts) == list(expected)


def test_free_form_parsing_returns_null_for_invalid_or_incomplete_input(spark):
    texts = [
        "invalid_timestamp",
        "now",
        "10:30",
        "5 Jan",
        "2026-02-30",
        "0000-00-00 00:00:00",
    ]
    texts += [
        "2026-01-05 25:00",
        "9" * 400,
        "room 12 or so",
        "99",
        "45.5",
        "-2026",
        "",
        None,
    ]
    texts += [
        "1500.00",
        "at 100",
        "1234",
        "2026",
        "2026/13/5 9:30",
        "Jan 5 2026 13:00 pm",
    ]
    texts += [
        "January 5 11:49",
        "2026-01-05 23:59:60",
        "5 Jan 2026 9:00 10:00",
        "maybe 5 2026",
    ]
    assert evaluate(spark, parse_any_time, texts) == [None] * len(texts)


def test_ambiguous_dates_respect_parser_options(spark):
    texts = ["Jan 5 68", "Jan 5 69", "02.03.26", "13/2/2026", "2/13/2026", "March 2026"]
    unambiguous = [datetime(2026, 2, 13)] * 2 + [datetime(2026, 3, 1)]
    expected_default = [
        datetime(2068, 1, 5),
        datetime(1969, 1, 5),
        datetime(2026, 2, 3),
    ]
    assert evaluate(spark, parse_any_time, texts) == expected_default + unambiguous
    expected_custom = [datetime(1968, 1, 5), datetime(1969, 1, 5), datetime(1926, 3, 2)]
    actual = evaluate(
        spark, partial(parse_any_time, day_first=True, first_year=1900), texts
    )
    assert actual == expected_custom + unambiguous


class FixedCentury(parser.parserinfo):
    def convertyear(self, year: int, century_specified: bool = False) -> int:
        return year if year >= 100 else 1969 + (year - 1969) % 100


def test_partner_time_parsing_matches_dateutil_without_python_udfs(spark, data_root):
    def parse_with_dateutil(text: str | None) -> datetime | None:
        """Parse with two different defaults to detect a missing year or month."""
        try:
            defaults = datetime(2001, 1, 1), datetime(2003, 3, 1)
            parse = partial(
                parser.parse, (text or "").upper(), FixedCentury(), ignoretz=True
            )
            candidates = {parse(default=default) for default in defaults}
        except ValueError:
            return None
        return candidates.pop() if len(candidates) == 1 else None

    data_dir = f"{data_root}/sf0.01"
    raw = partner_appointments(spark, data_dir).select(
        "line_no", "start_time", "end_time"
    )
    parsed = parse_partner_times(spark, data_dir).drop("appointment_id")
    assert rows_of(parsed) == [
        (n, parse_with_dateutil(start), parse_with_dateutil(end))
        for n, start, end in rows_of(raw)
    ]
    assert "Python" not in executed_plan(parsed)


@pytest.mark.parametrize(
    ("notation", "good", "bad"),
    [
        (
            "M/d/yyyy H:mm",
            " 3/08/2026 0:30 ",
            ["3/8/2026  0:30", "3/8/26 0:30", "3/8/2026 24:00"],
        ),
        (
            "dd.MM.yyyy HH:mm",
            "08.03.2026 00:30",
            ["8.03.2026 00:30", "30.02.2026 00:30"],
        ),
        (
            "dd.MM.yyyy HH:mm",
            "08.03.2026 00:30",
            ["08x03x2026 00:30", "08.03.2026 00:30\n"],
        ),
        ("MMM d, yyyy h:mm a", "mAR 8, 2026 12:30 am", ["Mar 8, 2026 0:30 AM"]),
        (
            "d MMM yyyy HH:mm",
            "8 MAR 2026 00:30",
            ["8 Mrz 2026 00:30", "8 March 2026 00:30"],
        ),
        (
            "yyyyMMdd'T'HHmmss",
            "20260308t003000",
            ["20260308T003060", "00000308T003000", None],
        ),
    ],
)
def test_parse_with_format_requires_full_match(spark, notation, good, bad):
    actual = evaluate(
        spark, lambda text: parse_with_format(text, notation), [good, *bad]
    )
    assert actual == [datetime(2026, 3, 8, 0, 30)] + [None] * len(bad)


@pytest.mark.parametrize(
    "notation", ["M/d/yy", "yyyy-MM", "M/d/yyyy h:mm", "d d M yyyy"]
)
def test_parse_with_format_rejects_ambiguous_formats(spark, notation):
    with pytest.raises(ValueError, match="notation"):
        parse_with_format(F.lit(""), notation)
