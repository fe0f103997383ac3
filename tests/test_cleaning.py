"""All people and records in these tests are synthetic."""

import math
from datetime import date

import pytest

from tests.support import rows_of, source, sources, table
from wardbook.etl import cleaning, quarantine
from wardbook.operators.references import drop_orphans
from wardbook.operators.rows import keep_first
from wardbook.schemas import APPOINTMENTS
from wardbook.sources.tables import Table

NINE, TEN = "2026-01-31 09:00", "2026-01-31 10:00"


@pytest.fixture(scope="module")
def raw(spark):
    return sources(
        spark,
        patients=[
            (1, "ana", "1990-05-17", None),
            (1, "ana", "1990-05-17", "F"),
            (2, " ", "01/02/1980", "M"),
            (3, "cy", "invalid_date", "X"),
        ],
        appointments=[
            (10, 1, 7, NINE, TEN),
            (11, 2, 7, TEN, NINE),
            (12, None, 7, NINE, TEN),
            (13, 99, 7, NINE, TEN),
            (14, 99, 7, NINE, "invalid_timestamp"),
            (11, 2, 7, TEN, NINE),
        ],
        treatments=[
            (100, 10, "Checkup", 5.0, 1.0),
            (101, 11, None, 0.0, -2.0),
            (102, 11, "Checkup", 5.0, math.nan),
            (102, 11, "Checkup", 5.0, None),
        ],
    )


def test_durations_are_fractional_minutes_or_null(spark):
    end_times = [
        "2026-01-31 09:30",
        "01/31/2026 09:45",
        "2026-01-31T09:30:30.6",
        "invalid_timestamp",
    ]
    raw_df = source(
        spark, APPOINTMENTS, [(n, 1, 1, NINE, end) for n, end in enumerate(end_times)]
    )
    assert [row[-1] for row in rows_of(cleaning.clean_appointments(raw_df))] == [
        30,
        45,
        30.51,
        None,
    ]


def test_deduplication_keeps_entire_first_row_regardless_of_partitioning(spark):
    rows = [(3, 1, "c"), (1, 1, None), (2, None, "b"), (4, None, "d")]
    repartitioned_df = table(
        spark, "line_no int, id int, value string", rows
    ).repartition(3)
    assert rows_of(keep_first(repartitioned_df, "id")) == [(1, 1, None), (2, None, "b")]


def test_clean_treatments_is_idempotent(raw):
    cleaned_df = cleaning.clean_treatments(raw.treatments)
    assert rows_of(cleaning.clean_treatments(cleaned_df)) == rows_of(cleaned_df)


def test_drop_orphans_removes_null_keys_and_avoids_join_fanout(spark):
    child = table(spark, "parent_id int", [(1,), (None,), (99,)])
    parent = table(spark, "id int", [(1,), (1,), (None,)])
    assert rows_of(drop_orphans(child, "parent_id", parent, "id")) == [(1,)]


def test_rejecting_incomplete_first_row_cascades_to_child_tables(raw):
    valid = cleaning.get_valid_rows(raw)
    assert rows_of(valid.patients) == [(3, 2, "", date(1980, 1, 2), "M")]
    assert rows_of(valid.appointments.select("appointment_id", "duration_minutes")) == [
        (11, -60)
    ]
    assert rows_of(valid.treatments) == [
        (2, 101, 11, None, 0.0, -2.0, date(2026, 1, 1))
    ]


def test_rejected_rows_are_saved_with_raw_values_and_first_reason(spark, raw, tmp_path):
    assert rows_of(quarantine.save_rejected_rows(raw, str(tmp_path))) == [
        ("appointments", 1, 10, "removed_parent"),
        ("appointments", 3, 12, "null_reference"),
        ("appointments", 4, 13, "unknown_parent"),
        ("appointments", 5, 14, "missing_required"),
        ("appointments", 6, 11, "duplicate_id"),
        ("patients", 1, 1, "missing_required"),
        ("patients", 2, 1, "duplicate_id"),
        ("patients", 4, 3, "missing_required"),
        ("treatments", 1, 100, "removed_parent"),
        ("treatments", 3, 102, "missing_required"),
        ("treatments", 4, 102, "duplicate_id"),
    ]
    saved_rows = rows_of(Table(spark, f"{tmp_path}/rejected/patients").read())
    assert saved_rows[-1] == (4, 3, "cy", "invalid_date", "X", "missing_required")


def test_distinguishes_exact_duplicates_from_conflicts(raw):
    assert rows_of(quarantine.find_duplicate_conflicts(raw)) == [
        ("appointments", 11, 2, 1, 2, False),
        ("patients", 1, 2, 2, 1, True),
        ("treatments", 102, 2, 1, 3, False),
    ]
