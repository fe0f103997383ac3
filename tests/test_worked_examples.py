"""Tests against hand-calculated results for a small warehouse. All test data is synthetic."""

import math
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, rows_of, sources, table
from wardbook.analytics import audit, costs, patients, scheduling
from wardbook.etl.cleaning import get_valid_rows
from wardbook.etl.comparison import compare_null_counts, count_rows_and_nulls
from wardbook.schemas import WAREHOUSE_TABLES
from wardbook.warehouse.constraints import conform
from wardbook.warehouse.star import Star

JAN, MAR = date(2025, 1, 1), date(2025, 3, 1)
JAN_5 = datetime(2025, 1, 5, 9)
JAN_9 = datetime(2025, 1, 9, 9)
MAR_2 = datetime(2025, 3, 2, 9)
TABLE_SCHEMAS = (
    "patient_id long, patient_name string, dob date, gender string",
    "doctor_id long",
    "appointment_id long, patient_id long, doctor_id long, start_time timestamp_ntz, "
    "duration_minutes long",
    "treatment_id long, appointment_id long, treatment_type string, duration_minutes long, "
    "cost long, treatment_month date",
    "audit_id long, table_name string, rows_out long, logged_at timestamp_ntz",
)


def warehouse(spark, people=(), doctors=(), visits=(), facts=(), log=()) -> Star:
    table_data = dict(
        zip(WAREHOUSE_TABLES, zip(TABLE_SCHEMAS, (people, doctors, visits, facts, log)))
    )
    return Star(lambda spec: conform(table(spark, *table_data[spec]), spec, JAN_5))


@pytest.fixture(scope="module")
def star(spark) -> Star:
    """Build a star schema where appointment 10 is duplicated and 13 has a null start time."""
    return warehouse(
        spark,
        people=[
            (1, "Ana", date(2000, 1, 2), "F"),
            (2, "Bo", None, "M"),
            (4, "Di", JAN, "X"),
        ],
        doctors=[(7,), (8,)],
        visits=[
            (10, 1, 7, JAN_5, 30),
            (10, 1, 7, JAN_5, 30),
            (11, 2, 7, JAN_9, -15),
            (12, 1, 7, MAR_2, 45),
            (13, 1, 8, None, None),
            (14, 3, 8, MAR_2, 0),
            (15, 3, 8, MAR_2, 20),
        ],
        facts=[
            (100, 10, "Lab", 10, 40, JAN),
            (101, 10, "Scan", -5, -10, JAN),
            (102, 13, "Scan", 0, None, JAN),
            (103, 12, "Lab", None, 25, MAR),
            (104, 99, "Lab", 10, 0, MAR),
        ],
        log=[
            (9, "patients", 1, JAN_5),
            (3, "patients", 2, MAR_2),
            (4, "patients", 8, MAR_2),
            (5, "treatments", 6, JAN_5),
            (6, "treatments", None, JAN_9),
        ],
    )


def test_january_cohort_has_50_percent_retention_in_march(star):
    expected = [(JAN, 0, 2, 2, 1.0), (JAN, 2, 2, 1, 0.5), (MAR, 0, 1, 1, 1.0)]
    assert rows_of(patients.compute_cohort_retention(star)) == expected


def test_reconciliation_uses_latest_logged_count_even_if_null(star):
    expected = [("appointments", 7, None), ("patients", 3, 8), ("treatments", 5, None)]
    assert rows_of(audit.reconciliation(star)) == expected


def test_negative_value_checks_ignore_zero_and_null(star):
    assert rows_of(audit.negative_values(star)) == [
        ("negative_appointment_durations", 11, -15),
        ("negative_costs", 101, -10),
        ("negative_treatment_durations", 101, -5),
    ]


def test_workload_sums_positive_durations_once_per_visit(star):
    assert rows_of(scheduling.compute_doctor_monthly_workload(star)) == [
        (7, JAN, 2, 2, 30, 2, 30),
        (7, MAR, 1, 1, 45, 1, 25),
        (8, MAR, 2, 1, 20, 0, 0),
    ]


def test_profiles_include_patients_without_visits_or_treatments(star):
    assert rows_of(patients.build_patient_profiles(star, date(2026, 1, 1))) == [
        (1, 25, 3, False, JAN_5, MAR_2, 4, 55, "Lab"),
        (2, None, 1, False, JAN_9, JAN_9, 0, 0, None),
        (4, 1, 0, False, None, None, 0, 0, None),
    ]


def test_top_percent_excludes_low_outlier_and_includes_moderately_high_cost(spark):
    """Two of the 101 non-null costs are in the top 1%. The standard deviation is about 140."""
    treatments = [("Lab", 0)] * 98 + [
        ("Lab", 1000),
        ("Scan", 50),
        (None, -1000),
        ("Scan", None),
    ]
    facts = [
        (n, 1, treatment_type, 10, cost, JAN)
        for n, (treatment_type, cost) in enumerate(treatments)
    ]
    comparison = costs.compare_outlier_methods(warehouse(spark, facts=facts))
    assert rows_of(comparison) == [
        (None, 1, 1, 0, 0),
        ("Lab", 99, 1, 1, 1),
        ("Scan", 1, 0, 1, 0),
    ]


def test_expected_cost_follows_power_law_in_duration(spark):
    treatments = [
        ("Lab", 1, 2),
        ("Lab", 1, 8),
        ("Lab", 3, 36),
        (None, 5, 1),
        (None, 5, 9),
    ]
    treatments.append(("Lab", 0, 7))
    facts = [(n, 1, *treatment, JAN) for n, treatment in enumerate(treatments)]
    estimates = costs.estimate_expected_costs(warehouse(spark, facts=facts + facts[:1]))
    expected = [
        (0, 4.0, 0.5),
        (1, 4.0, 2.0),
        (2, 36.0, 1.0),
        (3, 3.0, 1 / 3),
        (4, 3.0, 3.0),
    ]
    actual = estimates.select("treatment_id", "expected_cost", "cost_ratio")
    assert_same_rows(actual.collect(), expected)


@pytest.fixture(scope="module")
def raw(spark):
    people = [
        (1, " ana", "01/02/2000", "F"),
        (2, "Bo", "1990-05-17", "M"),
        (5, None, "soon", None),
    ]
    visits = [
        (10, 1, 7, "2025-01-05", "2025-01-06"),
        (16, 2, 9, "2025-03-02", "2025-03-03"),
    ]
    treatments = [(100, 10, "Lab", 10.0, 40.004), (101, 16, None, 5.0, 1.0)]
    treatments.append((105, 10, None, 5.0, math.nan))
    return sources(spark, people, [*visits, (17, None, 7, "", None)], treatments)


def test_null_counts_before_and_after_cleaning(raw):
    assert rows_of(
        compare_null_counts(
            count_rows_and_nulls(raw), count_rows_and_nulls(get_valid_rows(raw))
        )
    ) == [
        ("appointments", "end_time", 1, 0),
        ("appointments", "patient_id", 1, 0),
        ("patients", "gender", 1, 0),
        ("patients", "patient_name", 1, 0),
        ("treatments", "cost", 1, 0),
        ("treatments", "treatment_type", 2, 1),
    ]
