import math
import random
from datetime import datetime

import pytest

from tests.support import assert_same_rows, rows_of, table
from wardbook.etl import measures
from wardbook.operators.outliers import compute_exact_bounds


def test_cost_per_patient_sums_costs_and_excludes_orphans(spark):
    visits = [(1, 100), (2, 100), (3, 200), (4, 300), (5, None), (6, 400)]
    treatments = [
        (1, 1, 50.0),
        (2, 2, 75.0),
        (3, 3, 200.0),
        (4, 999, 9999.0),
        (5, 4, None),
        (6, 5, 1.0),
    ]
    result = measures.cost_per_patient(
        table(spark, "appointment_id int, patient_id int", visits),
        table(spark, "treatment_id int, appointment_id int, cost double", treatments),
    )
    assert rows_of(result) == [
        (100, 125.0, 2, 62.5),
        (200, 200.0, 1, 200.0),
        (300, 0.0, 1, None),
    ]


def test_frequent_visitor_threshold_is_exclusive(spark):
    visits = table(spark, "patient_id int", [(1,)] * 6 + [(2,)] * 5 + [(3,), (None,)])
    result = measures.frequent_visitors(visits)
    assert rows_of(result) == [(1, 6, True), (2, 5, False), (3, 1, False)]


def test_monthly_visits_are_sorted_without_filling_gaps(spark):
    start_times = [
        datetime(2026, 3, 31, 23, 59),
        None,
        datetime(2025, 12, 1),
        datetime(2026, 3, 1),
    ]
    result = measures.count_monthly_visits(
        table(spark, "start_time timestamp_ntz", zip(start_times))
    )
    assert result.collect() == [("2025-12", 1), ("2026-03", 2), (None, 1)]


def test_summary_statistics_ignore_null_and_nan_per_column(spark):
    visits = table(spark, "duration_minutes double", [(None,), (math.nan,)])
    treatments = [(1.0, 5.0), (2.0, None), (3.0, 25.0), (4.0, math.nan)]
    result = measures.compute_summary_statistics(
        visits, table(spark, "cost double, duration_minutes double", treatments)
    )
    expected = [
        ("cost", 2.5, 2.5, math.sqrt(1.25), 4),
        ("treatment_duration_minutes", 15.0, 15.0, 10.0, 2),
        ("appointment_duration_minutes", None, None, None, 0),
    ]
    assert_same_rows(result.collect(), expected)


def test_extreme_cost_is_flagged_as_outlier(spark):
    costs = table(
        spark, "n int, cost double", enumerate([100.0, 105.0, 98.0, 102.0, 5e6])
    )
    flagged = measures.flag_cost_outliers(costs, threshold=1.5)
    assert [row[-1] for row in rows_of(flagged)] == [False, False, False, False, True]


@pytest.mark.parametrize(
    ("costs", "scores"),
    [
        ([1.0, 3.0, None, math.nan], [-1, 1, None, None]),
        ([0.1] * 7 + [None], [0] * 8),
        ([1.0, 2.0, math.inf, None], [0] * 4),
        ([None], [0]),
    ],
)
def test_z_scores_are_zero_when_stddev_is_zero_or_undefined(spark, costs, scores):
    result = measures.flag_cost_outliers(
        table(spark, "n int, cost double", enumerate(costs))
    )
    assert [row[2:] for row in rows_of(result)] == [(score, False) for score in scores]


def test_outlier_bounds_match_integer_arithmetic_for_large_groups(spark):
    rng = random.Random(2)
    # In the first three groups, the rarer value is exactly three standard deviations from the mean.
    groups = [
        {11: 9, 999_999_999_998: 1},
        {-7: 9 * 10**10, -(10**12): 10**10},
        {1: 9, 2: 1},
    ]
    groups += [{1: 10, 2: 1}, {5: 3}, {0: 9 * 10**10 + 1, 10**12: 10**10}]
    for _ in range(300):
        scale = 10 ** rng.randrange(1, 13)
        groups.append(
            {rng.randrange(-scale, scale): 7 ** rng.randrange(12) for _ in range(4)}
        )
    expected = []
    for key, group in enumerate(groups):
        n = sum(group.values())
        total = sum(x * w for x, w in group.items())
        scaled_margin = math.isqrt(
            9 * (n * sum(x * x * w for x, w in group.items()) - total**2)
        )
        low = -((scaled_margin - total) // n)
        high = (total + scaled_margin) // n
        expected.append(
            (key, min(group), max(group), max(min(group), low), min(max(group), high))
        )
    rows = [(key, x, w) for key, group in enumerate(groups) for x, w in group.items()]
    result = compute_exact_bounds(
        table(spark, "key int, x bigint, w bigint", rows), ["key"], "x", "w"
    )
    assert rows_of(result) == expected
