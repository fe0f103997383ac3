"""Tests for properties that SQL comparisons cannot cover: row order, error bounds and model quality."""

import math
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows_of, settings, table
from wardbook.analytics import audit, costs, estimates, models
from wardbook.warehouse.star import Star

CUTOFF = date(2025, 7, 1)
FACTS_SCHEMA = (
    "treatment_id long, treatment_month date, treatment_type string, cost decimal(12,2)"
)
VISITS_SCHEMA = "appointment_id long, patient_id long, start_time timestamp_ntz"


@pytest.fixture(scope="module")
def star(spark, data_root) -> Star:
    return Star.from_parquet(spark, f"{data_root}/sf0.01")


@pytest.fixture(params=["typical", "awkward"])
def any_star(request, spark, star, awkward_dir) -> Star:
    return star if request.param == "typical" else Star.from_parquet(spark, awkward_dir)


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (audit.summary, "failing_row_count", True),
    ],
)
def test_reports_are_sorted_with_null_as_the_highest_value(
    star, report, column, descending
):
    sort_keys = [(row[column] is None, row[column]) for row in report(star).collect()]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys, reverse=descending)


def test_audit_counts_null_foreign_key_as_orphan(spark):
    visits = table(spark, "patient_id long", [(1,), (None,), (99,)])
    patients = table(spark, "patient_id long", [(1,), (1,)])
    star = Star.of(dim_appointment=visits, dim_patient=patients)
    assert rows_of(audit.count_failures(star, "orphan_appointments_patient")) == [(2,)]


def test_masked_outlier_is_detected_in_next_iteration(spark):
    costs_by_type = {
        None: ["1"] * 20 + ["50", "9999999999.99"],
        "on the limit": ["0.1"] * 9 + ["0.7"],
    }
    cost_rows = [
        (treatment_type, Decimal(cost))
        for treatment_type, values in costs_by_type.items()
        for cost in values
    ]
    facts = table(
        spark, FACTS_SCHEMA, [(n, CUTOFF, *row) for n, row in enumerate(cost_rows)] * 2
    )
    outliers_df = costs.find_cost_outliers_iteratively(Star.of(fact_treatment=facts))
    assert rows_of(outliers_df.select("treatment_id", "removed_in_round")) == [
        (20, 2),
        (21, 1),
    ]


def test_outlier_trimming_by_aggregation_matches_in_task_trimming(spark, awkward_dir):
    star = Star.from_parquet(spark, awkward_dir)
    in_task_outliers = rows_of(costs.find_cost_outliers_iteratively(star))
    assert max(row[-1] for row in in_task_outliers) > 2
    assert (
        rows_of(costs.find_cost_outliers_iteratively(star, values_per_task=22))
        == in_task_outliers
    )


def test_approx_medians_are_input_values_within_rank_tolerance(any_star):
    metric_dfs = {
        "cost": any_star.facts.select("cost"),
        "treatment_duration_minutes": any_star.facts.select("duration_minutes"),
        "appointment_duration_minutes": any_star.appointments.select(
            "duration_minutes"
        ),
    }
    for metric, count, median in estimates.approx_medians(any_star).collect():
        values = [
            value for (value,) in metric_dfs.pop(metric).collect() if value is not None
        ]
        assert count == len(values) and median in values
        assert sum(value < median for value in values) <= 0.501 * count + 1
        assert sum(value > median for value in values) <= 0.501 * count + 1
    assert not metric_dfs


def test_approx_p99_cutoffs_are_input_costs_within_rank_tolerance(any_star):
    costs_by_month = defaultdict(list)
    for month, cost in (
        any_star.facts.select("treatment_month", "cost").dropna().collect()
    ):
        costs_by_month[month].append(cost)
        costs_by_month[None].append(cost)
    for month, count, cutoff in estimates.approx_top_percent_cutoffs(
        any_star
    ).collect():
        values = costs_by_month.pop(month)
        assert count == len(values) and cutoff in values
        assert sum(value > cutoff for value in values) <= 0.011 * count + 1
        assert sum(value >= cutoff for value in values) >= 0.009 * count - 1
    assert not costs_by_month


def test_approx_patient_counts_are_within_five_percent(any_star):
    patients_by_month = defaultdict(list)
    cumulative_patients = set()
    visits = any_star.appointments.select("start_time", "patient_id").dropna()
    for start_time, patient_id in visits.collect():
        patients_by_month[start_time.date().replace(day=1)].append(patient_id)
    for month, count, monthly, cumulative in rows_of(
        estimates.approx_monthly_patients(any_star)
    ):
        patients = patients_by_month.pop(month)
        cumulative_patients.update(patients)
        assert count == len(patients)
        assert monthly == pytest.approx(len(set(patients)), rel=0.05, abs=2)
        assert cumulative == pytest.approx(len(cumulative_patients), rel=0.05, abs=2)
    assert not patients_by_month


def area_under_roc(rows, score_col: str) -> float:
    positives = np.array([row[score_col] for row in rows if row.came_back])[:, None]
    negatives = np.array([row[score_col] for row in rows if not row.came_back])
    return np.mean(positives > negatives) + np.mean(positives == negatives) / 2


def test_return_model_features_and_labels_match_brute_force(any_star):
    dates_by_patient = defaultdict(list)
    for row in set(any_star.appointments.dropna(subset="start_time").collect()):
        dates_by_patient[row.patient_id].append(row.start_time.date())
    expected = [
        (
            patient_id,
            sum(d < CUTOFF for d in dates),
            any(CUTOFF <= d < date(2026, 1, 1) for d in dates),
        )
        for patient_id, dates in sorted(dates_by_patient.items())
        if min(dates) < CUTOFF
    ]
    actual = rows_of(models.predict_return_probabilities(any_star, CUTOFF))
    assert [row[:3] for row in actual] == expected
    assert all(row[3] == (row[0] % 5 == 0) and 0 <= row[4] <= 1 for row in actual)


def test_return_model_generalizes_to_holdout_without_label_leakage(star):
    rows = models.predict_return_probabilities(star, CUTOFF).collect()
    held_out = [row for row in rows if row.is_held_out]
    baseline_auc = area_under_roc(held_out, "prior_visits")
    assert area_under_roc(held_out, "probability") >= baseline_auc - 0.02
    errors = [row.probability - row.came_back for row in rows if not row.is_held_out]
    assert abs(np.mean(errors)) < 0.01

    is_holdout_outcome = (F.col("patient_id") % 5 == 0) & (
        F.col("start_time").cast("date") >= CUTOFF
    )
    masked_star = Star.of(dim_appointment=star.appointments.filter(~is_holdout_outcome))
    retrained_df = models.predict_return_probabilities(masked_star, CUTOFF).select(
        "patient_id", "probability"
    )
    assert_same_rows(
        retrained_df.collect(), [(row.patient_id, row.probability) for row in rows]
    )


def test_models_score_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    before_cutoff = [(n, n % 12, datetime(2025, 1, n)) for n in range(1, 19)]
    after_cutoff = [(-n, n, datetime(2025, 8, n)) for n in range(1, 7)]
    facts_schema = "treatment_id long, treatment_month date, appointment_id long, cost decimal(12,2)"
    visits = table(spark, VISITS_SCHEMA, before_cutoff + after_cutoff)
    star = Star.of(
        dim_appointment=visits, fact_treatment=table(spark, facts_schema, [])
    )
    predictions = models.predict_return_probabilities(star, CUTOFF).collect()
    assert len(predictions) == 12 and all(
        (row.probability > 0.5) == row.came_back for row in predictions
    )
    assert len({row.segment for row in models.segment_patients(star).collect()}) == 2


def test_return_model_handles_single_class_labels(spark):
    visits = table(
        spark, VISITS_SCHEMA, [(n, n, datetime(2025, 1, n)) for n in range(1, 8)]
    )
    predictions = models.predict_return_probabilities(
        Star.of(dim_appointment=visits), CUTOFF
    )
    assert {row.probability for row in predictions.collect()} == {0.0}


def test_segments_are_compact_and_independent_of_partitioning(spark, star):
    rows = rows_of(models.segment_patients(star))
    features = np.array(
        [[math.log1p(n), math.log1p(max(cost, 0))] for _, n, cost, _ in rows]
    )
    features /= features.std(axis=0)
    segments = np.array([row[-1] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array([features[segments == n].mean(axis=0) for n in range(5)])
    nearest_centroid = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert np.mean(nearest_centroid == segments) >= 0.99

    repartitioned_star = Star(lambda spec: star[spec].repartition(5))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert rows_of(models.segment_patients(repartitioned_star)) == rows


@pytest.mark.parametrize("patients", [[], [1], [1, 2], [1, 2, 2, 3]])
def test_small_input_yields_one_segment_per_distinct_feature_vector(
    spark, star, patients
):
    visits = table(
        spark,
        VISITS_SCHEMA,
        [(-n, patient_id, None) for n, patient_id in enumerate(patients, 1)],
    )
    rows = models.segment_patients(
        Star.of(dim_appointment=visits, fact_treatment=star.facts)
    )
    rows = rows_of(rows)
    assert [row[:3] for row in rows] == [
        (p, patients.count(p), 0) for p in sorted(set(patients))
    ]
    assert len({row[1:] for row in rows}) == len({row[1] for row in rows})
    assert len({row[3] for row in rows}) == len({row[1] for row in rows})
