"""Compare the result of every built-in job with its reference SQL query."""

import re
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests import awkward_data
from tests.support import NO_BROADCAST_CONF, assert_matches_sql, executed_plan, settings
from wardbook.plans import (
    analytics,
    analytics_sql,
    audits,
    audits_sql,
    cleaning,
    cleaning_sql,
    deliveries,
    deliveries_sql,
    feeds,
    feeds_sql,
    loads,
    loads_sql,
    quality,
    quality_sql,
    runs_sql,
)

SQL_BY_JOB = {
    quality.quality_against_history: runs_sql.QUALITY_AGAINST_HISTORY,
    quality.check_expected_types: quality_sql.CHECK_EXPECTED_TYPES,
    quality.source_row_counts: quality_sql.SOURCE_ROW_COUNTS,
    quality.check_nulls: quality_sql.CHECK_NULLS,
    quality.check_duplicates: quality_sql.CHECK_DUPLICATES,
    quality.check_orphans: quality_sql.CHECK_ORPHANS,
    quality.check_invalid_literals: quality_sql.CHECK_INVALID_LITERALS,
    quality.validation_suite: quality_sql.VALIDATION_SUITE,
    quality.quality_report: quality_sql.QUALITY_REPORT,
    quality.compare_row_counts: quality_sql.COMPARE_ROW_COUNTS,
    quality.compare_null_counts: quality_sql.COMPARE_NULL_COUNTS,
    quality.rejected_rows: quality_sql.REJECTED_ROWS,
    quality.duplicate_conflicts: quality_sql.DUPLICATE_CONFLICTS,
    quality.conform_to_schema: quality_sql.CONFORM_TO_SCHEMA,
    quality.constraint_violations: quality_sql.CONSTRAINT_VIOLATIONS,
    deliveries.csv_scan: deliveries_sql.CSV_SCAN,
    deliveries.check_schema_drift: deliveries_sql.CHECK_SCHEMA_DRIFT,
    deliveries.nullable_int_keys: deliveries_sql.NULLABLE_INT_KEYS,
    cleaning.dedup_keep_first: cleaning_sql.DEDUP_KEEP_FIRST,
    cleaning.normalize_nulls: cleaning_sql.NORMALIZE_NULLS,
    cleaning.drop_required_nulls: cleaning_sql.DROP_REQUIRED_NULLS,
    cleaning.normalize_names: cleaning_sql.NORMALIZE_NAMES,
    cleaning.parse_dates: cleaning_sql.PARSE_DATES,
    cleaning.parse_timestamps: cleaning_sql.PARSE_TIMESTAMPS,
    cleaning.visit_duration: cleaning_sql.VISIT_DURATION,
    cleaning.clean_patients: cleaning_sql.CLEAN_PATIENTS,
    cleaning.clean_appointments: cleaning_sql.CLEAN_APPOINTMENTS,
    cleaning.clean_treatments: cleaning_sql.CLEAN_TREATMENTS,
    cleaning.drop_orphans: cleaning_sql.DROP_ORPHANS,
    cleaning.drop_orphans_cascade: cleaning_sql.DROP_ORPHANS_CASCADE,
    cleaning.patient_age: cleaning_sql.PATIENT_AGE,
    cleaning.patient_identity_groups: cleaning_sql.PATIENT_IDENTITY_GROUPS,
    cleaning.cost_outliers_zscore: cleaning_sql.COST_OUTLIERS_ZSCORE,
    cleaning.overlaps_previous: cleaning_sql.OVERLAPS_PREVIOUS,
    cleaning.processed_patients: cleaning_sql.PROCESSED_PATIENTS,
    cleaning.processed_appointments: cleaning_sql.PROCESSED_APPOINTMENTS,
    cleaning.processed_treatments: cleaning_sql.PROCESSED_TREATMENTS,
    cleaning.cost_per_patient: cleaning_sql.COST_PER_PATIENT,
    cleaning.frequent_visitors: cleaning_sql.FREQUENT_VISITORS,
    cleaning.monthly_visits: cleaning_sql.MONTHLY_VISITS,
    cleaning.summary_statistics: cleaning_sql.SUMMARY_STATISTICS,
    cleaning.transform_all: cleaning_sql.TRANSFORM_ALL,
    cleaning.export_processed_csv: cleaning_sql.EXPORT_PROCESSED_CSV,
    loads.warehouse_rebuild: loads_sql.WAREHOUSE_REBUILD,
    loads.load_dim_patient: loads_sql.LOAD_DIM_PATIENT,
    loads.load_dim_doctor: loads_sql.LOAD_DIM_DOCTOR,
    loads.load_dim_appointment: loads_sql.LOAD_DIM_APPOINTMENT,
    loads.load_fact_treatment: loads_sql.LOAD_FACT_TREATMENT,
    loads.load_warehouse: loads_sql.LOAD_WAREHOUSE,
    loads.load_then_audit: loads_sql.LOAD_THEN_AUDIT,
    loads.load_then_total_cost: loads_sql.LOAD_THEN_TOTAL_COST,
    loads.load_change_preview: loads_sql.LOAD_CHANGE_PREVIEW,
    loads.upsert_rows: loads_sql.UPSERT_ROWS,
    loads.upsert_columns: loads_sql.UPSERT_COLUMNS,
    loads.insert_if_absent: loads_sql.INSERT_IF_ABSENT,
    loads.database_upsert: loads_sql.DATABASE_UPSERT,
    loads.fact_month_range: loads_sql.FACT_MONTH_RANGE,
    loads.purge_stale_facts: loads_sql.PURGE_STALE_FACTS,
    analytics.most_common_treatments: analytics_sql.MOST_COMMON_TREATMENTS,
    analytics.avg_visits_per_patient: analytics_sql.AVG_VISITS_PER_PATIENT,
    analytics.monthly_appointment_trend: analytics_sql.MONTHLY_APPOINTMENT_TREND,
    analytics.total_cost_per_patient: analytics_sql.TOTAL_COST_PER_PATIENT,
    analytics.avg_duration_by_treatment: analytics_sql.AVG_DURATION_BY_TREATMENT,
    analytics.overlapping_pairs: analytics_sql.OVERLAPPING_PAIRS,
    analytics.frequent_patients: analytics_sql.FREQUENT_PATIENTS,
    analytics.treatments_per_doctor: analytics_sql.TREATMENTS_PER_DOCTOR,
    analytics.top_percent_costs: analytics_sql.TOP_PERCENT_COSTS,
    analytics.cohort_analysis: analytics_sql.COHORT_ANALYSIS,
    analytics.analytics_report: analytics_sql.ANALYTICS_REPORT,
    analytics.doctor_monthly_workload: analytics_sql.DOCTOR_MONTHLY_WORKLOAD,
    analytics.overlap_methods_compared: analytics_sql.OVERLAP_METHODS_COMPARED,
    analytics.overlap_clusters: analytics_sql.OVERLAP_CLUSTERS,
    analytics.patient_profile: analytics_sql.PATIENT_PROFILE,
    analytics.cohort_retention: analytics_sql.COHORT_RETENTION,
    analytics.outlier_methods_compared: analytics_sql.OUTLIER_METHODS_COMPARED,
    analytics.cost_outliers_iterated: analytics_sql.COST_OUTLIERS_ITERATED,
    analytics.expected_cost_model: analytics_sql.EXPECTED_COST_MODEL,
    audits.audit_summary: audits_sql.AUDIT_SUMMARY,
    audits.audit_orphan_keys: audits_sql.AUDIT_ORPHAN_KEYS,
    audits.audit_duplicate_keys: audits_sql.AUDIT_DUPLICATE_KEYS,
    audits.audit_negative_values: audits_sql.AUDIT_NEGATIVE_VALUES,
    audits.audit_reconciliation: audits_sql.AUDIT_RECONCILIATION,
    audits.audit_orphan_treatments: audits_sql.AUDIT_ORPHAN_TREATMENTS,
    audits.audit_orphan_appointments: audits_sql.AUDIT_ORPHAN_APPOINTMENTS,
    audits.audit_orphan_doctors: audits_sql.AUDIT_ORPHAN_DOCTORS,
    audits.audit_duplicate_appointments: audits_sql.AUDIT_DUPLICATE_APPOINTMENTS,
    audits.audit_duplicate_treatments: audits_sql.AUDIT_DUPLICATE_TREATMENTS,
    audits.audit_duplicate_patients: audits_sql.AUDIT_DUPLICATE_PATIENTS,
    audits.audit_negative_visit_durations: audits_sql.AUDIT_NEGATIVE_VISIT_DURATIONS,
    audits.audit_negative_treatment_durations: audits_sql.AUDIT_NEGATIVE_TREATMENT_DURATIONS,
    audits.audit_negative_costs: audits_sql.AUDIT_NEGATIVE_COSTS,
    feeds.stream_csv_ingest: feeds_sql.STREAM_CSV_INGEST,
    feeds.stream_quality_counts: feeds_sql.STREAM_QUALITY_COUNTS,
    feeds.stream_dedup_treatments: feeds_sql.STREAM_DEDUP_TREATMENTS,
    feeds.stream_monthly_visits: feeds_sql.STREAM_MONTHLY_VISITS,
    feeds.stream_upsert_patients: feeds_sql.STREAM_UPSERT_PATIENTS,
    feeds.stream_load_facts: feeds_sql.STREAM_LOAD_FACTS,
    feeds.stream_overlap_alerts: feeds_sql.STREAM_OVERLAP_ALERTS,
}
SLOW_NODES = "CartesianProduct|BroadcastNestedLoopJoin|EvalPython"


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def with_plan_check(original_init: Callable) -> Callable:
    """Wrap DataFrameWriter.__init__ to check the plan of every write for slow nodes."""

    def checked_init(writer: DataFrameWriter, df: DataFrame) -> None:
        assert not re.search(
            SLOW_NODES, df._jdf.queryExecution().executedPlan().toString()
        )
        original_init(writer, df)

    return checked_init


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, data_dir) -> str:
    tables = {name: [] for name in awkward_data.build()}
    return awkward_data.write(tables, tmp_path_factory.mktemp("empty"), data_dir)


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark) -> dict[Callable, Future]:
    """Return a comparison future per selected job. Inputs are small, so jobs run concurrently."""
    input_dir = request.getfixturevalue(request.param)
    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)

    def compare(job: Callable) -> None:
        result = job(spark, input_dir)
        assert_matches_sql(result, SQL_BY_JOB[job], input_dir)
        assert not re.search(SLOW_NODES, executed_plan(result))

    simulate_large_tables = request.param == "awkward_dir"
    overrides = NO_BROADCAST_CONF if simulate_large_tables else {}
    with settings(spark, overrides), pytest.MonkeyPatch.context() as patch:
        if simulate_large_tables:
            patch.setattr(
                DataFrameWriter, "__init__", with_plan_check(DataFrameWriter.__init__)
            )
        with ThreadPoolExecutor(4) as pool:
            return {job: pool.submit(compare, job) for job in selected_jobs}


@parametrize_jobs(SQL_BY_JOB)
def test_result_matches_reference_sql(comparisons, job):
    comparisons[job].result()


@pytest.fixture(scope="module")
def unfit_dir(tmp_path_factory, data_dir) -> str:
    """Write data with one appointment that passes cleaning but overflows the duration column."""
    tables = awkward_data.build()
    tables["appointments"].append((10**6, 10**6, 1, 1, "2026-01-01", "2500-01-01"))
    return awkward_data.write(tables, tmp_path_factory.mktemp("unfit"), data_dir)


@parametrize_jobs(
    [
        loads.load_dim_appointment,
        loads.load_warehouse,
        loads.load_change_preview,
    ]
)
def test_result_matches_reference_sql_for_rejected_batch(spark, unfit_dir, job):
    assert_matches_sql(job(spark, unfit_dir), SQL_BY_JOB[job], unfit_dir)


def test_free_form_parsing_matches_reference_sql_for_standard_formats(spark, data_dir):
    parsed = cleaning.parse_free_form_times(spark, data_dir)
    assert_matches_sql(parsed, cleaning_sql.PARSE_TIMESTAMPS, data_dir)


def test_month_range_filter_prunes_partitions(spark, data_dir):
    assert re.search(
        r"PartitionFilters: \[[^\]]*treatment_month#\d+ >= 2025-10-01",
        executed_plan(loads.fact_month_range(spark, data_dir)),
    )


def test_top_percent_cutoff_is_pushed_down_to_scan(spark, data_dir):
    plan = executed_plan(analytics.top_percent_costs(spark, data_dir))
    assert "GreaterThanOrEqual(cost" in plan and "Window" not in plan


def test_cleaning_prunes_unused_columns(spark, data_dir):
    plan = executed_plan(cleaning.cost_per_patient(spark, data_dir))
    assert not re.search("treatment_type|doctor_id|initcap", plan)


@parametrize_jobs([audits.audit_orphan_keys, quality.constraint_violations])
@pytest.mark.usefixtures("nothing_is_small")
def test_foreign_keys_are_aggregated_before_shuffle(spark, data_dir, job):
    shuffle_inputs = re.findall(
        r"- Exchange hash.*_id#.*\n(.*)", executed_plan(job(spark, data_dir))
    )
    assert shuffle_inputs and all("HashAggregate" in child for child in shuffle_inputs)
