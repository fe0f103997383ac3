"""Report, estimate and model jobs for the warehouse in the data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.analytics import costs, estimates, models, patients, reports, scheduling
from wardbook.operators.rows import count_rows
from wardbook.plans.workspace import resolve_output_dir
from wardbook.warehouse.star import Star


def most_common_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank treatment types by frequency."""
    return reports.most_common_treatments(Star.from_parquet(spark, data_dir))


def avg_visits_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean visit count across patients with at least one visit."""
    return reports.avg_visits_per_patient(Star.from_parquet(spark, data_dir))


def monthly_appointment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments per month."""
    return reports.monthly_appointment_trend(Star.from_parquet(spark, data_dir))


def total_cost_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank patients by total treatment cost."""
    return reports.total_cost_per_patient(Star.from_parquet(spark, data_dir))


def avg_duration_by_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank treatment types by mean duration."""
    return reports.avg_duration_by_treatment(Star.from_parquet(spark, data_dir))


def overlapping_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of overlapping appointments for the same doctor."""
    return reports.overlapping_pairs(Star.from_parquet(spark, data_dir))


def frequent_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients with more than five visits."""
    return reports.frequent_patients(Star.from_parquet(spark, data_dir))


def treatments_per_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank doctors by treatment count."""
    return reports.treatments_per_doctor(Star.from_parquet(spark, data_dir))


def top_percent_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 1% of treatments by cost, including ties."""
    return reports.top_percent_costs(Star.from_parquet(spark, data_dir))


def cohort_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort size and mean treatments per patient by first-visit month."""
    return reports.cohort_analysis(Star.from_parquet(spark, data_dir))


def analytics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the ten reports above in full and return their row counts."""
    star = Star.from_parquet(spark, data_dir)
    saved_reports = reports.save_reports(star, resolve_output_dir(spark, output_dir))
    query_no = F.array_position(F.lit(list(saved_reports)), F.col("query_name")).cast(
        "int"
    )
    return count_rows(saved_reports, "query_name").select(
        query_no.alias("query_no"), "*"
    )


def doctor_monthly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate appointments, patients, booked time, treatments and cost by doctor and month."""
    return scheduling.compute_doctor_monthly_workload(
        Star.from_parquet(spark, data_dir)
    )


def overlap_methods_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the overlaps per doctor found and missed by checking only the previous appointment."""
    return scheduling.compare_overlap_methods(Star.from_parquet(spark, data_dir))


def overlap_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of transitively overlapping appointments that must be rescheduled together."""
    return scheduling.find_overlap_clusters(Star.from_parquet(spark, data_dir))


def patient_profile(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Return one row per patient with age on ``as_of``, visits, spend and most common treatment."""
    return patients.build_patient_profiles(Star.from_parquet(spark, data_dir), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly retention rate of each first-visit cohort."""
    return patients.compute_cohort_retention(Star.from_parquet(spark, data_dir))


def outlier_methods_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cost outliers per treatment type by z-score, by top 1% and by both methods."""
    return costs.compare_outlier_methods(Star.from_parquet(spark, data_dir))


def cost_outliers_iterated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cost outliers within each treatment type by iterative sigma clipping."""
    return costs.find_cost_outliers_iteratively(Star.from_parquet(spark, data_dir))


def expected_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each treatment's cost with the expected cost for its type and duration."""
    return costs.estimate_expected_costs(Star.from_parquet(spark, data_dir))


def return_visit_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict each patient's probability of returning within six months of ``cutoff``."""
    return models.predict_return_probabilities(
        Star.from_parquet(spark, data_dir), cutoff
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five segments by visit frequency and spend."""
    return models.segment_patients(Star.from_parquet(spark, data_dir))


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median cost, appointment duration and treatment duration."""
    return estimates.approx_medians(Star.from_parquet(spark, data_dir))


def approx_top_percent_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 99th percentile of cost, per month and overall."""
    return estimates.approx_top_percent_cutoffs(Star.from_parquet(spark, data_dir))


def approx_monthly_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct patient counts."""
    return estimates.approx_monthly_patients(Star.from_parquet(spark, data_dir))
