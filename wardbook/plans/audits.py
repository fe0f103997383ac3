"""Summary and individual audit jobs for the warehouse in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.analytics import audit
from wardbook.warehouse.star import Star


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure counts of all nine checks in descending order."""
    return audit.summary(Star.from_parquet(spark, data_dir))


def audit_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each missing parent key with the number of rows that reference it."""
    return audit.orphan_keys(Star.from_parquet(spark, data_dir))


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all duplicate patient, appointment and treatment IDs."""
    return audit.duplicate_keys(Star.from_parquet(spark, data_dir))


def audit_negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all negative durations and costs."""
    return audit.negative_values(Star.from_parquet(spark, data_dir))


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual row counts alongside those logged by the latest run."""
    return audit.reconciliation(Star.from_parquet(spark, data_dir))


def audit_orphan_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count treatments with no matching appointment."""
    return _count_failures(
        spark, data_dir, "orphan_treatments", "orphan_treatment_count"
    )


def audit_orphan_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments with no matching patient."""
    return _count_failures(
        spark, data_dir, "orphan_appointments_patient", "orphan_appointment_count"
    )


def audit_orphan_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments with no matching doctor."""
    return _count_failures(
        spark, data_dir, "orphan_appointments_doctor", "orphan_doctor_count"
    )


def audit_duplicate_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate appointment IDs."""
    return _find_duplicates(
        spark, data_dir, "duplicate_appointment_ids", "appointment_id"
    )


def audit_duplicate_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate treatment IDs across all months."""
    return _find_duplicates(spark, data_dir, "duplicate_treatment_ids", "treatment_id")


def audit_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate patient IDs."""
    return _find_duplicates(spark, data_dir, "duplicate_patient_ids", "patient_id")


def audit_negative_visit_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments with a negative duration."""
    return _count_failures(
        spark, data_dir, "negative_appointment_durations", "negative_duration_count"
    )


def audit_negative_treatment_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count treatments with a negative duration."""
    check = "negative_treatment_durations"
    return _count_failures(spark, data_dir, check, "negative_treatment_duration_count")


def audit_negative_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count treatments with a negative cost."""
    return _count_failures(spark, data_dir, "negative_costs", "negative_cost_count")


def _count_failures(
    spark: SparkSession, data_dir: str, check: str, column: str
) -> DataFrame:
    return audit.count_failures(Star.from_parquet(spark, data_dir), check).toDF(column)


def _find_duplicates(
    spark: SparkSession, data_dir: str, check: str, column: str
) -> DataFrame:
    duplicates = audit.repeated_ids(Star.from_parquet(spark, data_dir), check)
    return duplicates.withColumnRenamed("record_id", column)
