"""Data quality audits for the warehouse tables.

These audits share no code with source or batch validation, so a single bug cannot mask the same
issue in both places. Duplicate rows are counted individually.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.rows import count_rows, union_by_name, union_with_labels, total
from wardbook.schemas import (
    DIM_APPOINTMENT,
    DIM_DOCTOR,
    DIM_PATIENT,
    FACT_TREATMENT,
    STAR_TABLES,
    TableSpec,
)
from wardbook.session import run_in_parallel
from wardbook.sources.tables import publish
from wardbook.warehouse.star import Star

# Check name -> (child table, parent table).
ORPHAN_CHECKS = {
    "orphan_treatments": (FACT_TREATMENT, DIM_APPOINTMENT),
    "orphan_appointments_patient": (DIM_APPOINTMENT, DIM_PATIENT),
    "orphan_appointments_doctor": (DIM_APPOINTMENT, DIM_DOCTOR),
}
# Check name -> (table, ID column). Treatment IDs are compared across month partitions.
DUPLICATE_CHECKS = {
    "duplicate_appointment_ids": (DIM_APPOINTMENT, "appointment_id"),
    "duplicate_treatment_ids": (FACT_TREATMENT, "treatment_id"),
    "duplicate_patient_ids": (DIM_PATIENT, "patient_id"),
}
# Check name -> (table, measure column).
NEGATIVE_CHECKS = {
    "negative_appointment_durations": (DIM_APPOINTMENT, "duration_minutes"),
    "negative_treatment_durations": (FACT_TREATMENT, "duration_minutes"),
    "negative_costs": (FACT_TREATMENT, "cost"),
}
CHECKS = (*ORPHAN_CHECKS, *DUPLICATE_CHECKS, *NEGATIVE_CHECKS)


def orphan_keys(star: Star) -> DataFrame:
    """Return the missing parent keys and their orphan row counts for each orphan check."""
    return union_with_labels(
        {c: find_missing_parents(star, c) for c in ORPHAN_CHECKS}, "check_name"
    )


def duplicate_keys(star: Star) -> DataFrame:
    """Return the duplicate IDs in each checked table."""
    duplicates = {
        spec.name: repeated_ids(star, c) for c, (spec, _) in DUPLICATE_CHECKS.items()
    }
    return union_with_labels(duplicates, "table_name")


def negative_values(star: Star) -> DataFrame:
    """Return the rows that fail each negative-value check."""
    return union_with_labels(
        {c: find_negative_rows(star, c) for c in NEGATIVE_CHECKS}, "check_name"
    )


def summary(star: Star) -> DataFrame:
    """Return the failure counts for all nine checks in descending order."""
    measure_tables = dict.fromkeys(spec for spec, _ in NEGATIVE_CHECKS.values())
    totals = [_count_id_failures(star, spec) for spec in STAR_TABLES]
    totals += [_count_measure_failures(star, spec) for spec in measure_tables]
    counts = union_by_name(
        df.unpivot([], None, "check_name", "failing_row_count") for df in totals
    )
    return counts.orderBy(F.desc("failing_row_count"), "check_name")


def _count_id_failures(star: Star, spec: TableSpec) -> DataFrame:
    """Count failures per ID check, grouping a table's IDs and their foreign keys in one shuffle."""
    children = {
        c: star[child] for c, (child, parent) in ORPHAN_CHECKS.items() if parent == spec
    }
    inputs = {"stored": star[spec], **children}
    key, side = F.col(spec.key[0]), F.col("side")
    ids = union_by_name(
        df.select(key, F.lit(n).alias("side")) for n, df in enumerate(inputs.values())
    )
    ids = ids.groupBy(key).agg(
        *(F.count_if(side == n).alias(name) for n, name in enumerate(inputs))
    )
    is_missing = key.isNull() | (F.col("stored") == 0)
    is_duplicate = F.col("stored") > 1
    return ids.agg(
        *(total(F.when(is_missing, F.col(check))).alias(check) for check in children),
        *(
            F.count_if(is_duplicate).alias(c)
            for c, (s, _) in DUPLICATE_CHECKS.items()
            if s == spec
        ),
    )


def _count_measure_failures(star: Star, spec: TableSpec) -> DataFrame:
    """Count failures for each of a table's negative-value checks in a single pass."""
    columns = {
        check: column for check, (s, column) in NEGATIVE_CHECKS.items() if s == spec
    }
    return star[spec].agg(
        *(F.count_if(F.col(name) < 0).alias(c) for c, name in columns.items())
    )


def count_failures(star: Star, check: str) -> DataFrame:
    """Return a check's ``failing_row_count``. Duplicate checks count IDs; others count rows."""
    if check in ORPHAN_CHECKS:
        return find_missing_parents(star, check).agg(
            total("orphan_rows").alias("failing_row_count")
        )
    failures = (
        repeated_ids(star, check)
        if check in DUPLICATE_CHECKS
        else find_negative_rows(star, check)
    )
    return failures.agg(F.count("*").alias("failing_row_count"))


def compare_audits(before: Star, after: Star) -> DataFrame:
    """Compare each check's failure count between two warehouse snapshots."""
    before_counts = summary(before).toDF("check_name", "failing_before")
    return before_counts.join(
        summary(after).toDF("check_name", "failing_after"), "check_name"
    )


def reconciliation(star: Star) -> DataFrame:
    """Compare each table's row count with the latest ``rows_out`` logged for its source."""
    tables = {
        "patients": star.patients,
        "appointments": star.appointments,
        "treatments": star.facts,
    }
    latest_rows_out = F.max_by("rows_out", F.struct("logged_at", "audit_id"))
    logged_counts = star.audit_log.groupBy("table_name").agg(
        latest_rows_out.alias("last_logged_rows_out")
    )
    return count_rows(tables, "table_name", "actual_row_count").join(
        logged_counts, "table_name", "left"
    )


def save_audits(star: Star, output_dir: str) -> dict[str, DataFrame]:
    """Write the summary, reconciliation and failure details, and return the saved tables."""
    audits = (summary, reconciliation, orphan_keys, duplicate_keys, negative_values)
    results = {f"audit_{audit.__name__}": audit(star) for audit in audits}
    writes = (
        partial(publish, df, f"{output_dir}/{name}") for name, df in results.items()
    )
    return dict(zip(results, run_in_parallel(star.facts.sparkSession, writes)))


def find_missing_parents(star: Star, check: str) -> DataFrame:
    """Return ``(missing_id, orphan_rows)`` for an orphan check. Null foreign keys are orphans."""
    child, parent = ORPHAN_CHECKS[check]
    key = F.col(parent.key[0]).alias("missing_id")
    child_counts = star[child].groupBy(key).agg(F.count("*").alias("orphan_rows"))
    parent_keys = star[parent].select(key).distinct().withColumn("exists", F.lit(True))
    # Avoid an anti join: the optimizer may push it below the aggregation and reintroduce key skew.
    joined = child_counts.join(parent_keys, "missing_id", "left")
    return joined.filter(F.col("exists").isNull()).drop("exists")


def repeated_ids(star: Star, check: str) -> DataFrame:
    """Return ``(record_id, occurrence_count)`` for a duplicate check."""
    spec, column = DUPLICATE_CHECKS[check]
    counts = star[spec].groupBy(column).count().toDF("record_id", "occurrence_count")
    return counts.filter(F.col("occurrence_count") > 1)


def find_negative_rows(star: Star, check: str) -> DataFrame:
    """Return ``(record_id, bad_value)`` for a negative-value check. Zero and null values pass."""
    spec, column = NEGATIVE_CHECKS[check]
    negative_rows = star[spec].filter(F.col(column) < 0)
    value = F.col(column).cast("decimal(12,2)")
    return negative_rows.select(
        F.col(spec.key[0]).alias("record_id"), value.alias("bad_value")
    )
