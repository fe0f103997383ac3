"""Plans that measure the data quality of the raw sources and the effect of cleaning."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.etl import (
    cleaning,
    comparison,
    history,
    quarantine,
    rehearsal,
    validation,
)
from wardbook.operators import checks
from wardbook.operators.rows import count_rows, union_with_labels
from wardbook.operators.types import check_types
from wardbook.plans.workspace import RUN_TIME, resolve_output_dir
from wardbook.schemas import (
    DIM_APPOINTMENT,
    DIM_PATIENT,
    FACT_TREATMENT,
    LINE_NO,
    TREATMENTS,
)
from wardbook.sources.extract import extract_parquet, read_source, read_sources
from wardbook.sources.tables import publish
from wardbook.warehouse import constraints
from wardbook.warehouse.star import Star

# Column types that downstream consumers rely on; "|" separates alternatives.
EXPECTED_TYPES = {
    "patients": {"patient_id": "int|bigint", "dob": "date", "gender": "string"},
    "appointments": {"start_time": "timestamp_ntz", "end_time": "timestamp_ntz|string"},
    "treatments": {"duration_minutes": "bigint", "cost": "double"},
    "dim_appointment": {"start_time": "timestamp_ntz", "overlaps_previous": "boolean"},
    "fact_treatment": {"cost": "decimal(12,2)"},
}


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw source."""
    return count_rows(read_sources(spark, data_dir).by_name(), "table_name")


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or NaN values in each raw column that has any."""
    sources = read_sources(spark, data_dir).by_name()
    return union_with_labels(
        {name: checks.check_nulls(df) for name, df in sources.items()}, "table_name"
    )


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate keys, and the rows that share them, in each raw source."""
    sources = read_sources(spark, data_dir)
    results = {
        spec.name: checks.check_duplicates(df, spec.key)
        for spec, df in sources.with_specs()
    }
    return union_with_labels(results, "table_name")


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned appointments and treatments and list the first unmatched foreign keys."""
    sources = read_sources(spark, data_dir)
    results = {
        spec.name: checks.check_orphans(
            df, spec.parent.key, sources.by_name()[spec.parent.name]
        )
        for spec, df in sources.with_specs()
        if spec.parent
    }
    sample = F.array_join(F.col("orphan_id_sample").cast("array<string>"), ", ")
    return union_with_labels(results, "table_name").withColumn(
        "orphan_id_sample", sample
    )


def check_invalid_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient and appointment rows with the source's sentinel for an invalid date or time."""
    results = {
        spec.name: checks.check_invalid_literals(df, *spec.bad_literal)
        for spec, df in read_sources(spark, data_dir).with_specs()
        if spec.bad_literal
    }
    return union_with_labels(results, "table_name")


def check_expected_types(
    spark: SparkSession,
    data_dir: str,
    expected: Mapping[str, Mapping[str, str]] = EXPECTED_TYPES,
) -> DataFrame:
    """Compare expected and actual column types and report values that cannot be cast."""
    tables = {
        name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in expected
    }
    return check_types(tables, expected)


def quality_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pending extract's failure rates with those of logged runs and flag anomalies."""
    results = validation.run_checks(extract_parquet(spark, data_dir))
    return history.score_against_history(
        results, Star.from_parquet(spark, data_dir).audit_log
    )


def validation_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the thirteen checks, save the results and return the counts for each check."""
    return validation.findings(
        _run_and_save_checks(spark, data_dir, output_dir, run_time)
    )


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the thirteen checks, save the results and return one summary line per check."""
    return validation.report(
        _run_and_save_checks(spark, data_dir, output_dir, run_time)
    )


def compare_row_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the number of rows that cleaning removes from each source."""
    counts = comparison.compare_row_counts(
        *_count_before_and_after_cleaning(spark, data_dir)
    )
    return publish(counts, f"{resolve_output_dir(spark, output_dir)}/row_counts")


def compare_null_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return each column's null count before and after cleaning."""
    counts = comparison.compare_null_counts(
        *_count_before_and_after_cleaning(spark, data_dir)
    )
    saved_counts = publish(
        counts, f"{resolve_output_dir(spark, output_dir)}/null_counts"
    )
    return saved_counts.orderBy("table_name", "column_name")


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows that cleaning removes and return them with the rejection reason."""
    sources = read_sources(spark, data_dir)
    return quarantine.save_rejected_rows(sources, resolve_output_dir(spark, output_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate raw keys, flagging conflicting rows and complete rows lost to deduplication."""
    return quarantine.find_duplicate_conflicts(read_sources(spark, data_dir))


def conform_to_schema(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Cast raw treatments to the fact table schema and flag the rows within its column limits."""
    raw_df = read_source(spark, data_dir, TREATMENTS)
    cast_columns = constraints.cast_to_table_schema(raw_df, FACT_TREATMENT, run_time)
    output_columns = (
        "treatment_type",
        "duration_minutes",
        "cost",
        "is_cost_outlier",
        "loaded_at",
    )
    within_limits = constraints.is_within_limits(raw_df, FACT_TREATMENT).alias("fits")
    return raw_df.select(
        LINE_NO,
        "treatment_id",
        *(cast_columns[name] for name in output_columns),
        within_limits,
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would violate each constraint if loaded without cleaning."""
    sources = read_sources(spark, data_dir)
    targets = DIM_PATIENT, DIM_APPOINTMENT, FACT_TREATMENT
    counts = {}
    for (spec, batch), table in zip(sources.with_specs(), targets):
        parents = (
            {spec.parent.key: sources.by_name()[spec.parent.name]}
            if spec.parent
            else {}
        )
        always_satisfied = F.col("constraint_name").isin(
            [f"{name}_not_null" for name in spec.never_null]
        )
        counts[spec.name] = constraints.violations(batch, table, parents).filter(
            ~always_satisfied
        )
    is_rejected = F.max("violating_rows").over(Window.partitionBy("table_name")) > 0
    return union_with_labels(counts, "table_name").withColumn(
        "batch_refused", is_rejected
    )


def inject_defects(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the stored appointments with known defects injected and flagged."""
    star = Star.from_parquet(spark, data_dir)
    return rehearsal.corrupt_appointments(
        star.unique(DIM_APPOINTMENT), star.patients, seed
    )


def _count_before_and_after_cleaning(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    sources = read_sources(spark, data_dir)
    return [
        comparison.count_rows_and_nulls(tables)
        for tables in (sources, cleaning.get_valid_rows(sources))
    ]


def _run_and_save_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None, run_time: datetime
) -> DataFrame:
    results = validation.run_checks(extract_parquet(spark, data_dir))
    return validation.save_results(
        results, resolve_output_dir(spark, output_dir), run_time
    )
