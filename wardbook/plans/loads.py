"""Load plans, each run against a fresh copy of the warehouse in the data directory."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.analytics import audit, reports
from wardbook.etl import cleaning, transform
from wardbook.operators.checks import null_counts
from wardbook.operators.rows import union_with_labels
from wardbook.plans.workspace import (
    RUN_TIME,
    read_valid_appointments,
    read_valid_patients,
    resolve_output_dir,
    warehouse_copy,
)
from wardbook.schemas import (
    APPOINTMENTS,
    DIM_APPOINTMENT,
    DIM_DOCTOR,
    DIM_PATIENT,
    FACT_TREATMENT,
    LINE_NO,
    PATIENTS,
    STAR_TABLES,
    TREATMENTS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from wardbook.scratch import materialize, materialize_with_cleanup, scratch_scope
from wardbook.session import run_in_parallel
from wardbook.sources.database import DatabaseSettings, open_database
from wardbook.sources.extract import read_source, read_sources
from wardbook.sources.tables import Table
from wardbook.warehouse import constraints, loading, upkeep
from wardbook.warehouse.star import Star


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the five warehouse tables from the stored copy and profile their columns."""
    warehouse = warehouse_copy(spark, data_dir, output_dir)
    profiles = {
        spec.name: _profile_columns(warehouse.read(spec)) for spec in WAREHOUSE_TABLES
    }
    return union_with_labels(profiles, "table_name")


def load_dim_patient(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert valid patients and return the full patient dimension."""

    def build_batch() -> DataFrame:
        return materialize(read_valid_patients(spark, data_dir), "patients")

    return _load_single_table(
        spark, data_dir, output_dir, run_time, DIM_PATIENT, build_batch
    )


def load_dim_doctor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Insert new doctors from valid appointments and return the full doctor dimension."""

    def build_batch() -> DataFrame:
        return materialize(
            loading.doctor_batch(read_valid_appointments(spark, data_dir)), "doctors"
        )

    return _load_single_table(
        spark, data_dir, output_dir, run_time, DIM_DOCTOR, build_batch
    )


def load_dim_appointment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert valid appointments and return the full appointment dimension."""

    def build_batch() -> DataFrame:
        raw_df = read_source(spark, data_dir, APPOINTMENTS)
        processed_df = transform.process_appointments(
            raw_df, read_valid_patients(spark, data_dir)
        )
        return materialize(processed_df, "appointments")

    return _load_single_table(
        spark, data_dir, output_dir, run_time, DIM_APPOINTMENT, build_batch
    )


def load_fact_treatment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert valid treatments, partitioned by appointment month, and return the full fact table."""

    def build_batch() -> DataFrame:
        raw_df = read_source(spark, data_dir, TREATMENTS)
        return transform.process_treatments(
            raw_df, read_valid_appointments(spark, data_dir)
        )

    return _load_single_table(
        spark, data_dir, output_dir, run_time, FACT_TREATMENT, build_batch
    )


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load all four tables in dependency order and return each table's status and row counts."""
    run_load = partial(
        _load_all_tables,
        spark,
        data_dir,
        resolve_output_dir(spark, output_dir),
        run_time,
    )
    return materialize_with_cleanup(spark, lambda: run_load().report(), "report")


def load_then_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load all four tables and return the audit counts before and after the load."""
    return audit.compare_audits(
        *_load_with_snapshots(spark, data_dir, output_dir, run_time)
    )


def load_then_total_cost(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load all four tables and return each patient's lifetime spend after the load."""
    _, loaded_star = _load_with_snapshots(spark, data_dir, output_dir, run_time)
    return reports.total_cost_per_patient(loaded_star)


def load_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load by counting each table's new, changed, unchanged and target-only rows."""
    valid_sources = cleaning.get_valid_rows(read_sources(spark, data_dir))
    return loading.preview_load(Star.from_parquet(spark, data_dir), valid_sources)


def upsert_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert the name and gender from every raw patient row in file order, without validation."""
    batch = read_source(spark, data_dir, PATIENTS).drop("dob")
    warehouse = warehouse_copy(spark, data_dir, output_dir, [DIM_PATIENT])
    return warehouse.upsert(DIM_PATIENT, batch, run_time, order=LINE_NO)


def upsert_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert every raw appointment row in file order, updating only ``doctor_id`` on a match."""
    batch = cleaning.parse_values(read_source(spark, data_dir, APPOINTMENTS))
    warehouse = warehouse_copy(spark, data_dir, output_dir, [DIM_APPOINTMENT])
    merged_df = warehouse.upsert(
        DIM_APPOINTMENT, batch, run_time, ["doctor_id"], order=LINE_NO
    )
    return merged_df.select(*APPOINTMENTS.columns, "loaded_at")


def insert_if_absent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Insert the first raw row for each new patient, leaving existing patients unchanged."""
    batch = cleaning.parse_values(read_source(spark, data_dir, PATIENTS))
    warehouse = warehouse_copy(spark, data_dir, output_dir, [DIM_PATIENT])
    return warehouse.upsert(
        DIM_PATIENT, batch, run_time, update_columns=[], order=LINE_NO
    )


def database_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: DatabaseSettings | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert valid patients into a database and return its full patient table.

    The database is first seeded with any stored patients it is missing. Connection details come
    from ``settings`` or the environment, falling back to an embedded database.
    """
    with open_database(spark, settings) as database:

        def seed_database() -> None:
            stored_patients = Star.from_parquet(spark, data_dir).unique(DIM_PATIENT)
            database.create_if_absent(DIM_PATIENT)
            database.upsert(
                DIM_PATIENT,
                constraints.conform(stored_patients, DIM_PATIENT, run_time),
                [],
            )

        valid_patients = loading.batch_for(
            DIM_PATIENT, read_valid_patients(spark, data_dir)
        )
        _, batch = run_in_parallel(
            spark, [seed_database, partial(materialize, valid_patients, "patients")]
        )
        loading.load_database_table(database, DIM_PATIENT, batch, run_time)
        return materialize(database.read(DIM_PATIENT), "patients")


def fact_month_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: str = "2025-10-01",
    end_date: str = "2025-12-31",
) -> DataFrame:
    """Write the facts partitioned by month, then aggregate a date range using partition pruning."""
    path = f"{resolve_output_dir(spark, output_dir)}/facts_by_month"
    table = Table(spark, path, FACT_TREATMENT.partition_by)
    facts = table.replace(Star.from_parquet(spark, data_dir).facts).read()
    return (
        facts.filter(F.col("treatment_month").between(start_date, end_date))
        .groupBy("treatment_month", "treatment_type")
        .agg(F.count("*").alias("treatment_count"), F.sum("cost").alias("total_cost"))
    )


def purge_stale_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List facts in an outdated month partition, deleting those also present in the correct one."""
    warehouse = warehouse_copy(spark, data_dir, output_dir, [FACT_TREATMENT])
    appointments = Star.from_parquet(spark, data_dir).unique(DIM_APPOINTMENT)
    return upkeep.purge_stale_facts(warehouse, appointments)


def _load_single_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_time: datetime,
    spec: TableSpec,
    build_batch: Callable[[], DataFrame],
) -> DataFrame:
    """Load one table and read it back, skipping foreign key checks already covered by cleaning."""
    copy_tables = partial(
        warehouse_copy, spark, data_dir, resolve_output_dir(spark, output_dir), [spec]
    )
    with scratch_scope(spark):
        warehouse, batch = run_in_parallel(spark, [copy_tables, build_batch])
        loading.load_table(warehouse, spec, batch, run_time, check_references=False)
    return warehouse.vacuum([spec]).read(spec)


def _load_with_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None, run_time: datetime
) -> tuple[Star, Star]:
    output_dir = resolve_output_dir(spark, output_dir)
    with scratch_scope(spark):
        result = _load_all_tables(spark, data_dir, output_dir, run_time)
    return result.before, result.after


def _load_all_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None, run_time: datetime
) -> loading.LoadResult:
    copy_tables = partial(warehouse_copy, spark, data_dir, output_dir, STAR_TABLES)
    transform_sources = partial(transform.transform, read_sources(spark, data_dir))
    warehouse, transformed = run_in_parallel(spark, [copy_tables, transform_sources])
    return loading.load_star(warehouse, transformed.tables, run_time)


def _profile_columns(df: DataFrame) -> DataFrame:
    column_types = F.create_map([F.lit(item) for pair in df.dtypes for item in pair])
    counts = df.agg(
        F.count("*").alias("row_count"), null_counts(df.columns).alias("nulls")
    )
    return counts.select("row_count", F.inline("nulls")).select(
        "column_name",
        column_types[F.col("column_name")].alias("data_type"),
        "row_count",
        "null_count",
    )
