"""Plans that backfill the streaming jobs from the data directory.

Each table is replayed in ``deliveries`` batches, and the job resumes from its checkpoint after
each one arrives. Inboxes, checkpoints and tables are stored in ``output_dir``, so a new process
with the same ``output_dir`` and ``deliveries`` resumes an interrupted run.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.plans.workspace import RUN_TIME, read_valid_patients, resolve_output_dir
from wardbook.schemas import (
    APPOINTMENTS,
    DIM_PATIENT,
    LINE_NO,
    PATIENTS,
    TREATMENTS,
    SourceSpec,
)
from wardbook.scratch import materialize
from wardbook.sources.csv_archive import lay_out, read_archive
from wardbook.sources.csv_files import FILE
from wardbook.sources.extract import read_source
from wardbook.streaming.landing import CsvIngestJob
from wardbook.streaming.loads import FactLoadJob, PatientUpsertJob, TreatmentDedupJob
from wardbook.streaming.monitors import (
    MonthlyVisitsJob,
    OverlapAlertJob,
    QualityMetricsJob,
)
from wardbook.streaming.replay import (
    DEFAULT_NUM_DELIVERIES,
    Inbox,
    Replay,
    backfill,
    split_into_batches,
)
from wardbook.warehouse.star import Star
from wardbook.warehouse.store import Warehouse


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Ingest the delivery's CSV files as they arrive and return the file ingestion ledger."""
    job_dir = resolve_output_dir(spark, output_dir)
    lines = read_archive(spark, data_dir)
    inbox = Inbox(spark, f"{job_dir}/inbox")
    job = CsvIngestJob(spark, str(inbox), job_dir, laid_out=True)
    for batch_index, file_batch in enumerate(
        split_into_batches(lines, F.hash(*FILE), deliveries)
    ):
        inbox.receive(batch_index, partial(lay_out, file_batch))
        job.catch_up()
    return job.result()


def stream_quality_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Track counts of nulls, invalid literals and duplicates in the appointment feed."""
    job_dir = resolve_output_dir(spark, output_dir)
    appointments = _build_replay(spark, data_dir, APPOINTMENTS, job_dir, deliveries)
    return backfill(QualityMetricsJob(appointments.feed, job_dir), [appointments])


def stream_dedup_treatments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Deduplicate the treatment feed, keeping the first row for each treatment."""
    job_dir = resolve_output_dir(spark, output_dir)
    treatments = _build_replay(spark, data_dir, TREATMENTS, job_dir, deliveries)
    return backfill(TreatmentDedupJob(treatments.feed, job_dir), [treatments])


def stream_monthly_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Incrementally update the monthly counts of valid appointments."""
    job_dir = resolve_output_dir(spark, output_dir)
    appointments = _build_replay(spark, data_dir, APPOINTMENTS, job_dir, deliveries)
    job = MonthlyVisitsJob(
        appointments.feed, _read_valid_patient_ids(spark, data_dir), job_dir
    )
    return backfill(job, [appointments])


def stream_upsert_patients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert valid records from the patient feed into a copy of the patient dimension."""
    job_dir = resolve_output_dir(spark, output_dir)
    patients = _build_replay(spark, data_dir, PATIENTS, job_dir, deliveries)
    warehouse = Warehouse(spark, f"{job_dir}/warehouse")
    if not warehouse.table(DIM_PATIENT).exists:
        warehouse.restore(Star.from_parquet(spark, data_dir), [DIM_PATIENT])
    return backfill(
        PatientUpsertJob(patients.feed, warehouse, job_dir, lambda: run_time),
        [patients],
    )


def stream_load_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Join the treatment and appointment feeds and write the facts partitioned by month."""
    job_dir = resolve_output_dir(spark, output_dir)
    appointments = _build_replay(spark, data_dir, APPOINTMENTS, job_dir, deliveries)
    treatments = _build_replay(spark, data_dir, TREATMENTS, job_dir, deliveries)
    job = FactLoadJob(
        appointments.feed,
        treatments.feed,
        _read_valid_patient_ids(spark, data_dir),
        job_dir,
    )
    return backfill(job, [appointments, treatments])


def stream_overlap_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay the stored appointments and emit an alert for each double booking."""
    job_dir = resolve_output_dir(spark, output_dir)
    stored_appointments = Star.from_parquet(spark, data_dir).appointments
    appointments = Replay(
        stored_appointments, "appointment_id", deliveries, f"{job_dir}/inbox"
    )
    return backfill(OverlapAlertJob(appointments.feed, job_dir), [appointments])


def _build_replay(
    spark: SparkSession, data_dir: str, spec: SourceSpec, job_dir: str, deliveries: int
) -> Replay:
    source_df = read_source(spark, data_dir, spec)
    return Replay(source_df, LINE_NO, deliveries, f"{job_dir}/inbox/{spec.name}")


def _read_valid_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        read_valid_patients(spark, data_dir).select("patient_id"), "patients"
    )
