"""Jobs that clean the raw sources, either end to end or one step at a time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.etl import cleaning, identity, measures, transform
from wardbook.etl.export import export_csv
from wardbook.functions.free_form import parse_any_time
from wardbook.functions.times import age_on
from wardbook.operators import references, rows
from wardbook.operators.overlaps import flag_overlaps_previous
from wardbook.plans.workspace import (
    read_valid_appointments,
    read_valid_patients,
    resolve_output_dir,
    partner_appointments,
)
from wardbook.schemas import APPOINTMENTS, LINE_NO, PATIENTS, TREATMENTS, SourceSpec
from wardbook.scratch import materialize
from wardbook.sources.extract import read_source, read_sources

_TIME_COLUMNS = ("start_time", "end_time")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw appointments, keeping the first row per key unchanged."""
    return rows.keep_first(read_source(spark, data_dir, APPOINTMENTS), APPOINTMENTS.key)


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN with null in the raw treatments."""
    return rows.normalize_nulls(read_source(spark, data_dir, TREATMENTS))


def drop_required_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw treatments with a missing duration or cost."""
    return rows.drop_required_nulls(
        read_source(spark, data_dir, TREATMENTS), TREATMENTS.required
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case the name in each raw patient row."""
    patients = cleaning.with_normalised_names(read_source(spark, data_dir, PATIENTS))
    return patients.select(LINE_NO, "patient_id", "patient_name")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of birth in each raw patient row, returning null if unparseable."""
    return _read_parsed_source(spark, data_dir, PATIENTS).select(
        LINE_NO, "patient_id", "dob"
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw appointment timestamps in the expected formats, returning null if unparseable."""
    return _read_parsed_source(spark, data_dir, APPOINTMENTS).select(
        LINE_NO, "appointment_id", *_TIME_COLUMNS
    )


def parse_free_form_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw appointment timestamps, inferring the format of each value."""
    return _parse_time_columns(read_source(spark, data_dir, APPOINTMENTS))


def parse_partner_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse appointment timestamps from partner practices, which have no declared format."""
    return _parse_time_columns(partner_appointments(spark, data_dir))


def visit_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw appointment durations in minutes, returning null unless both timestamps parse."""
    appointments = cleaning.with_duration(
        _read_parsed_source(spark, data_dir, APPOINTMENTS)
    )
    return appointments.select(LINE_NO, "appointment_id", "duration_minutes")


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's first record with a normalized name and parsed date of birth."""
    return cleaning.clean_patients(read_source(spark, data_dir, PATIENTS)).drop(LINE_NO)


def clean_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each appointment's first record with parsed timestamps and its duration."""
    return cleaning.clean_appointments(read_source(spark, data_dir, APPOINTMENTS)).drop(
        LINE_NO
    )


def clean_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each treatment's first record with missing numeric values normalized to null."""
    cleaned = cleaning.clean_treatments(read_source(spark, data_dir, TREATMENTS))
    return cleaned.select(TREATMENTS.key, *cleaned.drop(TREATMENTS.key).columns)


def drop_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw appointments with no matching raw patient."""
    patients = read_source(spark, data_dir, PATIENTS)
    appointments = read_source(spark, data_dir, APPOINTMENTS)
    return references.drop_orphans(appointments, "patient_id", patients)


def drop_orphans_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw treatments whose raw appointment is missing or has no matching raw patient."""
    treatments = read_source(spark, data_dir, TREATMENTS)
    matched = references.drop_orphans(
        treatments, "appointment_id", drop_orphans(spark, data_dir)
    )
    return matched.select(LINE_NO, "treatment_id", "appointment_id")


def patient_age(
    spark: SparkSession, data_dir: str, as_of: date = date(2027, 2, 28)
) -> DataFrame:
    """Compute each patient's age in completed years on ``as_of``."""
    age = age_on(F.col("dob"), as_of)
    return clean_patients(spark, data_dir).select("patient_id", "dob", age.alias("age"))


def patient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient IDs that are linked by matching names and dates of birth."""
    return identity.resolve_patient_identities(read_source(spark, data_dir, PATIENTS))


def cost_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost z-score and outlier flag for each raw treatment, before cleaning."""
    costs = normalize_nulls(spark, data_dir).select(LINE_NO, "treatment_id", "cost")
    return measures.flag_cost_outliers(costs)


def overlaps_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw appointments that start before the same doctor's previous appointment ends."""
    return flag_overlaps_previous(
        _read_parsed_source(spark, data_dir, APPOINTMENTS).drop("patient_id")
    )


def processed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid patients after cleaning."""
    return read_valid_patients(spark, data_dir).drop(LINE_NO)


def processed_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid appointments after cleaning, with their duration and overlap flag."""
    raw = read_source(spark, data_dir, APPOINTMENTS)
    return transform.process_appointments(
        raw, read_valid_patients(spark, data_dir)
    ).drop(LINE_NO)


def processed_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid treatments after cleaning, with their cost z-score and outlier flag."""
    raw = read_source(spark, data_dir, TREATMENTS)
    scored = transform.process_treatments(raw, read_valid_appointments(spark, data_dir))
    return transform.drop_internal_columns(scored)


def cost_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, count and mean of valid treatment costs per patient."""
    treatments = cleaning.get_complete_records(
        read_source(spark, data_dir, TREATMENTS), TREATMENTS
    )
    return measures.cost_per_patient(
        read_valid_appointments(spark, data_dir), treatments
    )


def frequent_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid appointments per patient and flag patients with more than five."""
    return measures.frequent_visitors(read_valid_appointments(spark, data_dir))


def monthly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid appointments per month."""
    return measures.count_monthly_visits(read_valid_appointments(spark, data_dir))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median, standard deviation and count of valid costs and durations."""
    appointments = materialize(read_valid_appointments(spark, data_dir), "appointments")
    treatments = cleaning.get_valid_treatments(
        read_source(spark, data_dir, TREATMENTS), appointments
    )
    treatments = materialize(
        treatments.select("cost", "duration_minutes"), "treatments"
    )
    return measures.compute_summary_statistics(appointments, treatments)


def transform_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full transform stage and return row and flag counts for its seven outputs."""
    return transform.transform(read_sources(spark, data_dir)).overview()


def export_processed_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the three processed tables as CSV, then read them back and join them."""
    processed = transform.transform(read_sources(spark, data_dir)).tables
    exports = export_csv(processed, resolve_output_dir(spark, output_dir))
    reloaded = {name: table.read() for name, table in exports.items()}
    return references.join_treatments(**reloaded).select(
        "treatment_id",
        "treatment_type",
        "cost",
        "appointment_id",
        *_TIME_COLUMNS,
        "patient_id",
        "patient_name",
        "dob",
    )


def _parse_time_columns(appointments: DataFrame) -> DataFrame:
    timestamps = (parse_any_time(F.col(name)).alias(name) for name in _TIME_COLUMNS)
    return appointments.select(LINE_NO, "appointment_id", *timestamps)


def _read_parsed_source(
    spark: SparkSession, data_dir: str, spec: SourceSpec
) -> DataFrame:
    return cleaning.parse_values(read_source(spark, data_dir, spec))
