"""Clean the sources in a fixed order: deduplicate by id, drop incomplete rows, drop orphans.

The order matters. An id whose first row is incomplete is dropped even if a later row is complete,
and dropping a parent cascades to its children. All results keep ``line_no``. A
:class:`~wardbook.etl.policy.CleaningPolicy` can add datetime formats and override required columns.
Pass the ``duplicate_ids`` found by the quality checks to avoid recomputing them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.etl.policy import DEFAULT_POLICY, CleaningPolicy
from wardbook.functions.text import tidy_name
from wardbook.functions.times import minutes_between, truncate_to_month
from wardbook.operators.references import drop_orphans
from wardbook.operators.rows import (
    drop_required_nulls,
    keep_first,
    split_duplicate_candidates,
)
from wardbook.operators.skew import skew_join
from wardbook.schemas import APPOINTMENTS, PATIENTS, TREATMENTS, SourceSpec
from wardbook.scratch import materialize
from wardbook.sources.extract import Sources

_TIME_COLUMNS = ("dob", "start_time", "end_time")
_PARSED_COLUMNS = (*_TIME_COLUMNS, "duration_minutes", "cost")


def parse_values(
    raw_df: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Parse a source's dates and timestamps. Unparseable strings and NaN become null."""
    return raw_df.withColumns(
        {name: policy.read(name) for name in raw_df.columns if name in _PARSED_COLUMNS}
    )


def is_complete(spec: SourceSpec, policy: CleaningPolicy = DEFAULT_POLICY) -> Column:
    """Return a predicate that is true if all required columns are non-null after parsing."""
    not_null_checks = (
        policy.read(name).isNotNull() for name in policy.required_of(spec)
    )
    return reduce(and_, not_null_checks, F.lit(True))


def with_normalised_names(patients: DataFrame) -> DataFrame:
    return patients.withColumn("patient_name", tidy_name(F.col("patient_name")))


def with_duration(appointments: DataFrame) -> DataFrame:
    minutes = minutes_between(F.col("start_time"), F.col("end_time"))
    return appointments.withColumn("duration_minutes", minutes)


def clean_patients(raw_df: DataFrame) -> DataFrame:
    """Return each patient's first record, with a normalised name and a parsed date of birth."""
    return with_normalised_names(_parse_and_deduplicate(raw_df, PATIENTS))


def clean_appointments(raw_df: DataFrame) -> DataFrame:
    """Return each appointment's first record, with parsed timestamps and duration in minutes."""
    return with_duration(_parse_and_deduplicate(raw_df, APPOINTMENTS))


def clean_treatments(raw_df: DataFrame) -> DataFrame:
    """Return each treatment's first record, with NaN replaced by null."""
    return _parse_and_deduplicate(raw_df, TREATMENTS)


def get_complete_records(
    raw_df: DataFrame,
    spec: SourceSpec,
    policy: CleaningPolicy = DEFAULT_POLICY,
    duplicate_ids: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate, then drop records missing a required value. Foreign keys are not checked."""
    deduplicated_df = _parse_and_deduplicate(raw_df, spec, policy, duplicate_ids)
    return drop_required_nulls(deduplicated_df, policy.required_of(spec))


def get_valid_patients(
    raw_df: DataFrame,
    policy: CleaningPolicy = DEFAULT_POLICY,
    duplicate_ids: DataFrame | None = None,
) -> DataFrame:
    """Return patients whose first record has a name, a gender and a parseable date of birth."""
    return with_normalised_names(
        get_complete_records(raw_df, PATIENTS, policy, duplicate_ids)
    )


def get_valid_appointments(
    raw_df: DataFrame,
    patients: DataFrame,
    policy: CleaningPolicy = DEFAULT_POLICY,
    duplicate_ids: DataFrame | None = None,
) -> DataFrame:
    """Return appointments whose first record has parseable times and a match in ``patients``."""
    complete_df = get_complete_records(raw_df, APPOINTMENTS, policy, duplicate_ids)
    return with_duration(
        drop_orphans(complete_df, "patient_id", patients, sample_from=raw_df)
    )


def get_valid_treatments(
    raw_df: DataFrame,
    appointments: DataFrame,
    policy: CleaningPolicy = DEFAULT_POLICY,
    duplicate_ids: DataFrame | None = None,
) -> DataFrame:
    """Return treatments whose first record has a cost, a duration and a match in ``appointments``.

    The join that drops orphans also adds the appointment's month as ``treatment_month``,
    which avoids another shuffle of the largest table during the load.
    """
    month = truncate_to_month(F.col("start_time")).alias("treatment_month")
    return skew_join(
        get_complete_records(raw_df, TREATMENTS, policy, duplicate_ids),
        appointments.select("appointment_id", month),
        ["appointment_id"],
        spread_by=["treatment_id"],
        sample_from=raw_df,
    ).select(*raw_df.columns, "treatment_month")


def get_valid_rows(
    sources: Sources, policy: CleaningPolicy = DEFAULT_POLICY
) -> Sources:
    """Return the valid rows of all three sources.

    Appointments are both returned and joined to treatments, so they are materialized in scratch
    space to avoid recomputation.
    """
    patients = get_valid_patients(sources.patients, policy)
    appointments = get_valid_appointments(sources.appointments, patients, policy)
    appointments = materialize(appointments, "appointments")
    return Sources(
        patients,
        appointments,
        get_valid_treatments(sources.treatments, appointments, policy),
    )


def _parse_and_deduplicate(
    raw_df: DataFrame,
    spec: SourceSpec,
    policy: CleaningPolicy = DEFAULT_POLICY,
    duplicate_ids: DataFrame | None = None,
) -> DataFrame:
    """Parse values and keep the first record per id.

    Only duplicate candidates are shuffled, after parsing, as timestamps are smaller than strings.
    """
    splits = split_duplicate_candidates(raw_df, spec.key, repeated=duplicate_ids)
    unique_df, candidates_df = (parse_values(df, policy) for df in splits)
    if time_columns := [name for name in raw_df.columns if name in _TIME_COLUMNS]:
        # The generator blocks predicate pushdown, which would parse the strings a second time.
        unique_df = unique_df.select(
            *unique_df.drop(*time_columns).columns,
            F.inline(F.array(F.struct(time_columns))),
        )
    return keep_first(candidates_df, spec.key).unionByName(unique_df)
