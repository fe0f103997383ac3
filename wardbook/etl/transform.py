"""Transform stage: clean the sources once and derive seven result tables from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.etl import cleaning, measures
from wardbook.etl.comparison import RowAndNullCounter
from wardbook.etl.policy import DEFAULT_POLICY, CleaningPolicy
from wardbook.operators.overlaps import flag_overlaps_previous
from wardbook.operators.rows import union_with_labels
from wardbook.schemas import APPOINTMENTS, LINE_NO, PATIENTS, TREATMENTS, SourceSpec
from wardbook.scratch import materialize
from wardbook.sources.extract import Sources
from wardbook.sources.tables import DENSE_PARQUET

_FLAG_COLUMNS = ("overlaps_previous", "is_cost_outlier", "is_frequent_visitor")


@dataclass(frozen=True)
class TransformResult:
    """The processed tables and their lazily computed aggregates."""

    tables: Sources
    counter: RowAndNullCounter

    @cached_property
    def cost_per_patient(self) -> DataFrame:
        return measures.cost_per_patient(
            self.tables.appointments, self.tables.treatments
        )

    @cached_property
    def frequent_visitors(self) -> DataFrame:
        return measures.frequent_visitors(self.tables.appointments)

    @cached_property
    def monthly_summary(self) -> DataFrame:
        return measures.count_monthly_visits(self.tables.appointments)

    @cached_property
    def summary_stats(self) -> DataFrame:
        return measures.compute_summary_statistics(
            self.tables.appointments, self.tables.treatments
        )

    def results(self) -> dict[str, DataFrame]:
        return {
            **{
                name: drop_internal_columns(df)
                for name, df in self.tables.by_name().items()
            },
            "cost_per_patient": self.cost_per_patient,
            "frequent_visitors": self.frequent_visitors,
            "monthly_summary": self.monthly_summary,
            "summary_stats": self.summary_stats,
        }

    def overview(self) -> DataFrame:
        """Return each result's row count and, if it has a flag column, its flagged row count."""
        counts = {
            name: _count_rows_and_flags(df) for name, df in self.results().items()
        }
        return union_with_labels(counts, "result_name")


def transform(
    raw: Sources,
    policy: CleaningPolicy = DEFAULT_POLICY,
    repeated: Mapping[SourceSpec, DataFrame] | None = None,
) -> TransformResult:
    """Clean the sources and flag overlaps and cost outliers among the valid rows.

    Each table is materialized to scratch storage once, since every later stage reads it. Row and
    null counts are collected during the write. ``repeated`` holds each source's duplicate ids,
    if already known.
    """
    counter = RowAndNullCounter(raw.spark)
    repeated = repeated or {}

    def materialize_with_counts(spec: SourceSpec, df: DataFrame) -> DataFrame:
        return materialize(counter.watch(spec, df), spec.name, **DENSE_PARQUET.options)

    valid_df = cleaning.get_valid_patients(raw.patients, policy, repeated.get(PATIENTS))
    patients = materialize_with_counts(PATIENTS, valid_df)
    valid_df = process_appointments(
        raw.appointments, patients, policy, repeated.get(APPOINTMENTS)
    )
    appointments = materialize_with_counts(APPOINTMENTS, valid_df)
    valid_df = cleaning.get_valid_treatments(
        raw.treatments, appointments, policy, repeated.get(TREATMENTS)
    )
    treatments = materialize_with_counts(TREATMENTS, valid_df)
    tables = Sources(patients, appointments, measures.flag_cost_outliers(treatments))
    return TransformResult(tables, counter)


def process_appointments(
    raw: DataFrame,
    patients: DataFrame,
    policy: CleaningPolicy = DEFAULT_POLICY,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Clean appointments and flag those that overlap the same doctor's previous appointment."""
    valid_df = cleaning.get_valid_appointments(raw, patients, policy, repeated)
    return flag_overlaps_previous(valid_df, sample_from=raw)


def process_treatments(
    raw: DataFrame, appointments: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Clean treatments and flag cost outliers relative to all valid treatments."""
    valid_df = materialize(
        cleaning.get_valid_treatments(raw, appointments, policy), "treatments"
    )
    return measures.flag_cost_outliers(valid_df)


def drop_internal_columns(df: DataFrame) -> DataFrame:
    """Drop the helper columns that are only needed by downstream stages."""
    return df.drop(LINE_NO, "treatment_month")


def _count_rows_and_flags(df: DataFrame) -> DataFrame:
    flag_counts = [F.count_if(name) for name in _FLAG_COLUMNS if name in df.columns]
    flagged_count = flag_counts[0] if flag_counts else F.lit(None).cast("bigint")
    return df.agg(F.count("*").alias("row_count"), flagged_count.alias("flagged_rows"))
