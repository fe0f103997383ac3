"""Incremental table loads from raw feeds, each of which arrives in ``line_no`` order."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.etl import cleaning
from wardbook.functions.times import truncate_to_month
from wardbook.operators.rows import drop_required_nulls
from wardbook.operators.skew import skew_join
from wardbook.schemas import DIM_PATIENT, LINE_NO, PATIENTS, TREATMENTS
from wardbook.scratch import materialize
from wardbook.streaming.arrivals import StreamingDedupJob
from wardbook.streaming.feed_job import FeedJob
from wardbook.warehouse.constraints import is_within_limits
from wardbook.warehouse.store import Warehouse


class TreatmentDedupJob(StreamingDedupJob):
    """Appends each treatment's first row to a table and drops duplicates, however late."""

    keys = (TREATMENTS.key,)

    def __init__(self, treatments: DataFrame, folder: str):
        super().__init__(treatments.sparkSession, folder)
        self._feed = treatments
        self.treatments = self.table("treatments", TREATMENTS.ddl)

    def rows(self) -> DataFrame:
        return cleaning.parse_values(self._feed)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.treatments.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.treatments.read().select(
            *self.keys, *self.rows().drop(*self.keys).columns
        )


class PatientUpsertJob(FeedJob):
    """Upserts new and updated patient records into the warehouse's patient dimension.

    Records that are incomplete or exceed the column length limits are ignored. The latest valid
    record for each patient is applied. ``clock`` supplies ``loaded_at`` for new patients.
    """

    def __init__(
        self,
        patients: DataFrame,
        warehouse: Warehouse,
        folder: str,
        clock: Callable[[], datetime] = datetime.now,
    ):
        super().__init__(patients.sparkSession, folder)
        self._feed = patients
        self._warehouse = warehouse
        self._clock = clock

    def stream(self) -> DataFrame:
        complete_df = drop_required_nulls(
            cleaning.parse_values(self._feed), PATIENTS.required
        )
        return cleaning.with_normalised_names(complete_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(
            is_within_limits(batch_df, DIM_PATIENT) & F.col("patient_id").isNotNull()
        )
        self._warehouse.upsert(DIM_PATIENT, valid_df, self._clock(), order=LINE_NO)
        self._warehouse.table(DIM_PATIENT).vacuum(self.kept_versions)

    def result(self) -> DataFrame:
        return self._warehouse.read(DIM_PATIENT)


class FactLoadJob(StreamingDedupJob):
    """Appends a fact, partitioned by month, once a treatment and its valid appointment arrive.

    A stream-stream join would keep every treatment in state indefinitely and send all treatments
    for a hot appointment key to one task. This job buffers only treatments whose appointment has
    not arrived yet. Pending treatments and appointments are range-partitioned by appointment id,
    so each batch reads only the ranges that it references.

    ``patients`` holds the valid patients, with one row per id.
    """

    keys = ("is_treatment", "id")
    _VISIT = "patient_id bigint, doctor_id bigint, treatment_month date"
    _TREATMENT = (
        "treatment_id bigint, appointment_id bigint, treatment_type string, cost double"
    )

    def __init__(
        self,
        appointments: DataFrame,
        treatments: DataFrame,
        patients: DataFrame,
        folder: str,
    ):
        super().__init__(appointments.sparkSession, folder)
        self._appointments = appointments
        self._treatments = treatments
        self._patients = patients.select("patient_id", F.lit(True).alias("has_patient"))
        visit_ddl = f"appointment_id bigint, {self._VISIT}, is_kept boolean"
        fact_ddl = f"{self._TREATMENT}, {self._VISIT}"
        self.visits = self.table("visits", visit_ddl, range_by="appointment_id")
        self.early = self.table(
            "early_treatments", self._TREATMENT, range_by="appointment_id"
        )
        self.facts = self.table("facts", fact_ddl, partition_by="treatment_month")

    def rows(self) -> DataFrame:
        """Union both feeds, with ``is_treatment`` identifying each row's source."""
        visits_df = cleaning.parse_values(self._appointments).select(
            F.lit(False).alias("is_treatment"),
            F.col("appointment_id").alias("id"),
            LINE_NO,
            (F.col("start_time").isNotNull() & F.col("end_time").isNotNull()).alias(
                "is_complete"
            ),
            "patient_id",
            "doctor_id",
            truncate_to_month(F.col("start_time")).alias("treatment_month"),
        )
        treatments_df = self._treatments.select(
            F.lit(True).alias("is_treatment"),
            F.col("treatment_id").alias("id"),
            LINE_NO,
            cleaning.is_complete(TREATMENTS).alias("is_complete"),
            "appointment_id",
            "treatment_type",
            "cost",
        )
        return visits_df.unionByName(treatments_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_visits_df = materialize(
            self._mark_kept(batch_df.filter(~F.col("is_treatment"))), "visits"
        )
        treatments_df = batch_df.filter(
            F.col("is_treatment") & F.col("is_complete")
        ).select(
            F.col("id").alias("treatment_id"),
            "appointment_id",
            "treatment_type",
            "cost",
        )
        treatments_df = treatments_df.filter(F.col("appointment_id").isNotNull())
        join_keys_df = treatments_df.select("appointment_id").distinct()
        self.visits.append(new_visits_df, batch_id)
        candidate_visits_df = self.visits.read(self.visits.partitions_of(treatments_df))
        referenced_visits_df = candidate_visits_df.join(
            join_keys_df, "appointment_id", "left_semi"
        )
        joined_df = materialize(
            self._match(treatments_df, referenced_visits_df, "left"), "matched"
        )

        pending_df = self.early.read(self.early.partitions_of(new_visits_df))
        resolved_df = materialize(
            self._match(pending_df, new_visits_df, "inner"), "released"
        )
        # Commit facts first: a replay cannot find resolved treatments once they leave the buffer.
        self.facts.append(
            joined_df.unionByName(resolved_df).filter("is_kept"), batch_id
        )
        affected_partitions = self.early.partitions_of(resolved_df)
        remaining_df = self._match(
            self.early.read(affected_partitions), new_visits_df, "left_anti"
        )
        unmatched_df = joined_df.filter(F.col("is_kept").isNull()).select(
            remaining_df.columns
        )
        self.early.replace_partitions(
            remaining_df.union(unmatched_df), affected_partitions, batch_id
        )

    def result(self) -> DataFrame:
        return self.facts.read().select(
            "treatment_id",
            "appointment_id",
            "patient_id",
            "doctor_id",
            "treatment_type",
            "cost",
            "treatment_month",
        )

    def _mark_kept(self, visits_df: DataFrame) -> DataFrame:
        joined_df = skew_join(
            visits_df, self._patients, ["patient_id"], "left", spread_by=["id"]
        )
        return joined_df.select(
            F.col("id").alias("appointment_id"),
            "patient_id",
            "doctor_id",
            "treatment_month",
            (F.col("is_complete") & F.col("has_patient").isNotNull()).alias("is_kept"),
        )

    @staticmethod
    def _match(treatments: DataFrame, visits: DataFrame, how: str) -> DataFrame:
        return skew_join(
            treatments, visits, ["appointment_id"], how, spread_by=["treatment_id"]
        )
