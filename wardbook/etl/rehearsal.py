"""Inject defects into appointments to verify that the data quality checks catch each type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.times import format_timestamp
from wardbook.operators.defects import Defect, draw, inject_defects, find_unused_ids
from wardbook.schemas import APPOINTMENTS

# Colliding appointment ids are drawn from 1 to this value, inclusive.
NUM_COLLIDING_IDS = 200
_UNKNOWN_PATIENT_ID_RANGE = 1_000_000


def corrupt_appointments(
    appointments: DataFrame, patients: DataFrame, seed: int = 0
) -> DataFrame:
    """Inject id collisions, unknown and null patient ids and invalid end times, flagging each.

    ``appointments`` must have one row per id. The original id is preserved as ``source_id``.
    End times are formatted as strings to match the raw source.
    """
    unused_ids = find_unused_ids(patients, "patient_id", _UNKNOWN_PATIENT_ID_RANGE)
    unknown_patient_id = (
        draw("source_id", "stranger", len(unused_ids), seed) + unused_ids.start
    )
    colliding_id = draw("source_id", "taken_id", NUM_COLLIDING_IDS, seed) + 1
    end_column, invalid_end = APPOINTMENTS.bad_literal
    defects = [
        Defect("id_clash", 0.03, "appointment_id", colliding_id),
        Defect("dangling_patient", 1 / 12, "patient_id", unknown_patient_id),
        Defect("null_patient", 0.05, "patient_id", F.lit(None)),
        Defect("bad_end", 0.05, end_column, F.lit(invalid_end)),
    ]
    clean_df = appointments.select(
        F.col("appointment_id").alias("source_id"),
        "appointment_id",
        "patient_id",
        format_timestamp(F.col("end_time")).alias("end_time"),
    )
    return inject_defects(clean_df, "source_id", defects, seed)
