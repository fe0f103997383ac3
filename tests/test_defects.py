import math

import pytest
from pyspark.sql import functions as F

from tests.support import rows_of
from wardbook.etl.rehearsal import corrupt_appointments
from wardbook.operators import checks
from wardbook.schemas import DIM_APPOINTMENT
from wardbook.warehouse.star import Star

DEFECT_RATES = {
    "id_clash": 0.03,
    "dangling_patient": 1 / 12,
    "null_patient": 0.05,
    "bad_end": 0.05,
}


@pytest.fixture(params=["typical", "awkward"])
def star(request, spark, data_root, awkward_dir) -> Star:
    data_dir = f"{data_root}/sf0.01" if request.param == "typical" else awkward_dir
    return Star.from_parquet(spark, data_dir)


def test_flags_match_injected_defects_at_expected_rates(star):
    originals_by_id = {row.appointment_id: row for row in star.appointments.collect()}
    patient_ids = {row.patient_id for row in star.patients.collect()}
    rows = corrupt_appointments(star.unique(DIM_APPOINTMENT), star.patients).collect()
    assert sorted(row.source_id for row in rows) == sorted(originals_by_id)
    for row in rows:
        original = originals_by_id[row.source_id]
        assert row.appointment_id in (
            range(1, 201) if row.id_clash else [row.source_id]
        )
        if row.dangling_patient and not row.null_patient:
            assert row.patient_id not in patient_ids | {None}
        else:
            assert row.patient_id == (None if row.null_patient else original.patient_id)
        formatted_end_time = original.end_time and original.end_time.isoformat(
            " ", "microseconds"
        )
        assert row.end_time == (
            "invalid_timestamp" if row.bad_end else formatted_end_time
        )
    for flags in [*zip(DEFECT_RATES), ("null_patient", "bad_end")]:
        rate = math.prod(DEFECT_RATES[flag] for flag in flags)
        count = sum(all(row[flag] for flag in flags) for row in rows)
        assert (
            abs(count - rate * len(rows))
            <= 4 * math.sqrt(len(rows) * rate * (1 - rate)) + 1
        )


def test_defects_depend_on_seed_but_not_partitioning(star):
    clean_df = star.unique(DIM_APPOINTMENT)
    rows = rows_of(corrupt_appointments(clean_df, star.patients))
    assert rows_of(corrupt_appointments(clean_df.repartition(5), star.patients)) == rows
    assert rows_of(corrupt_appointments(clean_df, star.patients, seed=1)) != rows


def test_quality_checks_detect_exactly_the_injected_defects(star):
    clean_df = star.unique(DIM_APPOINTMENT).join(
        star.patients, "patient_id", "left_semi"
    )
    corrupted_df = corrupt_appointments(clean_df, star.patients)
    injected_counts = corrupted_df.select(
        F.count_if("null_patient"),
        F.count_if(F.col("dangling_patient") & ~F.col("null_patient")),
        F.count_if("bad_end"),
    )
    assert injected_counts.first() == (
        checks.check_nulls(corrupted_df.select("patient_id")).first().null_count,
        checks.check_orphans(
            corrupted_df, "patient_id", star.patients, order="source_id"
        ).first()[0],
        checks.check_invalid_literals(
            corrupted_df, "end_time", "invalid_timestamp"
        ).first()[0],
    )
    assert (
        checks.check_duplicates(corrupted_df, "appointment_id")
        .first()
        .duplicate_row_count
        > 0
    )
