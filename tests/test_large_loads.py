"""Tests for the code paths used to load large tables. All records are synthetic."""

from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import executed_plan, sort_rows, rows_of, source, sources, table
from wardbook.analytics import audit
from wardbook.etl import cleaning
from wardbook.etl.transform import transform
from wardbook.operators import rows as row_operators
from wardbook.operators.checks import TableCheckResults, run_table_checks
from wardbook.schemas import DIM_APPOINTMENT, DIM_PATIENT, FACT_TREATMENT, TREATMENTS
from wardbook.sources.tables import MIN_ROWS_PER_FILE
from wardbook.warehouse import constraints, store
from wardbook.warehouse.star import Star
from wardbook.warehouse.store import Warehouse

pytestmark = pytest.mark.usefixtures("nothing_is_small")

MONDAY = datetime(2027, 1, 4)
TUESDAY = datetime(2027, 1, 5)
PATIENTS_SCHEMA = "patient_id long, patient_name string, gender string"
IDS = [*range(-500, 500), 7, 7, -3, None, None]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"{tmp_path}/warehouse").create()


def treatments(spark):
    return source(spark, TREATMENTS, [(key, 1, "Checkup", 30.0, 1.0) for key in IDS])


def make_single_visit_sources(spark, *costs: float):
    visit = (1, 1, 7, "2026-01-05 09:00", "2026-01-05 09:30")
    treatment_rows = [(n, 1, "Checkup", 30.0, cost) for n, cost in enumerate(costs)]
    return sources(spark, [(1, "Ana", "1990-05-17", "F")], [visit], treatment_rows)


def test_cleaning_does_not_shuffle_rows_with_unique_ids(spark):
    raw_df = treatments(spark)
    unique_rows = raw_df.filter(~F.col("treatment_id").isin(-3, 7)).collect()
    assert cleaning.clean_treatments(raw_df).collect()[3:] == unique_rows


@pytest.mark.parametrize("bits", [1, 7, 25])
def test_deduplication_keeps_first_record_regardless_of_bitmap_size(
    spark, monkeypatch, bits
):
    monkeypatch.setattr(row_operators, "_BITMAP_BITS", bits)
    cleaned = cleaning.clean_treatments(treatments(spark)).select(
        "treatment_id", "line_no"
    )
    assert rows_of(cleaned) == sort_rows((key, IDS.index(key) + 1) for key in set(IDS))


def test_inserts_skip_shuffle_when_tasks_meet_min_rows_per_file(spark, warehouse):
    rows_per_task = MIN_ROWS_PER_FILE + 1000
    month = (
        F.when(F.col("id") % 100 == 0, "2026-01-01")
        .otherwise("2026-02-01")
        .cast("date")
    )
    batch = (
        spark.range(0, 2 * rows_per_task, 1, 2)
        .select("id", month)
        .toDF(*FACT_TREATMENT.key)
    )
    batch = batch.withColumn("cost", F.lit(1.0))
    stored = warehouse.upsert(FACT_TREATMENT, batch, MONDAY).withColumn(
        "file", F.input_file_name()
    )
    by_file = stored.groupBy("file", F.month("treatment_month"))
    id_ranges = by_file.agg(F.min("treatment_id"), F.max("treatment_id")).drop("file")
    unshuffled_ranges = [
        (2, 1, rows_per_task - 1),
        (2, rows_per_task + 1, 2 * rows_per_task - 1),
    ]
    assert rows_of(id_ranges) == [(1, 0, 2 * rows_per_task - 100), *unshuffled_ranges]
    assert stored.count() == 2 * rows_per_task


def test_audit_summary_shuffles_once_per_key_column_and_matches_individual_checks(
    spark,
):
    visits_schema = (
        "appointment_id long, patient_id long, doctor_id long, duration_minutes int"
    )
    facts_schema = (
        "treatment_id long, appointment_id long, duration_minutes int, cost int"
    )
    star = Star.of(
        dim_patient=table(spark, "patient_id long", [(1,), (1,), (None,), (None,)]),
        dim_doctor=table(spark, "doctor_id long", [(7,)]),
        dim_appointment=table(
            spark, visits_schema, [(1, 1, 7, -1), (1, 2, 8, 0), (2, None, 7, None)]
        ),
        fact_treatment=table(
            spark, facts_schema, [(1, 1, -1, -1), (1, 3, 1, -2), (2, None, 0, None)]
        ),
    )
    plan = executed_plan(audit.summary(star))
    assert plan.count("Exchange hashpartitioning") == 4 and "Join" not in plan
    expected = {
        check: audit.count_failures(star, check).first()[0] for check in audit.CHECKS
    }
    assert dict(audit.summary(star).collect()) == expected and all(expected.values())


def test_restore_shuffles_only_duplicate_rows(spark, warehouse):
    rows_per_task = MIN_ROWS_PER_FILE + 1000
    first_id = 1 << 30
    index = F.col("id")
    key = F.when(index < 2, None).when(index < 5, first_id).otherwise(first_id + index)
    snapshot = spark.range(0, 2 * rows_per_task, 1, 2).select(key.alias("patient_id"))
    stored = warehouse.restore(Star.of(dim_patient=snapshot), [DIM_PATIENT]).read(
        DIM_PATIENT
    )
    rows_per_file = (
        stored.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert rows_of(rows_per_file.select("count")) == [
        (1,),
        (1,),
        (rows_per_task - 5,),
        (rows_per_task,),
    ]
    assert rows_of(stored.select("patient_id")) == rows_of(snapshot.distinct())


def test_upsert_shuffles_only_rows_with_matching_keys(spark, warehouse):
    batch_size = MIN_ROWS_PER_FILE + 1000
    first_id = 1 << 30

    def upsert_batch(start_id: int, name: str, loaded_at: datetime):
        batch = spark.range(start_id, start_id + batch_size, 1, 1).toDF("patient_id")
        return warehouse.upsert(
            DIM_PATIENT, batch.withColumn("patient_name", F.lit(name)), loaded_at
        )

    upsert_batch(first_id, "old", MONDAY)
    stored = upsert_batch(first_id + batch_size - 3, "new", TUESDAY).withColumn(
        "file", F.input_file_name()
    )
    file_stats = stored.groupBy("file").agg(
        F.min("patient_name"), F.max("loaded_at"), F.count("*")
    )
    expected = [
        ("new", MONDAY, 3),
        ("new", TUESDAY, batch_size - 3),
        ("old", MONDAY, batch_size - 3),
    ]
    assert rows_of(file_stats.drop("file")) == expected


def test_upsert_skips_row_comparison_for_unchanged_partition(
    spark, warehouse, monkeypatch
):
    batch = table(spark, PATIENTS_SCHEMA, [(1, "a", None), (2, None, "b")])
    files = warehouse.upsert(DIM_PATIENT, batch, MONDAY).inputFiles()
    monkeypatch.setattr(
        store, "changed_rows", changed_rows_spy := Mock(wraps=store.changed_rows)
    )
    assert warehouse.upsert(DIM_PATIENT, batch, TUESDAY).inputFiles() == files
    assert not changed_rows_spy.called


@pytest.mark.parametrize(
    "moved", [[(1, None, "b"), (2, "a", None)], [(1, None, "a"), (2, None, "b")]]
)
def test_upsert_detects_values_moved_between_rows_or_columns(spark, warehouse, moved):
    warehouse.upsert(
        DIM_PATIENT,
        table(spark, PATIENTS_SCHEMA, [(1, "a", None), (2, None, "b")]),
        MONDAY,
    )
    stored = warehouse.upsert(
        DIM_PATIENT, table(spark, PATIENTS_SCHEMA, moved), TUESDAY
    )
    assert rows_of(stored.select("patient_id", "patient_name", "gender")) == moved


def test_only_foreign_keys_with_orphans_are_counted_by_id(spark, monkeypatch):
    visits = [(1, 1, 7), (2, None, 8), (2, 64, 8)]
    batch = table(spark, "appointment_id long, patient_id long, doctor_id long", visits)
    parents = {
        "patient_id": table(spark, "patient_id int", [(1,), (1,), (64,)]),
        "doctor_id": table(spark, "doctor_id long", [(7,), (72,), (None,)]),
    }
    monkeypatch.setattr(
        constraints, "violations", violations_spy := Mock(wraps=constraints.violations)
    )
    expected = {"unique_id": 1, "patient_id_not_null": 1, "doctor_id_reference": 2}
    assert (
        constraints.count_constraint_violations(batch, DIM_APPOINTMENT, parents)
        == expected
    )
    assert list(violations_spy.call_args.args[2]) == ["doctor_id"]


@pytest.mark.parametrize("bits", [1, 25])
def test_table_check_results_are_independent_of_bitmap_size(spark, monkeypatch, bits):
    monkeypatch.setattr(row_operators, "_BITMAP_BITS", bits)
    child_rows = enumerate([501, 7, None, 500, 501, 0, -501])
    child_df = table(spark, "line_no long, treatment_id int", child_rows)
    conditions = {"negative": F.col("treatment_id") < 0}
    result = run_table_checks(treatments(spark), "treatment_id", conditions, child_df)
    assert result == TableCheckResults(
        len(IDS), {"negative": 501}, 7, 2, 4, [501, 500, -501]
    )
