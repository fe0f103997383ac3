"""Tests for warehouse upserts and type constraints. All test data is synthetic."""

import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import rows_of, settings, sources, table
from wardbook.etl.transform import transform
from wardbook.operators.skew import estimate_size_bytes
from wardbook.operators.upsert import merge
from wardbook.schemas import (
    DIM_PATIENT,
    FACT_TREATMENT,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    Field,
    TableSpec,
)
from wardbook.warehouse import constraints
from wardbook.warehouse.star import Star
from wardbook.warehouse.store import Warehouse

MONDAY = datetime(2027, 1, 4)
TUESDAY = datetime(2027, 1, 5)
SAMPLE_PATIENT = (1, "Ana", "1990-05-17", "F")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path)).create()


def extract(spark, month: int = 1, patient=SAMPLE_PATIENT, cost: float = 2.675):
    """Build transformed tables for one patient with two visits, the first in ``month``."""
    days = [f"2026-{month:02}-05", "2026-06-05"]
    visits = [(n, 1, 7, f"{day} 09:00", f"{day} 09:30") for n, day in enumerate(days)]
    treatments = [(100, 0, "Checkup", 30.0, cost), (101, 1, "Checkup", 30.0, 1.0)]
    return transform(sources(spark, [patient], visits, treatments)).tables


def collect_star_tables(warehouse: Warehouse) -> list:
    return [rows_of(warehouse.read(spec)) for spec in STAR_TABLES]


def test_create_drops_existing_rows_and_applies_schemas(spark, warehouse):
    warehouse.upsert(DIM_PATIENT, spark.range(2).toDF("patient_id"), MONDAY)
    warehouse.create().star().create_views()
    for spec in WAREHOUSE_TABLES:
        assert spark.table(spec.name).dtypes == [
            (f.name, f.data_type) for f in spec.fields
        ]
        assert spark.table(spec.name).isEmpty()


def test_upsert_writes_nulls_and_preserves_loaded_at_and_unmatched_rows(
    spark, warehouse
):
    schema = "patient_id long, patient_name string"
    warehouse.upsert(DIM_PATIENT, table(spark, schema, [(1, "a"), (2, "b")]), MONDAY)
    warehouse.upsert(DIM_PATIENT, table(spark, schema, [(1, None), (3, "c")]), TUESDAY)
    stored = warehouse.upsert(DIM_PATIENT, table(spark, schema, []), TUESDAY)
    expected = [(1, None, MONDAY), (2, "b", MONDAY), (3, "c", TUESDAY)]
    assert rows_of(stored.drop("dob", "gender")) == expected


@pytest.mark.parametrize("update_columns", [["x", "y"], ["y"], []])
@pytest.mark.parametrize("partition_by", [None, "b"])
def test_batch_upsert_matches_row_by_row_upserts(
    spark, warehouse, update_columns, partition_by
):
    spec = TableSpec(
        "t", ("a", "b"), tuple(Field(n, "int") for n in "abxy"), partition_by
    )
    warehouse.table(spec).reset(spec.ddl)
    rng, expected = random.Random(4), {}
    for min_b in (0, 2):
        rows = [
            (
                n,
                rng.randrange(8),
                min_b + rng.randrange(4),
                *rng.choices([None, 1, 2, 3], k=2),
            )
            for n in range(50)
        ]
        for _, a, b, x, y in rows:
            values = {"x": x, "y": y}
            expected.setdefault((a, b), values).update(
                {c: values[c] for c in update_columns}
            )
        batch = table(spark, f"n int, {spec.ddl}", rows[::-1])
        stored = warehouse.upsert(spec, batch, MONDAY, update_columns, order="n")
    assert rows_of(stored) == [
        (*key, *expected[key].values()) for key in sorted(expected)
    ]


@pytest.mark.parametrize("patients", [20_000, 400_000])
def test_upsert_rewrites_only_affected_key_ranges(spark, warehouse, patients):
    initial_patients = spark.range(0, patients, 2).toDF("patient_id")
    files_before = set(
        warehouse.upsert(DIM_PATIENT, initial_patients, MONDAY).inputFiles()
    )
    batch = table(
        spark, "patient_id long, gender string", [(5000, "X"), (15_001, "new")]
    )
    stored = warehouse.upsert(DIM_PATIENT, batch, TUESDAY)
    assert len(files_before) > 4 and len(files_before - set(stored.inputFiles())) == 1
    written = spark.read.parquet(*set(stored.inputFiles()) - files_before)
    assert written.count() == len(range(4096, 9216, 2)) + 1
    changed = stored.select("patient_id", "gender", "loaded_at").dropna()
    assert rows_of(changed) == [(5000, "X", MONDAY), (15_001, "new", TUESDAY)]
    assert stored.count() == patients // 2 + 1


def test_repeated_upsert_rewrites_only_changed_key_ranges(spark, warehouse):
    schema = "patient_id long, gender string"
    rows = {1: "F", 2: None, 2000: "M", 5000: None, 10_000: "F"}
    initial = warehouse.upsert(DIM_PATIENT, table(spark, schema, rows.items()), MONDAY)
    reloaded = warehouse.upsert(
        DIM_PATIENT, table(spark, schema, rows.items()), TUESDAY
    )
    assert set(reloaded.inputFiles()) == set(initial.inputFiles())

    rows |= {2000: None, 5000: "X", 10_001: "M"}
    updated = warehouse.upsert(DIM_PATIENT, table(spark, schema, rows.items()), TUESDAY)
    assert len(set(updated.inputFiles()) & set(initial.inputFiles())) == 1
    assert rows_of(updated.select("patient_id", "gender")) == sorted(rows.items())


def test_restore_and_create_delete_obsolete_files(spark, warehouse, data_dir, tmp_path):
    for _ in range(2):
        warehouse.restore(Star.from_parquet(spark, data_dir), [DIM_PATIENT])
    assert len(list(tmp_path.rglob("*.parquet"))) == len(
        warehouse.read(DIM_PATIENT).inputFiles()
    )
    warehouse.create()
    assert not list(tmp_path.rglob("*.parquet"))


def test_merge_result_is_independent_of_broadcast_threshold(spark):
    target = table(spark, "id long, x long", [(n, n) for n in range(5000)])
    batch = table(spark, "id long, x long", [(1, None), (-1, 7)])
    expected = rows_of(merge(target, batch, ["id"], ["x"]))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(estimate_size_bytes(batch))}
    ):
        assert rows_of(merge(target, batch, ["id"], ["x"])) == expected


def test_upsert_requires_key_and_update_columns(spark, warehouse):
    with pytest.raises(ValueError, match="gender.*patient_id"):
        warehouse.upsert(DIM_PATIENT, spark.range(1), MONDAY, ["gender"])


def test_decimals_round_from_shortest_repr_and_overflow_is_flagged(spark):
    cases = [
        (2.675, Decimal("2.68"), True),
        (-0.125, Decimal("-0.13"), True),
        (9_999_999_999.994, Decimal("9999999999.99"), True),
        (9_999_999_999.995, None, False),
        (-math.inf, None, False),
        (math.nan, None, True),
        (None, None, True),
    ]
    batch = table(spark, "n int, cost double", enumerate(case[0] for case in cases))
    cost = constraints.cast_to_table_schema(batch, FACT_TREATMENT, MONDAY)["cost"]
    actual = batch.select(
        "n", cost, constraints.is_within_limits(batch, FACT_TREATMENT)
    )
    assert [row[1:] for row in rows_of(actual)] == [case[1:] for case in cases]


def test_conform_rounding_matches_native_cast(spark):
    rng = random.Random(8)
    midpoints = [
        (rng.randrange(10**d) + 0.5) / s for d in range(14) for s in (100, 10_000) * 40
    ]
    adjacent = [
        math.nextafter(mid, direction)
        for mid in midpoints
        for direction in (0, math.inf)
    ]
    numbers = [
        *midpoints,
        *adjacent,
        *(mid * rng.random() for mid in midpoints),
        0.0,
        1e300,
        math.nan,
    ]
    columns = ["duration_minutes", "cost", "cost_zscore"]
    rows = [[sign * number] * 3 for number in numbers for sign in (1, -1)]
    batch = table(spark, ", ".join(f"{name} double" for name in columns), rows)
    native_casts = [
        batch[f.name].try_cast(f.data_type)
        for f in FACT_TREATMENT.fields
        if f.name in columns
    ]
    conformed = constraints.conform(batch, FACT_TREATMENT, MONDAY)
    assert conformed.select(columns).collect() == batch.select(native_casts).collect()
