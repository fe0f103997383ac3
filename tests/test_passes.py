"""Tests for the number of scans needed to load large tables. All records are synthetic."""

from datetime import date, datetime
from unittest.mock import Mock

import pytest

from tests.support import (
    with_read_counter,
    executed_plan,
    sort_rows,
    rows_of,
    sources,
    table,
)
from wardbook.etl.transform import transform
from wardbook.schemas import FACT_TREATMENT
from wardbook.sources import tables
from wardbook.warehouse import constraints, store
from wardbook.warehouse.star import Star
from wardbook.warehouse.store import Warehouse

pytestmark = pytest.mark.usefixtures("nothing_is_small")

MONDAY = datetime(2027, 1, 4)
TUESDAY = datetime(2027, 1, 5)
JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))
FACTS_SCHEMA = "treatment_id long, treatment_month date, treatment_type string"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"{tmp_path}/warehouse").create()


def make_single_visit_sources(spark, *costs: float, gender: str = "F"):
    visit = (1, 1, 7, "2026-01-05 09:00", "2026-01-05 09:30")
    treatment_rows = [(n, 1, "Checkup", 30.0, cost) for n, cost in enumerate(costs)]
    return sources(spark, [(1, "Ana", "1990-05-17", gender)], [visit], treatment_rows)


def test_upsert_plans_write_from_single_key_comparison(spark, warehouse):
    warehouse.upsert(
        FACT_TREATMENT, table(spark, FACTS_SCHEMA, [(1, JANUARY, "old")]), MONDAY
    )
    batch, get_scan_count = with_read_counter(
        table(spark, FACTS_SCHEMA, [(1, JANUARY, "new"), (2, JANUARY, "new")])
    )
    warehouse.upsert(FACT_TREATMENT, batch, TUESDAY)
    # One scan each for the batch's month partitions, keys, matched rows and unmatched rows.
    assert get_scan_count() == 4
    warehouse.upsert(FACT_TREATMENT, batch, TUESDAY)
    # The rerun adds one scan each for the month partitions, keys and checksum.
    assert get_scan_count() == 4 + 3


def test_upsert_skips_checksum_when_target_partition_has_extra_keys(
    spark, warehouse, monkeypatch
):
    rows = [(1, JANUARY, "a"), (2, JANUARY, "b")]
    files = warehouse.upsert(
        FACT_TREATMENT, table(spark, FACTS_SCHEMA, rows), MONDAY
    ).inputFiles()
    monkeypatch.setattr(store, "checksum", checksum_spy := Mock(wraps=store.checksum))
    result = warehouse.upsert(
        FACT_TREATMENT, table(spark, FACTS_SCHEMA, rows[:1]), TUESDAY
    )
    assert result.inputFiles() == files and not checksum_spy.called


@pytest.mark.parametrize("rows_per_file", [1, 2, 1000])
def test_upsert_handles_nulls_and_duplicates_at_any_file_size(
    spark, warehouse, monkeypatch, rows_per_file
):
    def upsert(rows):
        stored = warehouse.upsert(
            FACT_TREATMENT, table(spark, FACTS_SCHEMA, rows), TUESDAY
        )
        return rows_of(stored.select(*FACT_TREATMENT.key, "treatment_type"))

    monkeypatch.setattr(tables, "MIN_ROWS_PER_FILE", rows_per_file)
    unchanged = [
        (None, JANUARY, "a"),
        (2, None, "b"),
        *((n, FEBRUARY, None) for n in range(3, 9)),
    ]
    snapshot = table(
        spark, FACTS_SCHEMA, [*unchanged, (1, JANUARY, "old"), (1, JANUARY, "old")]
    )
    warehouse.restore(Star.of(fact_treatment=snapshot), [FACT_TREATMENT])
    batch = [
        (1, JANUARY, None),
        (None, FEBRUARY, ""),
        *((n, MARCH, "c") for n in range(6)),
    ]
    assert upsert(batch) == sort_rows(unchanged + batch)
    assert upsert(batch[:1] * 2) == upsert([]) == sort_rows(unchanged + batch)


def test_key_and_length_constraints_are_checked_in_one_scan(spark):
    rows = [
        (1, JANUARY, "x" * 51),
        (1, JANUARY, None),
        (None, None, "x" * 51),
        (None, None, ""),
    ]
    result = constraints.violations(table(spark, FACTS_SCHEMA, rows), FACT_TREATMENT)
    assert executed_plan(result).count("FileScan") == 1
    violated = [
        "treatment_id_not_null",
        "treatment_month_not_null",
        "treatment_type_length",
    ]
    assert dict(result.collect()) == dict.fromkeys(["unique_id", *violated], 2)
    empty_input_result = constraints.violations(
        table(spark, FACTS_SCHEMA, []), FACT_TREATMENT
    )
    assert dict(empty_input_result.collect()) == dict.fromkeys(
        ["unique_id", *violated], 0
    )
