"""Shared helpers for the built-in jobs: default run time, output directory and common inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardbook.etl import cleaning
from wardbook.schemas import APPOINTMENTS, PATIENTS, WAREHOUSE_TABLES, TableSpec
from wardbook.scratch import scratch_path
from wardbook.sources.extract import read_source
from wardbook.warehouse.star import Star
from wardbook.warehouse.store import Warehouse

# Logical start time of a run. Fixed rather than wall-clock time so results are reproducible.
RUN_TIME = datetime(2027, 1, 4, 2, 0)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch_path(spark, "output")


def warehouse_copy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    specs: Sequence[TableSpec] = WAREHOUSE_TABLES,
) -> Warehouse:
    """Return a writable warehouse seeded with deduplicated copies of the tables in ``data_dir``."""
    warehouse = Warehouse(spark, f"{resolve_output_dir(spark, output_dir)}/warehouse")
    return warehouse.restore(Star.from_parquet(spark, data_dir), specs)


def read_valid_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.get_valid_patients(read_source(spark, data_dir, PATIENTS))


def read_valid_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_source(spark, data_dir, APPOINTMENTS)
    return cleaning.get_valid_appointments(raw_df, read_valid_patients(spark, data_dir))


def partner_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(
        spark, data_dir, replace(APPOINTMENTS, name="partner_appointments")
    )
