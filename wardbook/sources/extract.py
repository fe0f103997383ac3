"""Read the three raw sources into their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.numbers import parse_key, parse_number
from wardbook.operators.types import COLUMN_MISSING
from wardbook.schemas import LINE_NO, SOURCES, SourceSpec
from wardbook.scratch import materialize
from wardbook.sources.csv_files import FILE, Delivery
from wardbook.sources.drift import ALL_COLUMNS, detect_schema_drift, infer_value_types
from wardbook.sources.file_order import number_rows, with_split


class Sources(NamedTuple):
    """The three source DataFrames at any stage of cleaning."""

    patients: DataFrame
    appointments: DataFrame
    treatments: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.patients.sparkSession

    def with_specs(self) -> Iterator[tuple[SourceSpec, DataFrame]]:
        return zip(SOURCES, self)

    def by_name(self) -> dict[str, DataFrame]:
        return self._asdict()


class TypeMismatch(NamedTuple):
    source_name: str
    column_name: str
    expected_type: str
    actual_type: str


class Extract(NamedTuple):
    """Raw sources cast to their declared types, plus any schema mismatches and malformed records."""

    sources: Sources
    mismatches: tuple[TypeMismatch, ...] = ()
    broken_records: DataFrame | None = None


def read_source(spark: SparkSession, data_dir: str, spec: SourceSpec) -> DataFrame:
    """Read a source from ``<data_dir>/<name>.parquet``, which must have the declared types."""
    return spark.read.schema(spec.ddl).parquet(f"{data_dir}/{spec.name}.parquet")


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources(*(read_source(spark, data_dir, spec) for spec in SOURCES))


def extract_parquet(spark: SparkSession, data_dir: str) -> Extract:
    """Read the sources and conform them to their schemas, recording missing or mistyped columns.

    If a source has no ``line_no`` column, one is generated in file and row order.
    """
    source_dfs, mismatches = [], []
    for spec in SOURCES:
        df = spark.read.parquet(f"{data_dir}/{spec.name}.parquet")
        if LINE_NO not in df.columns:
            df = number_rows(with_split(df, *set(spec.columns) & set(df.columns)))
        actual_types = dict(df.dtypes)
        for name, expected in {LINE_NO: "bigint", **spec.columns}.items():
            actual = actual_types.get(name, COLUMN_MISSING)
            if actual != expected:
                mismatches.append(TypeMismatch(spec.name, name, expected, actual))
                text = (F.col(name) if name in actual_types else F.lit(None)).cast(
                    "string"
                )
                df = df.withColumn(name, parse_source_value(text, expected))
        source_dfs.append(df.select(LINE_NO, *spec.columns))
    return Extract(Sources(*source_dfs), tuple(mismatches))


def extract_csv(delivery: Delivery) -> Extract:
    """Parse a delivery into typed sources, materialized so that the CSV is parsed only once."""
    types = {
        name: data_type for spec in SOURCES for name, data_type in spec.columns.items()
    }
    values = (
        parse_source_value(F.col(name), types[name]).alias(name) for name in ALL_COLUMNS
    )
    typed_df = delivery.records(ALL_COLUMNS).select(
        LINE_NO, *FILE, *values, infer_value_types()
    )
    records = materialize(typed_df, "records")
    # Safe to collect: at most one row per expected column and drift type, regardless of file count.
    drift = (
        detect_schema_drift(delivery, records)
        .select(*TypeMismatch._fields)
        .distinct()
        .collect()
    )
    source_dfs = (
        records.filter(F.col("source_name") == spec.name).select(LINE_NO, *spec.columns)
        for spec in SOURCES
    )
    return Extract(
        Sources(*source_dfs),
        tuple(sorted(map(TypeMismatch._make, drift))),
        delivery.broken,
    )


def union_with_line_offset(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Union two DataFrames of one source, offsetting ``line_no`` so ``second_df`` sorts last."""
    offset = first_df.agg(F.max(LINE_NO)).first()[0] or 0
    low, high = (
        bound or 0 for bound in second_df.agg(F.min(LINE_NO), F.max(LINE_NO)).first()
    )
    line_no = F.col(LINE_NO).cast("decimal(19,0)") - low + offset + 1
    fits_long = high - low + offset + 1 < 2**63
    return first_df.unionByName(
        second_df.withColumn(LINE_NO, line_no.cast("long") if fits_long else line_no)
    )


def parse_source_value(text: Column, data_type: str) -> Column:
    """Parse a string column as ``data_type``. Non-integer IDs and invalid numbers become null."""
    if data_type == "bigint":
        return parse_key(text)
    return parse_number(text) if data_type == "double" else text
