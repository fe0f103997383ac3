"""Helpers for building small test DataFrames and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.schemas import SOURCES, WAREHOUSE_TABLES, SourceSpec
from wardbook.scratch import materialize
from wardbook.sources.extract import Sources

TABLES = (
    "csv_lines",
    "partner_appointments",
    *(s.name for s in (*SOURCES, *WAREHOUSE_TABLES)),
)
BOOKINGS_SCHEMA = "appointment_id long, doctor_id long, start_time timestamp_ntz, end_time timestamp_ntz"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Materialize ``rows`` so that Spark has size statistics, as it would for real input."""
    return materialize(spark.createDataFrame(list(rows), ddl).coalesce(2), "test")


def source(
    spark: SparkSession, spec: SourceSpec, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a raw source DataFrame, assigning line numbers from 1 in the order of ``rows``."""
    return table(
        spark, spec.ddl, ((line_no, *row) for line_no, row in enumerate(rows, 1))
    )


def sources(
    spark: SparkSession, patients=(), appointments=(), treatments=()
) -> Sources:
    tables = zip(SOURCES, (patients, appointments, treatments))
    return Sources(*(source(spark, spec, rows) for spec, rows in tables))


def timestamp_at(hour: float | None) -> datetime | None:
    return None if hour is None else datetime(2026, 1, 5) + timedelta(hours=hour)


def deliver(directory: Path, files: dict[str, str]) -> str:
    """Write ``files`` (relative path to text) under ``directory``, preserving line endings."""
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def evaluate(
    spark: SparkSession, column_fn, values: Sequence, data_type: str = "string"
) -> list:
    """Apply a Column-to-Column function to ``values`` and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
    result: Column = column_fn(F.col("value"))
    return [row[1] for row in sorted(df.select("n", result).collect())]


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    return sort_rows(df.collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        null_safe_keys = [(value is not None, value) for value in row]
        return [
            (True, 0) if isinstance(key[1], float) else key for key in null_safe_keys
        ] + null_safe_keys

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal, ignoring row order and floating-point rounding."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} expected"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the schema and rows of ``sql`` run on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        types = [str(data_type).lower() for data_type in expected.types]
        expected_dtypes = [
            (name, _SPARK_TYPES.get(t, t)) for name, t in zip(expected.columns, types)
        ]
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(df.collect(), expected.fetchall())


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented ``df`` and a function reporting how many times it has been scanned."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()

    def count_row(row):
        rows_read.add(1)
        return row

    return df.rdd.map(count_row).toDF(df.schema), lambda: rows_read.value / row_count


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
