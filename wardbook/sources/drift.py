"""Detect schema drift in CSV deliveries by inferring column types from their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.numbers import is_number, parse_integer
from wardbook.operators.types import COLUMN_MISSING
from wardbook.sources.csv_files import FILE, Delivery

# Expected column types for each source; "|" separates alternatives.
EXPECTED_TYPES = {
    "patients": {
        "patient_id": "int64",
        "patient_name": "string",
        "dob": "string",
        "gender": "string",
    },
    "appointments": {
        "appointment_id": "int64",
        "patient_id": "float64|int64",
        "doctor_id": "int64",
        "start_time": "string",
        "end_time": "string",
    },
    "treatments": {
        "treatment_id": "int64",
        "appointment_id": "int64",
        "treatment_type": "string",
        "duration_minutes": "float64",
        "cost": "float64",
    },
}
ALL_COLUMNS = tuple(
    dict.fromkeys(name for types in EXPECTED_TYPES.values() for name in types)
)

# Narrowest to widest: each type can hold the values of those before it.
_WIDENING_TYPES = ["int64", "float64", "string"]


def infer_value_types() -> Column:
    """Return a ``types`` struct with the index of the narrowest type for each field in a record."""
    return F.struct(
        [_infer_narrowest_type(F.col(n)).alias(n) for n in ALL_COLUMNS]
    ).alias("types")


def detect_schema_drift(
    delivery: Delivery, typed_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per missing column or type mismatch in each file that has records.

    A column's inferred type is the narrowest that holds all its values; int64 is not nullable.
    Pass ``typed_df`` to reuse a DataFrame that already has each record's file columns and the
    output of :func:`infer_value_types`.
    """
    if typed_df is None:
        typed_df = delivery.records(ALL_COLUMNS).select(*FILE, infer_value_types())
    profiles = typed_df.groupBy(*FILE).agg(
        *(F.max(f"types.{n}").alias(n) for n in ALL_COLUMNS)
    )
    headers = delivery.files.groupBy(*FILE).agg(F.min("header").alias("header"))
    type_checks = [
        F.struct(
            F.lit(source_name).alias("agreed_for"),
            F.lit(name).alias("column_name"),
            F.lit(expected).alias("expected_type"),
            F.col(name).alias("type_index"),
        )
        for source_name, types in EXPECTED_TYPES.items()
        for name, expected in types.items()
    ]
    checks_df = profiles.join(headers, list(FILE)).select(
        "*", F.inline(F.array(type_checks))
    )
    in_header = F.array_contains("header", F.col("column_name"))
    actual = F.when(in_header, F.get(F.lit(_WIDENING_TYPES), "type_index")).otherwise(
        COLUMN_MISSING
    )
    return (
        checks_df.filter(F.col("agreed_for") == F.col("source_name"))
        .select(*FILE, "column_name", "expected_type", actual.alias("actual_type"))
        .filter(
            ~F.array_contains(F.split("expected_type", r"\|"), F.col("actual_type"))
        )
    )


def _infer_narrowest_type(text: Column) -> Column:
    return (
        F.when(parse_integer(text).isNotNull(), _WIDENING_TYPES.index("int64"))
        .when(text.isNull() | is_number(text), _WIDENING_TYPES.index("float64"))
        .otherwise(_WIDENING_TYPES.index("string"))
    )
