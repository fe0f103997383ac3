"""Schemas and constraints for the raw sources and the warehouse tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

# Unique position of a raw row within its source. "First" always means the lowest value.
LINE_NO = "line_no"


@dataclass(frozen=True, eq=False)
class SourceSpec:
    """Schema and validation rules for a raw source.

    Cleaning drops rows that are missing a value in any ``required`` column. ``never_null`` lists
    the columns that the upstream system always populates, and ``bad_literal`` pairs a column with
    the sentinel string sent in place of a valid value. A source references its ``parent`` through
    the parent's key column.
    """

    name: str
    key: str
    columns: dict[str, str]
    required: tuple[str, ...]
    never_null: tuple[str, ...]
    bad_literal: tuple[str, str] | None = None
    parent: SourceSpec | None = None

    @property
    def ddl(self) -> str:
        columns = {LINE_NO: "bigint", **self.columns}
        return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


PATIENTS = SourceSpec(
    name="patients",
    key="patient_id",
    columns={
        "patient_id": "bigint",
        "patient_name": "string",
        "dob": "string",
        "gender": "string",
    },
    required=("patient_name", "dob", "gender"),
    never_null=("patient_id",),
    bad_literal=("dob", "invalid_date"),
)
APPOINTMENTS = SourceSpec(
    name="appointments",
    key="appointment_id",
    columns={
        "appointment_id": "bigint",
        "patient_id": "bigint",
        "doctor_id": "bigint",
        "start_time": "string",
        "end_time": "string",
    },
    required=("start_time", "end_time"),
    never_null=("appointment_id", "doctor_id"),
    bad_literal=("end_time", "invalid_timestamp"),
    parent=PATIENTS,
)
TREATMENTS = SourceSpec(
    name="treatments",
    key="treatment_id",
    columns={
        "treatment_id": "bigint",
        "appointment_id": "bigint",
        "treatment_type": "string",
        "duration_minutes": "double",
        "cost": "double",
    },
    required=("duration_minutes", "cost"),
    never_null=("treatment_id",),
    parent=APPOINTMENTS,
)
SOURCES = (PATIENTS, APPOINTMENTS, TREATMENTS)


@dataclass(frozen=True)
class Field:
    """A warehouse column and its constraints. ``references`` is a foreign key's parent table."""

    name: str
    data_type: str
    not_null: bool = False
    max_length: int | None = None
    default: bool | None = None
    references: TableSpec | None = None


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table, partitioned by value on ``partition_by`` or by range on ``range_by``."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    partition_by: str | None = None
    range_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def references(self) -> dict[str, TableSpec]:
        return {
            field.name: field.references for field in self.fields if field.references
        }

    def updatable(self, batch_columns: Collection[str]) -> list[str]:
        """Return the batch columns that an upsert overwrites when the key already exists."""
        immutable = (*self.key, LOADED_AT.name)
        return [
            name
            for name in self.columns
            if name in batch_columns and name not in immutable
        ]


# Timestamp of a key's first insert. Later loads never update it.
LOADED_AT = Field("loaded_at", "timestamp_ntz", not_null=True)

DIM_PATIENT = TableSpec(
    name="dim_patient",
    key=("patient_id",),
    fields=(
        Field("patient_id", "bigint", not_null=True),
        Field("patient_name", "string", max_length=255),
        Field("dob", "date"),
        Field("gender", "string", max_length=10),
        LOADED_AT,
    ),
    range_by="patient_id",
)
DIM_DOCTOR = TableSpec(
    name="dim_doctor",
    key=("doctor_id",),
    fields=(Field("doctor_id", "bigint", not_null=True), LOADED_AT),
)
DIM_APPOINTMENT = TableSpec(
    name="dim_appointment",
    key=("appointment_id",),
    fields=(
        Field("appointment_id", "bigint", not_null=True),
        Field("patient_id", "bigint", not_null=True, references=DIM_PATIENT),
        Field("doctor_id", "bigint", not_null=True, references=DIM_DOCTOR),
        Field("start_time", "timestamp_ntz"),
        Field("end_time", "timestamp_ntz"),
        Field("duration_minutes", "decimal(10,2)"),
        Field("overlaps_previous", "boolean", default=False),
        LOADED_AT,
    ),
    range_by="appointment_id",
)
FACT_TREATMENT = TableSpec(
    name="fact_treatment",
    key=("treatment_id", "treatment_month"),
    fields=(
        Field("treatment_id", "bigint", not_null=True),
        Field("appointment_id", "bigint", not_null=True, references=DIM_APPOINTMENT),
        Field("treatment_type", "string", max_length=50),
        Field("duration_minutes", "decimal(10,2)"),
        Field("cost", "decimal(12,2)"),
        Field("is_cost_outlier", "boolean", default=False),
        Field("cost_zscore", "decimal(10,4)"),
        Field("treatment_month", "date", not_null=True),
        LOADED_AT,
    ),
    partition_by="treatment_month",
)
AUDIT_LOG = TableSpec(
    name="etl_audit_log",
    key=("audit_id",),
    fields=(
        Field("audit_id", "bigint", not_null=True),
        Field("run_started_at", "timestamp_ntz", not_null=True),
        Field("run_finished_at", "timestamp_ntz", not_null=True),
        Field("table_name", "string", not_null=True, max_length=50),
        Field("rows_in", "bigint"),
        Field("rows_out", "bigint"),
        Field("invalid_records", "bigint"),
        Field("check_name", "string", max_length=100),
        Field("logged_at", "timestamp_ntz", not_null=True),
    ),
)

# Dependency order: parent tables come before the tables that reference them.
STAR_TABLES = (DIM_PATIENT, DIM_DOCTOR, DIM_APPOINTMENT, FACT_TREATMENT)
WAREHOUSE_TABLES = (*STAR_TABLES, AUDIT_LOG)
