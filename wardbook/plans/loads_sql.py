"""DuckDB SQL equivalents of the plans in :mod:`wardbook.plans.loads`."""

from collections.abc import Sequence

from wardbook.plans.analytics_sql import TOTAL_COST_PER_PATIENT
from wardbook.plans.audits_sql import AUDIT_SUMMARY
from wardbook.plans.cleaning_sql import (
    CLEANING_CTES,
    with_cleaning_ctes,
    cost_zscore_sql,
)
from wardbook.plans.quality_sql import overflows_sql, stored, union
from wardbook.schemas import (
    DIM_APPOINTMENT,
    DIM_DOCTOR,
    DIM_PATIENT,
    FACT_TREATMENT,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    TableSpec,
)

RUN_TIME = "TIMESTAMP '2027-01-04 02:00'"

# Warehouse state before the load.
STORED_TABLE_CTES = """
stored_dim_patient AS (SELECT DISTINCT * FROM dim_patient),
stored_dim_doctor AS (SELECT DISTINCT * FROM dim_doctor),
stored_dim_appointment AS (SELECT DISTINCT *, false AS overlaps_previous FROM dim_appointment),
stored_fact_treatment AS (
    SELECT DISTINCT *, false AS is_cost_outlier, NULL::DECIMAL(10, 4) AS cost_zscore
    FROM fact_treatment),
stored_etl_audit_log AS (SELECT * FROM etl_audit_log)"""

# Each table's batch cast to the target types, with `unfit` flagging constraint violations.
BATCH_CTES = f"""
batch_dim_patient AS (
    SELECT *, patient_id IS NULL OR length(patient_name) > 255 OR length(gender) > 10 AS unfit
    FROM kept_patients),
batch_dim_doctor AS (
    SELECT DISTINCT doctor_id, false AS unfit FROM kept_appointments WHERE doctor_id IS NOT NULL),
batch_dim_appointment AS (
    SELECT * REPLACE ({stored("a.duration_minutes", "DECIMAL(10, 2)")} AS duration_minutes),
           appointment_id IS NULL OR doctor_id IS NULL
           OR {overflows_sql("a.duration_minutes", "DECIMAL(10, 2)")} AS unfit
    FROM kept_appointments a),
batch_fact_treatment AS (
    SELECT t.* REPLACE ({stored("t.duration_minutes", "DECIMAL(10, 2)")} AS duration_minutes,
                        {stored("t.cost", "DECIMAL(12, 2)")} AS cost,
                        {stored("t.cost_zscore", "DECIMAL(10, 4)")} AS cost_zscore),
           date_trunc('month', start_time)::DATE AS treatment_month,
           treatment_id IS NULL OR coalesce(length(treatment_type) > 50, false)
           OR {overflows_sql("t.duration_minutes", "DECIMAL(10, 2)")}
           OR {overflows_sql("t.cost", "DECIMAL(12, 2)")} AS unfit
    FROM {cost_zscore_sql("kept_treatments")} t JOIN kept_appointments USING (appointment_id))"""


def _batches_valid_sql(tables: Sequence[TableSpec]) -> str:
    conditions = (
        f"NOT EXISTS (SELECT 1 FROM batch_{table.name} WHERE unfit)" for table in tables
    )
    return " AND ".join(["true", *conditions])


def _load_ctes_sql(table: TableSpec, accept_condition: str) -> str:
    join_key = ", ".join(table.key)
    projection = ", ".join(
        (
            f"coalesce(s.loaded_at, {RUN_TIME}) AS loaded_at"
            if name == "loaded_at"
            else f"b.{name}"
        )
        for name in table.columns
    )
    return f"""
accepted_{table.name} AS (SELECT * FROM batch_{table.name} WHERE {accept_condition}),
loaded_{table.name} AS (
    SELECT {projection} FROM accepted_{table.name} b LEFT JOIN stored_{table.name} s USING ({join_key})
    UNION ALL
    SELECT {", ".join(table.columns)}
    FROM stored_{table.name} ANTI JOIN accepted_{table.name} USING ({join_key}))"""


# The four tables after loading in dependency order, stopping at the first rejected batch.
LOADED_TABLE_CTES = ",".join(
    _load_ctes_sql(table, _batches_valid_sql(STAR_TABLES[: index + 1]))
    for index, table in enumerate(STAR_TABLES)
)
LOAD_SUCCEEDS = _batches_valid_sql(STAR_TABLES)
_PRE_LOAD_CTES = f"WITH {CLEANING_CTES}, {STORED_TABLE_CTES}, {BATCH_CTES}"
POST_LOAD_CTES = f"{_PRE_LOAD_CTES}, {LOADED_TABLE_CTES}"


def with_warehouse_state(state: str, query: str) -> str:
    """Wrap ``query`` to read the ``stored`` (pre-load) or ``loaded`` (post-load) warehouse state."""
    table_ctes = ", ".join(
        f"{t.name} AS (SELECT * FROM {state}_{t.name})" for t in STAR_TABLES
    )
    return f"(WITH {table_ctes} SELECT * FROM ({query}))"


def _single_table_load_sql(table: TableSpec) -> str:
    return f"{_PRE_LOAD_CTES}, {_load_ctes_sql(table, _batches_valid_sql([table]))} SELECT * FROM loaded_{table.name}"


LOAD_DIM_PATIENT = _single_table_load_sql(DIM_PATIENT)
LOAD_DIM_DOCTOR = _single_table_load_sql(DIM_DOCTOR)
LOAD_DIM_APPOINTMENT = _single_table_load_sql(DIM_APPOINTMENT)
LOAD_FACT_TREATMENT = _single_table_load_sql(FACT_TREATMENT)
DATABASE_UPSERT = LOAD_DIM_PATIENT

LOAD_REPORTS = union(
    f"""
    SELECT '{table.name}' AS table_name,
           CASE WHEN NOT ({_batches_valid_sql(STAR_TABLES[:index])}) THEN 'skipped'
                WHEN {_batches_valid_sql([table])} THEN 'loaded' ELSE 'refused' END AS status,
           count(*) AS rows_upserted, count(*) - count(s.loaded_at) AS rows_inserted,
           (SELECT count(*) FROM loaded_{table.name}) AS rows_stored
    FROM accepted_{table.name} LEFT JOIN stored_{table.name} s USING ({", ".join(table.key)})"""
    for index, table in enumerate(STAR_TABLES)
)
LOAD_WAREHOUSE = f"{POST_LOAD_CTES} SELECT * FROM ({LOAD_REPORTS})"

LOAD_THEN_AUDIT = f"""{POST_LOAD_CTES}
SELECT * FROM {with_warehouse_state("stored", AUDIT_SUMMARY)} AS earlier(check_name, failing_before)
JOIN {with_warehouse_state("loaded", AUDIT_SUMMARY)} AS later(check_name, failing_after) USING (check_name)"""

LOAD_THEN_TOTAL_COST = f"{POST_LOAD_CTES} SELECT * FROM {with_warehouse_state('loaded', TOTAL_COST_PER_PATIENT)}"

_COMPARED_COLUMNS = {
    "dim_patient": ["patient_name", "dob", "gender"],
    "dim_doctor": ["doctor_id"],
    "dim_appointment": [
        "patient_id",
        "doctor_id",
        "start_time",
        "end_time",
        "duration_minutes",
    ],
    "fact_treatment": ["appointment_id", "duration_minutes", "cost"],
}


def _change_preview_sql(table: TableSpec) -> str:
    is_unchanged = " AND ".join(
        f"b.{name} = s.{name}" for name in _COMPARED_COLUMNS[table.name]
    )
    if "treatment_type" in table.columns:
        is_unchanged += " AND b.treatment_type IS NOT DISTINCT FROM s.treatment_type"
    return f"""
    SELECT '{table.name}' AS table_name, count(*) - count(s.loaded_at) AS new_rows,
           count(s.loaded_at) FILTER (unfit IS NOT NULL AND ({is_unchanged}) IS NOT TRUE) AS changed_rows,
           count(*) FILTER ({is_unchanged}) AS unchanged_rows, count(*) - count(unfit) AS stored_only_rows
    FROM batch_{table.name} b FULL JOIN stored_{table.name} s USING ({", ".join(table.key)})"""


LOAD_CHANGE_PREVIEW = (
    f"{_PRE_LOAD_CTES} SELECT * FROM ({union(map(_change_preview_sql, STAR_TABLES))})"
)

_COLUMN_PROFILES = union(
    f"""SELECT '{table.name}' AS table_name, '{field.name}' AS column_name,
               '{field.data_type}' AS data_type, count(*) AS row_count,
               count(*) - count(s.{field.name}) AS null_count FROM stored_{table.name} s"""
    for table in WAREHOUSE_TABLES
    for field in table.fields
)
WAREHOUSE_REBUILD = f"WITH {STORED_TABLE_CTES} SELECT * FROM ({_COLUMN_PROFILES})"

UPSERT_ROWS = f"""
SELECT patient_id, if(b.line_no IS NULL, s.patient_name, b.patient_name) AS patient_name, s.dob,
       if(b.line_no IS NULL, s.gender, b.gender) AS gender,
       coalesce(loaded_at, {RUN_TIME}) AS loaded_at
FROM (SELECT DISTINCT * FROM dim_patient) s
FULL JOIN (SELECT DISTINCT ON (patient_id) * FROM patients ORDER BY line_no DESC) b
    USING (patient_id)"""

UPSERT_COLUMNS = with_cleaning_ctes(f"""
SELECT appointment_id, t.patient_id, coalesce(latest.doctor_id, t.doctor_id) AS doctor_id,
       t.start_time, t.end_time, loaded_at
FROM (SELECT * EXCLUDE (duration_minutes) FROM dim_appointment
      UNION
      SELECT appointment_id, patient_id, doctor_id, start_time, end_time, {RUN_TIME}
      FROM first_appointments ANTI JOIN dim_appointment USING (appointment_id)) t
LEFT JOIN (SELECT DISTINCT ON (appointment_id) * FROM appointments ORDER BY line_no DESC) latest
    USING (appointment_id)""")

INSERT_IF_ABSENT = with_cleaning_ctes(f"""
SELECT * FROM dim_patient
UNION
SELECT raw.patient_id, raw.patient_name, parsed.dob, raw.gender, {RUN_TIME}
FROM patients raw JOIN first_patients parsed USING (line_no)
WHERE raw.patient_id NOT IN (SELECT patient_id FROM dim_patient)""")

FACT_MONTH_RANGE = """
SELECT treatment_month, treatment_type, count(*) AS treatment_count,
       sum(cost)::DECIMAL(22, 2) AS total_cost
FROM fact_treatment WHERE treatment_month BETWEEN '2025-10-01' AND '2025-12-31' GROUP BY ALL"""

PURGE_STALE_FACTS = f"""
WITH {STORED_TABLE_CTES},
dated AS (
    SELECT *, date_trunc('month', start_time)::DATE AS correct_month,
           coalesce(correct_month <> treatment_month, false) AS stale
    FROM stored_fact_treatment LEFT JOIN stored_dim_appointment USING (appointment_id))
SELECT treatment_id, treatment_month, appointment_id, correct_month, cost,
       NOT bool_and(stale) OVER (PARTITION BY treatment_id) AS is_deleted
FROM dated QUALIFY stale"""
