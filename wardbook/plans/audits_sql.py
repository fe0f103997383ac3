"""DuckDB reference queries for the jobs in :mod:`wardbook.plans.audits`."""

from wardbook.plans.quality_sql import union

_ORPHAN_QUERIES = {
    check: f"SELECT {key} AS missing_id FROM {child} ANTI JOIN {parent} USING ({key})"
    for check, child, parent, key in [
        ("orphan_treatments", "fact_treatment", "dim_appointment", "appointment_id"),
        ("orphan_appointments_patient", "dim_appointment", "dim_patient", "patient_id"),
        ("orphan_appointments_doctor", "dim_appointment", "dim_doctor", "doctor_id"),
    ]
}
_NEGATIVE_VALUE_QUERIES = {
    check: f"""SELECT {key} AS record_id, {measure}::DECIMAL(12, 2) AS bad_value
               FROM {table} WHERE {measure} < 0"""
    for check, table, key, measure in [
        (
            "negative_appointment_durations",
            "dim_appointment",
            "appointment_id",
            "duration_minutes",
        ),
        (
            "negative_treatment_durations",
            "fact_treatment",
            "treatment_id",
            "duration_minutes",
        ),
        ("negative_costs", "fact_treatment", "treatment_id", "cost"),
    ]
}
_DUPLICATES_TEMPLATE = (
    "SELECT {1}, count(*) AS occurrence_count FROM {0} GROUP BY {1} HAVING count(*) > 1"
)

AUDIT_DUPLICATE_APPOINTMENTS = _DUPLICATES_TEMPLATE.format(
    "dim_appointment", "appointment_id"
)
AUDIT_DUPLICATE_TREATMENTS = _DUPLICATES_TEMPLATE.format(
    "fact_treatment", "treatment_id"
)
AUDIT_DUPLICATE_PATIENTS = _DUPLICATES_TEMPLATE.format("dim_patient", "patient_id")

_FAILURE_QUERIES = {
    **_ORPHAN_QUERIES,
    "duplicate_appointment_ids": AUDIT_DUPLICATE_APPOINTMENTS,
    "duplicate_treatment_ids": AUDIT_DUPLICATE_TREATMENTS,
    "duplicate_patient_ids": AUDIT_DUPLICATE_PATIENTS,
    **_NEGATIVE_VALUE_QUERIES,
}


def _failure_count_sql(check: str, column: str) -> str:
    return f"SELECT count(*) AS {column} FROM ({_FAILURE_QUERIES[check]})"


AUDIT_ORPHAN_TREATMENTS = _failure_count_sql(
    "orphan_treatments", "orphan_treatment_count"
)
AUDIT_ORPHAN_APPOINTMENTS = _failure_count_sql(
    "orphan_appointments_patient", "orphan_appointment_count"
)
AUDIT_ORPHAN_DOCTORS = _failure_count_sql(
    "orphan_appointments_doctor", "orphan_doctor_count"
)
AUDIT_NEGATIVE_VISIT_DURATIONS = _failure_count_sql(
    "negative_appointment_durations", "negative_duration_count"
)
AUDIT_NEGATIVE_TREATMENT_DURATIONS = _failure_count_sql(
    "negative_treatment_durations", "negative_treatment_duration_count"
)
AUDIT_NEGATIVE_COSTS = _failure_count_sql("negative_costs", "negative_cost_count")

AUDIT_SUMMARY = union(
    f"SELECT '{check}' AS check_name, count(*) AS failing_row_count FROM ({sql})"
    for check, sql in _FAILURE_QUERIES.items()
)

AUDIT_ORPHAN_KEYS = union(
    f"SELECT '{check}' AS check_name, *, count(*) AS orphan_rows FROM ({sql}) GROUP BY missing_id"
    for check, sql in _ORPHAN_QUERIES.items()
)

AUDIT_DUPLICATE_KEYS = union(
    f"SELECT '{table}' AS table_name, * FROM ({sql}) AS ids(record_id, occurrence_count)"
    for table, sql in [
        ("dim_appointment", AUDIT_DUPLICATE_APPOINTMENTS),
        ("fact_treatment", AUDIT_DUPLICATE_TREATMENTS),
        ("dim_patient", AUDIT_DUPLICATE_PATIENTS),
    ]
)

AUDIT_NEGATIVE_VALUES = union(
    f"SELECT '{check}' AS check_name, * FROM ({sql})"
    for check, sql in _NEGATIVE_VALUE_QUERIES.items()
)

AUDIT_RECONCILIATION = union(
    f"""
    SELECT '{source}' AS table_name, count(*) AS actual_row_count,
           (SELECT rows_out FROM etl_audit_log l WHERE l.table_name = '{source}'
            QUALIFY row_number() OVER (ORDER BY logged_at DESC, audit_id DESC) = 1
           ) AS last_logged_rows_out
    FROM {table}"""
    for source, table in [
        ("patients", "dim_patient"),
        ("appointments", "dim_appointment"),
        ("treatments", "fact_treatment"),
    ]
)
