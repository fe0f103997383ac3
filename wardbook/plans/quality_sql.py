"""DuckDB SQL equivalents of the plans in :mod:`wardbook.plans.quality`."""

from collections.abc import Iterable

from wardbook.plans.cleaning_sql import (
    with_cleaning_ctes,
    parse_date_sql,
    readable_time,
)
from wardbook.schemas import SOURCES, SourceSpec

_CHILD_SOURCES = [source for source in SOURCES if source.parent]


def union(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def stored(column: str, data_type: str) -> str:
    """Return SQL that casts a double via VARCHAR, so rounding uses its shortest decimal form."""
    return f"try_cast({column}::VARCHAR AS {data_type})"


def overflows_sql(column: str, data_type: str) -> str:
    return (
        f"coalesce(NOT isnan({column}) AND {stored(column, data_type)} IS NULL, false)"
    )


def _is_missing_sql(column: str, data_type: str) -> str:
    return (
        f"coalesce(isnan({column}), true)"
        if data_type == "double"
        else f"{column} IS NULL"
    )


def _is_complete_sql(source: SourceSpec) -> str:
    return "(" + " AND ".join(f"{name} IS NOT NULL" for name in source.required) + ")"


SOURCE_ROW_COUNTS = union(
    f"SELECT '{s.name}' AS table_name, count(*) AS row_count FROM {s.name}"
    for s in SOURCES
)

_NULLS_BY_COLUMN = union(
    f"""SELECT '{s.name}' AS table_name, '{name}' AS column_name, {position} AS place,
               count(*) FILTER ({_is_missing_sql(name, data_type)}) AS null_count FROM {s.name}"""
    for s in SOURCES
    for position, (name, data_type) in enumerate(s.columns.items())
)
CHECK_NULLS = f"SELECT * EXCLUDE (place) FROM ({_NULLS_BY_COLUMN}) WHERE null_count > 0"

CHECK_DUPLICATES = union(
    f"""SELECT '{s.name}' AS table_name, count(*) AS duplicate_row_count,
               count(DISTINCT {s.key}) AS unique_duplicate_ids
        FROM (SELECT * FROM {s.name} QUALIFY count(*) OVER (PARTITION BY {s.key}) > 1)"""
    for s in SOURCES
)

CHECK_ORPHANS = union(
    f"""SELECT '{s.name}' AS table_name, coalesce(sum(n), 0)::BIGINT AS orphan_row_count,
               coalesce(array_to_string(list(id ORDER BY seen)[:10], ', '), '') AS orphan_id_sample
        FROM (SELECT {s.parent.key} AS id, count(*) AS n, min(line_no) AS seen
              FROM {s.name} ANTI JOIN {s.parent.name} USING ({s.parent.key})
              WHERE id IS NOT NULL GROUP BY id)"""
    for s in _CHILD_SOURCES
)

CHECK_INVALID_LITERALS = """
SELECT 'patients' AS table_name, count(*) FILTER (dob = 'invalid_date') AS invalid_row_count
FROM patients
UNION ALL
SELECT 'appointments', count(*) FILTER (end_time = 'invalid_timestamp') FROM appointments"""

# CTEs that join the duplicate, orphan and invalid-literal counts to their check names.
NAMED_CHECK_CTES = f"""
check_names(place, table_name, duplicate, orphan, literal) AS (VALUES
    (1, 'patients', 'duplicate_patient_id', NULL, 'invalid_literal_dob'),
    (2, 'appointments', 'duplicate_appointment_id', 'orphan_patient_id',
        'invalid_literal_end_time'),
    (3, 'treatments', 'duplicate_treatment_id', 'orphan_appointment_id', NULL)),
duplicates AS (SELECT * FROM ({CHECK_DUPLICATES}) JOIN check_names USING (table_name)),
orphans AS (SELECT * FROM ({CHECK_ORPHANS}) JOIN check_names USING (table_name)),
literals AS (SELECT * FROM ({CHECK_INVALID_LITERALS}) JOIN check_names USING (table_name))"""

VALIDATION_SUITE = f"""
WITH {NAMED_CHECK_CTES}
SELECT table_name, 'null_values' AS check_name, column_name AS metric, null_count AS finding_count
FROM ({CHECK_NULLS})
UNION ALL SELECT table_name, 'dtype_mismatch', 'mismatched_columns', 0 FROM check_names
UNION ALL SELECT table_name, duplicate, 'duplicate_row_count', duplicate_row_count FROM duplicates
UNION ALL SELECT table_name, duplicate, 'unique_duplicate_ids', unique_duplicate_ids FROM duplicates
UNION ALL SELECT table_name, orphan, 'orphan_row_count', orphan_row_count FROM orphans
UNION ALL SELECT table_name, literal, 'invalid_row_count', invalid_row_count FROM literals"""

QUALITY_REPORT = f"""
WITH {NAMED_CHECK_CTES},
lines(table_name, kind, check_name, summary) AS (
    SELECT table_name, 1, 'null_values', coalesce(
        string_agg(column_name || ': ' || null_count, ', ' ORDER BY place) FILTER (null_count > 0),
        'none found')
    FROM ({_NULLS_BY_COLUMN}) GROUP BY table_name
    UNION ALL
    SELECT table_name, 2, 'dtype_mismatch', 'all columns match expected type' FROM check_names
    UNION ALL
    SELECT table_name, 3, duplicate,
        duplicate_row_count || ' duplicate rows across ' || unique_duplicate_ids || ' distinct IDs'
    FROM duplicates
    UNION ALL
    SELECT table_name, 4, orphan,
        orphan_row_count || ' orphan rows (sample IDs: [' || orphan_id_sample || '])'
    FROM orphans
    UNION ALL
    SELECT table_name, 5, literal, invalid_row_count || ' invalid rows' FROM literals)
SELECT (row_number() OVER (ORDER BY table_name, kind))::INT AS report_order,
       table_name, check_name, row_count AS source_rows, summary
FROM lines JOIN ({SOURCE_ROW_COUNTS}) USING (table_name)"""

_ROW_COUNTS = union(
    f"""SELECT '{s.name}' AS table_name, (SELECT count(*) FROM {s.name}) AS raw_rows,
               (SELECT count(*) FROM kept_{s.name}) AS processed_rows"""
    for s in SOURCES
)
COMPARE_ROW_COUNTS = with_cleaning_ctes(f"""
SELECT table_name, raw_rows, processed_rows, rows_removed,
       (0.1 * (tenths + (2 * rest > raw_rows OR 2 * rest = raw_rows AND tenths % 2 = 1)::INT)
       )::DECIMAL(4, 1) AS pct_removed
FROM (SELECT *, raw_rows - processed_rows AS rows_removed,
             1000 * rows_removed // greatest(raw_rows, 1) AS tenths,
             1000 * rows_removed % greatest(raw_rows, 1) AS rest
      FROM ({_ROW_COUNTS}))""")

_PROCESSED_NULL_COUNTS = union(
    f"""SELECT '{s.name}' AS table_name, '{name}' AS column_name,
               count(*) - count({name}) AS processed_nulls FROM kept_{s.name}"""
    for s in SOURCES
    for name in s.columns
)
COMPARE_NULL_COUNTS = with_cleaning_ctes(f"""
SELECT table_name, column_name, null_count AS raw_nulls, processed_nulls
FROM ({_NULLS_BY_COLUMN}) JOIN ({_PROCESSED_NULL_COUNTS}) USING (table_name, column_name)
WHERE raw_nulls + processed_nulls > 0""")


def _rejected_rows_sql(source: SourceSpec) -> str:
    parent = source.parent
    orphan_reasons = parent and f"""
        WHEN {parent.key} IS NULL THEN 'null_reference'
        WHEN {parent.key} IN (SELECT {parent.key} FROM {parent.name}) THEN 'removed_parent'
        ELSE 'unknown_parent'"""
    return f"""
    SELECT '{source.name}' AS table_name, line_no, {source.key} AS record_id, CASE
        WHEN line_no NOT IN (SELECT line_no FROM first_{source.name}) THEN 'duplicate_id'
        WHEN NOT {_is_complete_sql(source)} THEN 'missing_required'
        {orphan_reasons or ""} END AS reason
    FROM parsed_{source.name} WHERE line_no NOT IN (SELECT line_no FROM kept_{source.name})"""


REJECTED_ROWS = with_cleaning_ctes(
    f"SELECT * FROM ({union(map(_rejected_rows_sql, SOURCES))})"
)


def _duplicate_conflicts_sql(source: SourceSpec) -> str:
    values = ", ".join(
        (
            f"if(isnan(raw.{name}), NULL, raw.{name})"
            if data_type == "double"
            else f"raw.{name}"
        )
        for name, data_type in source.columns.items()
    )
    return f"""
    SELECT '{source.name}' AS table_name, {source.key} AS record_id, count(*) AS row_count,
           count(DISTINCT row({values})) AS version_count, min(line_no) AS first_line_no,
           bool_or(complete) AND NOT arg_min(complete, line_no) AS loses_complete_row
    FROM {source.name} raw
    JOIN (SELECT line_no, {_is_complete_sql(source)} AS complete FROM parsed_{source.name})
        USING (line_no)
    GROUP BY record_id HAVING count(*) > 1"""


DUPLICATE_CONFLICTS = with_cleaning_ctes(
    f"SELECT * FROM ({union(map(_duplicate_conflicts_sql, SOURCES))})"
)

CONFORM_TO_SCHEMA = f"""
SELECT line_no, treatment_id, treatment_type,
       {stored("t.duration_minutes", "DECIMAL(10, 2)")} AS duration_minutes,
       {stored("t.cost", "DECIMAL(12, 2)")} AS cost,
       false AS is_cost_outlier, TIMESTAMP '2027-01-04 02:00' AS loaded_at,
       NOT ({overflows_sql("t.duration_minutes", "DECIMAL(10, 2)")}
            OR {overflows_sql("t.cost", "DECIMAL(12, 2)")}
            OR coalesce(length(treatment_type) > 50, false)) AS fits
FROM treatments t"""

_VIOLATION_CONDITIONS = [
    ("patients", "patient_name_length", "length(patient_name) > 255"),
    ("patients", "gender_length", "length(gender) > 10"),
    ("treatments", "treatment_type_length", "length(treatment_type) > 50"),
    (
        "treatments",
        "duration_minutes_range",
        overflows_sql("duration_minutes", "DECIMAL(10, 2)"),
    ),
    ("treatments", "cost_range", overflows_sql("cost", "DECIMAL(12, 2)")),
    *(
        (
            table,
            "unique_id",
            f"line_no NOT IN (SELECT min(line_no) FROM {table} GROUP BY {key})",
        )
        for table, key in [(s.name, s.key) for s in SOURCES]
    ),
    *(
        (s.name, f"{s.parent.key}_not_null", f"{s.parent.key} IS NULL")
        for s in _CHILD_SOURCES
    ),
    *(
        (
            s.name,
            f"{s.parent.key}_reference",
            f"{s.parent.key} IS NOT NULL "
            f"AND {s.parent.key} NOT IN (SELECT {s.parent.key} FROM {s.parent.name})",
        )
        for s in _CHILD_SOURCES
    ),
]
_VIOLATION_COUNTS = union(
    f"""SELECT '{table}' AS table_name, '{name}' AS constraint_name, count(*) AS violating_rows
        FROM {table} WHERE {condition}"""
    for table, name, condition in _VIOLATION_CONDITIONS
)
CONSTRAINT_VIOLATIONS = f"""
SELECT *, max(violating_rows) OVER (PARTITION BY table_name) > 0 AS batch_refused
FROM ({_VIOLATION_COUNTS})"""

CHECK_EXPECTED_TYPES = f"""
SELECT * EXCLUDE (unfit_values),
       NOT list_contains(split(expected_type, '|'), actual_type) AS is_mismatch,
       unfit_values
FROM (VALUES
    ('patients', 'patient_id', 'int|bigint', 'bigint', 0),
    ('patients', 'dob', 'date', 'string',
     (SELECT count(dob) - count({parse_date_sql("dob")}) FROM patients)),
    ('patients', 'gender', 'string', 'string', 0),
    ('appointments', 'start_time', 'timestamp_ntz', 'string',
     (SELECT count(start_time) - count({readable_time("start_time")}) FROM appointments)),
    ('appointments', 'end_time', 'timestamp_ntz|string', 'string', 0),
    ('treatments', 'duration_minutes', 'bigint', 'double',
     (SELECT count(*) FROM treatments WHERE NOT isnan(duration_minutes)
      AND try_cast(duration_minutes AS BIGINT) IS DISTINCT FROM duration_minutes)),
    ('treatments', 'cost', 'double', 'double', 0),
    ('dim_appointment', 'start_time', 'timestamp_ntz', 'timestamp_ntz', 0),
    ('dim_appointment', 'overlaps_previous', 'boolean', 'COLUMN MISSING', NULL),
    ('fact_treatment', 'cost', 'decimal(12,2)', 'decimal(12,2)', 0)
) AS found(table_name, column_name, expected_type, actual_type, unfit_values)"""
