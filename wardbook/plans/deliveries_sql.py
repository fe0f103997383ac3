"""DuckDB SQL equivalents of the plans in :mod:`wardbook.plans.deliveries`."""

from wardbook.plans.quality_sql import union
from wardbook.sources.csv_files import NULL_MARKERS
from wardbook.sources.drift import EXPECTED_TYPES, ALL_COLUMNS

_NULL_MARKERS_SQL = str(list(NULL_MARKERS))
_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_INTEGER_PATTERN = r" *[+-]?\d+ *"
_COLUMN_PROJECTION = ", ".join(
    f"fields[list_position(header, '{name}')] AS {name}" for name in ALL_COLUMNS
)

# CTEs that parse the delivery into file headers and records.
CSV_RECORD_CTES = f"""
split_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY source_name, file_name) AS is_header,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS texts
    FROM csv_lines),
csv_files AS (SELECT source_name, file_name, texts AS header FROM split_lines WHERE is_header),
csv_records AS (
    SELECT *, {_COLUMN_PROJECTION}
    FROM (SELECT line_no, source_name, file_name, list_transform(
                     texts, lambda f: CASE WHEN NOT list_contains({_NULL_MARKERS_SQL}, f) THEN f END
                 ) AS fields
          FROM split_lines WHERE NOT is_header AND line_text <> '')
    JOIN csv_files USING (source_name, file_name))"""


def number(text: str, data_type: str = "DOUBLE") -> str:
    return f"if(regexp_full_match({text}, '{_NUMBER_PATTERN}'), try_cast({text} AS {data_type}), NULL)"


def whole_number(text: str) -> str:
    decimal_expr = number(text, "DECIMAL(38, 18)")
    return (
        f"CASE WHEN {decimal_expr} % 1 = 0 THEN try_cast({decimal_expr} AS BIGINT) END"
    )


CSV_SCAN = f"""
WITH {CSV_RECORD_CTES} SELECT line_no, source_name, {", ".join(ALL_COLUMNS)} FROM csv_records"""

_COLUMN_TYPES = union(
    f"""
    SELECT source_name, file_name, '{name}' AS column_name, '{expected_type}' AS expected_type, CASE
        WHEN NOT list_contains(header, '{name}') THEN 'COLUMN MISSING'
        WHEN count(*) = count(try_cast({name} AS BIGINT))
            FILTER (regexp_full_match({name}, '{_INTEGER_PATTERN}')) THEN 'int64'
        WHEN count({name}) = count(*) FILTER (regexp_full_match({name}, '{_NUMBER_PATTERN}')) THEN 'float64'
        ELSE 'string' END AS actual_type
    FROM csv_records WHERE source_name = '{source_name}' GROUP BY source_name, file_name, header"""
    for source_name, column_types in EXPECTED_TYPES.items()
    for name, expected_type in column_types.items()
)
CHECK_SCHEMA_DRIFT = f"""
WITH {CSV_RECORD_CTES}
SELECT * FROM ({_COLUMN_TYPES})
WHERE NOT list_contains(string_split(expected_type, '|'), actual_type)"""

NULLABLE_INT_KEYS = f"""
WITH {CSV_RECORD_CTES}
SELECT line_no, raw_value, {whole_number("raw_value")} AS patient_id, CASE
    WHEN raw_value IS NULL THEN 'missing'
    WHEN patient_id IS NOT NULL THEN 'whole'
    WHEN {number("raw_value", "DECIMAL(38, 18)")} % 1 <> 0 THEN 'fractional'
    ELSE 'unreadable' END AS status
FROM (SELECT line_no, patient_id AS raw_value
      FROM csv_records WHERE source_name = 'appointments')"""
