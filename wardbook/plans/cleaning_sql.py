"""DuckDB SQL equivalents of the plans in :mod:`wardbook.plans.cleaning`."""

from collections.abc import Callable

_ISO_DATE_TEMPLATE = (
    r"regexp_replace(trim({0}, ' '), '^(\d\d)/(\d\d)/(\d\d\d\d)', '\3-\1-\2')"
)
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?"
)
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
_CASED_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"


def _parse_temporal_sql(column: str, pattern: str, data_type: str) -> str:
    iso_expr = _ISO_DATE_TEMPLATE.format(column)
    return (
        f"CASE WHEN regexp_full_match({iso_expr}, '{pattern}') AND NOT starts_with({iso_expr}, '0000') "
        f"THEN try_cast({iso_expr} AS {data_type}) END"
    )


_NORMALIZED_NAME = f"""array_to_string(list_transform(
    regexp_extract_all(regexp_replace(patient_name, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'),
                       '[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]*'),
    lambda run: upper(run[1]) || lower(run[2:])), '')"""


def parse_date_sql(column: str) -> str:
    return _parse_temporal_sql(column, _DATE_PATTERN, "DATE")


def readable_time(column: str) -> str:
    return _parse_temporal_sql(column, _TIMESTAMP_PATTERN, "TIMESTAMP")


def cleaning_ctes_sql(
    appointments_table: str = "appointments",
    parse_timestamp: Callable[[str], str] = readable_time,
    is_billed: str = "cost IS NOT NULL AND duration_minutes IS NOT NULL",
) -> str:
    """Build the CTEs for every cleaning stage, shared by the queries below."""
    return f"""
parsed_patients AS (
    SELECT * REPLACE ({_NORMALIZED_NAME} AS patient_name, {parse_date_sql("dob")} AS dob)
    FROM patients),
parsed_appointments AS (
    SELECT *, date_diff('microsecond', start_time, end_time) / 60e6 AS duration_minutes
    FROM (SELECT * REPLACE ({parse_timestamp("start_time")} AS start_time,
                            {parse_timestamp("end_time")} AS end_time)
          FROM {appointments_table})),
parsed_treatments AS (
    SELECT * REPLACE (if(isnan(duration_minutes), NULL, duration_minutes) AS duration_minutes,
                      if(isnan(cost), NULL, cost) AS cost)
    FROM treatments),
first_patients AS (
    SELECT DISTINCT ON (patient_id) * FROM parsed_patients ORDER BY line_no),
first_appointments AS (
    SELECT DISTINCT ON (appointment_id) * FROM parsed_appointments ORDER BY line_no),
first_treatments AS (
    SELECT DISTINCT ON (treatment_id) * FROM parsed_treatments ORDER BY line_no),
kept_patients AS (
    SELECT * FROM first_patients
    WHERE patient_name IS NOT NULL AND gender IS NOT NULL AND dob IS NOT NULL),
kept_appointments AS (
    SELECT *, coalesce(start_time < lag(end_time) OVER diary, false) AS overlaps_previous
    FROM first_appointments
    WHERE duration_minutes IS NOT NULL AND patient_id IN (SELECT patient_id FROM kept_patients)
    WINDOW diary AS (PARTITION BY doctor_id ORDER BY start_time, line_no)),
kept_treatments AS (
    SELECT * FROM first_treatments
    WHERE {is_billed} AND appointment_id IN (SELECT appointment_id FROM kept_appointments))"""


CLEANING_CTES = cleaning_ctes_sql()


def cost_zscore_sql(table: str) -> str:
    """Build a subquery that adds the cost z-score and outlier flag to ``table``."""
    return f"""(
    SELECT t.*, CASE WHEN varies THEN (cost - mean) / deviation ELSE 0 END AS cost_zscore,
           coalesce(abs(cost_zscore) > 3, false) AS is_cost_outlier
    FROM {table} t,
         (SELECT avg(cost) AS mean, stddev_pop(cost) FILTER (isfinite(cost)) AS deviation,
                 bool_and(isfinite(cost)) AND min(cost) < max(cost) AS varies FROM {table}))"""


def with_cleaning_ctes(query: str) -> str:
    return f"WITH {CLEANING_CTES}\n{query}"


DEDUP_KEEP_FIRST = (
    "SELECT DISTINCT ON (appointment_id) * FROM appointments ORDER BY line_no"
)
NORMALIZE_NULLS = with_cleaning_ctes("SELECT * FROM parsed_treatments")
DROP_REQUIRED_NULLS = (
    "SELECT * FROM treatments WHERE NOT (isnan(cost) OR isnan(duration_minutes))"
)
NORMALIZE_NAMES = with_cleaning_ctes(
    "SELECT line_no, patient_id, patient_name FROM parsed_patients"
)
PARSE_DATES = with_cleaning_ctes("SELECT line_no, patient_id, dob FROM parsed_patients")
PARSE_TIMESTAMPS = with_cleaning_ctes(
    "SELECT line_no, appointment_id, start_time, end_time FROM parsed_appointments"
)
VISIT_DURATION = with_cleaning_ctes(
    "SELECT line_no, appointment_id, duration_minutes FROM parsed_appointments"
)
CLEAN_PATIENTS = with_cleaning_ctes("SELECT * EXCLUDE (line_no) FROM first_patients")
CLEAN_APPOINTMENTS = with_cleaning_ctes(
    "SELECT * EXCLUDE (line_no) FROM first_appointments"
)
CLEAN_TREATMENTS = with_cleaning_ctes(
    "SELECT treatment_id, * EXCLUDE (treatment_id) FROM first_treatments"
)

DROP_ORPHANS = (
    "SELECT * FROM appointments WHERE patient_id IN (SELECT patient_id FROM patients)"
)

DROP_ORPHANS_CASCADE = f"""
SELECT line_no, treatment_id, appointment_id FROM treatments
WHERE appointment_id IN (SELECT appointment_id FROM ({DROP_ORPHANS}))"""

PATIENT_AGE = with_cleaning_ctes("""
SELECT patient_id, dob, (2027 - year(dob) - (strftime(dob, '%m-%d') > '02-28')::INT)::INT AS age
FROM first_patients""")

PATIENT_IDENTITY_GROUPS = f"""
WITH RECURSIVE {CLEANING_CTES},
links AS (
    SELECT DISTINCT a.patient_id AS one, b.patient_id AS other
    FROM parsed_patients a JOIN parsed_patients b USING (patient_name, dob)
    WHERE patient_name <> ''),
reachable AS (
    SELECT patient_id, patient_id AS other FROM patients
    UNION
    SELECT r.patient_id, l.other FROM reachable r JOIN links l ON l.one = r.other)
SELECT patient_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reachable GROUP BY patient_id"""

COST_OUTLIERS_ZSCORE = with_cleaning_ctes(f"""
SELECT line_no, treatment_id, cost, cost_zscore, is_cost_outlier
FROM {cost_zscore_sql("parsed_treatments")}""")

OVERLAPS_PREVIOUS = with_cleaning_ctes("""
SELECT line_no, appointment_id, doctor_id, start_time, end_time,
       coalesce(start_time < lag(end_time) OVER diary, false) AS overlaps_previous
FROM parsed_appointments
WINDOW diary AS (PARTITION BY doctor_id ORDER BY start_time NULLS LAST, line_no)""")

PROCESSED_PATIENTS = with_cleaning_ctes("SELECT * EXCLUDE (line_no) FROM kept_patients")
PROCESSED_APPOINTMENTS = with_cleaning_ctes(
    "SELECT * EXCLUDE (line_no) FROM kept_appointments"
)
PROCESSED_TREATMENTS = with_cleaning_ctes(
    f"SELECT * EXCLUDE (line_no) FROM {cost_zscore_sql('kept_treatments')}"
)

COST_PER_PATIENT = with_cleaning_ctes(
    """
SELECT patient_id, sum(cost) AS total_cost, count(*) AS treatment_count, avg(cost) AS avg_cost
FROM kept_treatments JOIN kept_appointments USING (appointment_id) GROUP BY patient_id"""
)

FREQUENT_VISITORS = with_cleaning_ctes("""
SELECT patient_id, count(*) AS visit_count, count(*) > 5 AS is_frequent_visitor
FROM kept_appointments GROUP BY patient_id""")

MONTHLY_VISITS = with_cleaning_ctes("""
SELECT strftime(start_time, '%Y-%m') AS month, count(*) AS appointment_count
FROM kept_appointments GROUP BY ALL""")

SUMMARY_STATISTICS = with_cleaning_ctes(
    " UNION ALL ".join(
        f"""
SELECT '{metric}' AS metric, avg({column}) AS mean, median({column}) AS median,
       stddev_pop({column}) AS stddev, count({column}) AS value_count FROM {table}"""
        for metric, table, column in [
            ("cost", "kept_treatments", "cost"),
            ("treatment_duration_minutes", "kept_treatments", "duration_minutes"),
            ("appointment_duration_minutes", "kept_appointments", "duration_minutes"),
        ]
    )
)

TRANSFORM_ALL = with_cleaning_ctes(f"""
SELECT 'patients' AS result_name, count(*) AS row_count, NULL::BIGINT AS flagged_rows
FROM kept_patients
UNION ALL
SELECT 'appointments', count(*), count(*) FILTER (overlaps_previous) FROM kept_appointments
UNION ALL
SELECT 'treatments', count(*), count(*) FILTER (is_cost_outlier) FROM {cost_zscore_sql("kept_treatments")}
UNION ALL
SELECT 'cost_per_patient', count(DISTINCT patient_id), NULL
FROM kept_treatments JOIN kept_appointments USING (appointment_id)
UNION ALL
SELECT 'frequent_visitors', count(*), count(*) FILTER (visits > 5)
FROM (SELECT count(*) AS visits FROM kept_appointments GROUP BY patient_id)
UNION ALL
SELECT 'monthly_summary', count(DISTINCT strftime(start_time, '%Y-%m')), NULL FROM kept_appointments
UNION ALL
SELECT 'summary_stats', 3, NULL""")

EXPORT_PROCESSED_CSV = with_cleaning_ctes("""
SELECT treatment_id, nullif(treatment_type, '') AS treatment_type, cost, appointment_id,
       start_time, end_time, patient_id, nullif(patient_name, '') AS patient_name, dob
FROM kept_treatments JOIN kept_appointments USING (appointment_id)
JOIN kept_patients USING (patient_id)""")
