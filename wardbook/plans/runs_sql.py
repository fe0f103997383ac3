"""DuckDB SQL equivalents of the plans in :mod:`wardbook.plans.runs`."""

from wardbook.plans.analytics_sql import ANALYTICS_REPORT
from wardbook.plans.audits_sql import AUDIT_RECONCILIATION, AUDIT_SUMMARY
from wardbook.plans.cleaning_sql import CLEANING_CTES, cleaning_ctes_sql, readable_time
from wardbook.plans.deliveries_sql import CSV_RECORD_CTES, number, whole_number
from wardbook.plans.loads_sql import (
    POST_LOAD_CTES,
    BATCH_CTES,
    LOAD_REPORTS,
    LOAD_SUCCEEDS,
    LOADED_TABLE_CTES,
    RUN_TIME,
    STORED_TABLE_CTES,
    with_warehouse_state,
)
from wardbook.plans.quality_sql import COMPARE_ROW_COUNTS, NAMED_CHECK_CTES, union
from wardbook.schemas import DIM_DOCTOR, SOURCES, STAR_TABLES, SourceSpec

_ORDERED_METRICS = f"""
WITH {NAMED_CHECK_CTES},
counted(kind, place, table_name, check_name, invalid_records) AS (
    SELECT 1, place, table_name, duplicate, duplicate_row_count FROM duplicates
    UNION ALL SELECT 2, place, table_name, orphan, orphan_row_count FROM orphans
    UNION ALL SELECT 3, place, table_name, literal, invalid_row_count FROM literals)
SELECT row_number() OVER (ORDER BY kind, place) AS log_order, table_name, check_name,
       raw_rows AS rows_in, processed_rows AS rows_out, invalid_records
FROM counted JOIN ({COMPARE_ROW_COUNTS}) USING (table_name)"""

RUN_METRICS = f"SELECT * EXCLUDE (log_order) FROM ({_ORDERED_METRICS})"

ETL_RUN = f"{POST_LOAD_CTES} SELECT * FROM ({RUN_METRICS}) WHERE {LOAD_SUCCEEDS}"

AUDIT_LOG_APPEND = f"""
SELECT * FROM etl_audit_log
UNION ALL
SELECT log_order + (SELECT coalesce(max(audit_id), 0) FROM etl_audit_log),
       {RUN_TIME}, {RUN_TIME} + INTERVAL 30 MINUTE, table_name, rows_in, rows_out, invalid_records,
       check_name, {RUN_TIME} + INTERVAL 30 MINUTE
FROM ({_ORDERED_METRICS})"""


def _typed_source_sql(source: SourceSpec) -> str:
    parsers = {"bigint": whole_number, "double": number, "string": str}
    columns = ", ".join(
        f"{parsers[dtype](name)} AS {name}" for name, dtype in source.columns.items()
    )
    return f"""{source.name} AS (
    SELECT line_no, {columns} FROM csv_records WHERE source_name = '{source.name}')"""


ETL_RUN_FROM_CSV = f"""
WITH {CSV_RECORD_CTES}, {", ".join(map(_typed_source_sql, SOURCES))}, {CLEANING_CTES}, {BATCH_CTES}
SELECT treatment_id, treatment_month, appointment_id, patient_id, patient_name, doctor_id,
       start_time, treatment_type, cost
FROM batch_fact_treatment JOIN batch_dim_appointment USING (appointment_id)
JOIN batch_dim_patient USING (patient_id)
WHERE {LOAD_SUCCEEDS}"""


def _table_after_attempt_sql(attempt: int, table: str, load_attempt: int) -> str:
    """Return SQL for a table's total and newly timestamped row counts after an attempt.

    New keys take their ``loaded_at`` from the attempt that loads the table.
    """
    state = "loaded" if attempt >= load_attempt else "stored"
    return f"""
    SELECT {attempt} AS attempt, '{table}' AS table_name,
           (SELECT count(*) FROM {state}_{table}) AS row_count,
           count(*) FILTER (loaded_at = {RUN_TIME} + INTERVAL {attempt - 1} HOUR)
           + if({attempt == load_attempt}, (SELECT count(*) FROM loaded_{table}) - count(*), 0)
               AS stamped_rows
    FROM stored_{table}"""


def _log_after_attempt_sql(attempt: int) -> str:
    return f"""
    SELECT {attempt}, 'etl_audit_log', count(*) + if({LOAD_SUCCEEDS}, 7 * {attempt - 1}, 0),
           count(*) FILTER (run_started_at = {RUN_TIME} + INTERVAL {attempt - 1} HOUR)
           + if({attempt > 1} AND {LOAD_SUCCEEDS}, 7, 0)
    FROM etl_audit_log"""


_LOAD_ATTEMPT_BY_TABLE = {
    "dim_patient": 1,
    "dim_doctor": 1,
    "dim_appointment": 2,
    "fact_treatment": 2,
}
_ATTEMPT_RESULTS = union(
    [
        _table_after_attempt_sql(n, *table)
        for n in (1, 2, 3)
        for table in _LOAD_ATTEMPT_BY_TABLE.items()
    ]
    + [_log_after_attempt_sql(n) for n in (1, 2, 3)]
)
ETL_RESTART_AFTER_STOP = f"{POST_LOAD_CTES} SELECT * FROM ({_ATTEMPT_RESULTS})"

QUALITY_AGAINST_HISTORY = f"""
SELECT table_name, check_name, rows_in, invalid_records,
       if(rows_in = 0, 0, invalid_records / rows_in) AS invalid_share,
       coalesce(runs, 0) AS logged_runs, usual_share,
       if(shares > 1, (invalid_share - usual_share) / deviation, 0) AS share_zscore,
       abs(share_zscore) > 3 AS is_unusual
FROM ({RUN_METRICS}) LEFT JOIN (
    SELECT table_name, check_name, count(share) AS runs, count(DISTINCT share) AS shares,
           avg(share) AS usual_share, stddev_pop(share) AS deviation
    FROM (SELECT *, invalid_records / rows_in AS share FROM etl_audit_log WHERE rows_in > 0)
    GROUP BY ALL
) USING (table_name, check_name)"""

# Partner timestamp formats, each mapped to the regex that a value must match.
_DECLARED_TIME_FORMATS = {
    "%m/%d/%Y %H:%M": r"\d\d?/\d\d?/\d{4} \d\d?:\d\d",
    "%d.%m.%Y %H:%M": r"\d\d\.\d\d\.\d{4} \d\d:\d\d",
    "%b %d, %Y %I:%M %p": r"(?i)[a-z]{3} \d\d?, \d{4} \d\d?:\d\d [ap]m",
}


def _parse_declared_time_sql(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    parse_exprs = (
        f"if(regexp_full_match({trimmed}, '{pattern}'), try_strptime({trimmed}, '{fmt}'), NULL)"
        for fmt, pattern in _DECLARED_TIME_FORMATS.items()
    )
    return f"coalesce({readable_time(column)}, {', '.join(parse_exprs)})"


INGEST_PARTNER_APPOINTMENTS = f"""
WITH all_appointments AS (
    SELECT * REPLACE ([1, line_no] AS line_no) FROM appointments
    UNION ALL SELECT * REPLACE ([2, line_no] AS line_no) FROM partner_appointments),
{cleaning_ctes_sql("all_appointments", _parse_declared_time_sql)}, {BATCH_CTES}
SELECT appointment_id, patient_id, doctor_id, start_time, end_time, duration_minutes,
       overlaps_previous, if({LOAD_SUCCEEDS}, coalesce(facts, 0), 0) AS treatment_count
FROM batch_dim_appointment
LEFT JOIN (SELECT appointment_id, count(*) AS facts FROM batch_fact_treatment GROUP BY ALL)
    USING (appointment_id)
WHERE NOT EXISTS (SELECT 1 FROM batch_dim_patient WHERE unfit)
  AND NOT EXISTS (SELECT 1 FROM batch_dim_appointment WHERE unfit)"""

_REPAIR_REPORTS = union(
    f"""
    SELECT 2, '{table.name}', 'loaded', count(*), count(*) - count(s.loaded_at),
           count(*) - count(s.loaded_at) + (SELECT count(*) FROM loaded_{table.name}),
           if({table == DIM_DOCTOR}, 0, (SELECT count(*) FROM batch_{table.name}) - count(*))
    FROM fit_{table.name} LEFT JOIN loaded_{table.name} s USING ({", ".join(table.key)})"""
    for table in STAR_TABLES
)
REPAIR_REFUSED_LOAD = f"""
WITH {cleaning_ctes_sql(is_billed="true")}, {STORED_TABLE_CTES}, {BATCH_CTES}, {LOADED_TABLE_CTES},
fit_dim_patient AS (SELECT * FROM batch_dim_patient WHERE NOT unfit),
fit_dim_appointment AS (
    SELECT * FROM batch_dim_appointment SEMI JOIN fit_dim_patient USING (patient_id)
    WHERE NOT unfit),
fit_dim_doctor AS (SELECT DISTINCT doctor_id FROM fit_dim_appointment),
fit_fact_treatment AS (
    SELECT * FROM batch_fact_treatment SEMI JOIN fit_dim_appointment USING (appointment_id)
    WHERE NOT unfit)
SELECT 1 AS attempt, *, 0::BIGINT AS rows_set_aside FROM ({LOAD_REPORTS})
UNION ALL {_REPAIR_REPORTS}"""

DATABASE_RUN_AND_REPORT = f"""{POST_LOAD_CTES},
log AS (SELECT * FROM etl_audit_log UNION SELECT * FROM ({AUDIT_LOG_APPEND}) WHERE {LOAD_SUCCEEDS}),
reconciled AS (
    WITH etl_audit_log AS (SELECT * FROM log)
    SELECT * FROM {with_warehouse_state("loaded", AUDIT_RECONCILIATION)})
SELECT 'report' AS section, query_name AS item_name, row_count AS item_count
FROM {with_warehouse_state("loaded", ANALYTICS_REPORT)}
UNION ALL SELECT 'audit', * FROM {with_warehouse_state("loaded", AUDIT_SUMMARY)}
UNION ALL SELECT 'stored', table_name, actual_row_count FROM reconciled
UNION ALL SELECT 'logged', table_name, last_logged_rows_out FROM reconciled
UNION ALL SELECT 'default', 'overlaps_previous', count(*) FILTER (NOT overlaps_previous)
          FROM loaded_dim_appointment
UNION ALL SELECT 'default', 'is_cost_outlier', count(*) FILTER (NOT is_cost_outlier)
          FROM loaded_fact_treatment
UNION ALL SELECT 'default', 'cost_zscore', count(*) - count(cost_zscore)
          FROM loaded_fact_treatment"""
