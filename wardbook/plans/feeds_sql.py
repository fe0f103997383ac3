"""DuckDB SQL equivalents of the final results of the plans in :mod:`wardbook.plans.feeds`."""

from wardbook.plans.analytics_sql import OVERLAPPING_PAIRS
from wardbook.plans.cleaning_sql import (
    CLEAN_TREATMENTS,
    MONTHLY_VISITS,
    with_cleaning_ctes,
)
from wardbook.plans.deliveries_sql import CSV_RECORD_CTES
from wardbook.plans.loads_sql import RUN_TIME

STREAM_DEDUP_TREATMENTS = CLEAN_TREATMENTS
STREAM_MONTHLY_VISITS = MONTHLY_VISITS

STREAM_CSV_INGEST = f"""
WITH {CSV_RECORD_CTES}
SELECT source_name, file_name, count(line_no) AS record_count,
       count(*) FILTER (list_count(fields[:len(f.header)]) < len(f.header)) AS incomplete_records
FROM csv_files f LEFT JOIN csv_records USING (source_name, file_name)
GROUP BY source_name, file_name"""

STREAM_QUALITY_COUNTS = """
UNPIVOT (
    SELECT count(*) AS row_count,
           count(*) - count(patient_id) AS null_patient_id,
           count(*) - count(start_time) AS null_start_time,
           count(*) - count(end_time) AS null_end_time,
           count(*) FILTER (end_time = 'invalid_timestamp') AS invalid_literal_end_time,
           count(*) FILTER (repeated) AS duplicate_row_count,
           count(DISTINCT appointment_id) FILTER (repeated) AS unique_duplicate_ids
    FROM (SELECT *, count(*) OVER (PARTITION BY appointment_id) > 1 AS repeated FROM appointments))
ON COLUMNS(*) INTO NAME metric VALUE finding_count"""

STREAM_UPSERT_PATIENTS = with_cleaning_ctes(f"""
SELECT patient_id, coalesce(b.patient_name, s.patient_name) AS patient_name,
       coalesce(b.dob, s.dob) AS dob, coalesce(b.gender, s.gender) AS gender,
       coalesce(loaded_at, {RUN_TIME}) AS loaded_at
FROM (SELECT DISTINCT * FROM dim_patient) s
FULL JOIN (SELECT DISTINCT ON (patient_id) * FROM parsed_patients
           WHERE length(patient_name) <= 255 AND length(gender) <= 10 AND dob IS NOT NULL
           ORDER BY line_no DESC) b USING (patient_id)""")

STREAM_LOAD_FACTS = with_cleaning_ctes("""
SELECT treatment_id, appointment_id, patient_id, doctor_id, treatment_type, cost,
       date_trunc('month', start_time)::DATE AS treatment_month
FROM kept_treatments JOIN kept_appointments USING (appointment_id)""")

STREAM_OVERLAP_ALERTS = f"""
SELECT DISTINCT doctor_id, appointment_1, appointment_2 FROM ({OVERLAPPING_PAIRS})"""
