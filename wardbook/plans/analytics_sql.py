"""DuckDB reference queries for the jobs in :mod:`wardbook.plans.analytics` with exact results."""

from wardbook.plans.quality_sql import union

_DEDUPLICATED_CTES = """
visits AS (SELECT DISTINCT * FROM dim_appointment),
facts AS (SELECT DISTINCT * FROM fact_treatment)"""


def _rounded_mean_sql(total: str, count: str) -> str:
    """Build exact integer SQL for ``total / count``, rounded half away from zero to two decimals."""
    hundredths = (
        f"(2 * abs(({total} * 100)::HUGEINT) + {count}) // nullif(2 * {count}, 0)"
    )
    return f"(sign({total}) * ({hundredths})::BIGINT * 0.01)::DECIMAL(18, 2)"


MOST_COMMON_TREATMENTS = """
SELECT treatment_type, count(*) AS treatment_count FROM fact_treatment GROUP BY ALL"""

AVG_VISITS_PER_PATIENT = f"""
SELECT {_rounded_mean_sql("count(*)", "count(DISTINCT patient_id)")} AS avg_visits_per_patient
FROM dim_appointment"""

MONTHLY_APPOINTMENT_TREND = """
SELECT date_trunc('month', start_time)::TIMESTAMP AS month, count(*) AS appointment_count
FROM dim_appointment WHERE month IS NOT NULL GROUP BY ALL"""

TOTAL_COST_PER_PATIENT = """
SELECT patient_id, patient_name, sum(cost)::DECIMAL(22, 2) AS total_cost,
       count(*) AS treatment_count
FROM fact_treatment JOIN dim_appointment USING (appointment_id) JOIN dim_patient USING (patient_id)
GROUP BY ALL"""

AVG_DURATION_BY_TREATMENT = f"""
SELECT treatment_type,
       {_rounded_mean_sql("sum(duration_minutes)", "count(duration_minutes)")} AS avg_duration_minutes
FROM fact_treatment GROUP BY treatment_type HAVING count(duration_minutes) > 0"""

OVERLAPPING_PAIRS = """
WITH diary AS (SELECT doctor_id, appointment_id, start_time, end_time FROM dim_appointment)
SELECT doctor_id, appointment_1, appointment_2, start_1, end_1, start_2, end_2
FROM diary AS one(doctor_id, appointment_1, start_1, end_1)
JOIN diary AS other(doctor_id, appointment_2, start_2, end_2) USING (doctor_id)
WHERE appointment_1 < appointment_2 AND start_1 < end_2 AND start_2 < end_1"""

FREQUENT_PATIENTS = """
SELECT patient_id, patient_name, count(*) AS visit_count
FROM dim_appointment JOIN dim_patient USING (patient_id) GROUP BY ALL HAVING visit_count > 5"""

TREATMENTS_PER_DOCTOR = """
SELECT doctor_id, count(*) AS treatment_count
FROM fact_treatment JOIN dim_appointment USING (appointment_id) GROUP BY ALL"""

_RANKED_COSTS = """
SELECT *, 100 * (rank() OVER (ORDER BY cost DESC) - 1) <= count(*) OVER () - 1 AS at_top
FROM fact_treatment WHERE cost IS NOT NULL"""

TOP_PERCENT_COSTS = (
    f"SELECT treatment_id, treatment_type, cost FROM ({_RANKED_COSTS}) WHERE at_top"
)

COHORT_ANALYSIS = f"""
SELECT date_trunc('month', first_visit)::TIMESTAMP AS cohort_month, count(*) AS cohort_size,
       {_rounded_mean_sql("sum(treatments)", "count(*)")} AS avg_treatments_per_patient
FROM (SELECT min(start_time) AS first_visit, count(treatment_id) AS treatments
      FROM dim_appointment LEFT JOIN fact_treatment USING (appointment_id) GROUP BY patient_id)
WHERE first_visit IS NOT NULL GROUP BY cohort_month"""

_REPORTS = {
    "most_common_treatments": MOST_COMMON_TREATMENTS,
    "avg_visits_per_patient": AVG_VISITS_PER_PATIENT,
    "monthly_appointment_trend": MONTHLY_APPOINTMENT_TREND,
    "total_cost_per_patient": TOTAL_COST_PER_PATIENT,
    "avg_duration_by_treatment": AVG_DURATION_BY_TREATMENT,
    "overlapping_pairs": OVERLAPPING_PAIRS,
    "frequent_patients": FREQUENT_PATIENTS,
    "treatments_per_doctor": TREATMENTS_PER_DOCTOR,
    "top_percent_costs": TOP_PERCENT_COSTS,
    "cohort_analysis": COHORT_ANALYSIS,
}
ANALYTICS_REPORT = union(
    f"SELECT {query_no} AS query_no, '{name}' AS query_name, count(*) AS row_count FROM ({sql})"
    for query_no, (name, sql) in enumerate(_REPORTS.items(), 1)
)

DOCTOR_MONTHLY_WORKLOAD = f"""
WITH {_DEDUPLICATED_CTES}
SELECT doctor_id, date_trunc('month', start_time)::DATE AS visit_month,
       count(*) AS appointment_count, count(DISTINCT patient_id) AS patient_count,
       sum(greatest(duration_minutes, 0))::DECIMAL(20, 2) AS booked_minutes,
       coalesce(sum(n), 0)::BIGINT AS treatment_count,
       coalesce(sum(cost), 0)::DECIMAL(22, 2) AS total_cost
FROM visits
LEFT JOIN (SELECT appointment_id, count(*) AS n, sum(cost) AS cost FROM facts GROUP BY ALL)
    USING (appointment_id)
WHERE start_time IS NOT NULL GROUP BY doctor_id, visit_month"""

OVERLAP_METHODS_COMPARED = f"""
WITH {_DEDUPLICATED_CTES},
diary AS (
    SELECT *, row_number() OVER in_order AS place,
           coalesce(start_time < lag(end_time) OVER in_order, false) AS adjacent
    FROM visits WHERE start_time IS NOT NULL AND end_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY doctor_id ORDER BY start_time, appointment_id))
SELECT doctor_id, count(*) AS appointment_count, count(*) FILTER (adjacent) AS adjacent_overlaps,
       sum(partners)::BIGINT AS overlapping_pairs,
       count(*) FILTER (partners > 0 AND NOT adjacent) AS missed_appointments
FROM (SELECT b.doctor_id, b.place, b.adjacent, count(a.place) AS partners
      FROM diary b LEFT JOIN diary a ON a.doctor_id = b.doctor_id AND a.place < b.place
          AND a.start_time < b.end_time AND b.start_time < a.end_time
      GROUP BY ALL)
GROUP BY doctor_id"""

OVERLAP_CLUSTERS = f"""
WITH {_DEDUPLICATED_CTES},
diary AS (SELECT * FROM visits WHERE start_time < end_time),
marked AS (
    SELECT *,
        coalesce(start_time >= max(end_time) OVER (
            PARTITION BY doctor_id ORDER BY start_time, appointment_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens,
        (SELECT count(*) FROM diary a WHERE a.doctor_id = b.doctor_id
            AND a.start_time <= b.start_time AND b.start_time < a.end_time) AS concurrent
    FROM diary b)
SELECT min(appointment_id) AS cluster_id, doctor_id, count(*) AS appointment_count,
       min(start_time) AS cluster_start, max(end_time) AS cluster_end,
       max(concurrent) AS peak_concurrent
FROM (SELECT *, sum(opens::INT) OVER (
          PARTITION BY doctor_id ORDER BY start_time, appointment_id) AS chain FROM marked)
GROUP BY doctor_id, chain HAVING count(*) > 1"""

PATIENT_PROFILE = f"""
WITH {_DEDUPLICATED_CTES},
owned AS (SELECT patient_id, treatment_type, cost FROM facts JOIN visits USING (appointment_id))
SELECT patient_id, (2026 - year(dob) - (dayofyear(dob) > 1)::INT)::INT AS age,
       coalesce(visit_rows, 0) AS visit_count, visit_count > 5 AS is_frequent_visitor,
       first_visit, last_visit, coalesce(fact_rows, 0) AS treatment_count,
       coalesce(spend, 0)::DECIMAL(22, 2) AS total_cost, treatment_type AS top_treatment_type
FROM (SELECT DISTINCT * FROM dim_patient)
LEFT JOIN (SELECT patient_id, count(*) AS visit_rows, min(start_time) AS first_visit,
                  max(start_time) AS last_visit FROM visits GROUP BY ALL) USING (patient_id)
LEFT JOIN (SELECT patient_id, count(*) AS fact_rows, sum(cost) AS spend FROM owned GROUP BY ALL)
    USING (patient_id)
LEFT JOIN (SELECT DISTINCT ON (patient_id) patient_id, treatment_type FROM owned
           WHERE treatment_type IS NOT NULL GROUP BY patient_id, treatment_type
           ORDER BY count(*) DESC, treatment_type) USING (patient_id)"""

COHORT_RETENTION = """
WITH visits AS (
    SELECT patient_id, date_trunc('month', start_time)::DATE AS month,
           min(month) OVER (PARTITION BY patient_id) AS cohort_month
    FROM dim_appointment WHERE start_time IS NOT NULL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
       count(DISTINCT patient_id) AS active_patients, active_patients / cohort_size AS retention
FROM visits
JOIN (SELECT cohort_month, count(DISTINCT patient_id) AS cohort_size FROM visits GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, month, cohort_size"""

OUTLIER_METHODS_COMPARED = f"""
SELECT treatment_type, count(*) AS treatment_count, count(*) FILTER (far_out) AS zscore_outliers,
       count(*) FILTER (at_top) AS top_percent, count(*) FILTER (far_out AND at_top) AS in_both
FROM (SELECT *, (cost * 100)::HUGEINT AS c, count(*) OVER () AS n,
             sum(c) OVER () AS s, sum(c * c) OVER () AS q,
             (n * c - s) * (n * c - s) > 9 * (n * q - s * s) AS far_out
      FROM ({_RANKED_COSTS}))
GROUP BY treatment_type"""

COST_OUTLIERS_ITERATED = f"""
WITH RECURSIVE {_DEDUPLICATED_CTES},
passes AS (
    SELECT treatment_id, treatment_month, treatment_type, cost,
           0 AS removed_in_round, false AS removed, true AS shrank
    FROM facts WHERE cost IS NOT NULL
    UNION ALL
    SELECT treatment_id, treatment_month, treatment_type, cost, removed_in_round + 1, far_out,
           bool_or(far_out) OVER (PARTITION BY treatment_type)
    FROM (SELECT *, (cost * 100)::HUGEINT AS c, count(*) OVER kind AS n,
                 sum(c) OVER kind AS s, sum(c * c) OVER kind AS q,
                 (n * c - s) * (n * c - s) > 9 * (n * q - s * s) AS far_out
          FROM passes WHERE shrank AND NOT removed
          WINDOW kind AS (PARTITION BY treatment_type)))
SELECT * EXCLUDE (removed, shrank) FROM passes WHERE removed"""

EXPECTED_COST_MODEL = f"""
WITH {_DEDUPLICATED_CTES}
SELECT treatment_id, treatment_month, treatment_type, cost,
       exp(CASE WHEN min(x) OVER kind = max(x) OVER kind THEN avg(y) OVER kind
           ELSE regr_intercept(y, x) OVER kind + x * regr_slope(y, x) OVER kind END
       ) AS expected_cost,
       cost / expected_cost AS cost_ratio
FROM (SELECT *, ln(duration_minutes) AS x, ln(cost) AS y
      FROM facts WHERE cost > 0 AND duration_minutes > 0)
WINDOW kind AS (PARTITION BY treatment_type)"""
