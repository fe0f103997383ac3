"""Patient profiles and cohort retention. Duplicate rows are counted once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.analytics.billing import MONEY_TOTAL
from wardbook.etl.measures import FREQUENT_VISIT_THRESHOLD
from wardbook.functions.times import age_on, truncate_to_month, calendar_months_between
from wardbook.operators.skew import skew_join
from wardbook.schemas import DIM_APPOINTMENT, DIM_PATIENT, FACT_TREATMENT
from wardbook.warehouse.star import Star


def build_patient_profiles(star: Star, as_of: date | None = None) -> DataFrame:
    """Return one row per known patient: age on ``as_of``, visits, spend and top treatment type."""
    appointments = star.unique(DIM_APPOINTMENT)
    visit_stats = appointments.groupBy("patient_id").agg(
        F.count("*").alias("visit_count"),
        F.min("start_time").alias("first_visit"),
        F.max("start_time").alias("last_visit"),
    )
    profiles = (
        star.unique(DIM_PATIENT)
        .join(visit_stats, "patient_id", "left")
        .join(_aggregate_treatment_history(star, appointments), "patient_id", "left")
        .fillna(0, ["visit_count", "treatment_count"])
    )
    return profiles.select(
        "patient_id",
        age_on(F.col("dob"), as_of).alias("age"),
        "visit_count",
        (F.col("visit_count") > FREQUENT_VISIT_THRESHOLD).alias("is_frequent_visitor"),
        "first_visit",
        "last_visit",
        "treatment_count",
        F.coalesce("cost", F.lit(0)).cast(MONEY_TOTAL).alias("total_cost"),
        F.col("favourite.treatment_type").alias("top_treatment_type"),
    )


def _aggregate_treatment_history(star: Star, appointments: DataFrame) -> DataFrame:
    """Return each patient's treatment count, cost and most frequent type (lowest on ties)."""
    patient_treatments = skew_join(
        star.unique(FACT_TREATMENT),
        appointments.select("appointment_id", "patient_id"),
        ["appointment_id"],
        spread_by=["treatment_id"],
        sample_from=star.facts,
    )
    totals_by_type = patient_treatments.groupBy("patient_id", "treatment_type").agg(
        F.count("*").alias("treatments"), F.sum("cost").alias("cost")
    )
    sort_key = F.struct(-F.col("treatments"), "treatment_type")
    return totals_by_type.groupBy("patient_id").agg(
        F.sum("treatments").alias("treatment_count"),
        F.sum("cost").alias("cost"),
        F.min(F.when(F.col("treatment_type").isNotNull(), sort_key)).alias("favourite"),
    )


def compute_cohort_retention(star: Star) -> DataFrame:
    """Compute the monthly retention rate of each first-visit cohort."""
    patient_months = (
        star.appointments.filter(F.col("start_time").isNotNull())
        .select("patient_id", truncate_to_month(F.col("start_time")).alias("month"))
        .distinct()
    )
    # In both windows, a partition has at most one row per calendar month, regardless of visit count.
    cohort_month = F.min("month").over(Window.partitionBy("patient_id"))
    cohort_size = F.max("active_patients").over(Window.partitionBy("cohort_month"))
    months_since = calendar_months_between(F.col("cohort_month"), F.col("month"))
    return (
        patient_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_patients"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_patients",
        )
        .withColumn("retention", F.col("active_patients") / F.col("cohort_size"))
    )
