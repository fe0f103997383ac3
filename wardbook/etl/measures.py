"""Flags, aggregates and statistics over cleaned appointments and treatments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.numbers import nan_to_null
from wardbook.functions.times import format_month
from wardbook.operators.outliers import zscore
from wardbook.operators.ranks import exact_median
from wardbook.operators.rows import union_with_labels, total
from wardbook.session import run_in_parallel

FREQUENT_VISIT_THRESHOLD = 5
OUTLIER_ZSCORE_THRESHOLD = 3


def flag_cost_outliers(
    treatments: DataFrame, threshold: float = OUTLIER_ZSCORE_THRESHOLD
) -> DataFrame:
    """Add a table-wide ``cost_zscore``, and ``is_cost_outlier`` for ``abs(z) > threshold``."""
    scored_df = treatments.withColumn("cost_zscore", zscore(treatments, "cost"))
    is_outlier = F.coalesce(F.abs("cost_zscore") > threshold, F.lit(False))
    return scored_df.withColumn("is_cost_outlier", is_outlier)


def cost_per_patient(appointments: DataFrame, treatments: DataFrame) -> DataFrame:
    """Return total cost, treatment count and mean cost per treated patient, excluding orphans.

    Treatments are pre-aggregated per appointment to avoid skew in the join.
    """
    cost = nan_to_null(F.col("cost"))
    appointment_costs = treatments.groupBy("appointment_id").agg(
        F.sum(cost).alias("cost"),
        F.count(cost).alias("costs"),
        F.count("treatment_id").alias("n"),
    )
    visits = appointments.select("appointment_id", "patient_id").dropna()
    by_patient = appointment_costs.join(visits, "appointment_id").groupBy("patient_id")
    return by_patient.agg(
        total("cost").alias("total_cost"),
        F.sum("n").alias("treatment_count"),
        F.try_divide(F.sum("cost"), F.sum("costs")).alias("avg_cost"),
    )


def frequent_visitors(
    appointments: DataFrame, threshold: int = FREQUENT_VISIT_THRESHOLD
) -> DataFrame:
    """Count visits per patient and flag counts above ``threshold``."""
    visit_count = F.count("*")
    return (
        appointments.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            visit_count.alias("visit_count"),
            (visit_count > threshold).alias("is_frequent_visitor"),
        )
    )


def count_monthly_visits(appointments: DataFrame) -> DataFrame:
    """Count appointments per start month (``yyyy-MM``), in order. Empty months are omitted."""
    return (
        appointments.groupBy(format_month(F.col("start_time")).alias("month"))
        .agg(F.count("*").alias("appointment_count"))
        .orderBy(F.asc_nulls_last("month"))
    )


def get_metric_values(
    appointments: DataFrame, treatments: DataFrame
) -> dict[str, DataFrame]:
    """Map each summary metric to a DataFrame with one ``value`` column, excluding nulls and NaN."""
    metric_dfs = {
        "cost": treatments.select("cost"),
        "treatment_duration_minutes": treatments.select("duration_minutes"),
        "appointment_duration_minutes": appointments.select("duration_minutes"),
    }
    return {metric: df.toDF("value").dropna() for metric, df in metric_dfs.items()}


def compute_summary_statistics(
    appointments: DataFrame, treatments: DataFrame
) -> DataFrame:
    """Compute the mean, exact median, population stddev and count of cost and both durations.

    Each median takes a few passes over one column, so the inputs should be materialized.
    """
    metrics = get_metric_values(appointments, treatments)
    median_tasks = (
        partial(exact_median, values, "value") for values in metrics.values()
    )
    medians = run_in_parallel(appointments.sparkSession, median_tasks)
    summaries = {
        metric: values.agg(
            F.avg("value").alias("mean"),
            F.lit(median).cast("double").alias("median"),
            F.stddev_pop("value").alias("stddev"),
            F.count("*").alias("value_count"),
        )
        for (metric, values), median in zip(metrics.items(), medians)
    }
    return union_with_labels(summaries, "metric")
