"""Single-pass approximate aggregates using mergeable sketches. Duplicate rows are counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.etl.measures import get_metric_values
from wardbook.functions.times import truncate_to_month
from wardbook.operators.rows import union_with_labels
from wardbook.warehouse.star import Star

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


def approx_medians(star: Star, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Return the value count and approximate median of cost and both duration metrics."""
    median = F.approx_percentile("value", 0.5, accuracy).cast("decimal(12,2)")
    estimates = {
        metric: values.agg(
            F.count("*").alias("value_count"), median.alias("approx_median")
        )
        for metric, values in get_metric_values(star.appointments, star.facts).items()
    }
    return union_with_labels(estimates, "metric")


def approx_top_percent_cutoffs(
    star: Star, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the 99th percentile of cost per month, plus an overall row with a null month."""
    return (
        star.facts.filter(F.col("cost").isNotNull())
        .rollup("treatment_month")
        .agg(
            F.count("*").alias("cost_count"),
            F.approx_percentile("cost", 0.99, accuracy).alias("cutoff"),
        )
    )


def approx_monthly_patients(star: Star, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Estimate the monthly and cumulative distinct patient counts."""
    monthly_sketches = (
        star.appointments.filter(F.col("start_time").isNotNull())
        .groupBy(truncate_to_month(F.col("start_time")).alias("visit_month"))
        .agg(
            F.count("*").alias("appointment_count"),
            F.hll_sketch_agg("patient_id", log_size).alias("patients"),
        )
    )
    # The unpartitioned window only processes one fixed-size sketch per calendar month.
    cumulative_sketch = F.hll_union_agg("patients").over(Window.orderBy("visit_month"))
    return monthly_sketches.select(
        "visit_month",
        "appointment_count",
        F.hll_sketch_estimate("patients").alias("approx_patients"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_patients_to_date"),
    )
