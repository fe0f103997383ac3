"""Detect data quality anomalies by comparing a pending extract with previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANOMALY_ZSCORE_THRESHOLD = 3


def score_against_history(
    results: DataFrame,
    audit_log: DataFrame,
    threshold: float = ANOMALY_ZSCORE_THRESHOLD,
) -> DataFrame:
    """Compute the z-score of each logged check's failure rate against its historical rates.

    ``results`` come from :func:`~wardbook.etl.validation.run_checks`. Log rows with a null count
    or no input rows are ignored. If the history is empty or has zero variance, the score is 0.
    """
    check_keys = ["table_name", "check_name"]
    failure_rate = F.try_divide("invalid_records", "rows_in")
    previous_runs = audit_log.filter(
        F.col("invalid_records").isNotNull() & (F.col("rows_in") > 0)
    )
    baseline = previous_runs.groupBy(check_keys).agg(
        F.count("*").alias("runs"),
        F.avg(failure_rate).alias("usual_share"),
        F.when(
            F.min(failure_rate) < F.max(failure_rate), F.stddev_pop(failure_rate)
        ).alias("deviation"),
    )
    current_results = results.filter(F.col("log_order").isNotNull()).withColumnsRenamed(
        {"source_rows": "rows_in", "failing_rows": "invalid_records"}
    )
    failure_rate = F.coalesce(failure_rate, F.lit(0.0))
    zscore = F.coalesce(
        F.try_divide(failure_rate - F.col("usual_share"), "deviation"), F.lit(0.0)
    )
    return current_results.join(baseline, check_keys, "left").select(
        *check_keys,
        "rows_in",
        "invalid_records",
        failure_rate.alias("invalid_share"),
        F.coalesce("runs", F.lit(0)).alias("logged_runs"),
        "usual_share",
        zscore.alias("share_zscore"),
        (F.abs(zscore) > threshold).alias("is_unusual"),
    )
