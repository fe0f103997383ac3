"""Cost outlier detection. Treatment types are matched exactly, with null as its own group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.etl.measures import OUTLIER_ZSCORE_THRESHOLD
from wardbook.operators.outliers import (
    VALUES_PER_TASK,
    compute_exact_bounds,
    compute_trimming_passes,
)
from wardbook.operators.ranks import find_top_percent_cutoff
from wardbook.operators.skew import skew_join
from wardbook.schemas import FACT_TREATMENT
from wardbook.scratch import materialize
from wardbook.session import run_in_parallel
from wardbook.warehouse.star import Star

_FACT_COLUMNS = (*FACT_TREATMENT.key, "treatment_type", "cost")


def compare_outlier_methods(star: Star) -> DataFrame:
    """Count costs beyond three standard deviations, in the top 1%, and in both, by treatment type.

    Both thresholds are computed globally, not per type. Duplicate rows are counted individually.
    """
    cost_facts = _prepare_cost_facts(star.facts)
    bounds_df = compute_exact_bounds(
        cost_facts, [], "cents", deviations=OUTLIER_ZSCORE_THRESHOLD
    )
    bounds, cutoff = run_in_parallel(
        cost_facts.sparkSession,
        [bounds_df.first, lambda: find_top_percent_cutoff(cost_facts, "cost")],
    )
    is_zscore_outlier = ~F.col("cents").between(F.lit(bounds.low), F.lit(bounds.high))
    is_top_percent = F.col("cost") >= F.lit(cutoff)
    return cost_facts.groupBy("treatment_type").agg(
        F.count("*").alias("treatment_count"),
        F.count_if(is_zscore_outlier).alias("zscore_outliers"),
        F.count_if(is_top_percent).alias("top_percent"),
        F.count_if(is_zscore_outlier & is_top_percent).alias("in_both"),
    )


def find_cost_outliers_iteratively(
    star: Star, values_per_task: int = VALUES_PER_TASK
) -> DataFrame:
    """Find cost outliers per treatment type by repeating 3-sigma clipping until convergence.

    Returns each outlier fact once, with the pass that removed it. The passes operate on each
    type's distinct costs, so the fact table is scanned only twice.
    """
    cost_facts = _prepare_cost_facts(star.facts).withColumnsRenamed(
        {"kind": "group", "cents": "value"}
    )
    deduplicated = cost_facts.dropDuplicates(list(FACT_TREATMENT.key))
    counts = deduplicated.groupBy("group", "value").agg(F.count("*").alias("weight"))
    passes = compute_trimming_passes(
        materialize(counts, "costs"), OUTLIER_ZSCORE_THRESHOLD, values_per_task
    )
    return (
        skew_join(cost_facts, passes, ["group"], spread_by=["treatment_id"])
        .filter("value between least and most and value not between low and high")
        .select(*_FACT_COLUMNS, F.col("number").alias("removed_in_round"))
        .distinct()
    )


def estimate_expected_costs(star: Star) -> DataFrame:
    """Compare each fact's cost with the expected cost for its treatment type and duration.

    Fits a least-squares regression of log cost on log duration per type in a single aggregation.
    Facts are deduplicated, and those without a positive cost and duration are excluded.
    """
    valid_facts = star.facts.filter(
        (F.col("cost") > 0) & (F.col("duration_minutes") > 0)
    )
    facts = materialize(
        valid_facts.select(*_FACT_COLUMNS, "duration_minutes").distinct(), "facts"
    )
    facts = facts.withColumn("kind", _treatment_type_key())
    x, y = F.log("duration_minutes"), F.log("cost")
    slope = F.when(F.min(x) < F.max(x), F.regr_slope(y, x)).otherwise(0.0)
    model_params = facts.groupBy("kind").agg(
        slope.alias("slope"), F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y")
    )
    joined = skew_join(
        facts, materialize(model_params, "lines"), ["kind"], spread_by=["treatment_id"]
    )
    expected_cost = F.exp(F.col("mean_y") + F.col("slope") * (x - F.col("mean_x")))
    return joined.select(
        *_FACT_COLUMNS,
        expected_cost.alias("expected_cost"),
        (F.col("cost") / expected_cost).alias("cost_ratio"),
    )


def _prepare_cost_facts(facts: DataFrame) -> DataFrame:
    cents = (F.col("cost") * 100).cast("bigint")
    return facts.filter(F.col("cost").isNotNull()).withColumns(
        {"kind": _treatment_type_key(), "cents": cents}
    )


def _treatment_type_key() -> Column:
    """Wrap the treatment type in a struct to make a null-safe join key."""
    return F.struct("treatment_type")
