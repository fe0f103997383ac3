"""Outlier detection by distance from the mean, in population standard deviations."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.numbers import nan_to_null
from wardbook.operators.rows import union_by_name
from wardbook.operators.skew import skew_join
from wardbook.scratch import materialize

# Maximum distinct values per group to process in a single task (about 16 MB).
VALUES_PER_TASK = 1_000_000

_PASS_SCHEMA = "least bigint, most bigint, low bigint, high bigint, number int"
_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def zscore(df: DataFrame, column: str) -> Column:
    """Eagerly compute statistics for ``column`` over ``df`` and return a z-score expression.

    Missing values score null. If the standard deviation is 0 or undefined, every row scores 0.
    """
    value = nan_to_null(F.col(column).cast("double"))
    # Rounding can give a constant column a tiny nonzero stddev, so also check that min < max.
    stats = df.agg(F.avg(value), F.stddev_pop(value), F.min(value) < F.max(value))
    mean, stddev, has_variance = stats.first()
    if has_variance and stddev > 0 and math.isfinite(stddev):
        return (value - mean) / stddev
    return F.lit(0.0)


def compute_exact_bounds(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str = "1",
    deviations: int = 3,
) -> DataFrame:
    """Compute bounds within ``deviations`` standard deviations of the mean per group of integers.

    ``least`` and ``most`` are the group's min and max; ``low`` and ``high`` clamp them to the
    non-outlier range. Bounds are inclusive, and floating point cannot resolve values exactly on
    the threshold, so it only estimates the nearest integer to each bound. That candidate is then
    checked with integer arithmetic. ``weight`` is a SQL expression for each row's frequency.
    """
    moments = df.groupBy(*keys).agg(
        F.expr(f"cast(sum({weight}) as {_EXACT_DECIMAL_TYPE}) as n"),
        F.expr(f"sum(cast({value} as {_EXACT_DECIMAL_TYPE}) * {weight}) as total"),
        F.expr(
            f"sum(cast({value} as {_EXACT_DECIMAL_TYPE}) * {value} * {weight}) as squares"
        ),
        F.min(value).alias("least"),
        F.max(value).alias("most"),
    )
    # Centre on the integer part of the mean to keep every product below within 38 digits.
    centred = moments.selectExpr(
        "*",
        "total div n as centre",
        "total - n * centre as rest",
        "squares - centre * (total + rest) as spread",
        "double(rest) / double(n) as shift",
        f"{deviations} * sqrt(greatest(double(spread) / double(n) - shift * shift, 0)) as reach",
        f"cast(rint(shift - reach) as {_EXACT_DECIMAL_TYPE}) as down",
        f"cast(rint(shift + reach) as {_EXACT_DECIMAL_TYPE}) as up",
    )

    def is_outlier_sql(offset: str) -> str:
        """Return expanded SQL for (n * offset - rest)^2 > deviations^2 * (n * spread - rest^2)."""
        deviations_squared = deviations**2
        excess = f"n * {offset} * {offset} - 2 * {offset} * rest - {deviations_squared} * spread"
        return f"n * ({excess}) + {deviations_squared + 1} * rest * rest > 0"

    return centred.selectExpr(
        *keys,
        "least",
        "most",
        f"greatest(least, bigint(centre + down) + int(down < shift and {is_outlier_sql('down')})) as low",
        f"least(most, bigint(centre + up) - int(up > shift and {is_outlier_sql('up')})) as high",
    )


def compute_trimming_passes(
    counts: DataFrame, deviations: int = 3, values_per_task: int = VALUES_PER_TASK
) -> DataFrame:
    """Iteratively trim each group's outliers until none remain (sigma clipping).

    ``counts`` has a ``group``, an integer ``value`` and its ``weight``, with one row per distinct
    value. A group's remaining values always form a single range, so each pass that removes values
    is returned as its ``number`` plus the columns of :func:`compute_exact_bounds`.

    Low-cardinality groups are trimmed in a single task, regardless of their total weight. Larger
    groups require one distributed aggregation per pass.
    """
    sizes = counts.groupBy("group").agg(
        F.count("*").alias("values"), F.sum("weight").alias("n")
    )
    # Among n values, none can be more than sqrt(n - 1) standard deviations from the mean.
    sizes = materialize(sizes.where(F.col("n") > deviations**2 + 1), "sizes")
    with_sizes = skew_join(counts, sizes, ["group"], spread_by=["value"])
    fits_in_task = F.col("values") <= values_per_task
    passes = [
        _trim_in_tasks(
            with_sizes.where(fits_in_task).select(counts.columns), deviations
        )
    ]
    if not sizes.where(~fits_in_task).isEmpty():
        passes += _trim_by_aggregation(
            with_sizes.where(~fits_in_task).select(counts.columns), deviations
        )
    return union_by_name(passes)


def _trim_by_aggregation(counts: DataFrame, deviations: int) -> Iterator[DataFrame]:
    remaining = counts
    for pass_number in count(1):
        bounds = compute_exact_bounds(
            remaining, ["group"], "value", "weight", deviations
        )
        narrowed_bounds = materialize(
            bounds.where("least < low or high < most"), "limits"
        )
        if narrowed_bounds.isEmpty():
            return
        yield narrowed_bounds.withColumn("number", F.lit(pass_number))
        with_bounds = skew_join(counts, narrowed_bounds, ["group"], spread_by=["value"])
        remaining = with_bounds.where("value between low and high").select(
            counts.columns
        )


def _trim_in_tasks(counts: DataFrame, deviations: int) -> DataFrame:
    def trim_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("value")
        values = pdf["value"].tolist()
        weights = pdf["weight"].tolist()
        moments = [
            [0, *accumulate(w * v**p for v, w in zip(values, weights))]
            for p in range(3)
        ]
        group, passes = pdf["group"].iloc[0], []
        start, stop = 0, len(values)
        while True:
            n, total, sum_squares = (
                prefix_sums[stop] - prefix_sums[start] for prefix_sums in moments
            )
            margin = math.isqrt(deviations**2 * (n * sum_squares - total**2))
            min_value = values[start]
            max_value = values[stop - 1]
            low = max(min_value, -((margin - total) // n))
            high = min(max_value, (total + margin) // n)
            if (low, high) == (min_value, max_value):
                return pd.DataFrame(passes)
            passes.append((group, min_value, max_value, low, high, len(passes) + 1))
            start, stop = bisect_left(values, low), bisect_right(values, high)

    schema = f"group {counts.schema['group'].dataType.simpleString()}, {_PASS_SCHEMA}"
    return materialize(
        counts.groupBy("group").applyInPandas(trim_group, schema), "limits"
    )
