"""Exact medians and percentile cutoffs without a global sort.

Spark's ``median`` sends every distinct value to one task, and ``percent_rank`` every row. Here
each pass builds a histogram with a bounded number of buckets, and the next pass refines only the
bucket containing the target rank. Two passes usually suffice, and only bucket counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_BUCKETS_PER_E_FOLD = 64
_BUCKETS_PER_REFINEMENT = 2048

Number = int | float | Decimal


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return the middle value, the mean of the two middle values, or None if there are no values."""
    middle = find_values_at_ranks(df, column, lambda n: ((n + 1) // 2, n // 2 + 1))
    return float(middle[0]) / 2 + float(middle[1]) / 2 if middle else None


def find_top_percent_cutoff(
    df: DataFrame, column: str, percent: int = 1
) -> Number | None:
    """Return the lowest value whose descending percent rank is at most ``percent / 100``."""
    cutoff = find_values_at_ranks(df, column, lambda n: (n - (n - 1) * percent // 100,))
    return cutoff[0] if cutoff else None


def find_values_at_ranks(
    df: DataFrame, column: str, get_ranks: Callable[[int], Sequence[int]]
) -> list[Number]:
    """Return the values at the given 1-based ranks in ascending sort order.

    ``get_ranks`` takes the number of values and must return ranks in ascending order. Nulls and
    NaNs are ignored. If no values remain, the result is an empty list.
    """
    values = df.select(F.col(column).alias("value")).dropna()
    value = F.col("value").cast("double")
    log_bucket = F.rint(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_E_FOLD)
    buckets = _collect_histogram(values, log_bucket)
    if not buckets:
        return []
    return _search_buckets(
        values, buckets, get_ranks(sum(bucket.size for bucket in buckets))
    )


def _search_buckets(
    values: DataFrame, buckets: list[Row], ranks: Sequence[int]
) -> list[Number]:
    results = []
    rank_offset = 0
    for low, high, size in buckets:
        local_ranks = [
            rank - rank_offset
            for rank in ranks
            if rank_offset < rank <= rank_offset + size
        ]
        rank_offset += size
        if low == high or set(local_ranks) <= {1, size}:
            results += [low if rank == 1 else high for rank in local_ranks]
        else:
            normalized = (F.col("value") - low).cast("double") / float(high - low)
            bucket_values = values.filter(F.col("value").between(low, high))
            sub_buckets = _collect_histogram(
                bucket_values, F.floor(normalized * _BUCKETS_PER_REFINEMENT)
            )
            results += _search_buckets(values, sub_buckets, local_ranks)
    return results


def _collect_histogram(values: DataFrame, bucket: Column) -> list[Row]:
    histogram = values.groupBy(bucket).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
    )
    return sorted(histogram.select("low", "high", "size").collect())
