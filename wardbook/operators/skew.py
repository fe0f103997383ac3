"""Skew handling for joins and partitioned writes with hot keys.

A standing appointment, the duty desk or the walk-in account can make up a third of all rows, and a
plain shuffle join would send them all to one task. Adaptive query execution (AQE) splits a skewed
partition only if both sides come directly from a shuffle, which is not the case for a parent table
that has just been deduplicated.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 5
# Below this size, AQE would coalesce the whole table into one partition anyway.
_MIN_SPLIT_BYTES = 1 << 20
_DOMINANT_SHARE = 0.15
_SALTS_PER_PARTITION = 8
_SALT_COLUMN = "_salt"


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and tends to be high."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str | Column], min_share: float | None = None
) -> list[int]:
    """Return the ``xxhash64`` of each key with more than ``min_share`` of the rows.

    There are fewer than ``1 / min_share`` such keys. The default threshold is half of a shuffle
    partition. Hot keys are detected from a sample, which is safe because they affect only how work
    is distributed, never the result.
    """
    return sorted(_estimate_hot_key_shares(df, keys, min_share))


def _estimate_hot_key_shares(
    df: DataFrame, keys: Sequence[str | Column], min_share: float | None = None
) -> dict[int, float]:
    if estimate_size_bytes(df) < _MIN_SPLIT_BYTES and is_broadcastable(df):
        return {}
    min_share = min_share or 0.5 / get_shuffle_partitions(df)
    hashes = df.select(F.xxhash64(*keys).alias("hash")).sample(_SAMPLE_FRACTION, seed=0)
    # The rollup's grand total sorts before the per-key counts, so one pass yields both.
    counts = hashes.rollup("hash").count().orderBy(F.desc("count"), "hash")
    top_counts = dict(counts.limit(math.ceil(1 / min_share) + 1).collect())
    sample_size = top_counts.pop(None, 0)
    threshold = max(min_share * sample_size, _MIN_SAMPLED_ROWS - 1)
    return {
        key: count / sample_size
        for key, count in top_counts.items()
        if count > threshold
    }


def _salt_counts(
    key_hash: Column, shares: Mapping[int, float], partitions: int
) -> Column:
    """Return a salt count proportional to each hot key's share, at most 16 per partition in total."""
    keys_by_salt_count = defaultdict(list)
    for hot_key, share in shares.items():
        keys_by_salt_count[
            2 ** math.ceil(math.log2(share * partitions * _SALTS_PER_PARTITION))
        ].append(hot_key)
    cases = (
        F.when(key_hash.isin(hot_keys), count)
        for count, hot_keys in keys_by_salt_count.items()
    )
    return F.coalesce(*cases, F.lit(1))


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting hot keys. Supports inner, left, semi and anti joins.

    A lookup within the broadcast threshold is left for Spark to broadcast. Otherwise, rows with a
    hot key are salted by their ``spread_by`` columns, and only those keys' lookup rows are
    replicated for every salt. The salt is a hash, so partitioning is deterministic on task retries.

    Pass ``sample_from`` to detect hot keys from a table that has a similar key distribution and is
    cheaper to read than ``df``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Cannot salt a {how} join")
    keys = list(keys)
    if is_broadcastable(lookup):
        return df.join(lookup, keys, how)
    common_schema = df.select(keys).union(lookup.select(keys)).schema
    cast_keys = [F.col(field.name).cast(field.dataType) for field in common_schema]
    hot_key_shares = _estimate_hot_key_shares(
        df if sample_from is None else sample_from, cast_keys
    )
    if not hot_key_shares:
        return df.join(lookup, keys, how)
    num_salts = _salt_counts(
        F.xxhash64(*cast_keys), hot_key_shares, get_shuffle_partitions(df)
    )
    salted = df.withColumn(_SALT_COLUMN, F.pmod(F.hash(*spread_by), num_salts))
    replicated = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def repartition_for_write(
    df: DataFrame,
    column: str,
    sample_from: DataFrame | None = None,
    row_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Repartition ``df`` so a write partitioned by ``column`` produces few, evenly sized files.

    Rebalancing sends a rare value's rows to one task and splits a frequent value's rows by size.
    A value that dominates the table is salted across all tasks. See :func:`skew_join` for
    ``sample_from``. Sampling is skipped if per-value ``row_counts`` are provided.
    """
    if row_counts is None:
        sample_source = df if sample_from is None else sample_from
        hot_keys = (
            []
            if is_broadcastable(sample_source)
            else find_hot_keys(sample_source, [column], _DOMINANT_SHARE)
        )
        is_hot = F.xxhash64(column).isin(hot_keys)
    else:
        threshold = _DOMINANT_SHARE * sum(row_counts.values())
        hot_keys = [value for value, count in row_counts.items() if count > threshold]
        is_hot = reduce(or_, map(F.col(column).eqNullSafe, hot_keys), F.lit(False))
    if not hot_keys:
        return df.hint("rebalance", column)
    # Hash the partition ID too, so identical rows from different partitions get different salts.
    salt = F.when(is_hot, F.hash(F.spark_partition_id(), *df.columns))
    return (
        df.withColumn(_SALT_COLUMN, salt)
        .hint("rebalance", column, _SALT_COLUMN)
        .drop(_SALT_COLUMN)
    )
