"""DataFrame transformations for upserting a batch into a table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.rows import KeyBitmapFilter
from wardbook.operators.skew import is_broadcastable


def collapse_batch(
    batch: DataFrame, key: Sequence[str], update_columns: Sequence[str], order: str
) -> DataFrame:
    """Reduce a batch to one row per key, equivalent to upserting its rows in ``order``.

    A key's first row would be inserted and the others would update it, so ``update_columns``
    come from the last row and all other columns from the first, nulls included.
    """
    aggs = [
        (F.max_by if name in update_columns else F.min_by)(name, order).alias(name)
        for name in batch.columns
        if name not in (*key, order)
    ]
    return batch.groupBy(*key).agg(*aggs) if aggs else batch.select(*key).distinct()


def outer_join_on_key(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join both sides on ``key``, adding ``in_stored`` and ``in_batch`` flags.

    Non-key columns are qualified as ``stored.name`` and ``batch.name``. Keys must be unique on
    each side, which also means that the join has no hot keys.
    """
    left = stored.withColumn("_present", F.lit(True)).alias("stored")
    right = batch.withColumn("_present", F.lit(True)).alias("batch")
    return left.join(right, list(key), "full").select(
        "*",
        F.col("stored._present").isNotNull().alias("in_stored"),
        F.col("batch._present").isNotNull().alias("in_batch"),
    )


def merge(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Return the result of upserting ``batch`` into ``stored``.

    The batch must have the same columns and one row per key. Rows with new keys are inserted.
    Existing rows take the batch's ``update_columns``, including nulls, and keep their other
    values. No rows are deleted.
    """

    def merge_column(name: str) -> Column:
        from_batch = (
            F.col("in_batch") if name in update_columns else ~F.col("in_stored")
        )
        return F.when(from_batch, F.col(f"batch.{name}")).otherwise(
            F.col(f"stored.{name}")
        )

    columns = [
        name if name in key else merge_column(name).alias(name)
        for name in stored.columns
    ]
    if is_broadcastable(stored) or not is_broadcastable(batch):
        return outer_join_on_key(stored, batch, key).select(columns)
    # A full outer join cannot broadcast the small batch, so unmatched stored rows bypass it.
    matched = stored.join(batch, list(key), "left_semi")
    upserted = outer_join_on_key(matched, batch, key).select(columns)
    return upserted.unionByName(stored.join(batch, list(key), "left_anti"))


def split_unmatched_rows(
    stored: DataFrame, batch: DataFrame, shared_keys: DataFrame, batch_condition: Column
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the unmatched rows that can bypass a merge, then each side's possible matches.

    ``shared_keys`` holds the keys present on both sides. Only batch rows that satisfy
    ``batch_condition`` can match.
    """
    key_filter = KeyBitmapFilter(shared_keys)
    (unchanged, stored), (inserts, batch) = key_filter.split(stored), key_filter.split(
        batch, batch_condition
    )
    return unchanged.unionByName(inserts), stored, batch


def checksum(columns: Sequence[str]) -> Column:
    """Build an order-independent checksum from the row count and two sums of 64-bit hashes."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    values = [
        value for name in columns for value in (F.col(name).isNull(), F.col(name))
    ]
    hashes = (
        F.xxhash64(F.lit(seed), *values).cast("decimal(19,0)") for seed in range(2)
    )
    return F.struct(F.count("*"), *map(F.sum, hashes))


def find_new_rows(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``stored``."""
    return batch.join(stored, list(key), "left_anti")


def changed_rows(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` that differ from the matching stored row in any of ``columns``."""
    previous = stored.select(
        *key, *(F.col(name).alias(f"_was_{name}") for name in columns)
    )
    equality_checks = (
        F.col(name).eqNullSafe(F.col(f"_was_{name}")) for name in columns
    )
    return (
        batch.join(previous, list(key))
        .filter(~reduce(and_, equality_checks))
        .select(batch.columns)
    )
