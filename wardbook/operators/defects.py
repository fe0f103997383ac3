"""Inject defects into a clean table to test the data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_HASH_BUCKETS = 2**40
_BIGINT_MAX = 2**63 - 1


class Defect(NamedTuple):
    """Set ``column`` to ``value`` in a fraction (``share``) of rows, flagged in column ``name``."""

    name: str
    share: float
    column: str
    value: Column


def inject_defects(
    df: DataFrame, row_id: str, defects: Sequence[Defect], seed: int = 0
) -> DataFrame:
    """Apply each defect independently; later defects overwrite earlier ones in the same column.

    Rows are sampled by hashing ``row_id``, so results are independent of row order, partitioning
    and retries.
    """
    flagged = df.withColumns(
        {
            d.name: draw(row_id, d.name, _NUM_HASH_BUCKETS, seed)
            < int(d.share * _NUM_HASH_BUCKETS)
            for d in defects
        }
    )
    for name, _, column, value in defects:
        flagged = flagged.withColumn(
            column, F.when(F.col(name), value).otherwise(F.col(column))
        )
    return flagged


def draw(row_id: str, salt: str, num_buckets: int, seed: int = 0) -> Column:
    """Hash the row id and salt to a deterministic bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(F.lit(f"{seed}/{salt}"), row_id), F.lit(num_buckets))


def find_unused_ids(df: DataFrame, key: str, max_count: int) -> range:
    """Return between 1 and ``max_count`` consecutive 64-bit ids that are absent from ``df``."""
    max_id = df.agg(F.max(key)).first()[0] or 0
    if max_id < _BIGINT_MAX:
        return range(max_id + 1, min(max_id + max_count, _BIGINT_MAX) + 1)
    unused_ids = df.select(F.try_subtract(key, F.lit(1)).alias(key)).subtract(
        df.select(key)
    )
    unused_id = unused_ids.agg(F.max(key)).first()[0]
    return range(unused_id, unused_id + 1)
