"""Row-level operators for deduplication, filtering, unions and counts."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.numbers import nan_to_null
from wardbook.operators.key_blocks import build_key_blocks, decode_block_keys
from wardbook.operators.skew import is_broadcastable
from wardbook.schemas import LINE_NO
from wardbook.scratch import materialize

_COPIES_PER_CHUNK = 65_536
# The KeyBitmapFilter bitmap has 2^25 bits, stored in at most 2^19 rows.
_BITMAP_BITS = 25


def keep_first(df: DataFrame, *keys: str, order: str = LINE_NO) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order``. Null keys form one group.

    Spark plans this as a window group limit before and after the shuffle, so each task emits one
    row per key regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


class KeyBitmapFilter:
    """Bloom-style filter that finds rows whose key may be in ``keys_df`` without shuffling them.

    Each key is hashed to one bit of a fixed-size bitmap, so the false positive rate grows as the
    bitmap fills. The filtered rows' key columns must match ``keys_df`` in name and type.
    """

    def __init__(self, keys_df: DataFrame):
        bit_index = F.shiftrightunsigned(
            F.xxhash64(*keys_df.columns), 64 - _BITMAP_BITS
        )
        word_index = F.shiftright(bit_index, 6)
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._bitmap = F.broadcast(materialize(bitmap, "sieve"))
        self._is_set = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) != 0
        )

    def split(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into (non-matches, possible matches). Rows failing ``condition`` never match."""
        may_match = self._is_set if condition is None else self._is_set & condition
        return tuple(
            df.join(self._bitmap, may_match, how) for how in ("left_anti", "left_semi")
        )


def split_duplicate_candidates(
    df: DataFrame, *keys: str, repeated: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is guaranteed unique and possible duplicates.

    Only key blocks are shuffled, followed by the candidate keys they cannot prove unique. Rows that
    miss the bitmap filter of duplicate keys need no deduplication. A small table is not worth
    splitting, so all its rows are candidates. Pass the duplicate keys as ``repeated``, if already
    known, to avoid recomputing them.
    """
    if is_broadcastable(df):
        return df.limit(0), df
    if repeated is None:
        _, candidates = KeyBitmapFilter(
            decode_block_keys(build_key_blocks(df, keys), keys, F.col("_may_repeat"))
        ).split(df)
        counts = candidates.groupBy(*keys).agg(F.count("*").alias("_rows"))
        repeated = counts.filter(F.col("_rows") > 1)
    return KeyBitmapFilter(repeated.select(*keys)).split(df)


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns({name: nan_to_null(F.col(name)) for name in float_columns})


def drop_required_nulls(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop the rows with a null or NaN in any ``required`` column. Nothing is imputed."""
    return df.dropna(subset=list(required))


def count_rows_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key with its count in ``copies``. Rows sharing a key must be identical."""
    value_aggs = [
        F.any_value(name).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(F.count("*").alias("copies"), *value_aggs)


def sort_and_repeat(
    df: DataFrame, order: Sequence[str], count_column: str = "copies"
) -> DataFrame:
    """Sort by ``order`` and repeat each row the number of times given in ``count_column``.

    Rows are split into chunks before the sort and exploded after it, so the copies are never
    shuffled and a row with a very high count still spans several tasks.
    """
    offsets = F.sequence(F.lit(0), F.col(count_column) - 1, F.lit(_COPIES_PER_CHUNK))
    chunks = df.withColumn("_done", F.explode(offsets)).orderBy(*order, "_done")
    chunk_size = F.least(
        F.col(count_column) - F.col("_done"), F.lit(_COPIES_PER_CHUNK)
    ).cast("int")
    repeated = chunks.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), chunk_size))
    )
    return repeated.drop(count_column, "_done", "_copy")


def create_literal_df(
    spark: SparkSession, ddl: str, records: Sequence[Mapping]
) -> DataFrame:
    """Create a small single-partition DataFrame of literals without starting a Python worker."""
    rows = F.from_json(F.lit(json.dumps(records)), f"array<struct<{ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs``, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union ``dfs``, adding each DataFrame's name in a leading ``label`` column."""
    return union_by_name(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )


def count_rows(
    dfs: Mapping[str, DataFrame], label: str, name: str = "row_count"
) -> DataFrame:
    """Return one row per DataFrame in ``dfs`` with its row count."""
    counts = {key: df.agg(F.count("*").alias(name)) for key, df in dfs.items()}
    return union_with_labels(counts, label)


def total(value: str | Column) -> Column:
    """Sum ``value``, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
