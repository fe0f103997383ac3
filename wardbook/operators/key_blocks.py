"""Exact key sets stored as bitmap blocks of 64 consecutive ids, one bit per id.

Each task shuffles one row per block instead of one per key. The savings are greatest for
sequential ids; an isolated id occupies a whole block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

_IDS_PER_BLOCK = 64


def build_key_blocks(
    df: DataFrame, keys: Sequence[str], other: DataFrame | None = None
) -> DataFrame:
    """Aggregate the keys of ``df`` and ``other`` into one row per block. Null keys compare equal.

    The first column in ``keys`` is the id; if it is not integral, each key gets its own block.
    ``_own`` and ``_other`` are the key bitmaps of ``df`` and ``other``. ``_surplus`` counts duplicate
    rows in ``df``, excluding first occurrences. ``_may_repeat`` is the bitmap of its duplicate keys,
    or of all its keys in the block if any of them occurs more than twice.
    """
    is_own = F.col("_is_own")
    key_rows = df.select(*keys, F.lit(True).alias("_is_own"))
    if other is not None:
        key_rows = key_rows.union(other.select(*keys, F.lit(False)))
    group_keys = list(keys)
    bit = F.lit(1).cast("long")
    if _has_integral_id(key_rows, keys):
        group_keys[0] = _decode_block_id(key_rows, keys[0], F.lit(0))
        bit_offset = F.coalesce(F.col(keys[0]).bitwiseAND(_IDS_PER_BLOCK - 1), F.lit(0))
        bit = F.call_function("shiftleft", bit, bit_offset.cast("int"))
    own_bit = F.when(is_own, bit).otherwise(0)
    own_bitmap = F.bit_or(own_bit)
    duplicate_count = F.count_if(is_own) - F.bit_count(own_bitmap)
    # If keys with an even row count account for all duplicate rows, no other key is duplicated.
    even_bitmap = own_bitmap.bitwiseXOR(F.bit_xor(own_bit))
    return key_rows.groupBy(*group_keys).agg(
        own_bitmap.alias("_own"),
        F.bit_or(F.when(~is_own, bit).otherwise(0)).alias("_other"),
        duplicate_count.alias("_surplus"),
        F.when(duplicate_count == F.bit_count(even_bitmap), even_bitmap)
        .otherwise(own_bitmap)
        .alias("_may_repeat"),
    )


def shared_bits() -> Column:
    """Return a block's bitmap of keys present in both tables."""
    return F.col("_own").bitwiseAND(F.col("_other"))


def missing_bits() -> Column:
    """Return a block's bitmap of keys present only in the other table."""
    return F.col("_other").bitwiseAND(F.bitwise_not("_own"))


def decode_block_keys(
    blocks: DataFrame, keys: Sequence[str], bitmap: Column
) -> DataFrame:
    """Decode ``bitmap`` into one row per key."""
    blocks = blocks.select(*keys, bitmap.alias("_bits")).filter(F.col("_bits") != 0)
    if not _has_integral_id(blocks, keys):
        return blocks.select(*keys)
    exploded = blocks.withColumn(
        "_place", F.explode(F.sequence(F.lit(0), F.lit(_IDS_PER_BLOCK - 1)))
    )
    set_bits = exploded.filter(F.getbit("_bits", "_place") == 1)
    return set_bits.select(
        _decode_block_id(blocks, keys[0], F.col("_place")), *keys[1:]
    )


def _has_integral_id(df: DataFrame, keys: Sequence[str]) -> bool:
    return bool(keys) and isinstance(
        df.select(keys[0]).schema[0].dataType, IntegralType
    )


def _decode_block_id(df: DataFrame, id_column: str, bit_offset: Column) -> Column:
    decoded_id = F.col(id_column).bitwiseAND(-_IDS_PER_BLOCK).bitwiseOR(bit_offset)
    return decoded_id.cast(df.select(id_column).schema[0].dataType).alias(id_column)
