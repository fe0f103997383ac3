"""Helpers for reading and filtering a corpus without shuffling all of its text."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.scratch import materialize

# Composite key that distinguishes documents even when ids are duplicated or null.
ROW_KEY = ("doc_id", "text_hash")
_SIEVE_WORDS = 1 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20


def doc_id() -> Column:
    return F.col("doc_id").cast("long")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, a non-null ``text`` and any ``extra_cols``."""
    text = text_or_empty()
    return docs.select(
        doc_id().alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *extra_cols,
    )


def row_key() -> Column:
    """Return a document's :data:`ROW_KEY` as a struct, for use as a null-safe join key."""
    return F.struct(
        doc_id().alias("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def map_batches(rows: DataFrame, func: Callable, schema: str | StructType) -> DataFrame:
    """Run ``rows.mapInArrow(func, schema)``, with small batches unless a size is configured.

    Each batch is held twice off-heap and once more in Python, and can reach 64 MB by default.
    The limit is set in the session config and remains in effect after this call.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_unused_memory()

    if rows.sparkSession.conf.get(_BATCH_LIMIT, None) is None:
        rows.sparkSession.conf.set(_BATCH_LIMIT, _BATCH_BYTES)
    return rows.mapInArrow(process_partition, schema)


def _release_unused_memory() -> None:
    """Release the peak memory that Arrow and glibc would retain in a reused Python worker."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


class FilterResult(NamedTuple):
    suspects: DataFrame
    cleared: DataFrame


def sieve(rows: DataFrame, lookup_keys: DataFrame, key: str = "doc_id") -> FilterResult:
    """Split ``rows`` into possible matches and definite non-matches on the integer ``key``.

    ``lookup_keys`` populates a single-hash Bloom filter of 2^20 words, which bounds the broadcast
    size. Only the possible matches (``suspects``) then need a shuffle. Beyond about ten million
    keys the filter saturates and prunes fewer rows, which affects performance but not correctness.
    """

    def get_bit_position(keys: Column) -> tuple[Column, Column]:
        key_hash = F.xxhash64(keys.cast("long"))
        return F.pmod(F.shiftright(key_hash, 6), _SIEVE_WORDS), F.pmod(
            key_hash, 64
        ).cast("int")

    word, bit = get_bit_position(F.col(key))
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    bitmap = lookup_keys.groupBy(word.alias("word")).agg(mask.alias("mask"))
    word, bit = get_bit_position(rows[key])
    is_set = (word == bitmap["word"]) & (F.bit_get(bitmap["mask"], bit) == 1)
    return FilterResult(
        *(rows.join(F.broadcast(bitmap), is_set, how) for how in ("semi", "anti"))
    )


def exclude_rows(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return ``docs`` without the rows whose :data:`ROW_KEY` appears in ``exclusions``."""
    candidates, unmatched = sieve(docs, exclusions)
    keyed = candidates.select(row_key().alias("key"), F.struct("*").alias("row"))
    keys = materialize(
        exclusions.select(F.struct(*ROW_KEY).alias("key")).distinct(), "unwanted"
    )
    return unmatched.union(keyed.join(keys, "key", "anti").select("row.*"))


def apply_keep_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``decisions``, which holds a :data:`ROW_KEY` and a ``kept`` flag.

    Kept rows are deduplicated by key. Rows without a decision are also retained.
    """
    candidates, unmatched = sieve(docs, decisions)
    keyed = candidates.select(row_key().alias("key"), F.struct("*").alias("row"))
    dropped_keys = (
        decisions.filter(~F.col("kept"))
        .select(F.struct(*ROW_KEY).alias("key"))
        .distinct()
    )
    retained = keyed.dropDuplicates(["key"]).join(dropped_keys, "key", "anti")
    return unmatched.union(retained.select("row.*"))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int = 0
) -> DataFrame:
    """Return the :func:`texts` and ``label`` for a sample of at most ``max_rows`` labelled ids.

    Rows of ``labels`` with a null ``doc_id`` or ``label`` are skipped, and an id with multiple
    labels takes the highest. The sample consists of the ids with the lowest seeded hashes.
    """
    valid_labels = labels.select(
        doc_id().alias("doc_id"), F.col("label").cast("int")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = valid_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(max_rows)
    return texts(docs).join(F.broadcast(sample), "doc_id")
