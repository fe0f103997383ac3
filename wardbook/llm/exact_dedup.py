"""Exact deduplication: group by a 128-bit content hash, then verify byte for byte.

Only ids and hashes are shuffled for the whole corpus. The texts of documents that share a hash
are then re-read and compared. Everything here is a native DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.corpus import doc_id, sieve, text_or_empty
from wardbook.operators.skew import skew_join
from wardbook.scratch import materialize


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    # On ASCII text, ``lower`` gives the same result many times faster.
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicates texts that are identical after the optional ``normalise`` step.

    Each group keeps its smallest id, or its largest with ``keep_largest``. A null id is kept only
    if the group has no other. Null and empty texts are duplicates of each other. Candidates are
    grouped by the first ``hash_bits`` of the SHA-256; fewer bits are slower but equally correct.
    """

    normalise: Callable[[Column], Column] | None = None
    keep_largest: bool = False
    hash_bits: int = 128

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

        Every occurrence of a duplicate row is returned and counted, with the same decision.
        """
        digests = self._digests(docs)
        candidate_ids = self._sharing_a_hash(digests)
        singletons = sieve(digests, candidate_ids).cleared.withColumns(
            {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
        )
        candidates = materialize(
            self._contents(sieve(docs, candidate_ids).suspects), "suspects"
        )
        group_keys = ["text_sha256", "content"]
        groups = candidates.groupBy(group_keys).agg(
            (F.max if self.keep_largest else F.min)("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        groups = materialize(groups, "groups")
        verified = skew_join(candidates, groups, group_keys, spread_by=["doc_id"])
        return singletons.unionByName(verified.drop("content")).select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Keep one row per duplicate group, with all its columns. Identical rows are kept once."""
        candidates, singletons = sieve(docs, self._sharing_a_hash(self._digests(docs)))
        id_col = F.col("doc_id")
        sort_key = F.struct(
            id_col.isNull(), F.bitwise_not(id_col) if self.keep_largest else id_col
        )
        contents = self._contents(candidates, F.struct("*").alias("row"))
        groups = contents.groupBy(self._hash(), "content")
        return singletons.union(
            groups.agg(F.min_by("row", sort_key).alias("row")).select("row.*")
        )

    def _contents(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        text = self.normalise(text_or_empty()) if self.normalise else text_or_empty()
        rows = docs.select(
            doc_id().alias("doc_id"), text.cast("binary").alias("content"), *extra_cols
        )
        return rows.withColumn("text_sha256", F.sha2("content", 256))

    def _digests(self, docs: DataFrame) -> DataFrame:
        return materialize(self._contents(docs).drop("content"), "digests")

    def _hash(self) -> Column:
        return F.unhex(F.substring("text_sha256", 1, self.hash_bits // 4))

    def _sharing_a_hash(self, digests: DataFrame) -> DataFrame:
        hashes = digests.select("doc_id", self._hash().alias("hash"))
        duplicate_hashes = (
            hashes.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
        )
        duplicate_hashes = materialize(duplicate_hashes, "repeated")
        candidates = skew_join(
            hashes, duplicate_hashes, ["hash"], "left_semi", spread_by=["doc_id"]
        )
        return materialize(candidates.select("doc_id"), "sharing")
