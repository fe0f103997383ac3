"""Jaccard similarity self-join over word shingles, using the Chosen Path algorithm.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).

1. Texts with the same words are deduplicated into one set with a 128-token MinHash signature.
2. Each run buckets all sets by two sampled tokens. Oversized buckets are split recursively, in
   multiple branches, on tokens selected by the bucket's path. The number of runs is chosen so that
   a pair at the threshold shares a leaf bucket in at least one run with the target probability.
3. Small buckets are brute-forced. Large buckets whose sets are too similar to split are merged
   across runs into dense groups ("crowds"). A crowd's core is linked in one pass (see
   :mod:`wardbook.llm.crowds`). For the remaining pairs, the crowd is divided into blocks, and each
   pair of blocks forms a tile of bounded size.
4. Each tile filters pairs by sketch, and only candidate texts are fetched and compared exactly.
   A pair is assigned to its first shared bucket, so links are counted without being materialized.

Lookup tables are materialized before they are joined. Both sides then read directly from a
shuffle, which lets adaptive query execution split a skewed bucket or duplicate group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm import chosen_path_tasks as tasks
from wardbook.llm.chosen_path_tasks import TOKEN_BYTES, NUM_TOKENS
from wardbook.llm.corpus import ROW_KEY, apply_keep_decisions, map_batches, sieve, texts
from wardbook.llm.crowds import CORES_SCHEMA, find_cores, count_core_links
from wardbook.operators.components import find_connected_components
from wardbook.operators.skew import get_shuffle_partitions, skew_join
from wardbook.scratch import materialize, materialize_with_cleanup

_TOKENS_PER_SPLIT = 2
_MAX_DEPTH = 10
_MAX_RUNS = 500
# A split saves no work if one child retains more than this fraction of the parent bucket.
_STALL_RATIO = 0.7
# Probability that the sketch filter rejects a pair at the threshold.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace and lowercased. A text shorter than ``width`` words is a
    single shingle, so it only matches its duplicates. All null and blank texts are duplicates.

    There are no false positives. Each true link is found with probability at least ``recall``,
    and much higher unless the pair is at the threshold and always lands in oversized buckets. A
    block holds at most roughly ``bucket_size`` sets and ``bucket_shingles`` shingles.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.995
    bucket_size: int = 512
    bucket_shingles: int = 1_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``class_id`` and ``links`` for each row.

        A class is a connected component, identified by its minimum id. ``links`` counts the other
        rows that meet the threshold, including duplicate texts and rows. A text that has only
        null ids is linked only to its duplicates and has a null class. If several texts share an
        id, their classes may merge.
        """
        sketch_fn = partial(tasks.sketch, width=self.width, seed=self.seed)
        sketches = materialize(
            map_batches(texts(docs), sketch_fn, tasks.SKETCHES_SCHEMA), "sketches"
        )
        sets = _deduplicate_sets(sketches)
        sets_with_id = sets.filter(F.col("doc_id").isNotNull())
        verified = self._links(sets_with_id, docs)

        link_counts = verified.groupBy("set_id").agg(F.sum("links").alias("links"))
        roots = find_connected_components(verified.select("doc_id", "linked_id")).toDF(
            "doc_id", "root"
        )
        set_classes = sets.join(link_counts, "set_id", "left").join(
            roots, "doc_id", "left"
        )
        set_classes = set_classes.select(
            "digest",
            F.coalesce("root", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
        doc_classes = sketches.join(materialize(set_classes, "classes"), "digest")
        return doc_classes.select(*ROW_KEY, "class_id", "links")

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping one full row with the minimum id in each class."""
        linked = self.classes(docs).filter(F.col("links") > 0)
        is_kept = F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")
        return apply_keep_decisions(
            docs, materialize(linked.select(*ROW_KEY, is_kept), "decisions")
        )

    @property
    def branches(self) -> int:
        """Branching factor at which a threshold pair is expected to share more than one child."""
        return math.ceil(1.25 / self.threshold**_TOKENS_PER_SPLIT)

    @property
    def runs(self) -> int:
        """Minimum number of runs that achieves ``recall`` even if every path reaches max depth."""
        collision_prob = (np.arange(NUM_TOKENS + 1) / NUM_TOKENS) ** _TOKENS_PER_SPLIT
        survival_prob = collision_prob
        for _ in range(_MAX_DEPTH - 1):
            survival_prob = collision_prob * (1 - (1 - survival_prob) ** self.branches)
        for runs in range(1, _MAX_RUNS):
            if (
                self._agreement_odds() @ (1 - survival_prob) ** runs
                + _SKETCH_FALSE_NEGATIVE_RATE
                <= 1 - self.recall
            ):
                return runs
        raise ValueError(
            f"{NUM_TOKENS} tokens cannot promise a recall of {self.recall}"
        )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
        p = self.threshold
        match_counts = range(NUM_TOKENS + 1)
        return np.array(
            [
                math.comb(NUM_TOKENS, k) * p**k * (1 - p) ** (NUM_TOKENS - k)
                for k in match_counts
            ]
        )

    def _links(self, sets: DataFrame, docs: DataFrame) -> DataFrame:
        """Return rows holding a set, a partial ``links`` count and a connected ``linked_id``."""
        small_leaves, crowds = self._leaves(sets)
        if crowds is None:
            empty_cores = docs.sparkSession.createDataFrame([], CORES_SCHEMA).limit(0)
            return self._verify(
                self._screen(small_leaves, sets, empty_cores), sets, docs
            )
        cores = partial(self._cores, crowds, sets, docs)
        cores = materialize_with_cleanup(docs.sparkSession, cores, "cores")
        candidates = self._screen(small_leaves.unionByName(crowds), sets, cores)
        return self._verify(candidates, sets, docs).unionByName(count_core_links(cores))

    def _leaves(self, sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split buckets recursively and return the members of small leaves and of any crowds."""
        root_columns = {"path": F.lit(self.seed).cast("long"), "size": F.lit(math.inf)}
        children = _extend_paths(sets.withColumns(root_columns), self.runs)
        members = _get_bucket_members(children, self._buckets(children))
        is_oversized = F.col("size") > self.bucket_size
        leaves, tokens = [], None
        for _ in range(_MAX_DEPTH - 1):
            oversized = members.filter(is_oversized)
            if oversized.isEmpty():
                break
            if tokens is None:
                candidates = sieve(sets, oversized, "set_id").suspects
                tokens = candidates.select("set_id", "shingles", "tokens")
            children = _extend_paths(oversized.join(tokens, "set_id"), self.branches)
            children = materialize(children, "children")
            buckets = self._buckets(children)
            stalled = buckets.filter("stuck").select("parent")
            leaves += [
                members.filter(~is_oversized),
                oversized.join(stalled.toDF("path"), "path", "semi"),
            ]
            members = _get_bucket_members(
                children, buckets.join(stalled, "parent", "anti")
            )
        if not leaves:
            return members, None
        members = reduce(DataFrame.unionByName, leaves, members)
        return members.filter(~is_oversized), _merge_overlapping_buckets(
            members.filter(is_oversized)
        )

    def _buckets(self, children: DataFrame) -> DataFrame:
        """Return buckets of two or more sets, deduplicating identical small buckets per parent."""
        buckets = children.groupBy("parent", "path").agg(
            F.count("*").alias("size"),
            F.sum("shingles").alias("weight"),
            F.bit_xor(F.xxhash64("set_id")).alias("contents"),
            (F.count("*") > F.max("parent_size") * _STALL_RATIO).alias("stuck"),
        )
        dedup_key = F.when(F.col("size") > self.bucket_size, F.col("path"))
        buckets = buckets.filter(F.col("size") > 1)
        buckets = buckets.withColumn("contents", dedup_key.otherwise(F.col("contents")))
        grouped = buckets.groupBy("parent", "contents", "size", "weight", "stuck")
        return materialize(
            grouped.agg(F.min("path").alias("path")).drop("contents"), "buckets"
        )

    def _cores(self, crowds: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
        """Find each crowd's core. A set in several crowds can only be in the largest one's core."""
        largest_crowd = F.max(F.struct("size", "path"))["path"].alias("crowd")
        members = _with_texts(crowds.groupBy("set_id").agg(largest_crowd), sets, docs)
        return find_cores(materialize(members, "crowds"), self.width, self.threshold)

    def _tiles(self, leaves: DataFrame, sets: DataFrame, cores: DataFrame) -> DataFrame:
        """Split each leaf into blocks (core blocks last) and emit all pairs except core-core."""
        core_sizes = cores.groupBy(F.col("crowd").alias("path")).agg(
            F.count("*").alias("core")
        )
        leaves = skew_join(leaves, core_sizes, ["path"], "left", spread_by=["set_id"])
        leaves = leaves.fillna(0, "core")
        max_sets_by_weight = F.col("size") * self.bucket_shingles / F.col("weight")
        block_size = F.greatest(
            F.least(F.lit(self.bucket_size), max_sets_by_weight), F.lit(1)
        )
        # Sort larger buckets first so that a group's texts are fetched for fewer buckets.
        leaf = F.struct(
            (-F.col("size")).alias("order"),
            "path",
            F.ceil((F.col("size") - F.col("core")) / block_size).alias("outer"),
            F.ceil(F.col("core") / block_size).alias("inner"),
        )
        memberships = leaves.groupBy("set_id").agg(
            F.sort_array(F.collect_list(leaf)).alias("leaves")
        )
        memberships = memberships.join(sets.select("set_id", "sketch"), "set_id")
        memberships = memberships.join(
            cores.select("set_id", "crowd"), "set_id", "left"
        )
        memberships = memberships.select(
            "*", F.posexplode("leaves").alias("number", "leaf")
        )

        non_core_blocks = F.col("leaf.outer")
        core_blocks = F.col("leaf.inner")
        other_block = F.col("other")
        in_core = F.col("crowd") == F.col("leaf.path")
        block_hash = F.xxhash64("set_id", "leaf.path")
        block = F.when(
            in_core, non_core_blocks + F.pmod(block_hash, core_blocks)
        ).otherwise(F.pmod(block_hash, non_core_blocks))
        num_paired_blocks = F.when(in_core, non_core_blocks).otherwise(
            non_core_blocks + core_blocks
        )
        paired_blocks = F.when(
            num_paired_blocks > 0, F.sequence(F.lit(0), num_paired_blocks - 1)
        )
        # Treat a core as its members' first shared bucket so their pairs are not counted again.
        core_bucket = F.array_compact(F.array(F.bitwise_not("crowd")))
        return memberships.withColumn("other", F.explode(paired_blocks)).select(
            F.xxhash64(
                "leaf.path", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            F.when(block < other_block, 1)
            .when(block > other_block, 2)
            .otherwise(0)
            .alias("side"),
            F.concat(
                core_bucket, F.slice(F.col("leaves.path"), 1, F.col("number"))
            ).alias("earlier"),
            "set_id",
            "sketch",
        )

    def _screen(
        self, leaves: DataFrame, sets: DataFrame, cores: DataFrame
    ) -> DataFrame:
        """Partition the leaves into tiles and find the clusters of candidate pairs in each."""
        tiles = self._tiles(leaves, sets, cores)
        min_agreement = int(
            np.searchsorted(
                np.cumsum(self._agreement_odds()), _SKETCH_FALSE_NEGATIVE_RATE
            )
        )
        screen_fn = partial(tasks.screen, min_agreement=min_agreement)
        candidates = map_batches(
            _repartition_and_sort(tiles, "tile", "set_id"),
            screen_fn,
            tasks.CANDIDATES_SCHEMA,
        )
        return materialize(candidates, "candidates")

    def _verify(
        self, candidates: DataFrame, sets: DataFrame, docs: DataFrame
    ) -> DataFrame:
        """Co-locate each cluster's texts and verify its candidate pairs by exact similarity."""
        clusters = candidates.withColumn("cluster", F.xxhash64("tile", "first"))
        clusters = _with_texts(clusters.drop("tile", "first"), sets, docs)
        clusters = _repartition_and_sort(clusters, "cluster", "place")
        verify_fn = partial(tasks.verify, width=self.width, threshold=self.threshold)
        return materialize(
            map_batches(clusters, verify_fn, tasks.VERIFIED_SCHEMA), "verified"
        )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Keep the row with the minimum id per digest, adding a ``set_id`` and a ``copies`` count."""
    row = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), *sketches.drop("digest").columns
    )
    sets = sketches.groupBy("digest").agg(
        F.min(row).alias("row"), F.count("*").alias("copies")
    )
    sets = sets.select(
        F.monotonically_increasing_id().alias("set_id"), "digest", "copies", "row.*"
    )
    return materialize(sets.drop("unnamed"), "sets")


def _with_texts(df: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the ``doc_id``, ``copies`` and ``text`` of each row's set."""
    keyed = df.join(sets.select("set_id", "copies", *ROW_KEY), "set_id")
    doc_texts = texts(sieve(docs, keyed).suspects).dropDuplicates(list(ROW_KEY))
    return keyed.join(doc_texts, list(ROW_KEY)).drop("text_hash")


def _extend_paths(members: DataFrame, num_branches: int) -> DataFrame:
    """Derive ``num_branches`` child paths per member from tokens selected by its current path."""

    def sample_token(sample_index: int) -> Column:
        token_index = F.pmod(
            F.xxhash64("path", "way", F.lit(sample_index)), NUM_TOKENS
        ).cast("int")
        return F.substring("tokens", token_index * TOKEN_BYTES + 1, TOKEN_BYTES)

    return members.withColumn(
        "way", F.explode(F.lit(list(range(num_branches))))
    ).select(
        "set_id",
        "shingles",
        F.col("path").alias("parent"),
        F.col("size").alias("parent_size"),
        F.xxhash64("path", "way", *map(sample_token, range(_TOKENS_PER_SPLIT))).alias(
            "path"
        ),
    )


def _get_bucket_members(children: DataFrame, buckets: DataFrame) -> DataFrame:
    members = children.select("path", "set_id").join(
        buckets.select("path", "size", "weight"), "path"
    )
    return materialize(members, "members")


def _merge_overlapping_buckets(members: DataFrame) -> DataFrame:
    """Merge each large bucket into the largest bucket that contains a majority of its sets.

    Every run rediscovers the same near-duplicate groups, and their union only needs to be
    brute-forced once.
    """
    largest_bucket = F.max(F.struct("size", "path")).over(Window.partitionBy("set_id"))
    overlaps = (
        members.withColumn("home", largest_bucket["path"])
        .groupBy("path", "size", "home")
        .count()
    )
    merge_targets = overlaps.filter(2 * F.col("count") > F.col("size")).select(
        "path", "home"
    )
    merged = members.join(merge_targets, "path", "left").withColumn(
        "path", F.coalesce("home", "path")
    )
    mean_weight = F.max(F.ceil(F.col("weight") / F.col("size"))).alias("shingles")
    merged = materialize(merged.groupBy("path", "set_id").agg(mean_weight), "united")
    totals = F.count("*").alias("size"), F.sum("shingles").alias("weight")
    buckets = materialize(merged.groupBy("path").agg(*totals), "buckets")
    return merged.drop("shingles").join(buckets, "path")


def _repartition_and_sort(
    df: DataFrame, partition_key: str, sort_key: str
) -> DataFrame:
    """Repartition by ``partition_key`` and sort within partitions.

    Comparisons cost far more than the data size suggests, so partitions must not be coalesced.
    """
    return df.repartition(
        get_shuffle_partitions(df), partition_key
    ).sortWithinPartitions(partition_key, sort_key)
