"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

See Amato and Savino, "Approximate Similarity Search in Metric Spaces Using Inverted Files"
(2008). Each vector is encoded as an ordered list of its nearest pivots. Vectors are
hash-partitioned into shards of bounded size, each with an inverted index from pivots to vectors.
A query reads the posting lists of its own pivots to rank the shard by Spearman's footrule
distance, then reranks the candidates in that order by exact cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.arrays import RaggedArray, rows_to_binary, lengths_to_offsets
from wardbook.operators.skew import get_shuffle_partitions
from wardbook.scratch import materialize

_MAX_PIVOTS = 1 << 16
_ROW_BATCH_SIZE = 1024
_ENTRIES_SCHEMA = "vec_id long, vector binary, pivots binary"
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class PermutationIndex:
    """A permutation index over a DataFrame's ``vec_id`` and ``embedding`` columns.

    A row is excluded from both the index and the queries if its id is null, or if its vector is
    null, is all zeros, contains a null or non-finite value, or does not have the indexed table's
    most common dimension. Duplicate ids keep the lexicographically smallest vector.
    """

    pivots: np.ndarray
    depth: int
    entries: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, pivots: int = 1024, depth: int = 96, seed: int = 0
    ) -> PermutationIndex:
        """Sample up to ``pivots`` pivot vectors and index each row by its ``depth`` nearest."""
        if not 0 < depth <= pivots <= _MAX_PIVOTS:
            raise ValueError(
                f"The depth must not exceed the pivots, nor those {_MAX_PIVOTS}"
            )
        valid_df = _filter_valid_vectors(vectors)
        length_counts_df = valid_df.groupBy(F.size("vector").alias("length")).count()
        most_common = length_counts_df.orderBy(F.desc("count"), "length").first()
        dimension = most_common.length if most_common else 1
        sample = valid_df.filter(F.size("vector") == dimension)
        sample = (
            sample.orderBy(F.xxhash64(F.lit(seed), "vec_id", "vector"))
            .limit(pivots)
            .collect()
        )
        unique_vectors = sorted({tuple(row.vector) for row in sample})
        pivot_vectors = _l2_normalise(
            np.array(unique_vectors, np.float64).reshape(-1, dimension)
        )
        depth = min(depth, len(pivot_vectors))
        return cls(pivot_vectors, depth, _encode(vectors, pivot_vectors, depth))

    def search(
        self,
        queries: DataFrame,
        k: int,
        first_round: int = 192,
        shard_rows: int = 4096,
        block_rows: int = 2048,
    ) -> DataFrame:
        """Find each query's ``k`` approximate nearest neighbours.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. A query's own id is excluded, and
        ties are broken by ascending id. Within each shard, a query reranks the ``first_round``
        candidates with the lowest footrule distance, then keeps doubling the candidate count until
        a round leaves the top k unchanged. Each task holds one shard of about ``shard_rows``
        vectors and one block of about ``block_rows`` queries at a time.
        """
        encoded_queries = _encode(queries, self.pivots, self.depth)
        n_shards = max(math.ceil(self.entries.count() / shard_rows), 1)
        n_blocks = max(math.ceil(encoded_queries.count() / block_rows), 1)

        def partition_and_replicate(
            df: DataFrame,
            bucket_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ):
            df = df.withColumn(
                bucket_col, F.pmod(F.xxhash64("vec_id"), n_buckets).cast("int")
            )
            df = df.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            df = df.repartition(get_shuffle_partitions(df), "shard", "block")
            return df.groupBy("shard", "block")

        dimension = self.pivots.shape[1]

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(block, shard, dimension, k, first_round)

        cogrouped = partition_and_replicate(
            encoded_queries, "block", n_blocks, "shard", n_shards
        ).cogroup(
            partition_and_replicate(self.entries, "shard", n_shards, "block", n_blocks)
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked_df = cogrouped.applyInArrow(search_shard, _NEIGHBOURS_SCHEMA).select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        return ranked_df.filter(F.col("rank") <= k)

    def recall(self, queries: DataFrame, k: int) -> float:
        """Compute recall@k against an exhaustive search that reranks every vector."""
        join_keys = ["query_id", "vec_id"]
        approx_df = self.search(queries, k).select(*join_keys, F.lit(1).alias("found"))
        exact_df = self.search(queries, k, first_round=2**62).join(
            approx_df, join_keys, "left"
        )
        hits, total = exact_df.agg(F.count("found"), F.count("*")).first()
        return hits / total if total else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows, preserving float32 vectors to halve storage and shuffle size."""
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    vector = (
        F.col("embedding") if is_float32 else F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = vectors.filter(is_finite & F.exists(vector, lambda x: x != 0))
    return valid_df.select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    ).dropna()


def _encode(vectors: DataFrame, pivots: np.ndarray, depth: int) -> DataFrame:
    valid_df = _filter_valid_vectors(vectors).filter(
        (F.size("vector") == pivots.shape[1]) & F.lit(depth > 0)
    )
    valid_df = valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    encoded_df = valid_df.mapInArrow(
        partial(_compute_permutations, pivots=pivots, depth=depth), _ENTRIES_SCHEMA
    )
    return materialize(encoded_df, "permutations")


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two.

    This keeps squared values in range without changing cosine similarity.
    """
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return _rescale_vectors(vectors) / _norms(_rescale_vectors(vectors))[:, None]


def _compute_permutations(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray, depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            rows = batch.slice(start, _ROW_BATCH_SIZE)
            vectors = rows["vector"].flatten().to_numpy().reshape(len(rows), -1)
            distances = -_rescale_vectors(vectors) @ pivots.T
            nearest = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
            order = np.argsort(np.take_along_axis(distances, nearest, 1), axis=1)
            nearest = np.take_along_axis(nearest, order, 1).astype(np.uint16)
            columns = [rows["vec_id"], rows_to_binary(vectors), rows_to_binary(nearest)]
            yield pa.record_batch(columns, ["vec_id", "vector", "pivots"])


def _build_inverted_index(
    permutations: np.ndarray, pivots: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build each pivot's posting list: the rows that contain it and its rank in each."""
    pivot_ids = permutations.ravel()
    rows, ranks = np.divmod(np.argsort(pivot_ids, kind="stable"), permutations.shape[1])
    boundaries = lengths_to_offsets(np.bincount(pivot_ids, minlength=pivots))[1:-1]
    return list(
        zip(np.split(rows, boundaries), np.split(ranks.astype(np.int32), boundaries))
    )


def footrule_distance(queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Compute pairwise Spearman's footrule distances between query and entry pivot lists.

    A pivot missing from a list is ranked just after its last element. Disjoint lists have the
    maximum distance, and each shared pivot reduces it.
    """
    depth = queries.shape[1]
    n_pivots = int(max(queries.max(), entries.max())) + 1
    distances = np.full((len(queries), len(entries)), depth * (depth + 1), np.int32)
    inverted_indexes = _build_inverted_index(queries, n_pivots), _build_inverted_index(
        entries, n_pivots
    )
    for (query_rows, query_ranks), (entry_rows, entry_ranks) in zip(*inverted_indexes):
        flat_indices = np.add.outer(query_rows * len(entries), entry_rows)
        reductions = 2 * (depth - np.maximum.outer(query_ranks, entry_ranks))
        np.subtract.at(distances.ravel(), flat_indices.ravel(), reductions.ravel())
    return distances


def _unpack(
    table: pa.Table, dimension: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors, pivots = (
        RaggedArray.of_bytes(table[name].combine_chunks()).values.reshape(
            len(table), -1
        )
        for name in ("vector", "pivots")
    )
    vectors = vectors.view(f"f{vectors.shape[1] // dimension}")
    return table["vec_id"].to_numpy(), _rescale_vectors(vectors), pivots.view(np.uint16)


def _search_shard(
    block: pa.Table, shard: pa.Table, dimension: int, k: int, first_round: int
) -> pa.Table:
    column_names = ["query_id", "vec_id", "score"]
    if not len(block) or not len(shard):
        return pa.table(
            [np.empty(0, dtype) for dtype in (np.int64, np.int64, np.float64)],
            column_names,
        )
    query_ids, queries, query_pivots = _unpack(block, dimension)
    vec_ids, vectors, pivots = _unpack(shard.sort_by("vec_id"), dimension)
    distances = footrule_distance(query_pivots, pivots)
    norms = _norms(vectors)
    query_norms = _norms(queries)
    results = []
    for query_id, query, query_norm, distance in zip(
        query_ids, queries, query_norms, distances
    ):
        candidates = np.argsort(
            distance.astype(np.min_scalar_type(distance.max())), kind="stable"
        )
        candidates = candidates[vec_ids[candidates] != query_id]
        best_rows = candidates[:0]
        best_scores = np.empty(0)
        start, end = 0, max(first_round, k)
        while start < len(candidates):
            rows = candidates[start:end]
            scores = (vectors[rows] * query).sum(axis=1) / (norms[rows] * query_norm)
            rows = np.concatenate([best_rows, rows])
            scores = np.concatenate([best_scores, scores])
            top_k = np.lexsort((rows, -scores))[:k]
            if np.array_equal(rows[top_k], best_rows):
                break
            best_rows = rows[top_k]
            best_scores = scores[top_k]
            start = end
            end = 2 * end
        results.append(
            (np.full(len(best_rows), query_id), vec_ids[best_rows], best_scores)
        )
    return pa.table([np.concatenate(column) for column in zip(*results)], column_names)
