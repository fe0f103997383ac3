import math

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import rows_of, table
from wardbook.llm.permutation_index import PermutationIndex, footrule_distance


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<double>", rows)
    )


def test_inverted_index_footrule_distance_matches_brute_force():
    rng = np.random.default_rng(0)
    prefixes = np.array([rng.permutation(12)[:5] for _ in range(20)], np.uint16)
    ranks = np.full((20, 12), 5)
    np.put_along_axis(ranks, prefixes.astype(int), np.arange(5), axis=1)
    assert (
        footrule_distance(prefixes[:6], prefixes)
        == np.abs(ranks[:6, None] - ranks).sum(axis=2)
    ).all()


def test_recall_against_brute_force_across_shards_and_blocks(spark):
    points = np.random.default_rng(1).normal(size=(6000, 48))
    vectors = make_embeddings(spark, enumerate(points.tolist()))
    queries = vectors.filter("vec_id < 100")
    index = PermutationIndex.build(vectors)
    neighbours = rows_of(index.search(queries, 5, shard_rows=3000, block_rows=40))

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    similarities = unit_vectors[:100] @ unit_vectors.T
    exact_neighbours = np.argsort(-similarities, axis=1)[:, 1:6]
    assert [row[:2] for row in neighbours] == [
        (q, rank) for q in range(100) for rank in range(1, 6)
    ]
    assert all(
        score == pytest.approx(similarities[q, v], 1e-12)
        for q, _, v, score in neighbours
    )
    assert np.mean([v in exact_neighbours[q] for q, _, v, _ in neighbours]) >= 0.95
    assert index.entries.count() == 6000 and 0.95 <= index.recall(queries, 5) <= 1


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    points = np.random.default_rng(2).normal(size=(3000, 8))
    points[::3] = points[0]
    vectors = make_embeddings(spark, enumerate(points.tolist()))
    neighbours = PermutationIndex.build(vectors).search(
        vectors.filter("vec_id = 6"), 4, shard_rows=1000
    )
    assert [row[2] for row in rows_of(neighbours)] == [0, 3, 9, 12]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [
        (1, [1e300, 0.0]),
        (2, [1e-300, 1e-300]),
        (2, [1e-300, 1e-300]),
        (3, [-1.0, 0.0]),
    ]
    rows += [(3, [1.0, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors = make_embeddings(spark, rows)
    neighbours = PermutationIndex.build(vectors).search(
        vectors.filter("vec_id not in (2, 3)"), 5
    )
    assert rows_of(neighbours) == [
        (1, 1, 2, pytest.approx(math.sqrt(0.5))),
        (1, 2, 3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_search_returns_empty_without_other_vectors(spark, rows):
    vectors = make_embeddings(spark, rows)
    assert PermutationIndex.build(vectors).search(vectors, 5).isEmpty()
