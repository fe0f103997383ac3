import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    make_documents_from_texts,
    make_edge_case_rows,
    random_text,
)
from tests.support import sort_rows, rows_of
from wardbook.llm.chosen_path import ChosenPathJoin


def brute_force(
    texts: list[str], threshold: float = 0.8, width: int = 5
) -> list[tuple]:
    word_lists = [text.lower().split() for text in texts]
    shingles = [
        {tuple(w[n : n + width]) for n in range(max(len(w) - width + 1, 1))}
        for w in word_lists
    ]
    cluster_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= threshold:
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            if min_id != max_id:
                cluster_ids = [min_id if c == max_id else c for c in cluster_ids]
    return list(zip(range(len(texts)), cluster_ids, degrees))


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate a corpus for near-duplicate detection.

    Includes a dense cluster, a chain of successive edits, pairs near the similarity threshold and
    many texts with shared boilerplate.
    """
    rng = random.Random(3)
    original = random_text(rng, 150)
    boilerplate = random_text(rng, 60)
    edit_chain = [random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = edit_chain + [
        apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(130)
    ]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(2, 90))}" for _ in range(150)
    ]
    for _ in range(40):
        text = random_text(rng, rng.randint(30, 120))
        texts += [text.upper(), apply_random_edits(rng, text, rng.randint(0, 3))]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "join",
    [ChosenPathJoin(), ChosenPathJoin(bucket_size=16, bucket_shingles=2000)],
    ids=["flat", "deep"],
)
@pytest.mark.usefixtures("nothing_is_small")
def test_clusters_and_link_counts_match_brute_force(spark, texts, join):
    assert rows_of(
        join.classes(make_documents_from_texts(spark, texts)).drop("text_hash")
    ) == brute_force(texts)


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the output row count of each ``ChosenPathJoin._tiles`` call."""
    row_counts = []
    original_tiles = ChosenPathJoin._tiles

    def tiles_spy(*args):
        tiles = original_tiles(*args)
        row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(ChosenPathJoin, "_tiles", tiles_spy)
    return row_counts


def test_dense_cluster_avoids_pairwise_block_comparison(spark, tile_rows):
    rng, num_docs = random.Random(4), 6000
    original = random_text(rng, 300)
    docs = make_documents_from_texts(
        spark, [apply_random_edits(rng, original, 1) for _ in range(num_docs)]
    )
    clusters = ChosenPathJoin(bucket_size=32).classes(docs).drop("text_hash")
    assert rows_of(clusters) == [(n, 0, num_docs - 1) for n in range(num_docs)]
    assert tile_rows[0] < 5 * num_docs


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d", "a b c d e", "f g h", "f g h i", "d c b a a"]
    clusters = (
        ChosenPathJoin(width=1)
        .classes(make_documents_from_texts(spark, texts))
        .drop("text_hash")
    )
    assert rows_of(clusters) == [(0, 0, 2), (1, 0, 2), (2, 2, 0), (3, 3, 0), (4, 0, 2)]


def test_recall_and_threshold_determine_runs_and_branches():
    assert ChosenPathJoin(recall=0.9).runs < ChosenPathJoin(recall=0.999).runs
    assert ChosenPathJoin(threshold=0.5).branches > ChosenPathJoin().branches
    with pytest.raises(ValueError, match="recall"):
        ChosenPathJoin(recall=1)


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    rows.append((7, apply_random_edits(random.Random(1), rows[3][1], 50), "web"))
    docs = make_documents(spark, rows)
    clusters = ChosenPathJoin().classes(docs).drop("text_hash")
    assert rows_of(clusters) == sort_rows(
        [(1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 4, 1), (7, 4, 1), (None, None, 0)]
        + [(5, 5, 1), (6, 6, 0)] * 2
        + [(n, n, 0) for n in (-(2**63), 2**63 - 1)]
    )
    deduped_df = ChosenPathJoin().drop_near_copies(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = {row for row in rows if row[0] not in (2, 3, 7)}
    assert rows_of(deduped_df.select(docs.columns[:3])) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert ChosenPathJoin().drop_near_copies(make_documents(spark, [])).isEmpty()
