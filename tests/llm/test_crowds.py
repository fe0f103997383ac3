import random
from itertools import combinations

import pytest

from tests.support import rows_of, table
from wardbook.llm.crowds import CORES_SCHEMA, find_cores, count_core_links

WORDS = [f"w{n}" for n in range(40)]


def make_cluster_members(spark, clusters: dict[int, list[list[str]]]):
    members = (
        (cluster_id, " ".join(words))
        for cluster_id, word_sets in clusters.items()
        for words in word_sets
    )
    rows = ((n, n + 100, 1 + n % 2, *member) for n, member in enumerate(members))
    return table(spark, f"{CORES_SCHEMA}, text string", rows)


@pytest.mark.usefixtures("nothing_is_small")
def test_all_pairs_in_core_meet_similarity_threshold(spark):
    rng = random.Random(2)
    word_sets = [
        rng.sample(WORDS, rng.randint(33, 40))
        + [f"{n}-{k}" for k in range(rng.randint(0, 6))]
        for n in range(300)
    ]
    core = [
        set(word_sets[row.set_id])
        for row in find_cores(
            make_cluster_members(spark, {7: word_sets}), 1, 0.8
        ).collect()
    ]
    assert 50 < len(core) < 250
    assert min(len(a & b) / len(a | b) for a, b in combinations(core, 2)) == 0.8


def test_link_counts_include_duplicates_of_other_sets_in_core(spark):
    disjoint_sets = [[word] for word in WORDS]
    cores = find_cores(
        make_cluster_members(spark, {1: [WORDS] * 3, 2: [[], []], 3: disjoint_sets}),
        1,
        0.8,
    )
    expected = [(0, 100, 3, 100), (1, 101, 2, 100), (2, 102, 3, 100)]
    assert rows_of(count_core_links(cores)) == expected + [
        (3, 103, 1, 103),
        (4, 104, 2, 103),
    ]


def test_handles_empty_input(spark):
    assert count_core_links(
        find_cores(make_cluster_members(spark, {}), 5, 0.8)
    ).isEmpty()
