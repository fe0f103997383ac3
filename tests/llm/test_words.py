import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wardbook.llm.arrays import RaggedArray, split_text_batches, rebatch_by_key
from wardbook.llm.set_overlap import (
    label_connected_components,
    pairwise_intersection_sizes,
)
from wardbook.llm.words import (
    PUNCTUATION_SEPARATED,
    hash_words,
    compute_minhash_signatures,
    hash_shingles,
)

search = settings(max_examples=60, deadline=None, database=None, derandomize=True)


@search
@given(st.lists(st.text("aAbé.\0 \n", max_size=40), min_size=2, max_size=8))
def test_hashes_match_iff_lowercased_words_match(texts):
    hashed = hash_words(pa.array(texts).slice(1))
    words = [text.lower().split() for text in texts[1:]]
    assert hashed.lengths.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashed.values))
    assert len(pairs) == len({word for word, _ in pairs}) == len(set(hashed.values))


def test_long_word_hashes_depend_on_all_bytes_and_their_order():
    words = ["a" * 8 + "b" * 8, "b" * 8 + "a" * 8, "a" * 99 + "b", "a" * 100, "a" * 101]
    assert len(set(hash_words(pa.array(words)).values)) == len(words)


def test_punctuation_can_be_tokenized_separately():
    words = hash_words(pa.array(["Well,done!! so", "", "..."]), PUNCTUATION_SEPARATED)
    assert words.lengths.tolist() == [5, 0, 1]


def test_short_text_yields_one_shingle():
    shingles = hash_shingles(
        hash_words(pa.array(["", "a b", "a b c", "a b c d", " "])), 3
    )
    assert shingles.lengths.tolist() == [1, 1, 1, 2, 1]
    assert len(set(shingles.values)) == 4


def test_minhash_approximates_jaccard_similarity():
    rng = np.random.default_rng(1)
    for size in (9, 90, 900):
        elements = rng.integers(0, 2**63, (300, size + size // 9), np.uint64)
        left_signatures, right_signatures = (
            compute_minhash_signatures(
                RaggedArray(side.ravel(), np.arange(301) * size), 128
            )
            for side in (elements[:, :size], elements[:, -size:])
        )
        assert abs((left_signatures == right_signatures).mean() - 0.8) < 0.01


def test_intersection_sizes_match_python_sets():
    rng = random.Random(2)
    rows = [
        [int(rng.paretovariate(0.4)) % 500 for _ in range(size)] for size in range(70)
    ]
    actual = pairwise_intersection_sizes(RaggedArray.of_lists(pa.array(rows)))
    assert actual.tolist() == [[len(set(a) & set(b)) for b in rows] for a in rows]


def test_transitively_linked_nodes_share_a_component():
    adjacency = np.zeros((6, 6), bool)
    adjacency[[5, 3, 2], [3, 1, 4]] = True
    assert label_connected_components(adjacency | adjacency.T).tolist() == [
        0,
        1,
        2,
        1,
        2,
        1,
    ]


@search
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatching_preserves_rows_without_splitting_groups(keys, batch_size):
    arrow_table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        b["key"].to_pylist()
        for b in rebatch_by_key(arrow_table.to_batches(batch_size), "key")
    ]
    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))


def test_batch_slices_are_bounded_without_splitting_texts():
    batch = pa.record_batch({"text": ["ab", "", "c" * 9, "d", "ef", "g"]})
    slices = [
        part["text"].to_pylist()
        for part in split_text_batches([batch, batch.slice(0, 0)], 4)
    ]
    assert slices == [["ab", "", "c" * 9], ["d"], ["ef", "g"]]
