import os
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    make_documents,
    make_documents_from_texts,
    make_edge_case_rows,
)
from tests.support import rows_of, table
from wardbook.llm.arrays import mix64
from wardbook.llm.gumbel_search import log_inclusion, sample_paths
from wardbook.llm.lattice import build_lattice
from wardbook.llm.segmentation import decode, sample_segmentations
from wardbook.llm.vocabulary import Vocabulary, load_vocabulary


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="module")
def model() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


def brute_force(model, vocabulary, text: str, alpha: float) -> dict[tuple, float]:
    """Return the probability of every segmentation of ``text`` by exhaustive enumeration."""

    def enumerate_paths(suffix: str) -> list[tuple]:
        splits = [
            (model.piece_to_id(suffix[:n]), suffix[n:])
            for n in range(1, len(suffix) + 1)
        ]
        return (
            [(i, *tail) for i, rest in splits if i for tail in enumerate_paths(rest)]
            if suffix
            else [()]
        )

    paths = enumerate_paths(f" {text}".replace(" ", "▁"))
    weights = np.exp(
        [alpha * vocabulary.log_probabilities[list(path)].sum() for path in paths]
    )
    return dict(zip(paths, weights / weights.sum()))


def test_large_sample_size_returns_every_segmentation_once(spark, model, vocabulary):
    text = "then  a cat."
    expected = brute_force(model, vocabulary, text, 0.5)
    rows = sorted(
        sample_segmentations(
            make_documents_from_texts(spark, [text]), vocabulary, 10_000
        ).collect()
    )
    assert len(rows) == len(expected) > 100
    assert {
        tuple(row.ids): np.exp(row.log_probability) for row in rows
    } == pytest.approx(expected)
    assert all(a.gumbel_key > b.gumbel_key for a, b in zip(rows, rows[1:]))
    assert {row.log_inclusion for row in rows} == {0}


def test_distribution_matches_sampling_without_replacement(model, vocabulary):
    text, num_trials = "to be", 40_000
    probs = brute_force(model, vocabulary, text, 0.1)
    lattice = build_lattice(pa.array([text] * num_trials), vocabulary, 0.1)
    ranks, thresholds = sample_paths(
        lattice, mix64(np.arange(num_trials, dtype=np.uint64)), 2
    )
    pair_counts = Counter(
        zip(*(map(tuple, rank.pieces.to_lists().to_pylist()) for rank in ranks))
    )
    for first, second in permutations(probs, 2):
        expected = num_trials * probs[first] * probs[second] / (1 - probs[first])
        assert (
            abs(pair_counts.pop((first, second), 0) - expected)
            < 5 * np.sqrt(expected) + 2
        )
    assert not pair_counts

    log_probs = [rank.log_probabilities for rank in ranks]
    weights = [
        np.exp(log_prob - log_inclusion(log_prob, thresholds)) for log_prob in log_probs
    ]
    estimate = sum(
        weight * rank.pieces.lengths for weight, rank in zip(weights, ranks)
    ).mean()
    assert estimate == pytest.approx(
        sum(len(path) * p for path, p in probs.items()), rel=0.02
    )


def test_sampling_is_deterministic_per_seed_and_row(spark, vocabulary):
    docs = make_documents_from_texts(
        spark, ["the weather is rather unpredictable in these mountains " * 9] * 30
    )

    def sample_top_two(df, samples=2, seed=0):
        sampled_df = sample_segmentations(df, vocabulary, samples, seed=seed).filter(
            "rank <= 2"
        )
        return rows_of(sampled_df.drop("log_inclusion"))

    rows = sample_top_two(docs)
    assert len({tuple(row[2]) for row in rows}) == 60
    assert rows[:20] == sample_top_two(
        docs.filter("doc_id < 10").repartition(3), samples=5
    )
    assert rows != sample_top_two(docs, seed=1)


def test_edge_case_rows_round_trip_and_match_sentencepiece(spark, model, vocabulary):
    rows = [*make_edge_case_rows(), (7, "<s> <0x41> <unk>" + " " * 50, "web")]
    encoded = sample_segmentations(make_documents(spark, rows), vocabulary, samples=3)
    decoded = decode(encoded, vocabulary).collect()
    assert {(row.doc_id, row.text) for row in decoded} == {
        (n, text or "") for n, text, _ in rows
    }
    assert all(
        row.round_trip and model.decode(row.ids) == row.text
        for row in decoded
        if row.ids
    )
    assert all(
        row.log_probability <= 0 >= row.log_inclusion > -np.inf for row in decoded
    )
    assert [row.ids for row in decoded if row.doc_id in (1, 2)] == [[], []]
    segmentation_counts = Counter(tuple(row.ids) for row in decoded if row.doc_id == 5)
    assert list(segmentation_counts.values()) == [2] * 3


def test_decode_skips_invalid_and_control_ids(spark, model, vocabulary):
    hello_ids = model.encode("Hello")
    invalid_byte_id = model.piece_to_id("<0xFF>")
    rows = [None, [], [1, *hello_ids, None, -1, 32_000, 2], [invalid_byte_id]]
    decoded = decode(table(spark, "n int, ids array<int>", enumerate(rows)), vocabulary)
    assert [row.text for row in decoded.orderBy("n").collect()] == [
        "",
        "",
        "Hello",
        "�",
    ]


def test_handles_empty_input(spark, vocabulary):
    assert decode(
        sample_segmentations(make_documents(spark, []), vocabulary), vocabulary
    ).isEmpty()
