"""Importance resampling tests. Texts are synthetic; low-quality ones are deliberately garbled."""

import math
import random

import numpy as np
import pytest

from tests.llm.corpora import (
    make_documents,
    make_documents_from_texts,
    make_edge_case_rows,
    random_text,
)
from tests.support import rows_of
from wardbook.llm import importance


def test_keeps_unseen_prose_and_drops_low_quality_text(spark):
    rng = random.Random(5)
    clean_texts = [random_text(rng, 80) for _ in range(300)]
    noisy_texts = [
        random_text(rng, 80).replace(" ", rng.choice(["### ", " | "]))
        for _ in range(100)
    ]
    docs = make_documents_from_texts(spark, clean_texts + noisy_texts)
    log_ratios = importance.fit_log_ratios(docs, docs.filter("doc_id < 100"))
    sample = importance.resample(docs, log_ratios, share=0.75)
    assert rows_of(importance.drop_rejected(docs, sample).select("doc_id")) == list(
        zip(range(300))
    )


def test_weights_match_multinomial_likelihood_ratio(spark):
    raw_df = make_documents_from_texts(spark, [*"aabbbbbb", "A, a"])
    target_df = make_documents_from_texts(spark, "aaab")
    log_ratios = importance.fit_log_ratios(
        raw_df.filter("doc_id < 8"), target_df, prior=1e-9
    )
    sample = importance.resample(raw_df, log_ratios, share=1)
    weights = rows_of(sample.select("doc_id", "n_grams", "log_weight"))
    assert weights[0] == (0, 1, pytest.approx(math.log(3)))
    assert weights[2] == (2, 1, pytest.approx(math.log(1 / 3)))
    assert weights[8] == (8, 5, pytest.approx(2 * math.log(3)))


def test_small_sample_matches_target_distribution_and_is_reproducible(spark):
    raw_df = make_documents_from_texts(spark, ["a", "b", "b", "b"] * 10_000)
    log_ratios = importance.fit_log_ratios(
        raw_df, make_documents_from_texts(spark, "aaab"), prior=1e-9
    )

    def sample_ids(docs, seed):
        sampled_df = importance.resample(docs, log_ratios, 0.02, seed).filter("kept")
        return [n for (n,) in rows_of(sampled_df.select("doc_id"))]

    ids = sample_ids(raw_df, 1)
    assert len(ids) == 800 and 0.69 < np.mean([n % 4 == 0 for n in ids]) < 0.8
    assert ids == sample_ids(raw_df.repartition(5), 1) != sample_ids(raw_df, 2)


@pytest.mark.parametrize(("share", "counts"), [(0, [0]), (0.5, [6, 7]), (1, [11])])
def test_handles_edge_case_rows_with_empty_target(spark, share, counts):
    docs = make_documents(spark, make_edge_case_rows())
    sample = importance.resample(
        docs, importance.fit_log_ratios(docs, docs.limit(0)), share
    )
    rows = sample.collect()
    assert [row.log_weight for row in rows] == pytest.approx([0] * 11, abs=1e-6)
    assert len({row.kept for row in rows if row.doc_id == 5}) == 1
    filtered_df = importance.drop_rejected(docs, sample)
    assert (
        filtered_df.dtypes == docs.dtypes
        and filtered_df.count() == sum(row.kept for row in rows) in counts
    )


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert importance.resample(
        docs, importance.fit_log_ratios(docs, docs), 0.5
    ).isEmpty()
