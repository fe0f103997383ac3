"""The insults in these tests are made-up words."""

import random

import pytest

from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    make_documents_from_texts,
    make_edge_case_rows,
    random_text,
)
from tests.support import rows_of, table
from wardbook.llm import toxicity

INSULTS = ("grumbox", "snarlwit", "dolt")


def make_labels(spark, labels):
    return table(spark, "doc_id long, label int", enumerate(labels))


def make_toxic_text(rng: random.Random) -> str:
    return " ".join(
        f"{random_text(rng, 30)} {rng.choice(INSULTS)}"
        for _ in range(rng.randint(1, 3))
    )


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    """Train on a corpus where many near-duplicates of one toxic text share a benign word."""
    rng = random.Random(7)
    original = f"{random_text(rng, 200)} teapot {INSULTS[0]}"
    toxic = [make_toxic_text(rng) for _ in range(80)] + [
        apply_random_edits(rng, original, 1) for _ in range(60)
    ]
    benign = [random_text(rng, 60) for _ in range(500)]
    return toxicity.train(
        make_documents_from_texts(spark, toxic + benign),
        make_labels(spark, [1] * 140 + [0] * 500),
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(8)
    texts = [make_toxic_text(rng) for _ in range(50)] + [
        random_text(rng, 300) + " teapot" for _ in range(200)
    ]
    scores = rows_of(
        toxicity.score(make_documents_from_texts(spark, texts), model, threshold=0.7)
    )
    assert [row[2] for row in scores] == [1] * 50 + [0] * 200


def test_detects_toxicity_in_long_text_case_insensitively(spark, model):
    long_text = random_text(random.Random(9), 32 * 3000)
    scores = toxicity.score(
        make_documents_from_texts(spark, [long_text, f'{long_text} "DOLT!"']), model
    )
    predictions_df = scores.select("doc_id", "predicted", "windows", "toxic_windows")
    assert rows_of(predictions_df) == [(0, 0, 3000, 0), (1, 1, 3001, 1)]


def test_handles_edge_case_rows(spark, model):
    scores = toxicity.score(
        make_documents(spark, make_edge_case_rows()), model
    ).collect()
    assert len(scores) == 11 and all(0 < row.score < 0.1 for row in scores)
    assert toxicity.score(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("values", [[], [None, 7], [0] * 7, [1] * 7, [0, 1] * 4])
def test_insufficient_training_data_yields_constant_score(spark, values):
    docs = make_documents(spark, make_edge_case_rows())
    scores = toxicity.score(docs, toxicity.train(docs, make_labels(spark, values)))
    [(score,)] = rows_of(scores.select("score").distinct())
    assert 0 < score < 1
