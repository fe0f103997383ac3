"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "text_hash",
    "key",
    "row",
    "word",
    "mask",
    "kept",
    "content",
    "hash",
    "size",
    "position",
    "label",
    "count",
    "links",
    "score",
    "seed",
    "_salt",
    "a.b",
)
_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sé", "bar", "vo", "ni", "sh")


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.create_map(F.lit(1), F.lit(name)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows.

    Includes extra columns with conflicting names, which operators must pass through unchanged.
    """
    padded_rows = ((*row, "web")[:3] for row in rows)
    return with_conflicting_columns(
        table(spark, "doc_id long, text string, source string", padded_rows)
    )


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, and duplicate rows and ids."""
    rng = random.Random(0)
    duplicate_row = (5, random_text(rng, 30), "web")
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n", "web"),
        (4, random_text(rng, 200_000), "books"),
        duplicate_row,
        duplicate_row,
        (6, random_text(rng, 30), None),
        (6, random_text(rng, 30), "web"),
        (None, random_text(rng, 30), "web"),
        (-(2**63), "x" * 20_000, "books"),
        (2**63 - 1, "\0 日本語 😀 ▁ İß\r\n", ""),
    ]
