"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenisation.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Null text is treated as an empty string, identical
rows are treated as ordinary duplicates, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.llm.chosen_path import ChosenPathJoin
from wardbook.llm.curriculum import sort_in_training_order, number_draws
from wardbook.llm.exact_dedup import ExactDedup, ascii_lower
from wardbook.llm.importance import drop_rejected
from wardbook.llm.queries import (
    MAX_EPOCHS,
    mix_by_source,
    read_table,
    resample_by_quality,
)
from wardbook.llm.segmentation import sample_segmentations
from wardbook.llm.vocabulary import load_vocabulary
from wardbook.scratch import scratch_path, scratch_scope


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, with high-quality documents as the target."""
    return drop_rejected(
        docs, resample_by_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the smallest id in each group."""
    return ExactDedup(normalise=ascii_lower).drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each connected component.

    Two documents are connected if their word 5-grams have a Jaccard similarity of at least 0.8.
    """
    return ChosenPathJoin().drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its weight, then sort into training order."""
    return sort_in_training_order(docs, mix_by_source(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each sampled document into distinct segmentations, one per possible epoch.

    ``draw`` is the zero-based row index in the mix, so sorting by it gives the training order.
    """
    return sample_segmentations(
        number_draws(docs), load_vocabulary(), MAX_EPOCHS, keep=["draw"]
    )


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to a directory named after its stage.

    Reading the ``mix`` files in filename order yields the documents in training order. Each
    stage's scratch space is released as soon as its output is written.
    """
    output_root = output_dir or scratch_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_root}/{name}")
    return docs
