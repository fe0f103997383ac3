"""Quality filtering by resampling a raw corpus to match a target distribution.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Each
corpus is modelled as a multinomial over hashed unigrams and bigrams. A document's importance
weight is its target-to-raw likelihood ratio, and the documents with the k highest
Gumbel-perturbed log weights form a weighted sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.arrays import RaggedArray, split_text_batches
from wardbook.llm.corpus import ROW_KEY, map_batches, texts, exclude_rows
from wardbook.llm.words import PUNCTUATION_SEPARATED, hash_words, hash_ngrams
from wardbook.operators.ranks import find_values_at_ranks
from wardbook.scratch import materialize
from wardbook.session import run_in_parallel

_WEIGHTS_SCHEMA = "doc_id long, text_hash long, n_grams long, log_weight double"


def fit_log_ratios(
    raw_docs: DataFrame,
    target_docs: DataFrame,
    buckets: int = 1 << 16,
    prior: float = 20.0,
) -> np.ndarray:
    """Estimate the target-to-raw log probability ratio for each hash bucket.

    All texts in both DataFrames are counted. Tokenisation is case-insensitive and treats runs of
    punctuation as words. The target model is smoothed towards the raw model with ``prior``
    pseudocounts per bucket, so rare n-grams have little effect. If either DataFrame is empty,
    all log ratios are zero.
    """
    jobs = [partial(_bucket_counts, docs, buckets) for docs in (raw_docs, target_docs)]
    raw_counts, target_counts = run_in_parallel(raw_docs.sparkSession, jobs)
    if not raw_counts.any():
        return np.zeros(buckets)
    raw_probs = raw_counts / raw_counts.sum()
    ratios = (target_counts + prior) / (raw_probs * target_counts.sum() + prior)
    return np.log(ratios / (raw_probs @ ratios))


def resample(
    docs: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Return each row's key, ``n_grams``, ``log_weight``, ``gumbel_key`` and ``kept`` flag.

    ``share`` is the fraction to sample, rounded to a whole number of rows. Duplicate rows get the
    same Gumbel key, and all rows tied at the cutoff are kept. An empty text has a log weight of 0.
    """
    if not 0 <= share <= 1:
        raise ValueError("The share to keep must lie between 0 and 1")
    weights_df = map_batches(
        texts(docs),
        partial(_compute_log_weights, log_ratios=log_ratios),
        _WEIGHTS_SCHEMA,
    )
    scored_df = weights_df.withColumn(
        "gumbel_key", F.col("log_weight") + _gumbel_noise(seed)
    )
    scored_df = materialize(scored_df, "weights")
    cutoff = find_values_at_ranks(
        scored_df, "gumbel_key", lambda n: [n - round(share * n) + 1]
    )
    return scored_df.withColumn(
        "kept", F.col("gumbel_key") >= cutoff[0] if cutoff else F.lit(False)
    )


def drop_rejected(docs: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows selected by :func:`resample`, preserving all columns."""
    return exclude_rows(docs, sample_df.filter(~F.col("kept")))


def _gumbel_noise(seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *ROW_KEY), 12) + 0.5
    ) / 2.0**52
    return -F.log(-F.log(uniform))


def _bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count n-grams per bucket, pre-aggregating so each task shuffles at most one row per bucket."""
    count_fn = partial(_count_features, buckets=buckets)
    partial_counts_df = map_batches(
        texts(docs).select("text"), count_fn, "bucket long, n long"
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _hash_ngram_features(batch: pa.RecordBatch, buckets: int) -> list[RaggedArray]:
    word_hashes = hash_words(batch["text"], PUNCTUATION_SEPARATED)
    return [
        RaggedArray((hashes >> np.uint64(33)).view(np.int64) * buckets >> 31, offsets)
        for hashes, offsets in (word_hashes, hash_ngrams(word_hashes, 2))
    ]


def _count_features(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in split_text_batches(batches):
        for features in _hash_ngram_features(batch, buckets):
            counts += np.bincount(features.values, minlength=buckets)
    yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})


def _compute_log_weights(
    batches: Iterable[pa.RecordBatch], log_ratios: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        features = _hash_ngram_features(batch, len(log_ratios))
        log_ratio_sums = [
            np.bincount(f.owners, log_ratios[f.values], len(batch)) for f in features
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_grams": sum(f.lengths for f in features),
                "log_weight": np.sum(log_ratio_sums, axis=0, dtype=np.float64),
            }
        )
