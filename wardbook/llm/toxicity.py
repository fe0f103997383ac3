"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic texts and another on non-toxic ones. Each window of
a text is compressed with both, and its gain is the number of bytes the toxic dictionary saves.
A text's gain is the sum over its top three windows, so length neither dilutes nor inflates the
score. Gains are calibrated on out-of-fold examples.

In long texts, a few abusive words save fewer bytes than incidental syllable matches, and
Zstandard's built-in trainer fills both dictionaries with those syllables. Words are therefore
replaced by 8-byte hashes, which only match in full, and this module selects the dictionary
entries: each class's marker words, followed by the most frequent remaining words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)
from wardbook.llm.corpus import sample_labelled_texts, map_batches, texts
from wardbook.llm.words import (
    PUNCTUATION_DROPPED,
    hash_words,
    compute_minhash_signatures,
    hash_shingles,
)
from wardbook.scratch import materialize

_WINDOW_WORDS = 32
# Windows are zero-padded. Otherwise, one that compresses poorly would be stored uncompressed.
_WINDOW_CODES = _WINDOW_WORDS + 4
_TOP_K_WINDOWS = 3
_NUM_FOLDS = 4
_NUM_MINHASH_TOKENS = 8
_MAX_MARKERS = 4096
_MAX_COMMON_WORDS = 256
# Minimum frequency ratio and log-likelihood ratio for a word to count as a class marker.
_MIN_MARKER_ODDS = 10.0
_MIN_MARKER_EVIDENCE = 8.0

_EXAMPLES_SCHEMA = "doc_id long, label int, words array<long>, family array<long>"
_SCORES_SCHEMA = (
    "doc_id long, score double, gain long, windows long, toxic_windows long"
)


class CompressionDictionaries(NamedTuple):
    ordinary: bytes
    toxic: bytes


class ToxicityModel(NamedTuple):
    """Compression dictionaries and the logistic coefficients that map a gain to a probability."""

    dictionaries: CompressionDictionaries
    intercept: float
    slope: float

    def probability(self, gains: np.ndarray) -> np.ndarray:
        return _logistic(self.intercept + self.slope * gains)


def train(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train a model on up to ``max_examples`` documents whose ``label`` is 1 (toxic) or 0.

    Exact and near-duplicate examples are approximately deduplicated. If either class has no
    examples, the model gives all texts the same score.
    """
    sample = sample_labelled_texts(
        docs, labels.filter(F.col("label").isin(0, 1)), max_examples
    )
    sample = sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    examples = materialize(
        map_batches(sample, _extract_features, _EXAMPLES_SCHEMA), "examples"
    )
    examples = _drop_near_duplicates(examples).withColumn(
        "fold", F.pmod(F.xxhash64("doc_id"), _NUM_FOLDS)
    )
    *by_fold, final_dictionaries = _train_dictionaries(examples)
    out_of_fold_gains = map_batches(
        examples,
        partial(_compute_out_of_fold_gains, by_fold=by_fold),
        "gain long, label int",
    )
    counts = out_of_fold_gains.groupBy("gain", "label").count().collect()
    return ToxicityModel(
        final_dictionaries, *_calibrate(np.array(sorted(counts), float).reshape(-1, 3))
    )


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Score each row for toxicity.

    Returns ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if the score is at least
    ``threshold``), ``gain``, the number of ``windows``, and the number of ``toxic_windows`` that
    individually reach the threshold. Empty text counts as one empty window. Scores depend only on
    the text.
    """
    score_fn = partial(_score_batches, model=model, threshold=threshold)
    scores = map_batches(texts(docs).drop("text_hash"), score_fn, _SCORES_SCHEMA)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", "score", predicted, "gain", "windows", "toxic_windows"
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop examples that share at least half of their MinHash tokens with lower-id examples."""
    tokens = examples.select("doc_id", F.posexplode("family").alias("place", "token"))
    min_ids = tokens.groupBy("place", "token").agg(F.min("doc_id").alias("doc_id"))
    ids_to_keep = (
        min_ids.groupBy("doc_id")
        .count()
        .filter(F.col("count") > _NUM_MINHASH_TOKENS / 2)
    )
    return examples.join(F.broadcast(ids_to_keep), "doc_id", "semi").drop("family")


def _train_dictionaries(examples: DataFrame) -> list[CompressionDictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all examples."""
    occurrences = examples.select(
        "fold", "label", F.explode(F.array_distinct("words")).alias("word")
    )

    def count_excluding_fold(fold: int) -> Column:
        counts = (
            F.count_if((F.col("fold") != fold) & (F.col("label") == k)) for k in (0, 1)
        )
        return F.struct(
            F.lit(fold).alias("fold"),
            *map(Column.alias, counts, CompressionDictionaries._fields),
        )

    counts = occurrences.groupBy("word").agg(
        F.array(*map(count_excluding_fold, range(_NUM_FOLDS + 1))).alias("counts")
    )
    counts = materialize(counts, "word-counts").select("word", F.inline("counts"))
    toxic = F.col("toxic")
    total = F.col("toxic") + F.col("ordinary")
    toxic_fraction = (
        counts.filter(F.col("fold") == _NUM_FOLDS)
        .agg(F.sum(toxic) / F.sum(total))
        .first()[0]
    )
    if not toxic_fraction or toxic_fraction == 1:
        return [CompressionDictionaries(b"", b"")] * (_NUM_FOLDS + 1)

    frequency_window = Window.partitionBy("fold", "marks").orderBy(total.desc(), "word")
    entries = counts.filter(total > 1).withColumn(
        "marks", _classify_marker(toxic_fraction)
    )
    entries = entries.select(
        "fold", "marks", F.row_number().over(frequency_window).alias("rank"), "word"
    )
    entries = entries.filter(F.col("rank") <= _MAX_MARKERS)
    entries = entries.filter(
        (F.col("marks") != "neither") | (F.col("rank") <= _MAX_COMMON_WORDS)
    )
    rows = sorted(entries.collect(), reverse=True)

    def build_dictionary(fold: int, *kinds: str) -> bytes:
        words = [row.word for kind in kinds for row in rows if row[:2] == (fold, kind)]
        return np.array(words, "<i8").tobytes()

    return [
        CompressionDictionaries(
            *(
                build_dictionary(fold, name, "neither")
                for name in CompressionDictionaries._fields
            )
        )
        for fold in range(_NUM_FOLDS + 1)
    ]


def _classify_marker(toxic_fraction: float) -> Column:
    """Return the class a word is a marker for, based on its per-class document frequencies."""
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    toxic_rate = toxic / toxic_fraction
    ordinary_rate = ordinary / (1 - toxic_fraction)
    log_likelihood_ratio = sum(
        F.coalesce(count * F.log(rate / (toxic + ordinary)), F.lit(0.0))
        for count, rate in ((toxic, toxic_rate), (ordinary, ordinary_rate))
    )
    return (
        F.when(log_likelihood_ratio < _MIN_MARKER_EVIDENCE, "neither")
        .when(toxic_rate >= _MIN_MARKER_ODDS * ordinary_rate, "toxic")
        .when(ordinary_rate >= _MIN_MARKER_ODDS * toxic_rate, "ordinary")
        .otherwise("neither")
    )


def _calibrate(counts: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (logistic regression on smoothed labels) to (gain, label, count) rows."""
    gains, labels, weights = counts.T
    num_toxic = weights @ labels
    num_ordinary = weights @ (1 - labels)
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_ordinary + 2)
    )
    features = np.stack([np.ones_like(gains), gains], axis=1)
    coefficients = np.array([math.log((num_toxic + 1) / (num_ordinary + 1)), 0.0])
    # The logistic loss has curvature at most 1/4, so steps based on that bound never overshoot.
    step = np.linalg.pinv(features.T * weights @ features / 4) @ (features.T * weights)
    for _ in range(2000):
        coefficients += step @ (targets - _logistic(features @ coefficients))
    return float(coefficients[0]), float(coefficients[1])


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _build_compressors(
    dictionaries: CompressionDictionaries,
) -> list[zstandard.ZstdCompressor]:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=4,
        hash_log=17,
        window_log=17,
    )
    zstd_dicts = (
        zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
        for content in dictionaries
    )
    return [
        zstandard.ZstdCompressor(dict_data=d, compression_params=settings)
        for d in zstd_dicts
    ]


def _compute_window_gains(
    words: RaggedArray, compressors: Sequence[zstandard.ZstdCompressor]
) -> RaggedArray:
    offsets = lengths_to_offsets(np.maximum(-(-words.lengths // _WINDOW_WORDS), 1))
    windows = np.zeros((offsets[-1], _WINDOW_CODES), "<i8")
    positions = concat_ranges(offsets[:-1] * _WINDOW_WORDS, words.lengths)
    windows[positions // _WINDOW_WORDS, positions % _WINDOW_WORDS] = words.values.view(
        np.int64
    )
    buffers = windows.view(f"V{8 * _WINDOW_CODES}").ravel().tolist()
    ordinary_sizes, toxic_sizes = (
        np.fromiter(map(len, map(c.compress, buffers)), int) for c in compressors
    )
    return RaggedArray(ordinary_sizes - toxic_sizes, offsets)


def _sum_top_gains(gains: RaggedArray) -> np.ndarray:
    sorted_gains = gains.values[np.lexsort((-gains.values, gains.owners))]
    top_gains = np.where(
        concat_ranges(0, gains.lengths) < _TOP_K_WINDOWS, sorted_gains.clip(0), 0
    )
    return np.add.reduceat(top_gains, gains.offsets[:-1])


def _extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = hash_words(batch["text"], PUNCTUATION_DROPPED)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "words": RaggedArray(
                    words.values.view(np.int64), words.offsets
                ).to_lists(),
                "family": compute_minhash_signatures(
                    hash_shingles(words, 3), _NUM_MINHASH_TOKENS
                ).tolist(),
            }
        )


def _compute_out_of_fold_gains(
    batches: Iterable[pa.RecordBatch], by_fold: Sequence[CompressionDictionaries]
) -> Iterator[pa.RecordBatch]:
    compressors = [_build_compressors(dictionaries) for dictionaries in by_fold]
    for batch in batches:
        for fold in np.unique(batch["fold"]):
            held_out = batch.filter(batch["fold"].to_numpy() == fold)
            gains = _compute_window_gains(
                RaggedArray.of_lists(held_out["words"]), compressors[fold]
            )
            yield pa.record_batch(
                {"gain": _sum_top_gains(gains), "label": held_out["label"]}
            )


def _score_batches(
    batches: Iterable[pa.RecordBatch], model: ToxicityModel, threshold: float
) -> Iterator[pa.RecordBatch]:
    compressors = _build_compressors(model.dictionaries)
    for batch in split_text_batches(batches):
        gains = _compute_window_gains(
            hash_words(batch["text"], PUNCTUATION_DROPPED), compressors
        )
        is_toxic = model.probability(gains.values) >= threshold
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": model.probability(_sum_top_gains(gains)),
                "gain": _sum_top_gains(gains),
                "windows": gains.lengths,
                "toxic_windows": np.bincount(
                    gains.owners[is_toxic], minlength=len(batch)
                ),
            }
        )
