"""Vectorized word hashing, shingling and MinHash signatures for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardbook.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)


def _build_byte_classes(punctuation_class: int) -> bytes:
    """Build a byte-to-class lookup table, treating non-ASCII bytes as letters.

    A word is a run of bytes with the same nonzero class.
    """
    characters = (bytes([code]) for code in range(256))
    return bytes(
        0 if c.isspace() else 1 if c.isalnum() or not c.isascii() else punctuation_class
        for c in characters
    )


PUNCTUATION_DROPPED = _build_byte_classes(0)
PUNCTUATION_ATTACHED = _build_byte_classes(1)
PUNCTUATION_SEPARATED = _build_byte_classes(2)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_NO_TOKEN = np.iinfo(np.uint32).max


def hash_words(
    texts: pa.Array, byte_classes: bytes = PUNCTUATION_ATTACHED
) -> RaggedArray:
    """Lowercase and tokenize each text, returning a 64-bit hash per word."""
    data, offsets = RaggedArray.of_bytes(pc.utf8_lower(texts))
    padded = data.tobytes() + bytes(8)
    class_ids = np.frombuffer(padded.translate(byte_classes), np.uint8, len(data))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    in_word = class_ids > 0
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    lengths = np.flatnonzero(is_boundary[1:] & in_word) + 1 - starts
    return RaggedArray(
        _hash_spans(padded, starts, lengths), np.searchsorted(starts, offsets)
    )


def _hash_spans(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the hashes of each span's eight-byte chunks, salted by their distance from its end."""
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = (
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunks)
    offsets = 8 * concat_ranges(1, extra_chunks)
    np.add.at(
        hashes,
        span_ids,
        hash_chunks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
    )
    return hashes


def hash_ngrams(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each n-gram of ``width`` words, keeping duplicates."""
    hashes = words.values[: max(len(words.values) - width + 1, 0)].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += words.values[shift : shift + len(hashes)]
    counts = np.maximum(words.lengths - width + 1, 0)
    return RaggedArray(
        mix64(hashes[concat_ranges(words.offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Like :func:`hash_ngrams`, but pad short or empty texts to produce a single shingle."""
    pad_lengths = np.maximum(width - words.lengths, 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    return hash_ngrams(
        RaggedArray(padded, lengths_to_offsets(words.lengths + pad_lengths)), width
    )


def compute_minhash_signatures(
    sets: RaggedArray, num_bins: int, seed: int = 0
) -> np.ndarray:
    """Compute a MinHash signature of ``num_bins`` tokens for each non-empty set.

    Two signatures match at each position with probability equal to the sets' Jaccard similarity.

    Elements are hashed into bins, and each bin keeps its minimum hash. Empty bins are filled by
    rehashing, with twice as many salts each round. See Dahlgaard et al., "Fast Similarity
    Sketching" (2017).
    """
    signatures = np.full((len(sets.lengths), num_bins), _NO_TOKEN, np.uint32)
    pending, num_salts = np.arange(len(signatures)), 1
    while len(pending):
        salts = mix64(
            np.arange(num_salts, 2 * num_salts, dtype=np.uint64) * GOLDEN_GAMMA
            + np.uint64(seed)
        )
        hashes = mix64(salts[:, None] + sets.values)
        bins = (
            (hashes >> np.uint64(32)).view(np.int64) * num_bins >> 32
        ) + sets.owners * num_bins
        min_hashes = np.full((len(pending), num_bins), _NO_TOKEN, np.uint32)
        np.minimum.at(
            min_hashes.ravel(), bins.ravel(), hashes.astype(np.uint32).ravel()
        )
        previous = signatures[pending]
        signatures[pending] = filled = np.where(
            previous == _NO_TOKEN, min_hashes, previous
        )
        incomplete = np.flatnonzero((filled == _NO_TOKEN).any(axis=1))
        sets = sets.take(incomplete)
        pending = pending[incomplete]
        num_salts = 2 * num_salts
    return signatures
