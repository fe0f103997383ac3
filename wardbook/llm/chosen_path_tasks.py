"""Arrow batch functions for the Chosen Path join: sketching, screening and verification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from wardbook.llm.arrays import (
    RaggedArray,
    rows_to_binary,
    iter_run_bounds,
    split_text_batches,
    rebatch_by_key,
)
from wardbook.llm.set_overlap import (
    label_connected_components,
    pairwise_jaccard,
    pairwise_intersection_sizes,
)
from wardbook.llm.words import hash_words, compute_minhash_signatures, hash_shingles

NUM_TOKENS = 128
TOKEN_BYTES = 4
_PAIR_BATCH_SIZE = 1 << 14

SKETCHES_SCHEMA = "doc_id long, text_hash long, digest binary, shingles long, tokens binary, sketch binary"
CANDIDATES_SCHEMA = "tile long, set_id long, first long, place long, partners binary"
VERIFIED_SCHEMA = "set_id long, doc_id long, links long, linked_id long"

Batches = Iterable[pa.RecordBatch]


def sketch(batches: Batches, width: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Compute each text's 128-bit word digest, MinHash tokens and sketch (low byte per token)."""
    for batch in split_text_batches(batches):
        word_hashes = hash_words(batch["text"])
        sets = hash_shingles(word_hashes, width)
        signatures = compute_minhash_signatures(sets, NUM_TOKENS, seed)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "digest": [
                    xxhash.xxh3_128_digest(row)
                    for row in word_hashes.to_binary().to_pylist()
                ],
                "shingles": sets.lengths,
                "tokens": rows_to_binary(signatures),
                "sketch": rows_to_binary(signatures.astype(np.uint8)),
            }
        )


def screen(batches: Batches, min_agreement: int) -> Iterator[pa.RecordBatch]:
    """Compare sketches within each tile and emit candidate clusters for exact verification.

    A cluster is keyed by its tile and its ``first`` set. ``place`` is a member's index within the
    cluster, and ``partners`` is a bitmask of the indices of its candidate matches.
    """
    for batch in rebatch_by_key(batches, "tile"):
        tiles, set_ids, sides = (
            batch[name].to_numpy() for name in ("tile", "set_id", "side")
        )
        sketches = RaggedArray.of_bytes(batch["sketch"]).values.reshape(-1, NUM_TOKENS)
        earlier_buckets = RaggedArray.of_lists(batch["earlier"])
        candidates = []
        for start, end in iter_run_bounds(tiles):
            tile = slice(start, end)
            pair_mask = _tile_pair_mask(sides[tile], earlier_buckets.rows(start, end))
            match_mask = _sketch_match_mask(pair_mask, sketches[tile], min_agreement)
            labels = label_connected_components(match_mask)
            for label in np.flatnonzero(np.bincount(labels) > 1):
                members = np.flatnonzero(labels == label)
                partner_masks = np.packbits(
                    match_mask[np.ix_(members, members)], axis=1
                )
                member_ids = set_ids[tile][members].tolist()
                candidates += [
                    (
                        int(tiles[start]),
                        set_id,
                        member_ids[0],
                        i,
                        partner_masks[i].tobytes(),
                    )
                    for i, set_id in enumerate(member_ids)
                ]
        if candidates:
            names = [field.split()[0] for field in CANDIDATES_SCHEMA.split(",")]
            yield pa.record_batch(
                [pa.array(column) for column in zip(*candidates)], names
            )


def _tile_pair_mask(sides: np.ndarray, earlier_buckets: RaggedArray) -> np.ndarray:
    """Return a mask of the pairs assigned to this tile: those that share no earlier bucket.

    A two-block tile pairs side 1 with side 2. A single-block tile has side 0 and is self-joined.
    """
    pair_mask = (sides[:, None] != sides) | (sides == 0)
    if len(earlier_buckets.values):
        pair_mask &= pairwise_intersection_sizes(earlier_buckets) == 0
    return np.triu(pair_mask, 1)


def _sketch_match_mask(
    pair_mask: np.ndarray, sketches: np.ndarray, min_agreement: int
) -> np.ndarray:
    match_mask = np.zeros_like(pair_mask)
    left_indices, right_indices = np.nonzero(pair_mask)
    for start in range(0, len(left_indices), _PAIR_BATCH_SIZE):
        left = left_indices[start : start + _PAIR_BATCH_SIZE]
        right = right_indices[start : start + _PAIR_BATCH_SIZE]
        agreement = (sketches[left] == sketches[right]).sum(axis=1, dtype=np.uint8)
        match_mask[left, right] = agreement >= min_agreement
    return match_mask | match_mask.T


def verify(batches: Batches, width: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Verify each cluster's candidate pairs by exact Jaccard similarity.

    Rather than listing links, emit each set's link count and the minimum id in its component.
    """
    for batch in rebatch_by_key(batches, "cluster"):
        doc_ids = batch["doc_id"].to_numpy()
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros_like(copies)
        linked_ids = np.zeros_like(doc_ids)
        partner_masks = RaggedArray.of_bytes(batch["partners"])
        shingle_chunks = (
            hash_shingles(hash_words(chunk["text"]), width)
            for chunk in split_text_batches([batch])
        )
        sets = RaggedArray.of_lists(
            pa.concat_arrays([chunk.to_lists() for chunk in shingle_chunks])
        )
        for start, end in iter_run_bounds(batch["cluster"].to_numpy()):
            cluster, size = slice(start, end), end - start
            bits = partner_masks.rows(start, end).values.reshape(size, -1)
            adjacency = np.unpackbits(bits, axis=1, count=size).view(bool)
            adjacency &= pairwise_jaccard(sets.rows(start, end)) >= threshold
            link_counts[cluster] = adjacency @ copies[cluster]
            labels = label_connected_components(adjacency)
            min_ids = doc_ids[cluster].copy()
            np.minimum.at(min_ids, labels, doc_ids[cluster])
            linked_ids[cluster] = min_ids[labels]
        columns = {
            "set_id": batch["set_id"],
            "doc_id": doc_ids,
            "links": link_counts,
            "linked_id": linked_ids,
        }
        yield pa.record_batch(columns).filter(link_counts > 0)
