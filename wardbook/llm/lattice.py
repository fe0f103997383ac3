"""Build a lattice of all subword segmentations of a text batch, with transition probabilities.

Each text is split into chunks, usually words, at boundaries that no piece crosses. Identical
chunks share one sublattice, and a path through a text concatenates one path per chunk.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardbook.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from wardbook.llm.vocabulary import SPACE, Vocabulary

# Costs and probabilities are integer multiples of 1 / FIXED_POINT_SCALE. This keeps sums exact,
# so a text's result does not depend on the other texts in its batch.
FIXED_POINT_SCALE = 2**32
# The multiplier and increment of Knuth's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(6364136223846793005)
_INCREMENT = np.uint64(1442695040888963407)


class Lattice(NamedTuple):
    """A segmentation lattice for a batch of texts.

    ``stretches`` holds the start node of each chunk, grouped by text. Node ids below ``end_nodes``
    are terminal nodes of chunks. A node's outgoing edges start at ``first_edges[node]``, longest
    piece first. ``costs`` holds each edge's negative log transition probability, marginalised over
    all continuations. ``limits`` holds the cumulative probabilities of each node's edges.
    """

    stretches: RaggedArray
    end_nodes: int
    first_edges: np.ndarray
    pieces: np.ndarray
    targets: np.ndarray
    costs: np.ndarray
    limits: np.ndarray

    def descend(self, nodes: np.ndarray, seeds: np.ndarray) -> RaggedArray:
        """Sample a path from each node to the end of its chunk and return the edges."""
        active = np.flatnonzero(nodes >= self.end_nodes)
        current_nodes = nodes[active]
        rng_states = seeds[active]
        lengths = np.zeros(len(nodes), np.int64)
        steps = []
        while len(active):
            rng_states = rng_states * _MULTIPLIER + _INCREMENT
            draws = (rng_states >> np.uint64(32)).view(np.int64)
            edges = self.first_edges[current_nodes]
            pending = np.flatnonzero(draws >= self.limits[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] >= self.limits[edges[pending]]]
            steps.append((active, edges))
            lengths[active] = len(steps)
            current_nodes = self.targets[edges]
            unfinished = np.flatnonzero(current_nodes >= self.end_nodes)
            active = active[unfinished]
            current_nodes = current_nodes[unfinished]
            rng_states = rng_states[unfinished]
        offsets = lengths_to_offsets(lengths)
        path_edges = np.empty(offsets[-1], np.int64)
        for step, (active, edges) in enumerate(steps):
            path_edges[offsets[active] + step] = edges
        return RaggedArray(path_edges, offsets)


def build_lattice(texts: pa.Array, vocabulary: Vocabulary, alpha: float) -> Lattice:
    """Build the segmentation lattice for ``texts``.

    A path's weight is the product of its piece probabilities, raised to the power ``alpha``.
    """
    chunks, unique_chunks = _split_into_chunks(texts, vocabulary)
    # Terminate each chunk with symbol 0, which stops trie traversal. Number the nodes by distance
    # from the terminator so that the edges at each distance are contiguous.
    symbols = np.insert(
        vocabulary.symbols[unique_chunks.values], unique_chunks.offsets[1:], 0
    )
    distances = -concat_ranges(-unique_chunks.lengths, unique_chunks.lengths + 1)
    sort_keys = distances.astype(np.min_scalar_type(distances.max(initial=0)))
    positions = np.argsort(sort_keys, kind="stable")
    position_to_node = np.empty_like(positions)
    position_to_node[positions] = np.arange(len(positions))
    layer_offsets = lengths_to_offsets(np.bincount(distances, minlength=1))

    byte_fallback = vocabulary.byte_pieces[
        np.insert(unique_chunks.values, unique_chunks.offsets[1:], 0)
    ]
    first_edges, pieces, ends = _build_edges(
        positions, layer_offsets[1], symbols, byte_fallback, vocabulary
    )
    targets = position_to_node[ends]
    out_degrees = np.diff(first_edges)
    log_weights = alpha * vocabulary.log_probabilities[pieces]
    backward_scores = np.zeros(len(positions))
    for start, stop in zip(layer_offsets[1:], layer_offsets[2:]):
        edges = slice(first_edges[start], first_edges[stop])
        log_weights[edges] += backward_scores[targets[edges]]
        local_offsets = first_edges[start:stop] - edges.start
        backward_scores[start:stop] = np.logaddexp.reduceat(
            log_weights[edges], local_offsets
        )
    costs = np.repeat(backward_scores, out_degrees) - log_weights
    cum_probs = lengths_to_offsets(
        (np.exp(-costs) * FIXED_POINT_SCALE).astype(np.int64)
    )
    limits = cum_probs[1:] - np.repeat(cum_probs[first_edges[:-1]], out_degrees)
    limits[first_edges[layer_offsets[1] + 1 :] - 1] = FIXED_POINT_SCALE

    start_nodes = position_to_node[
        unique_chunks.offsets[:-1] + np.arange(len(unique_chunks.lengths))
    ]
    chunks = RaggedArray(start_nodes[chunks.values], chunks.offsets)
    costs = np.rint(costs * FIXED_POINT_SCALE).astype(np.int64)
    return Lattice(
        chunks, layer_offsets[1], first_edges, pieces, targets, costs, limits
    )


def _split_into_chunks(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[RaggedArray, RaggedArray]:
    """Return each text's chunk ids and the bytes of each unique chunk.

    A space is prepended to every non-empty text.
    """
    raw = RaggedArray.of_bytes(texts)
    data = np.insert(raw.values, raw.offsets[:-1][raw.lengths > 0], SPACE)
    offsets = lengths_to_offsets(raw.lengths + (raw.lengths > 0))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joined[
        data[:-1] + (data[1:].astype(np.uint16) << 8)
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = RaggedArray(data, boundaries).to_binary().dictionary_encode()
    chunk_ids = RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )
    return chunk_ids, RaggedArray.of_bytes(encoded.dictionary)


def _build_edges(
    positions: np.ndarray,
    end_nodes: int,
    symbols: np.ndarray,
    byte_fallback: np.ndarray,
    vocabulary: Vocabulary,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Traverse the trie from all nodes at once, using byte fallback where no piece matches."""
    nodes = np.arange(end_nodes, len(positions))
    cursors = positions[end_nodes:]
    states = np.ones(len(nodes), np.int64)
    out_degrees = np.zeros(len(positions), np.int64)
    matches = []
    while len(nodes):
        states = vocabulary.steps.ravel()[
            states * vocabulary.steps.shape[1] + symbols[cursors]
        ].astype(np.int64)
        active = np.flatnonzero(states > 0)
        nodes = nodes[active]
        cursors = cursors[active] + 1
        states = states[active]
        piece_ids = vocabulary.state_pieces[states]
        matched = np.flatnonzero(piece_ids >= 0)
        matches.append((nodes[matched], piece_ids[matched], cursors[matched]))
        out_degrees[matches[-1][0]] += 1
    unmatched = np.flatnonzero(out_degrees[end_nodes:] == 0) + end_nodes
    matches.append(
        (unmatched, byte_fallback[positions[unmatched]], positions[unmatched] + 1)
    )
    out_degrees[unmatched] = 1

    first_edges = lengths_to_offsets(out_degrees)
    pieces = np.empty(first_edges[-1], np.int32)
    ends = np.empty(first_edges[-1], np.int64)
    write_offsets = first_edges.copy()
    for nodes, piece_ids, cursors in reversed(matches):
        edges = write_offsets[nodes]
        pieces[edges], ends[edges], write_offsets[nodes] = piece_ids, cursors, edges + 1
    return first_edges, pieces, ends
