"""Sample lattice paths without replacement using Gumbel-perturbed A* search.

Adding Gumbel noise to every path's log probability and taking the top k samples paths without
replacement (Kool et al., "Stochastic Beams and Where to Find Them", 2019). The noise is drawn
top-down (Maddison et al., "A* Sampling", 2014): a prefix's key is the maximum key of any path
that extends it, so the search never backtracks. Each iteration pops the prefix with the highest
key, completes its best path, and pushes the unexplored branches along that path, with their keys
truncated at the popped key. The search is vectorised across all texts in a batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wardbook.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from wardbook.llm.lattice import FIXED_POINT_SCALE, Lattice

# Prune branches this many nats below a popped prefix. Their share of its probability is below
# double precision, and noise generated from 64 bits could never give them the highest key.
_PRUNING_THRESHOLD = 45 * FIXED_POINT_SCALE


class Samples(NamedTuple):
    """The sampled paths at one rank, for the ``texts`` with enough paths to reach that rank."""

    texts: np.ndarray
    pieces: RaggedArray
    log_probabilities: np.ndarray
    keys: np.ndarray


class _Frontier(NamedTuple):
    """Path prefixes that have not been expanded yet.

    Each prefix consists of ``shared`` edges starting at offset ``origin`` in the paths sampled so
    far, followed by ``edge``, which is -1 for a text's root. ``onward`` is the index of the first
    chunk that the prefix has not entered.
    """

    text: np.ndarray
    key: np.ndarray
    origin: np.ndarray
    shared: np.ndarray
    edge: np.ndarray
    onward: np.ndarray

    def pop_best(self) -> tuple[_Frontier, _Frontier]:
        """Return each text's highest-key prefix, in text order, and the remaining frontier."""
        max_keys = np.full(self.text.max(initial=0) + 1, -np.inf)
        np.maximum.at(max_keys, self.text, self.key)
        tied = np.flatnonzero(self.key == max_keys[self.text])
        best = tied[np.unique(self.text[tied], return_index=True)[1]]
        return _Frontier(*(c[best] for c in self)), _Frontier(
            *(np.delete(c, best) for c in self)
        )


def sample_paths(
    lattice: Lattice, seeds: np.ndarray, k: int
) -> tuple[list[Samples], np.ndarray]:
    """Sample up to ``k`` distinct paths per text.

    Returns the samples by rank and each text's next highest key, or -inf if none remains.
    """
    texts = np.arange(len(seeds))
    zeros = np.zeros(len(seeds), np.int64)
    frontier = _Frontier(
        texts,
        _gumbel_noise(seeds),
        zeros,
        zeros,
        zeros - 1,
        lattice.stretches.offsets[:-1],
    )
    sampled_edges, samples = np.empty(0, np.int64), []
    while len(samples) < k and len(frontier.text):
        seeds = mix64(seeds + GOLDEN_GAMMA)
        best, frontier = frontier.pop_best()
        paths = _complete_paths(lattice, best, sampled_edges, seeds[best.text])
        cum_costs = lengths_to_offsets(lattice.costs[paths.values])
        pieces = RaggedArray(lattice.pieces[paths.values], paths.offsets)
        samples.append(
            Samples(
                best.text,
                pieces,
                -np.diff(cum_costs[paths.offsets]) / FIXED_POINT_SCALE,
                best.key,
            )
        )
        branches = _expand_branches(lattice, best, paths, cum_costs, ~seeds[best.text])
        branches = branches._replace(origin=branches.origin + len(sampled_edges))
        frontier = _Frontier(*map(np.concatenate, zip(frontier, branches)))
        sampled_edges = np.concatenate([sampled_edges, paths.values])
    next_best = frontier.pop_best()[0]
    thresholds = np.full(len(seeds), -np.inf)
    thresholds[next_best.text] = next_best.key
    return samples, thresholds


def log_inclusion(log_probabilities: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return each path's log inclusion probability, ``log P(key > threshold)``."""
    margin = log_probabilities - thresholds
    return np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -30, 30))))
    )


def _gumbel_noise(seeds: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(((mix64(seeds) >> np.uint64(12)) + 0.5) / 2.0**52))


def _derive_seeds(seeds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Derive ``counts[i]`` child seeds from each ``seeds[i]``."""
    return mix64(np.repeat(seeds, counts) + concat_ranges(1, counts).view(np.uint64))


def _complete_paths(
    lattice: Lattice, best: _Frontier, sampled_edges: np.ndarray, seeds: np.ndarray
) -> RaggedArray:
    """Extend each prefix to its best path, which under Gumbel noise is a random continuation."""
    has_edge = best.edge >= 0
    chunks_left = lattice.stretches.offsets[best.text + 1] - best.onward
    nodes = lattice.stretches.values[concat_ranges(best.onward, chunks_left)]
    nodes = np.insert(
        nodes,
        lengths_to_offsets(chunks_left)[:-1][has_edge],
        lattice.targets[best.edge[has_edge]],
    )
    chunk_paths = lattice.descend(nodes, _derive_seeds(seeds, chunks_left + has_edge))
    suffix_offsets = chunk_paths.offsets[lengths_to_offsets(chunks_left + has_edge)]

    prefix_lengths = best.shared + has_edge
    prefixes = sampled_edges[concat_ranges(best.origin, prefix_lengths)]
    prefixes[lengths_to_offsets(prefix_lengths)[1:][has_edge] - 1] = best.edge[has_edge]
    edges = np.insert(
        chunk_paths.values, np.repeat(suffix_offsets[:-1], prefix_lengths), prefixes
    )
    return RaggedArray(edges, suffix_offsets + lengths_to_offsets(prefix_lengths))


def _expand_branches(
    lattice: Lattice,
    best: _Frontier,
    paths: RaggedArray,
    cum_costs: np.ndarray,
    seeds: np.ndarray,
) -> _Frontier:
    """Return frontier entries for the unexplored branches after each path's prefix.

    ``cum_costs`` holds the cumulative edge costs of the concatenated paths.
    """
    starts = paths.offsets[:-1] + best.shared + (best.edge >= 0)
    counts = (
        np.minimum(
            np.searchsorted(cum_costs, cum_costs[starts] + _PRUNING_THRESHOLD),
            paths.offsets[1:],
        )
        - starts
    )
    steps, path_ids = concat_ranges(starts, counts), np.repeat(
        np.arange(len(starts)), counts
    )
    path_edges = paths.values[steps]
    is_chunk_start = (
        lattice.targets[paths.values[steps - 1]] < lattice.end_nodes
    ).astype(np.int64)
    cum_chunks = lengths_to_offsets(is_chunk_start)
    next_chunk = (
        best.onward[path_ids]
        + cum_chunks[1:]
        - cum_chunks[lengths_to_offsets(counts)[path_ids]]
    )

    nodes = np.searchsorted(lattice.first_edges, path_edges, side="right") - 1
    n_siblings = lattice.first_edges[nodes + 1] - lattice.first_edges[nodes] - 1
    edges = concat_ranges(lattice.first_edges[nodes], n_siblings)
    steps, path_ids, path_edges, next_chunk = (
        np.repeat(c, n_siblings) for c in (steps, path_ids, path_edges, next_chunk)
    )
    edges += edges >= path_edges
    noise = _gumbel_noise(
        _derive_seeds(seeds, np.bincount(path_ids, minlength=len(starts)))
    )
    origin = paths.offsets[path_ids]
    costs = (
        cum_costs[steps] - cum_costs[origin] + lattice.costs[edges]
    ) / FIXED_POINT_SCALE
    keys = -np.logaddexp(-best.key[path_ids], costs - noise)
    return _Frontier(
        best.text[path_ids], keys, origin, steps - origin, edges, next_chunk
    )
