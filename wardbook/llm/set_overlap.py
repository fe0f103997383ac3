"""Brute-force pairwise comparison of the sets in a small bucket, using matrix multiplication."""

from __future__ import annotations

import numpy as np

from wardbook.llm.arrays import RaggedArray, iter_run_bounds, concat_ranges

# Elements in at most this many sets are counted pairwise; the rest become incidence matrix columns.
_RARE_ELEMENT_THRESHOLD = 8
_MAX_MATRIX_CELLS = 1 << 21


def pairwise_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Count the distinct elements shared by each pair of sets. The diagonal holds the set sizes."""
    num_sets = len(sets.lengths)
    element_ids = np.unique(sets.values, return_inverse=True)[1]
    entries = np.sort(element_ids * num_sets + sets.owners)
    elements, set_ids = np.divmod(entries[np.diff(entries, prepend=-1) > 0], num_sets)
    frequency = np.bincount(elements)
    is_frequent = frequency[elements] > _RARE_ELEMENT_THRESHOLD

    intersections = np.zeros((num_sets, num_sets), np.int32)
    columns = (np.cumsum(frequency > _RARE_ELEMENT_THRESHOLD) - 1)[
        elements[is_frequent]
    ]
    chunks, columns = np.divmod(columns, max(_MAX_MATRIX_CELLS // num_sets, 1))
    rows = set_ids[is_frequent]
    for start, end in iter_run_bounds(chunks):
        incidence = np.zeros((num_sets, columns[end - 1] + 1), np.float32)
        incidence[rows[start:end], columns[start:end]] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)

    rare_indices = np.flatnonzero(~is_frequent)
    pair_counts = np.cumsum(frequency)[elements[rare_indices]] - rare_indices - 1
    left = np.repeat(set_ids[rare_indices], pair_counts)
    right = set_ids[concat_ranges(rare_indices + 1, pair_counts)]
    flat_indices = np.concatenate([left * num_sets + right, right * num_sets + left])
    np.add.at(intersections.ravel(), flat_indices, np.int32(1))
    np.fill_diagonal(intersections, np.bincount(set_ids, minlength=num_sets))
    return intersections


def pairwise_jaccard(sets: RaggedArray) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair of non-empty sets."""
    intersections = pairwise_intersection_sizes(sets)
    sizes = intersections.diagonal()
    return intersections / (sizes[:, None] + sizes - intersections)


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for start in np.flatnonzero(unvisited):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
