"""Similarity join within a tile: prefix filtering under multiple global orderings, then exact verification."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from brookmill.llm.links import merge_components
from brookmill.llm.shingles import HashLists, prefix_lengths, extract_prefixes


def cluster_similar_sets(
    sets: HashLists,
    pair_mask: np.ndarray,
    threshold: Fraction,
    levels: np.ndarray,
    orders: int,
) -> np.ndarray:
    """Return the smallest index in each set's connected component, using the similar pairs allowed by ``pair_mask``.

    Candidate pairs already in the same component skip verification, so a cluster of near-duplicates costs about one
    comparison per member.
    """
    sizes = sets.sizes()
    roots = np.arange(len(pair_mask))
    candidates = candidate_pairs(sets, pair_mask, threshold, levels, orders)
    nodes = np.flatnonzero(candidates.any(axis=1))
    if not len(nodes):
        return roots
    shared, n_shared = _index_shared_values(sets)
    bitmaps = _bit_matrix(shared.owners(), shared.values, len(sizes), n_shared)
    for node in nodes:
        neighbours = np.flatnonzero(candidates[node] & (roots != roots[node]))
        if len(neighbours):
            overlap = np.bitwise_count(bitmaps[neighbours] & bitmaps[node]).sum(
                axis=1, dtype=np.int64
            )
            union = sizes[node] + sizes[neighbours] - overlap
            merge_components(
                roots,
                node,
                neighbours[
                    overlap * threshold.denominator >= union * threshold.numerator
                ],
            )
    return roots


def candidate_pairs(
    sets: HashLists,
    pair_mask: np.ndarray,
    threshold: Fraction,
    levels: np.ndarray,
    orders: int,
) -> np.ndarray:
    """Return a mask of the pairs in ``pair_mask`` that pass the size filter and every ordering's prefix filter."""
    sizes = sets.sizes()
    size_mask = sizes[:, None] * threshold.denominator >= sizes * threshold.numerator
    candidates = pair_mask & size_mask & size_mask.T
    lengths = prefix_lengths(sizes, threshold)
    for order in reversed(range(orders)):
        if candidates.any():
            candidates &= _overlap_matrix(
                extract_prefixes(sets, lengths, levels, order)
            )
    return candidates


def _overlap_matrix(sets: HashLists) -> np.ndarray:
    """Return a boolean matrix indicating which pairs of sets intersect."""
    n_sets = len(sets.offsets) - 1
    shared, n_shared = _index_shared_values(sets)
    postings = _bit_matrix(shared.values, shared.owners(), n_shared, n_sets)
    overlaps = np.zeros((n_sets, postings.shape[1]), "<u8")
    has_shared = shared.sizes() > 0
    if n_shared:
        overlaps[has_shared] = np.bitwise_or.reduceat(
            postings[shared.values], shared.offsets[:-1][has_shared]
        )
    return np.unpackbits(
        overlaps.view(np.uint8), axis=1, count=n_sets, bitorder="little"
    ).view(bool)


def _index_shared_values(sets: HashLists) -> tuple[HashLists, int]:
    """Keep values that occur in multiple sets, reindexed from 0. Return the sets and the number of shared values."""
    _, inverse, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    dense_ids = np.cumsum(counts > 1) - 1
    return HashLists(dense_ids[inverse], sets.offsets).keep(counts[inverse] > 1), int(
        (counts > 1).sum()
    )


def _bit_matrix(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int
) -> np.ndarray:
    matrix = np.zeros((n_rows, n_columns // 64 + 1), np.uint64)
    np.bitwise_or.at(
        matrix.ravel(),
        rows * matrix.shape[1] + (columns >> 6),
        np.uint64(1) << (columns & 63).view("u8"),
    )
    return matrix
