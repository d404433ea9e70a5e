"""Sort the suffixes of a byte buffer by their leading bytes."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from brookmill.llm.arrays import lengths_to_offsets, spans

KEY_BYTES = 8


def sliding_uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a view of ``data`` as overlapping uint64 values, one per byte offset."""
    return np.ndarray(
        (len(data) - KEY_BYTES + 1,), f"{byte_order}u8", data, strides=(1,)
    )


def multikey_quicksort(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices that sort the suffixes at ``starts`` by at least their first ``depth`` bytes.

    Implements Bentley and Sedgewick (1997) with 8-byte keys: each range is three-way partitioned around a pivot,
    and only suffixes equal to the pivot advance to their next key. Each iteration is vectorized across all
    unsorted ranges. ``data`` requires ``depth`` + 8 bytes of padding.
    """
    key_view = sliding_uint64_view(data, ">")
    order = np.arange(len(starts))
    range_starts = np.array([0])
    sizes = np.array([len(starts)])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while (unsorted := (sizes > 1) & (depths < depth)).any():
        range_starts = range_starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        indices = order[spans(range_starts, sizes)]
        offsets = lengths_to_offsets(sizes)[:-1]
        keys = key_view[starts[indices] + np.repeat(depths, sizes)].astype(np.uint64)
        pivots = np.repeat(keys[offsets + rng.integers(sizes)], sizes)
        partitions = []
        for mask, depth_step in (
            (keys < pivots, 0),
            (keys == pivots, KEY_BYTES),
            (keys > pivots, 0),
        ):
            counts = np.add.reduceat(mask, offsets, dtype=np.int64)
            order[spans(range_starts, counts)] = indices[mask]
            partitions.append((range_starts, counts, depths + depth_step))
            range_starts = range_starts + counts
        range_starts, sizes, depths = map(np.concatenate, zip(*partitions))
    return order


def common_prefix_lengths(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, capped at ``depth``."""
    prefixes = sliding_window_view(data, depth + 1)[starts]
    mismatches = np.ones(prefixes.shape, bool)
    np.not_equal(
        prefixes[1:, :depth], prefixes[:-1, :depth], out=mismatches[1:, :depth]
    )
    return mismatches.argmax(axis=1)
