"""Group the sliding windows of a text into runs that are shuffled and sorted as a single suffix.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is the position of its minimizer (the n-gram with the
smallest hash), so equal windows have the same *anchor offset* from their start. Adjacent windows usually share an
anchor and form a *run*. Sorting a corpus therefore takes about ``2 / length`` suffixes per byte, each with its
surrounding bytes. Hashes are only used to select anchors; duplicates are detected by exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from brookmill.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    find_run_boundaries,
)
from brookmill.llm.suffix_sort import (
    KEY_BYTES,
    multikey_quicksort,
    common_prefix_lengths,
    sliding_uint64_view,
)

# A run: document ID, anchor position in the document, and the minimum and maximum anchor offset of its windows.
RUN_DTYPE = np.dtype(
    [("id", "<i8"), ("anchor", "<i4"), ("least", "<i2"), ("most", "<i2")]
)
# A byte range within a document; ``stop`` is exclusive.
SPAN_DTYPE = np.dtype([("id", "<i8"), ("start", "<i4"), ("stop", "<i4")])

_SCAN_BYTES = 2**16
_BATCH_BYTES = 8 * 2**20
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def gram_length(length: int) -> int:
    """Return an n-gram size large enough for n-grams to be rare, but small enough to keep many windows per run."""
    return 32 if length >= 128 else 16 if length >= 48 else KEY_BYTES


class Runs(NamedTuple):
    """Runs of ``length``-byte windows. ``at`` holds their anchor positions in the padded buffer ``data``."""

    length: int
    data: np.ndarray
    at: np.ndarray
    rows: np.ndarray

    def pick(self, selection: np.ndarray | slice) -> Runs:
        return self._replace(at=self.at[selection], rows=self.rows[selection])

    def plus(self, other: Runs) -> Runs:
        return self._replace(
            at=np.append(self.at, other.at), rows=np.append(self.rows, other.rows)
        )

    def spread(self) -> np.ndarray:
        """Return the number of windows in each run, minus one."""
        return (self.rows["most"] - self.rows["least"]).astype(np.int32)

    def texts(self) -> pa.Array:
        """Return the bytes covered by each run's windows."""
        sizes = self.length + self.spread()
        width = 2 * self.length
        matrix = sliding_window_view(self.data, width)[self.at - self.rows["most"]]
        return unflatten_bytes(
            matrix[np.arange(width, dtype=np.int32) < sizes[:, None]],
            lengths_to_offsets(sizes),
        )

    def cores(self) -> np.ndarray:
        """Return the bytes shared by all windows of each run, as fixed-width strings terminated by 0xFF."""
        sizes = self.length - self.spread()
        width = (self.length // KEY_BYTES + 1) * KEY_BYTES
        matrix = sliding_window_view(self.data, width)[self.at - self.rows["least"]]
        matrix *= np.arange(width, dtype=np.int32) < sizes[:, None]
        matrix[np.arange(len(sizes)), sizes] = 0xFF
        return matrix.view(f"S{width}").ravel()

    def with_leads(
        self, min_offset: np.ndarray | int, max_offset: np.ndarray | int
    ) -> Runs:
        rows = self.rows.copy()
        rows["least"], rows["most"] = min_offset, max_offset
        return self._replace(rows=rows)

    def covered(self) -> np.ndarray:
        """Return the document span covered by each run."""
        result = np.empty(len(self.rows), SPAN_DTYPE)
        result["id"] = self.rows["id"]
        result["start"] = self.rows["anchor"] - self.rows["most"]
        result["stop"] = self.rows["anchor"] - self.rows["least"] + self.length
        return result


def runs_from_texts(
    doc_ids: np.ndarray, texts: pa.Array, length: int
) -> Iterator[Runs]:
    """Yield runs covering every window of the texts, in batches of bounded size."""
    data, offsets = flatten_bytes(texts)
    pad_width = _padding_bytes(length)
    padded = np.pad(data, pad_width)
    offsets = offsets + pad_width
    batch = Runs(length, padded, np.empty(0, np.int64), np.empty(0, RUN_DTYPE))
    batch_size = _BATCH_BYTES // length
    for start in range(pad_width, offsets[-1] - length + 1, _SCAN_BYTES):
        stop = min(start + _SCAN_BYTES + length - 1, offsets[-1])
        batch = batch.plus(_scan_runs(padded, start, stop, doc_ids, offsets, length))
        while len(batch.rows) >= batch_size:
            yield batch.pick(slice(batch_size))
            batch = batch.pick(slice(batch_size, None))
    if len(batch.rows):
        yield batch


def runs_from_parts(
    rows: Sequence[np.ndarray], texts: Sequence[np.ndarray], length: int
) -> Runs:
    """Reconstruct runs from their rows and the bytes returned by :meth:`Runs.texts`."""
    rows = np.concatenate([np.empty(0, RUN_DTYPE), *rows])
    padding = np.zeros(_padding_bytes(length), np.uint8)
    starts = lengths_to_offsets(
        (rows["most"] - rows["least"]).astype(np.int64) + length
    )[:-1] + len(padding)
    return Runs(
        length, np.concatenate([padding, *texts, padding]), starts + rows["most"], rows
    )


def find_repeated_windows(runs: Runs) -> Runs:
    """Trim each run to the range from its first to its last window that also occurs in another run.

    Sorts both the suffixes starting at the anchors and the reversed text preceding them. Two windows with the same
    anchor offset are equal if and only if they share a longest common prefix (LCP) interval in both sort orders.
    """
    length = runs.length
    gram_size = gram_length(runs.length)
    runs = runs.pick(multikey_quicksort(runs.data, runs.at, length))
    forward_lcp = common_prefix_lengths(runs.data, runs.at, length)
    is_candidate = (forward_lcp >= gram_size) | (np.roll(forward_lcp, -1) >= gram_size)
    runs = runs.pick(is_candidate)
    forward_lcp = forward_lcp[is_candidate]

    rev_data = runs.data[::-1].copy()
    rev_starts = len(runs.data) - runs.at
    order = multikey_quicksort(rev_data, rev_starts, length - gram_size)
    backward_lcp = common_prefix_lengths(
        rev_data, rev_starts[order], length - gram_size
    )
    rank = np.argsort(order)

    first = runs.rows["least"].copy()
    last = runs.rows["most"].copy()
    min_offset = np.full(len(forward_lcp), length)
    max_offset = np.full(len(forward_lcp), -1)
    for offset in range(length - gram_size + 1 if len(forward_lcp) else 0):
        active = np.flatnonzero((first <= offset) & (offset <= last))
        keys = (
            np.cumsum(forward_lcp < length - offset)[active] << 32
            | np.cumsum(backward_lcp < offset)[rank[active]]
        )
        _, key_indices, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        repeated = active[counts[key_indices] > 1]
        min_offset[repeated], max_offset[repeated] = (
            np.minimum(min_offset[repeated], offset),
            offset,
        )
    return runs.with_leads(min_offset, max_offset).pick(max_offset >= 0)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["id"]))]
    doc_offsets = np.unique(spans["id"], return_inverse=True)[1] << 32
    max_stops = np.maximum.accumulate(doc_offsets + spans["stop"])
    group_starts = np.flatnonzero(
        doc_offsets + spans["start"] > np.append(-1, max_stops[:-1])
    )
    merged = spans[group_starts]
    merged["stop"] = np.maximum.reduceat(spans["stop"], group_starts)
    return merged


def _padding_bytes(length: int) -> int:
    return length + 2 * KEY_BYTES


def _scan_runs(
    data: np.ndarray,
    start: int,
    stop: int,
    doc_ids: np.ndarray,
    offsets: np.ndarray,
    length: int,
) -> Runs:
    """Build runs from the windows in ``data[start:stop]`` that do not cross a document boundary."""
    anchors = _find_anchors(data[start:stop], length)
    bounds = find_run_boundaries(anchors)
    anchor_positions = anchors[bounds[:-1]].astype(np.int64) + start
    doc_indices = np.searchsorted(offsets, anchor_positions, "right") - 1
    first = np.maximum(bounds[:-1] + start, offsets[doc_indices])
    last = np.minimum(bounds[1:] + start - 1, offsets[doc_indices + 1] - length)
    rows = np.empty(len(anchor_positions), RUN_DTYPE)
    rows["id"], rows["anchor"] = (
        doc_ids[doc_indices],
        anchor_positions - offsets[doc_indices],
    )
    rows["least"], rows["most"] = anchor_positions - last, anchor_positions - first
    return Runs(length, data, anchor_positions, rows).pick(first <= last)


def _find_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the position of each window's leftmost minimizer. Hashes and sliding minima are computed by doubling."""
    gram_size = gram_length(length)
    hashes = sliding_uint64_view(data, "<") * _HASH_FACTOR
    width = KEY_BYTES
    while width < gram_size:
        head = hashes[:-width]
        hashes = ((head ^ head >> np.uint64(29)) + hashes[width:]) * _HASH_FACTOR
        width *= 2
    minimizers = hashes & np.uint64(2**64 - 2**32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    grams_in_window, width = length - gram_size + 1, 1
    while width < grams_in_window:
        step = min(width, grams_in_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    return minimizers.astype(np.uint32)
