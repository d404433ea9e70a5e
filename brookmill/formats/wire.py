"""Wire format primitives for binary messages, vectorized over Arrow arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Well-formed UTF-8 byte sequences, as defined by the Unicode standard.
_UTF8_PATTERN = (
    r"\A(?:[\x00-\x7f]|[\xc2-\xdf][\x80-\xbf]"
    r"|(?:\xe0[\xa0-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]|\xed[\x80-\x9f])[\x80-\xbf]"
    r"|(?:\xf0[\x90-\xbf]|[\xf1-\xf3][\x80-\xbf]|\xf4[\x80-\x8f])[\x80-\xbf]{2})*\z"
)


def zigzag_encode(values: np.ndarray) -> np.ndarray:
    """ZigZag-encode signed integers so that small magnitudes map to small unsigned values."""
    values = values.astype(np.int64)
    return ((values << 1) ^ (values >> 63)).view(np.uint64)


def zigzag_decode(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(1)).view(np.int64) ^ -(values & np.uint64(1)).view(
        np.int64
    )


def varints(values: np.ndarray) -> pa.Array:
    """Encode values as unsigned 64-bit varints: 7-bit groups, least significant first, with a continuation bit."""
    values = values.astype(np.uint64)
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    shifted = values[:, None] >> np.arange(0, max_bits, 7, dtype=np.uint64)
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    varint_bytes = np.where(shifted > 0x7F, shifted | 0x80, shifted).astype(np.uint8)
    return _build_binary_array(varint_bytes[byte_mask], byte_mask.sum(axis=1))


def fixed_width(values: np.ndarray, dtype: np.dtype) -> pa.Array:
    return _build_binary_array(
        values.astype(dtype).view(np.uint8), np.full(len(values), dtype.itemsize)
    )


def is_utf8(values: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(values, _UTF8_PATTERN).to_numpy(
        zero_copy_only=False
    )


def _build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


class PayloadCursors:
    """Tracks one read offset per payload. Each method takes ``rows``, the payload indices to read, in ascending order.

    ``intact`` is set to False for a truncated or malformed payload, and any values read from it are undefined.
    """

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            payloads.offset : payloads.offset + len(payloads) + 1
        ]
        self._content = np.frombuffer(data or b"", np.uint8)
        self._at = bounds[:-1].copy()
        self._end = bounds[1:]
        self.intact = payloads.is_valid().to_numpy(zero_copy_only=False, writable=True)

    def unfinished(self, rows: np.ndarray) -> np.ndarray:
        return rows[self.intact[rows] & (self._at[rows] < self._end[rows])]

    def varints(self, rows: np.ndarray, *, wrap: bool = False) -> np.ndarray:
        """Read one unsigned varint per row. Bits beyond 64 invalidate the payload, or are discarded with ``wrap``."""
        values = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for shift in range(0, 64, 7):
            starts, ends = self.skip(rows[pending], 1)
            pending = pending[ends > starts]
            varint_bytes = self._content[starts[ends > starts]]
            values[pending] |= (varint_bytes & 0x7F).astype(np.uint64) << np.uint64(
                shift
            )
            pending = pending[varint_bytes > (0x7F if shift < 63 or wrap else 1)]
            if not len(pending):
                break
        self.intact[rows[pending]] = False
        return values

    def fixed_width(self, rows: np.ndarray, dtype: np.dtype) -> np.ndarray:
        starts, ends = self.skip(rows, dtype.itemsize)
        values = np.zeros(len(rows), dtype)
        byte_indices = starts[ends > starts, None] + np.arange(dtype.itemsize)
        values[ends > starts] = self._content[byte_indices].view(dtype).ravel()
        return values

    def take(self, rows: np.ndarray, lengths: np.ndarray) -> pa.Array:
        # View the buffer as an array of alternating values and gaps, then take every other element.
        offsets = np.append(
            np.column_stack(self.skip(rows, lengths)).ravel(), len(self._content)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(pa.large_binary(), 2 * len(rows), buffers).take(
            2 * np.arange(len(rows))
        )

    def skip(
        self, rows: np.ndarray, lengths: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance the cursors by ``lengths`` bytes and return the start and end offsets."""
        starts = self._at[rows]
        self.intact[rows] &= (lengths >= 0) & (lengths <= self._end[rows] - starts)
        self._at[rows] = ends = starts + np.where(self.intact[rows], lengths, 0)
        return starts, ends
