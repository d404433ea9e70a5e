"""Conversions between Spark columns, Arrow batches and flat NumPy arrays, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from brookmill.functions.names import to_data_type

CHUNK_SIZE = 2 * 2**20


def pieces(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose last column holds about ``chunk_size`` bytes or list items.

    Values are never split: an oversized value ends its chunk.
    """
    for batch in batches:
        values = batch.columns[-1]
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        for start, stop in split_ranges_by_weight(
            length_func(values).fill_null(0).to_numpy(), chunk_size
        ):
            yield batch.slice(start, stop - start)
        # Workers are reused across tasks and would otherwise retain Arrow's peak memory allocation.
        pa.default_memory_pool().release_unused()


def chunked_udf(
    func: Callable[..., pa.Array | Sequence],
    result_type: str,
    chunk_size: int = CHUNK_SIZE,
) -> Callable[..., Column]:
    """Build a UDF that calls ``func`` with one Arrow array per argument, chunked by :func:`pieces`."""
    arrow_type = to_arrow_type(to_data_type(result_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in pieces(map(pa.RecordBatch.from_struct_array, batches), chunk_size):
            yield pa.array(func(*chunk.columns), arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    udf = F.arrow_udf(apply, to_data_type(result_type)).asNondeterministic()
    return lambda *columns: udf(
        F.struct(*(column.alias(f"c{i}") for i, column in enumerate(columns)))
    )


def with_struct_fields(
    df: DataFrame, struct: Column, fallbacks: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand ``struct`` into top-level columns, replacing any with the same name. Fill nulls from ``fallbacks``."""
    temp_column = "_" * (max(map(len, df.columns)) + 1)
    with_struct = df.withColumn(temp_column, struct)
    fields = {
        name: F.col(temp_column)[name]
        for name in with_struct.schema[temp_column].dataType.names
    }
    fields |= {
        name: F.coalesce(fields[name], fallback)
        for name, fallback in (fallbacks or {}).items()
    }
    return with_struct.withColumns(fields).drop(temp_column)


def to_string_array(values: pa.Array) -> pa.Array:
    """Convert a string or binary array to valid strings, replacing invalid UTF-8 with U+FFFD."""
    values = values.cast(pa.large_binary())
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value and value.decode(errors="replace") for value in values.to_pylist()],
            pa.string(),
        )


def split_ranges_by_weight(
    weights: np.ndarray, target_weight: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each with a total weight of about ``target_weight``."""
    return pairwise(
        find_run_boundaries(lengths_to_offsets(weights)[:-1] // target_weight).tolist()
    )


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty strings."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer, using its published constants."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed
