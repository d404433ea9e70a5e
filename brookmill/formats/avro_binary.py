"""Vectorized Avro binary encoding and decoding of flat records, using Arrow arrays."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brookmill.formats.wire import (
    PayloadCursors,
    fixed_width,
    is_utf8,
    zigzag_decode,
    varints,
    zigzag_encode,
)

ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "bytes": pa.binary(),
}
_FIXED_WIDTH = {
    "boolean": np.dtype("u1"),
    "float": np.dtype("<f4"),
    "double": np.dtype("<f8"),
}


class AvroField(NamedTuple):
    """A primitive field. If it is nullable, ``null_branch`` is the index of ``null`` in its union."""

    name: str
    kind: str
    null_branch: int | None = None


class SkippedField(NamedTuple):
    """A writer field that is skipped during decoding. Each branch is a primitive type or a fixed size in bytes."""

    name: str
    branches: tuple[str | int, ...]
    is_union: bool


def encode(columns: Sequence[pa.Array], fields: Sequence[AvroField]) -> pa.Array:
    """Encode each row of ``columns`` as an Avro payload."""
    parts = []
    for column, field in zip(columns, fields):
        if field.null_branch is not None:
            is_null = column.is_null().to_numpy(zero_copy_only=False)
            parts.append(
                varints(
                    zigzag_encode(
                        np.where(is_null, field.null_branch, 1 - field.null_branch)
                    )
                )
            )
        elif column.null_count:
            raise ValueError(
                f"field {field.name} is null, which its Avro type does not allow"
            )
        parts += [
            pc.if_else(column.is_valid(), part, b"")
            for part in _encode_values(column, field.kind)
        ]
    return pc.binary_join_element_wise(*parts, b"")


def decode(
    payloads: pa.Array, fields: Sequence[AvroField | SkippedField]
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Return the decoded primitive columns by name, and a mask of the payloads that start with a complete record."""
    cursors, columns = PayloadCursors(payloads), {}
    for field in fields:
        if isinstance(field, SkippedField):
            for branch, rows in zip(
                field.branches,
                _group_rows_by_branch(cursors, len(field.branches), field.is_union),
            ):
                _read_values(cursors, rows, branch)
            continue
        rows = _group_rows_by_branch(cursors, 2, field.null_branch is not None)[
            field.null_branch == 0
        ]
        values = _read_values(cursors, rows, field.kind)
        take_indices = np.full(len(payloads), -1)
        take_indices[rows] = np.arange(len(rows))
        column = values.take(
            pa.array(take_indices, mask=(take_indices < 0) | ~cursors.intact)
        )
        columns[field.name] = column.cast(ARROW_TYPES[field.kind])
    return columns, cursors.intact


def _encode_values(column: pa.Array, avro_type: str) -> list[pa.Array]:
    if avro_type in ("string", "bytes"):
        data = column.cast(pa.binary()).fill_null(b"")
        return [varints(zigzag_encode(pc.binary_length(data).to_numpy())), data]
    values = (
        (column.cast(pa.uint8()) if avro_type == "boolean" else column)
        .fill_null(0)
        .to_numpy()
    )
    return [
        (
            fixed_width(values, _FIXED_WIDTH[avro_type])
            if avro_type in _FIXED_WIDTH
            else varints(zigzag_encode(values))
        )
    ]


def _group_rows_by_branch(
    cursors: PayloadCursors, num_branches: int, is_union: bool
) -> list[np.ndarray]:
    rows = np.flatnonzero(cursors.intact)
    if not is_union:
        return [rows]
    branch_indices = zigzag_decode(cursors.varints(rows))
    cursors.intact[rows] &= (0 <= branch_indices) & (branch_indices < num_branches)
    return [rows[branch_indices == branch] for branch in range(num_branches)]


def _read_values(
    cursors: PayloadCursors, rows: np.ndarray, type_or_size: str | int
) -> pa.Array:
    if isinstance(type_or_size, int):
        return cursors.take(rows, np.full(len(rows), type_or_size))
    if type_or_size in _FIXED_WIDTH:
        numbers = cursors.fixed_width(rows, _FIXED_WIDTH[type_or_size])
    else:
        numbers = zigzag_decode(cursors.varints(rows))
    values = (
        cursors.take(rows, numbers)
        if type_or_size in ("string", "bytes")
        else pa.array(numbers)
    )
    if type_or_size == "string":
        cursors.intact[rows] &= is_utf8(values)
    if type_or_size == "int":
        cursors.intact[rows] &= numbers == numbers.astype(np.int32)
    if type_or_size == "boolean":
        cursors.intact[rows] &= numbers <= 1
    return values
