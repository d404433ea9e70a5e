"""Column expressions for string and binary data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(raw_bytes.cast("string"))


def lower_hex(raw_bytes: Column | str) -> Column:
    return F.lower(F.hex(raw_bytes))


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only Unicode whitespace."""
    return text.rlike(r"(?U)\A\s*\z")


def parse_strict_double(text: Column) -> Column:
    """Parse digits with an optional minus and fraction as a double. ``NaN``, ``1e3`` and `` 1`` return null."""
    return F.when(text.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z"), text.try_cast("double"))


def parse_strict_integer(text: Column, integer_type: str = "int") -> Column:
    """Parse digits with an optional sign as an integer, returning null for other input or on overflow."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(integer_type))
