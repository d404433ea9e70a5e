"""Helpers for embedding vectors in Spark columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brookmill.functions.names import field


def vector_as_array(df: DataFrame, col_name: str) -> Column:
    """Cast a column to ``array<double>``, leaving ``array<float>`` unchanged because it is half the size to shuffle."""
    [(_, dtype)] = df.select(field(col_name)).dtypes
    return (
        field(col_name)
        if dtype == "array<float>"
        else field(col_name).cast("array<double>")
    )


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and non-zero, with no null or non-finite components."""
    all_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return F.coalesce(
        all_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix with one row per vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first to avoid overflow or underflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
