"""Deduplicate DataFrames to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brookmill.functions.names import quote


def deduplicate_with_counts(df: DataFrame, count_as: str = "copy_count") -> DataFrame:
    """Return the distinct rows with their occurrence counts."""
    return df.groupBy(*map(quote, df.columns)).agg(F.count("*").alias(count_as))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value per key. Nulls sort lowest, and null keys compare equal.

    Uses an aggregate rather than a window so that partial aggregation emits only one row per key from each task.
    """
    value_cols = [quote(name) for name in df.columns if name not in keys]
    latest = F.max_by(
        F.expr(f"struct({', '.join(value_cols)})"), F.struct(*order_by)
    ).alias("_winner")
    output_cols = [
        quote(name) if name in keys else f"_winner.{quote(name)}" for name in df.columns
    ]
    count_cols = [f"_copies AS {quote(count_as)}"] if count_as else []
    grouped = df.groupBy(*map(quote, keys)).agg(latest, F.count("*").alias("_copies"))
    return grouped.selectExpr(*output_cols, *count_cols)
