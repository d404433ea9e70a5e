"""Ranking, top-N queries and exact quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brookmill.operators.joins import balanced_join, lookup_join
from brookmill.operators.ordered import (
    OrderedGroups,
    RunningAggregate,
    descending,
    running_count,
)
from brookmill.plans.stages import materialize


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_as: str
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Each task emits only its local top ``limit`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_as, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_as: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so large groups are pruned on the map side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_as, row_number).filter(F.col(rank_as) <= limit)


def with_ranks(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    *,
    greatest_first: bool = False,
    rank_as: str = "rank",
    dense_rank_as: str = "dense_rank",
) -> DataFrame:
    """Add each row's rank and dense rank by ``value_col``. ``df`` should be materialized.

    Only distinct values are sorted, so this scales to any number of ties.
    """
    join_keys = [*keys, value_col]
    counts_df = materialize(
        df.groupBy(*join_keys).agg(F.count("*").alias("_ties")), "rank-levels"
    )
    ranks_df = (
        OrderedGroups(
            counts_df, keys, descending(value_col) if greatest_first else [value_col]
        )
        .with_running(
            {
                "_through": RunningAggregate(F.sum, "_ties"),
                dense_rank_as: running_count(),
            }
        )
        .select(
            *join_keys, F.expr("_through - _ties + 1").alias(rank_as), dense_rank_as
        )
    )
    return balanced_join(df, ranks_df, join_keys, null_safe=join_keys)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact quantiles per group: the value at rank ``ceil(q * n)`` among ``n`` ascending non-null values."""
    non_null_df = df.filter(F.isnotnull(value_col))
    counts_df = materialize(
        non_null_df.groupBy(*keys, value_col).agg(F.count("*").alias("_ties")),
        "value-counts",
    )
    cumsum_df = OrderedGroups(counts_df, keys, [value_col]).with_running(
        {"_through": RunningAggregate(F.sum, "_ties")}
    )
    sizes_df = counts_df.groupBy(*keys).agg(F.sum("_ties").alias("_size"))
    quantile_exprs = [
        F.min(
            F.when(
                F.expr(f"_through * {q.denominator} >= _size * {q.numerator}"),
                F.col(value_col),
            )
        ).alias(name)
        for name, q in quantiles.items()
    ]
    joined_df = lookup_join(
        cumsum_df,
        sizes_df,
        keys,
        null_safe=keys,
        spread_by=[value_col],
        keys_like=counts_df,
    )
    return joined_df.groupBy(*keys).agg(*quantile_exprs)
