"""Window functions over groups that are too large for one task.

A standard window sorts each group in a single task. Here, a group with more than one task's share of the rows is
range-partitioned by its sort order into slices that are processed in parallel. Context from other slices
(preceding totals or a few neighbouring rows) is added to each slice as extra rows, which are dropped after the
window is evaluated. The result is identical to that of a standard window, and the table is shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from brookmill.functions.names import quote
from brookmill.operators.skew import is_in_hashes, key_hash, planning_sample
from brookmill.session import shuffle_partitions

# Use several slices per task to reduce the imbalance caused by hash partitioning collisions.
SLICES_PER_TASK = 8
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 10

# Order-preserving conversions to types that round-trip losslessly through JSON.
_PORTABLE_EXPRESSIONS = {
    TimestampType: "unix_micros({})",
    TimestampNTZType: "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {})",
    DateType: "unix_date({})",
    StringType: "binary({})",
}


class RunningAggregate(NamedTuple):
    """A running aggregate of the SQL expression ``value``. ``combine`` is ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[str], Column]
    value: str


def running_count(condition: str = "true") -> RunningAggregate:
    """Return a running count of the rows that satisfy a SQL condition."""
    return RunningAggregate(F.sum, f"if({condition}, 1L, 0L)")


def descending(col_name: str) -> list[Column]:
    """Return sort expressions that order a numeric column descending, nulls last."""
    return [F.col(col_name).isNull(), -F.col(col_name)]


class OrderedGroups:
    """Window operations partitioned by ``by`` and sorted by ``order`` ascending, nulls first.

    An empty ``by`` means a single group. ``order`` must be unique within each group. ``rows`` is scanned several
    times and must be deterministic: pass a stored table, or ``materialize`` an expensive DataFrame first.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[Column | str],
        num_slices: int | None = None,
    ):
        sort_cols = {
            f"_order{i}": F.col(col) if isinstance(col, str) else col
            for i, col in enumerate(order)
        }
        self._columns = [quote(name) for name in rows.columns]
        self._by = [quote(name) for name in by]
        self._order = list(sort_cols)
        keyed = rows.withColumns(
            {**sort_cols, "_group": key_hash(by), "_extra": F.lit(False)}
        )
        keyed = keyed.withColumn("_place", _place(keyed, [*by, *sort_cols]))
        num_slices = num_slices or min(
            SLICES_PER_TASK * shuffle_partitions(rows.sparkSession), MAX_SLICES
        )
        bounds = _choose_slice_boundaries(keyed, num_slices)
        self._rows = _with_slice(keyed, list(bounds))
        self._split_rows = (
            self._rows.filter(is_in_hashes("_group", sorted(set(bounds.values()))))
            if bounds
            else None
        )

    def numbered(self, output_col: str) -> DataFrame:
        """Add a 1-based, 64-bit row number within each group."""
        return self.with_running({output_col: running_count()})

    def with_running(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """Add running aggregates from the start of the group through the current row. Nulls are ignored."""

        def aggregate_over(frame: WindowSpec) -> list[Column]:
            return [
                agg.combine(f"_in_{name}").over(frame)
                for name, agg in aggregates.items()
            ]

        inputs = {f"_in_{name}": F.expr(agg.value) for name, agg in aggregates.items()}
        rows = self._rows.withColumns(inputs)
        if self._split_rows is not None:
            totals = (
                self._split_rows.withColumns(inputs)
                .groupBy(*self._by, "_slice")
                .agg(
                    *(
                        agg.combine(name).alias(name)
                        for name, agg in zip(inputs, aggregates.values())
                    )
                )
            )
            preceding = (
                Window.partitionBy(*self._by)
                .orderBy("_slice")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            prefix_totals = totals.withColumns(
                {**dict(zip(inputs, aggregate_over(preceding))), "_extra": F.lit(True)}
            )
            rows = rows.unionByName(prefix_totals, allowMissingColumns=True)
        running_window = self._within_slice(F.desc("_extra"), *self._order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return self._evaluate(
            rows, dict(zip(aggregates, aggregate_over(running_window)))
        )

    def with_neighbours(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        *,
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add window columns that read at most ``before`` preceding and ``after`` following rows.

        ``build_columns`` receives the ordered window and may use ``lag``, ``lead`` and row frames within those bounds.
        """
        rows = self._rows
        if self._split_rows is not None and before:
            rows = rows.unionByName(self._edge_copies(before, towards=1))
        if self._split_rows is not None and after:
            rows = rows.unionByName(self._edge_copies(after, towards=-1))
        return self._evaluate(rows, build_columns(self._within_slice(*self._order)))

    def _edge_copies(self, count: int, towards: int) -> DataFrame:
        """Replicate the ``count`` boundary rows at one end of each slice into the next ``count`` slices on that side.

        This is sufficient because a group's interior slices are never empty: each starts with a sampled row.
        """
        boundary_window = self._within_slice(
            *(map(F.desc, self._order) if towards > 0 else self._order)
        )
        target_slices = F.expr(
            f"sequence(_slice + {towards}, _slice + {towards * count})"
        )
        return (
            self._split_rows.withColumn("_depth", F.row_number().over(boundary_window))
            .filter(F.col("_depth") <= count)
            .drop("_depth")
            .withColumn("_slice", F.explode(target_slices))
            .withColumn("_extra", F.lit(True))
        )

    def _within_slice(self, *order: Column | str) -> WindowSpec:
        return Window.partitionBy(*self._by, "_slice").orderBy(*order)

    def _evaluate(self, rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        return (
            rows.withColumns(dict(columns))
            .filter("NOT _extra")
            .selectExpr(*self._columns, *map(quote, columns))
        )


def _place(rows: DataFrame, names: Sequence[str]) -> Column:
    """Build a composite sort key that preserves the ordering of the named columns."""
    exprs = (
        _PORTABLE_EXPRESSIONS.get(type(rows.schema[name].dataType), "{}").format(
            quote(name)
        )
        for name in names
    )
    return F.expr(
        "struct(" + ", ".join(f"{expr} AS p{i}" for i, expr in enumerate(exprs)) + ")"
    )


def _choose_slice_boundaries(rows: DataFrame, num_slices: int) -> dict[str, int]:
    """Map the JSON-encoded sort key at which each new slice starts to its group hash, in ascending order.

    Boundaries are evenly spaced rows of a sorted sample. A group is only split if it spans two of those rows.
    """
    sample_size = num_slices * SAMPLES_PER_SLICE
    sample = (
        planning_sample(rows.select("_place", "_group"), sample_size)
        .orderBy("_place")
        .limit(2 * sample_size)
        .selectExpr("to_json(_place) AS place", "_group AS group")
        .collect()
    )
    candidates = sample[:: max(1, round(len(sample) / num_slices))]
    return {
        row.place: row.group
        for previous, row in pairwise(candidates)
        if row.group == previous.group
    }


def _with_slice(rows: DataFrame, bounds: Sequence[str]) -> DataFrame:
    """Add ``_slice``, the number of boundaries less than or equal to the row's sort key.

    Uses a binary search with one projection per bit of the result to stay within whole-stage codegen.
    """
    array_type = ArrayType(rows.schema["_place"].dataType)
    sort_key = F.col("_place")
    doubled = F.expr("2 * _slice")
    rows = rows.withColumn("_slice", F.lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        pivots = F.from_json(
            F.lit(f"[{','.join(bounds[2**bit - 1 :: 2 ** (bit + 1)])}]"), array_type
        )
        rows = rows.withColumn(
            "_slice",
            doubled + F.when(F.get(pivots, "_slice") <= sort_key, 1).otherwise(0),
        )
    return rows.drop("_place")
