"""Equi-joins that handle skewed keys and never broadcast a table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.functions.names import field, quote
from brookmill.operators.skew import Salts
from brookmill.plans.sizes import broadcast_limit, estimated_bytes, measured_bytes

MAX_LOOKUP_BYTES = 32 * 2**20

_LEFT_DRIVEN_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


class SaltOptions(TypedDict, total=False):
    """Options that other joins forward to :func:`salted_join`."""

    spread_by: Sequence[str]
    keys_like: DataFrame


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Join on columns with the same name, keeping one copy of each join key.

    Join keys that are also listed in ``null_safe`` use null-safe equality.
    """
    if not null_safe:
        return left.join(right, list(on), how)
    aliases = {name: f"_right{i}" for i, name in enumerate(on)}
    conditions = (
        f"{quote(name)} {'<=>' if name in null_safe else '='} {alias}"
        for name, alias in aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    if how not in _LEFT_DRIVEN_JOIN_TYPES:
        joined = joined.withColumns(
            {name: F.coalesce(field(name), alias) for name, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: Sequence[str] = (),
    spread_by: Sequence[str] = (),
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`equi_join`, salting the hot keys of ``left`` to distribute them across tasks.

    Hot keys are detected by sampling ``left``. If ``left`` is expensive to compute, pass a materialized table with
    a similar key distribution as ``keys_like`` to sample instead. Hot-key rows are salted by the hash of
    ``spread_by`` (all columns by default), and only their matching rows in ``right`` are replicated. Null counts as
    a key, since outer joins shuffle those rows too.
    """
    if how not in _LEFT_DRIVEN_JOIN_TYPES:
        raise ValueError(
            f"a salted join is one of {_LEFT_DRIVEN_JOIN_TYPES}, not {how!r}"
        )
    salts = Salts(left if keys_like is None else keys_like, on)
    if salts.count == 1:
        return equi_join(left, right, on, how, null_safe=null_safe)
    joined = equi_join(
        salts.spread(left, spread_by),
        salts.copy(right),
        [*on, "_salt"],
        how,
        null_safe=null_safe,
    )
    return joined.drop("_salt")


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: Sequence[str] = (),
    **salting: Unpack[SaltOptions],
) -> DataFrame:
    """Use :func:`salted_join` unless Spark will auto-broadcast ``right``, which avoids shuffling ``left``."""
    if estimated_bytes(right) <= broadcast_limit(left.sparkSession):
        return equi_join(left, right, on, how, null_safe=null_safe)
    return salted_join(left, right, on, how, null_safe=null_safe, **salting)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: Sequence[str] = (),
    max_bytes: int = MAX_LOOKUP_BYTES,
    **salting: Unpack[SaltOptions],
) -> DataFrame:
    """Broadcast ``right`` if its measured size is at most ``max_bytes``; otherwise fall back to :func:`salted_join`.

    Measuring is useful when the optimizer greatly overestimates the size, e.g. after a selective filter or aggregation.
    """
    if measured_bytes(right) <= max_bytes:
        return equi_join(left, F.broadcast(right), on, how, null_safe=null_safe)
    return salted_join(left, right, on, how, null_safe=null_safe, **salting)


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``, whose keys are deduplicated before the shuffle."""
    return left.join(right.select(*on).distinct(), list(on), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``; the complement of :func:`semi_join`."""
    return left.join(right.select(*on).distinct(), list(on), "left_anti")
