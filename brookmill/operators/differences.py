"""Change detection between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.functions.labels import first_matching_label
from brookmill.functions.names import field
from brookmill.operators.joins import equi_join


def changes_between(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per changed record with its ``keys``, ``change_kind``, ``old_<name>`` and ``new_<name>`` values.

    ``change_kind`` is ``insert``, ``delete`` or ``update``. Keys must be unique within each snapshot. Key and value
    comparisons are null-safe, and a column missing from one snapshot is treated as null there.
    """
    value_cols = [
        name
        for name in dict.fromkeys([*old_df.columns, *new_df.columns])
        if name not in keys
    ]

    def pack_values(df: DataFrame, other_df: DataFrame, struct_col: str) -> DataFrame:
        aligned = df.unionByName(other_df.limit(0), allowMissingColumns=True)
        return aligned.select(
            *map(field, keys), F.struct(*map(field, value_cols)).alias(struct_col)
        )

    joined = equi_join(
        pack_values(old_df, new_df, "_old"),
        pack_values(new_df, old_df, "_new"),
        keys,
        "full",
        null_safe=keys,
    )
    change_kind = first_matching_label(
        {"insert": F.isnull("_old"), "delete": F.isnull("_new")}, otherwise="update"
    )
    diff_cols = (
        field(f"_{side}", name).alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in value_cols
    )
    return joined.filter("NOT (_old <=> _new)").select(
        *map(field, keys), change_kind.alias("change_kind"), *diff_cols
    )
