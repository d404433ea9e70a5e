"""Column projection, renaming and null handling."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.functions.names import Schema, to_data_type, field, quote


def project(rows: DataFrame, columns: str) -> DataFrame:
    """Select a comma-separated list of SQL expressions, such as ``"id, coalesce(pay, 0) / 12 AS monthly"``."""
    return rows.selectExpr(f"struct({columns}) AS chosen").select("chosen.*")


def cast_to_schema(
    rows: DataFrame, schema: Schema, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the columns of ``schema``, filling missing ones with null, then append the ``keep`` columns."""
    existing_cols = set(rows.columns)
    cast_cols = (
        (field(f.name) if f.name in existing_cols else F.lit(None))
        .cast(f.dataType)
        .alias(f.name)
        for f in to_data_type(schema).toNullable()
    )
    return rows.select(*cast_cols, *map(field, keep))


def flatten_struct(
    rows: DataFrame, struct_col: str, *, add_prefix: bool = True
) -> DataFrame:
    """Flatten a struct into top-level columns named ``struct_col.field``, or ``field`` without ``add_prefix``."""
    prefix = f"{struct_col}." if add_prefix else ""
    flattened_cols = [
        field(struct_col, name).alias(prefix + name)
        for name in rows.schema[struct_col].dataType.names
    ]
    return rows.select(
        *(field(name) for name in rows.columns if name != struct_col), *flattened_cols
    )


def sanitize_names(rows: DataFrame) -> DataFrame:
    """Replace dots in top-level column names with underscores. Raises ``ValueError`` if the new names collide."""
    new_names = [name.replace(".", "_") for name in rows.columns]
    name_counts = Counter(name.lower() for name in new_names)
    collisions = [
        old for old, new in zip(rows.columns, new_names) if name_counts[new.lower()] > 1
    ]
    if collisions:
        raise ValueError(
            f"column names collide once dots become underscores: {collisions}"
        )
    return rows.toDF(*new_names)


def promote_entries(
    rows: DataFrame, map_column: str, entries: Mapping[str, str]
) -> DataFrame:
    """Extract map values into columns; ``entries`` maps column names to map keys. Missing keys produce null."""
    source_map = field(map_column)
    return rows.withColumns(
        {
            name: F.try_element_at(source_map, F.lit(key))
            for name, key in entries.items()
        }
    )


def empty_as_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings with null in ``columns``, ignoring non-string columns."""
    str_cols = [
        name for name, dtype in rows.dtypes if name in columns and dtype == "string"
    ]
    return (
        rows.withColumns(
            {name: F.expr(f"nullif({quote(name)}, '')") for name in str_cols}
        )
        if str_cols
        else rows
    )


def with_processing_time(
    rows: DataFrame, output_col: str, now: datetime | None = None
) -> DataFrame:
    """Add the processing time, which is the same for all rows of a batch."""
    return rows.withColumn(
        output_col, F.current_timestamp() if now is None else F.lit(now)
    )


def fill_with_mean(
    rows: DataFrame, columns: Sequence[str], count_as: str = "filled_count"
) -> DataFrame:
    """Impute nulls with the column mean and count the imputed values per row. Scans ``rows`` twice."""
    means = dict(
        zip(
            columns,
            rows.agg(*(F.avg(field(name)).cast("double") for name in columns)).first(),
        )
    )
    imputed_flags = [
        field(name).isNull().cast("int") for name in columns if means[name] is not None
    ]
    imputed_cols = {
        name: F.coalesce(field(name).cast("double"), F.lit(means[name]))
        for name in columns
    }
    return rows.withColumns({**imputed_cols, count_as: sum(imputed_flags, F.lit(0))})
