"""Helpers for column names and schemas."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StringType, StructField, StructType

Schema = str | StructType


def quote(name: str) -> str:
    """Quote an identifier with backticks so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def field(*path: str) -> Column:
    """Reference a column or nested field by literal name: ``field("a.b")`` differs from ``field("a", "b")``."""
    return F.col(".".join(map(quote, path)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def to_data_type(schema: str | DataType) -> DataType:
    """Parse a DDL string into a DataType, or return an existing DataType unchanged."""
    return _from_ddl(schema) if isinstance(schema, str) else schema


def pick(schema: Schema, *names: str) -> StructType:
    """Return a schema with only the named fields, or all fields if no names are given."""
    struct_type = to_data_type(schema)
    return StructType([struct_type[name] for name in names or struct_type.names])


def merge_schemas(spark: SparkSession, schemas: Iterable[Schema]) -> StructType:
    """Merge schemas, giving each column its narrowest common type. Scalars mixed with strings widen to string."""
    types_by_column: dict[str, list[DataType]] = {}
    for schema in schemas:
        for struct_field in to_data_type(schema).toNullable():
            if struct_field.dataType not in types_by_column.setdefault(
                struct_field.name, []
            ):
                types_by_column[struct_field.name].append(struct_field.dataType)

    def find_common_type(dtypes: list[DataType]) -> DataType:
        if len(dtypes) == 1:
            return dtypes[0]
        if StringType() in dtypes and all(
            isinstance(dtype, AtomicType) for dtype in dtypes
        ):
            return StringType()
        empty_dfs = (
            spark.range(0).select(F.lit(None).cast(dtype).alias("value"))
            for dtype in dtypes
        )
        return (
            functools.reduce(
                lambda a, b: a.unionByName(b, allowMissingColumns=True), empty_dfs
            )
            .schema[0]
            .dataType
        )

    return StructType(
        [
            StructField(name, find_common_type(dtypes))
            for name, dtypes in types_by_column.items()
        ]
    )


def get_hashable_columns(schema: Schema) -> list[str]:
    """Return the names of columns Spark can hash, excluding any that contain maps or variants."""
    type_strings = {
        struct_field.name: struct_field.dataType.simpleString()
        for struct_field in to_data_type(schema)
    }
    return [
        name
        for name, dtype in type_strings.items()
        if "map<" not in dtype and "variant" not in dtype
    ]


@functools.lru_cache(maxsize=256)
def _from_ddl(ddl: str) -> DataType:
    return DataType.fromDDL(ddl)
