"""Run user-defined Python functions on executors with a non-serializable resource."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from brookmill.functions.names import Schema, to_data_type

Resource = TypeVar("Resource")


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, Resource], pa.RecordBatch],
    resource_factory: Callable[[], AbstractContextManager[Resource]],
    schema: Schema,
) -> DataFrame:
    """Apply ``func(batch, resource)`` to each Arrow batch, matching the output columns to ``schema`` by name.

    ``resource_factory`` is serialized to the executors instead of the resource itself. Each task opens its own
    resource and closes it, even on failure.
    """
    result_schema = to_arrow_schema(to_data_type(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with resource_factory() as resource:
            for batch in batches:
                yield func(batch, resource).select(result_schema.names).cast(
                    result_schema
                )

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame,
    func: Callable[[dict[str, Any], Resource], Mapping[str, Any]],
    resource_factory: Callable[[], AbstractContextManager[Resource]],
    schema: Schema,
) -> DataFrame:
    """Apply a dict-to-dict function to each row. Simpler but slower than :func:`map_batches`."""
    result_schema = to_arrow_schema(to_data_type(schema))

    def process_batch(batch: pa.RecordBatch, resource: Resource) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [func(row, resource) for row in batch.to_pylist()], result_schema
        )

    return map_batches(df, process_batch, resource_factory, schema)
