"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from brookmill.functions.names import to_data_type
from brookmill.sources.topics import ENVELOPE_SCHEMA

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


class SimulatedCrash(Exception):
    """Raised to simulate a crash in recovery tests."""


def interrupt(*arguments, **options):
    raise SimulatedCrash


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(to_data_type(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), to_data_type(schema))


def message(
    offset: int,
    payload: Mapping | str | bytes | None,
    *,
    partition: int = 0,
    topic: str = "test",
    key: bytes | None = None,
    sent: datetime | None = None,
) -> tuple:
    """Build a message envelope row. Mapping payloads are serialized as JSON."""
    serialized = json.dumps(payload) if isinstance(payload, Mapping) else payload
    value = serialized.encode() if isinstance(serialized, str) else serialized
    return (
        topic,
        partition,
        offset,
        sent or NOON + timedelta(seconds=offset % 3600),
        key,
        value,
    )


def messages(spark: SparkSession, payloads: Iterable) -> DataFrame:
    return create_df(
        spark,
        (message(offset, payload) for offset, payload in enumerate(payloads)),
        ENVELOPE_SCHEMA,
    )


def deliver(topic_dir: Path, rows: Iterable[tuple] | pa.Table) -> None:
    """Write envelope rows to a new Parquet file in the topic directory."""
    topic_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else arrow_table(rows, ENVELOPE_SCHEMA)
    pq.write_table(table, topic_dir / f"{uuid.uuid4().hex}.parquet")


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as naive UTC."""
    table = _strip_timezones(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing doubles within a tolerance."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with a view for each Parquet table in the data directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return _strip_timezones(pa.table(connection.sql(sql).arrow()))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    actual = _strip_timezones(df.toArrow())
    expected = run_sql(sql, data_dir)
    assert [(col.name, col.type) for col in actual.schema] == [
        (col.name, col.type) for col in expected.schema
    ]
    assert_rows(actual, collect_sorted_rows(expected))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that, on exit, holds the formatted plans of the batch and streaming queries run in the block."""

    def get_executions() -> dict[int, object]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(100)
        )
        return {
            run.executionId(): run
            for run in map(executions.apply, range(executions.size()))
        }

    plans, prior_runs = [], get_executions()
    yield plans
    plans += [
        run.physicalPlanDescription()
        for run_id, run in get_executions().items()
        if run_id not in prior_runs
    ]


def data_files(table_dir: Path) -> set[Path]:
    """Return the relative paths of a table's Parquet files, excluding its hidden directories."""
    files = (file.relative_to(table_dir) for file in table_dir.rglob("*.parquet"))
    return {file for file in files if not file.parts[0].startswith(("_", "."))}


def _strip_timezones(table: pa.Table) -> pa.Table:
    fields = [
        col.with_type(pa.timestamp("us")) if pa.types.is_timestamp(col.type) else col
        for col in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, repr(value)) for value in row if not isinstance(value, float)
    ]
    return (
        non_float_keys,
        [value for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
