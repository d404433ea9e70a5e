"""Hudi and Iceberg sinks. The connectors must be on the session's classpath."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brookmill.functions.names import Schema, quote
from brookmill.sinks.catalog import create_table_statement
from brookmill.sinks.files import DEFAULT_FILE_BYTES


def hudi_options(
    table: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str],
    target_bytes: int = DEFAULT_FILE_BYTES,
    in_metastore: bool = True,
) -> dict[str, str]:
    """Return Hudi options for a copy-on-write table that keeps the latest version of each record."""
    database, _, name = table.rpartition(".")
    return {
        "hoodie.table.name": name,
        "hoodie.datasource.write.table.type": "COPY_ON_WRITE",
        "hoodie.datasource.write.operation": "upsert",
        "hoodie.datasource.write.recordkey.field": ",".join(keys),
        "hoodie.datasource.write.precombine.field": ",".join(order_by),
        "hoodie.datasource.write.partitionpath.field": ",".join(partition_by),
        "hoodie.datasource.write.hive_style_partitioning": "true",
        "hoodie.datasource.hive_sync.enable": str(in_metastore).lower(),
        "hoodie.datasource.hive_sync.database": database or "default",
        "hoodie.datasource.hive_sync.mode": "hms",
        "hoodie.parquet.max.file.size": str(target_bytes),
    }


@dataclass(frozen=True)
class HudiTable:
    """A Hudi table configured with :func:`hudi_options` and used like a :class:`brookmill.sinks.keyed.KeyedTable`."""

    path: str
    options: dict[str, str]

    def load(self, df: DataFrame) -> None:
        df.write.format("hudi").options(**self.options).save(
            self.path, mode="overwrite"
        )

    def upsert(self, df: DataFrame) -> None:
        df.write.format("hudi").options(**self.options).save(self.path, mode="append")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot, dropping Hudi's metadata columns."""
        df = spark.read.format("hudi").load(self.path)
        return df.drop(*(name for name in df.columns if name.startswith("_hoodie_")))


def iceberg_daily_table(
    table: str,
    schema: Schema,
    ts_col: str,
    target_bytes: int,
    location: str | None = None,
) -> str:
    """Return the DDL to create an Iceberg table with hidden partitioning by day, if it does not already exist."""
    properties = {"format-version": 2, "write.target-file-size-bytes": target_bytes}
    return create_table_statement(
        table, schema, [f"days({quote(ts_col)})"], location, "iceberg", properties
    )
