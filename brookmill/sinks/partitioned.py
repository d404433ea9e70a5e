"""A partitioned Parquet table that reads and rewrites only the partitions a batch touches."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brookmill.functions.names import Schema, to_data_type, quote
from brookmill.operators.joins import equi_join
from brookmill.operators.reshape import empty_as_null
from brookmill.sinks.files import DEFAULT_FILE_BYTES, write_files
from brookmill.storage import Location

Partition = dict[str, str | None]

# Spark's encoding of partition directory names: the placeholder for null, and the characters it percent-encodes.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


@dataclass(frozen=True, kw_only=True)
class PartitionedTable:
    """A table with Hive-style ``column=value`` partitions under ``path``. Supports one writer at a time.

    Empty partition values are treated as null. Readers are not isolated and may see a partially applied batch.
    """

    path: str
    schema: Schema
    partition_by: Sequence[str]
    target_bytes: int = DEFAULT_FILE_BYTES

    def __post_init__(self) -> None:
        if not self.partition_by:
            raise ValueError(
                "name at least one partition column; a hash bucket of the key will do"
            )
        self._require_columns(self.partition_by)

    def read(
        self, spark: SparkSession, partitions: Sequence[Partition] | None = None
    ) -> DataFrame:
        """Read the whole table or only the given ``partitions``. The result is empty before the first write."""
        if partitions is not None:
            return self._read(spark, self._stored_folders(spark, partitions))
        return self._read(
            spark, [self.path] if Location(spark, self.path).exists() else []
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(df, "overwrite")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._write(df, "overwrite_partitions")

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose ``keys`` are not yet in their partition, using null-safe equality."""
        spark = df.sparkSession
        df = empty_as_null(df, self.partition_by)
        paths = (
            self._stored_folders(spark, self._partitions_of(df))
            if Location(spark, self.path).exists()
            else []
        )
        if not paths:
            return df
        join_keys = list(dict.fromkeys([*keys, *self.partition_by]))
        existing_keys_df = self._stored_matches(df, paths, join_keys).select(
            *map(quote, join_keys)
        )
        return equi_join(
            df, existing_keys_df, join_keys, "left_anti", null_safe=join_keys
        )

    def _partitions_of(self, df: DataFrame) -> list[Partition]:
        partitions_df = df.selectExpr(
            *(f"string({quote(name)}) AS {quote(name)}" for name in self.partition_by)
        )
        return [row.asDict() for row in partitions_df.distinct().collect()]

    def _stored_folders(
        self, spark: SparkSession, partitions: Sequence[Partition]
    ) -> list[str]:
        """Return the paths of the given partitions that exist, listing each parent directory only once."""
        requested, existing = [_folder_names(partition) for partition in partitions], {
            ()
        }
        for depth in range(1, len(self.partition_by) + 1):
            listed = {
                (*parent, name)
                for parent in existing
                for name in Location(
                    spark, "/".join([self.path, *parent])
                ).child_names()
            }
            existing = listed & {segments[:depth] for segments in requested}
        return sorted("/".join([self.path, *segments]) for segments in existing)

    def _stored_matches(
        self, df: DataFrame, paths: Sequence[str], join_keys: Sequence[str]
    ) -> DataFrame:
        """Return the stored rows whose keys are in ``df``. They are not shuffled if Spark can broadcast those keys."""
        keys_df = df.select(*map(quote, join_keys)).distinct()
        return equi_join(
            self._read(df.sparkSession, paths),
            keys_df,
            join_keys,
            "left_semi",
            null_safe=join_keys,
        )

    def _read(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        reader = spark.read.schema(self.schema)
        df = (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        )
        return df.selectExpr(*map(quote, to_data_type(self.schema).names))

    def _write(self, df: DataFrame, mode: str) -> None:
        write_files(
            self._stored_columns(df),
            self.path,
            self.partition_by,
            mode=mode,
            target_bytes=self.target_bytes,
        )

    def _stored_columns(self, df: DataFrame) -> DataFrame:
        schema = to_data_type(self.schema).toNullable()
        return df.selectExpr(*map(quote, schema.names)).to(schema)

    def _require_columns(self, names: Sequence[str]) -> None:
        missing = [
            name for name in names if name not in to_data_type(self.schema).names
        ]
        if missing:
            raise ValueError(f"the table has no columns {missing}")


def _folder_names(partition: Partition) -> tuple[str, ...]:
    def escape(text: str) -> str:
        return _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)

    return tuple(
        f"{escape(name)}={escape(value or _NULL_PARTITION)}"
        for name, value in partition.items()
    )
