"""A table that supports upserts and keeps only the latest version of each record."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from brookmill.functions.names import (
    to_data_type,
    field,
    get_hashable_columns,
    quote,
    merge_schemas,
)
from brookmill.operators.joins import balanced_join, equi_join
from brookmill.operators.latest import latest_per_key
from brookmill.operators.reshape import cast_to_schema, empty_as_null
from brookmill.plans.stages import load_or_build_stage, temporary_stages
from brookmill.sinks.files import append_deduplicated
from brookmill.sinks.partitioned import Partition, PartitionedTable
from brookmill.storage import Location, WorkFolder

logger = logging.getLogger(__name__)

_LAYOUT_FILE = "_layout.json"
_STAGING_DIR = "_staged"
# Marker files for a staged commit: its partitions have been overwritten, and a later run has completed it.
_OVERWRITTEN = "_OVERWRITTEN"
_PUBLISHED = "_PUBLISHED"


def is_key_missing(keys: Sequence[str]) -> Column:
    """Return whether any key column is null or empty. Keyed tables reject such rows."""
    return F.expr(
        " OR ".join(f"coalesce(string({quote(name)}), '') = ''" for name in keys)
    )


@dataclass(frozen=True, kw_only=True)
class KeyedTable(PartitionedTable):
    """A table that is unique on ``keys`` within each partition, keeping the row with the highest ``order_by``.

    Nulls sort lowest, and ties keep the incoming row. All writes are idempotent.

    ``schema`` describes incoming batches. The table persists its own schema, keys, partitioning and ``buckets``, and
    rejects writers that differ on the last three. The schema can evolve: new columns are added, changed types are
    widened, and columns missing from a batch keep their stored values.

    If ``buckets`` is set, the single partition column is populated with a hash of the keys. A row whose
    ``deletion_mark`` column is true deletes its record, leaving a hidden tombstone so older versions cannot restore it.

    Set ``mostly_inserts`` for feeds whose records are redelivered but rarely updated. Ties then keep the stored
    row, and new records are written with a single shuffle.
    """

    keys: Sequence[str]
    order_by: Sequence[str]
    buckets: int | None = None
    deletion_mark: str | None = None
    mostly_inserts: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require_columns(
            [*self.keys, *self.order_by, *filter(None, [self.deletion_mark])]
        )

    def read(
        self, spark: SparkSession, partitions: Sequence[Partition] | None = None
    ) -> DataFrame:
        """Read the table with its full evolved schema, excluding deleted records."""
        table = self._as_stored(spark) or self
        df = PartitionedTable.read(table, spark, partitions)
        tombstone_col = table.deletion_mark
        return (
            df.filter(~field(tombstone_col).eqNullSafe(True)).drop(field(tombstone_col))
            if tombstone_col
            else df
        )

    def stored_schema(self, spark: SparkSession) -> StructType:
        """Return the persisted schema, which is empty before the first write."""
        stored = self._as_stored(spark)
        return stored.schema if stored else StructType()

    def rejected(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows that :meth:`load` and :meth:`upsert` skip because a key is missing."""
        return batch_df.filter(is_key_missing(self.keys))

    def load(self, batch_df: DataFrame) -> None:
        """Overwrite the table with the latest version of each record in ``batch_df``, and replace its layout file."""
        self.overwrite(self._newest(self._accepted(batch_df)))
        self._save_layout(Location(batch_df.sparkSession, self.path))

    def upsert(self, batch_df: DataFrame) -> list[Partition]:
        """Insert new records, update outdated ones, and return the partitions that the batch touches.

        The batch is read several times, and is compared against only the keys and versions of the stored rows. A
        partition is rewritten only if one of its records is updated.
        """
        spark = batch_df.sparkSession
        self._finish_interrupted(spark)
        table = self._widened(spark)
        source_df = self._accepted(batch_df)
        partitions = self._partitions_of(source_df)
        paths = self._stored_folders(spark, partitions)
        if paths and self.mostly_inserts:
            table._insert_and_update(source_df, paths)
        elif paths:
            table._apply(source_df, paths)
        else:
            table._insert(source_df)
        return partitions

    def _insert(self, source_df: DataFrame) -> None:
        df = cast_to_schema(source_df, self.schema)
        if self.mostly_inserts:
            append_deduplicated(
                df,
                self.path,
                self.partition_by,
                self.keys,
                self._precedence(df),
                self.target_bytes,
            )
        else:
            self.append(self._newest(df))

    def _insert_and_update(self, source_df: DataFrame, paths: Sequence[str]) -> None:
        """Upsert an insert-heavy batch. Materializing the few matches lets Spark join without shuffling the batch."""
        with temporary_stages() as materialize:
            versions_df = materialize(
                self._stored_versions(source_df, paths), "known-records"
            )
            joined_df = balanced_join(
                source_df,
                versions_df,
                self._identity,
                "left",
                null_safe=self.partition_by,
            )
            updates_df = joined_df.filter(self._version > F.col("_stored")).select(
                *map(field, source_df.columns)
            )
            if not updates_df.isEmpty():
                self._apply(updates_df, paths)
            self._insert(joined_df.filter("_stored IS NULL"))

    def _apply(self, source_df: DataFrame, paths: Sequence[str]) -> None:
        spark = source_df.sparkSession
        join_keys = self._identity
        versions_df = self._stored_versions(source_df, paths)
        joined_df = equi_join(
            self._newest(source_df),
            versions_df,
            join_keys,
            "left",
            null_safe=self.partition_by,
        )
        upserts_df = joined_df.filter(
            F.isnull("_stored") | (self._version >= F.col("_stored"))
        )
        staging_dir = WorkFolder(spark, f"{self.path}/{_STAGING_DIR}", "batch")
        changes_df = self._stage_changes(
            staging_dir, upserts_df.withColumn("_replaces", F.isnotnull("_stored"))
        )
        updates_df = changes_df.filter("_replaces").select(*map(field, join_keys))
        to_rewrite = self._stored_folders(spark, self._partitions_of(updates_df))
        logger.info(
            "rewriting %d of the %d stored partitions that a batch touches",
            len(to_rewrite),
            len(paths),
        )
        unchanged_df = equi_join(
            self._read(spark, to_rewrite),
            updates_df,
            join_keys,
            "left_anti",
            null_safe=join_keys,
        )
        inserts_df = changes_df.filter("NOT _replaces").drop("_replaces")
        replace(self, path=f"{staging_dir.path}/files").append(
            unchanged_df.unionByName(inserts_df)
        )
        if not to_rewrite:
            (staging_dir / _OVERWRITTEN).write_bytes(b"")
        self._commit(spark, staging_dir)

    def _stage_changes(self, staging_dir: Location, df: DataFrame) -> DataFrame:
        changes_df = cast_to_schema(df, self.schema, keep=["_replaces"])
        return load_or_build_stage(
            df.sparkSession, f"{staging_dir.path}/changes", lambda: changes_df
        )

    def _commit(self, spark: SparkSession, staging_dir: WorkFolder) -> None:
        """Commit staged changes. The layout file marks staging as complete, so the next writer can recover them."""
        self._save_layout(staging_dir)
        self._publish(spark, staging_dir)
        staging_dir.remove(first=_LAYOUT_FILE)

    def _publish(self, spark: SparkSession, staging_dir: Location) -> None:
        """Overwrite partitions with their updated rows, then move in the staged files that hold all other rows."""
        if not (staging_dir / _OVERWRITTEN).exists():
            schema = StructType(
                [*to_data_type(self.schema), StructField("_replaces", BooleanType())]
            )
            self.overwrite_partitions(
                spark.read.schema(schema)
                .parquet(f"{staging_dir.path}/changes")
                .filter("_replaces")
            )
            (staging_dir / _OVERWRITTEN).write_bytes(b"")
        (staging_dir / "files").move_files_into(
            Location(spark, self.path), depth=len(self.partition_by)
        )
        self._save_layout(Location(spark, self.path))

    def _finish_interrupted(self, spark: SparkSession) -> None:
        for staging_dir in Location(spark, f"{self.path}/{_STAGING_DIR}").children():
            table = self._with_layout_in(staging_dir)
            if table and not (staging_dir / _PUBLISHED).exists():
                logger.warning(
                    "finishing an interrupted batch; %s can be removed afterwards",
                    staging_dir.path,
                )
                table._publish(spark, staging_dir)
                (staging_dir / _PUBLISHED).write_bytes(b"")

    def _widened(self, spark: SparkSession) -> KeyedTable:
        """Return this table with the stored and batch schemas merged, rewriting the data if a column type changes."""
        stored = self._as_stored(spark)
        if stored and stored._addressing != self._addressing:
            raise ValueError(
                f"{self.path} has {stored._addressing}, not {self._addressing}"
            )
        table = self
        if stored:
            schema = merge_schemas(spark, [stored.schema, self.schema])
            table = replace(
                self,
                schema=schema,
                deletion_mark=self.deletion_mark or stored.deletion_mark,
            )
        if stored and any(
            column.dataType != table.schema[column.name].dataType
            for column in stored.schema
        ):
            logger.info("rewriting %s because a column changes its type", self.path)
            staging_dir = WorkFolder(spark, f"{self.path}/{_STAGING_DIR}", "retyped")
            table._stage_changes(
                staging_dir,
                PartitionedTable.read(stored, spark).withColumn(
                    "_replaces", F.lit(True)
                ),
            )
            table._commit(spark, staging_dir)
        else:
            table._save_layout(Location(spark, self.path))
        return table

    def _as_stored(self, spark: SparkSession) -> KeyedTable | None:
        return self._with_layout_in(Location(spark, self.path))

    def _with_layout_in(self, directory: Location) -> KeyedTable | None:
        """Load the table definition from the directory's layout file. ``order_by`` is per writer and not persisted."""
        layout = (directory / _LAYOUT_FILE).read_json()
        return layout and replace(
            self,
            order_by=(),
            **layout | {"schema": StructType.fromJson(layout["schema"])},
        )

    def _save_layout(self, directory: Location) -> None:
        schema = json.loads(to_data_type(self.schema).toNullable().json())
        layout = {
            **self._addressing,
            "deletion_mark": self.deletion_mark,
            "schema": schema,
        }
        if (directory / _LAYOUT_FILE).read_json() != layout:
            (directory / _LAYOUT_FILE).write_json(layout)

    @property
    def _addressing(self) -> dict[str, object]:
        return {
            "keys": list(self.keys),
            "partition_by": list(self.partition_by),
            "buckets": self.buckets,
        }

    @property
    def _identity(self) -> list[str]:
        return list(dict.fromkeys([*self.keys, *self.partition_by]))

    @property
    def _version(self) -> Column:
        return F.struct(*map(field, self.order_by))

    def _stored_versions(self, source_df: DataFrame, paths: Sequence[str]) -> DataFrame:
        """Return the ``_stored`` version of each record matching the batch, plus any columns missing from the batch."""
        missing_cols = [
            name
            for name in to_data_type(self.schema).names
            if name not in source_df.columns
        ]
        matched_df = self._stored_matches(source_df, paths, self._identity)
        return matched_df.select(
            *map(field, [*self._identity, *missing_cols]),
            self._version.alias("_stored"),
        )

    def _accepted(self, batch_df: DataFrame) -> DataFrame:
        if self.buckets:
            # Hash keys as strings so that widening a key's type does not change its bucket.
            key_hash = F.xxhash64(*(field(name).cast("string") for name in self.keys))
            batch_df = batch_df.withColumn(
                self.partition_by[0], F.pmod(key_hash, self.buckets)
            )
        if self.deletion_mark:
            batch_df = batch_df.withColumn(
                self.deletion_mark, F.when(field(self.deletion_mark), True)
            )
        return empty_as_null(
            self._stored_columns(batch_df).filter(~is_key_missing(self.keys)),
            self.partition_by,
        )

    def _precedence(self, df: DataFrame) -> list[Column]:
        # The row hash is a deterministic tiebreaker.
        return [
            *map(field, self.order_by),
            F.xxhash64(*map(quote, get_hashable_columns(df.schema))),
        ]

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._identity, self._precedence(df))
