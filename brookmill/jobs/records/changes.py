"""Load, upsert and audit batches of record changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brookmill.functions.names import Schema
from brookmill.operators.differences import changes_between
from brookmill.operators.latest import latest_per_key
from brookmill.operators.ordered import OrderedGroups
from brookmill.operators.reshape import empty_as_null, with_processing_time
from brookmill.plans.stages import Stage, materialize
from brookmill.sinks.files import write_files
from brookmill.sinks.keyed import KeyedTable, is_key_missing
from brookmill.sinks.table_formats import HudiTable, hudi_options

TableFormat = Literal["parquet", "hudi"]


@dataclass(frozen=True)
class RecordLayout:
    """The key, partition and version ordering columns of a keyed table."""

    keys: Sequence[str] = ("record_id",)
    partition_by: Sequence[str] = ("creation_date",)
    order_by: Sequence[str] = ("last_update_time",)

    def table(
        self, location: str, schema: Schema, deletion_mark: str | None = None
    ) -> KeyedTable:
        return KeyedTable(
            path=location, schema=schema, deletion_mark=deletion_mark, **asdict(self)
        )

    def open(
        self, location: str, schema: Schema, table_format: TableFormat
    ) -> KeyedTable | HudiTable:
        if table_format == "parquet":
            return self.table(location, schema)
        table_name = location.rstrip("/").rpartition("/")[2]
        return HudiTable(
            location, hudi_options(table_name, **asdict(self), in_metastore=False)
        )


def load_records(
    records: DataFrame,
    location: str,
    rejects: str,
    layout: RecordLayout = RecordLayout(),
    table_format: TableFormat = "parquet",
) -> DataFrame:
    """Overwrite a keyed table with the latest version of each record and return the table's contents.

    Rows with a missing key are appended to the ``rejects`` directory with the load timestamp.
    """
    table = layout.open(location, records.schema, table_format)
    is_rejected = is_key_missing(layout.keys)
    write_files(
        with_processing_time(records.filter(is_rejected), "rejected_at"),
        rejects,
        mode="append",
    )
    table.load(records.filter(~is_rejected))
    return table.read(records.sparkSession)


def upsert_batches(
    changes: DataFrame,
    location: str,
    rejects: str,
    layout: RecordLayout = RecordLayout(),
    batch: str = "batch_no",
    table_format: TableFormat = "parquet",
) -> DataFrame:
    """Upsert ``changes`` one batch at a time, ordered by the ``batch`` column, and return the table's contents.

    Rows with a missing key are written to ``rejects``, partitioned by batch. To recover from an interrupted run,
    rerun with the same input.
    """
    return _upsert_batches(
        changes,
        layout.open(location, changes.schema, table_format),
        layout,
        rejects,
        batch,
    )


def apply_change_feed(
    changes: DataFrame,
    location: str,
    rejects: str,
    layout: RecordLayout = RecordLayout(),
    batch: str = "batch_no",
    deletion_mark: str = "is_deleted",
) -> DataFrame:
    """Apply a change feed like :func:`upsert_batches`, treating rows where ``deletion_mark`` is true as deletes.

    Deletes are ordered like any other version; include ``deletion_mark`` in the ordering columns to give them
    precedence on ties. The table keeps a tombstone, even for an unknown key, so a late-arriving older row is ignored
    while a newer one is inserted.
    """
    return _upsert_batches(
        changes,
        layout.table(location, changes.schema, deletion_mark),
        layout,
        rejects,
        batch,
    )


def _upsert_batches(
    changes: DataFrame,
    table: KeyedTable | HudiTable,
    layout: RecordLayout,
    rejects: str,
    batch: str,
) -> DataFrame:
    """Stage ``changes`` by batch in a single pass, then upsert each batch, reading only its own partition."""
    spark = changes.sparkSession
    is_rejected = is_key_missing(layout.keys)
    staged_batches = Stage(changes, "deliveries", partition_by=[batch])
    write_files(
        staged_batches.rows.filter(is_rejected),
        rejects,
        [batch],
        mode="overwrite_partitions",
    )
    for (batch_id,) in (
        staged_batches.rows.select(batch).distinct().orderBy(batch).collect()
    ):
        table.upsert(
            staged_batches.rows.filter(F.col(batch).eqNullSafe(batch_id) & ~is_rejected)
        )
    staged_batches.release()
    return table.read(spark)


def build_snapshot(
    changes: DataFrame, layout: RecordLayout, deletion_mark: str = "is_deleted"
) -> DataFrame:
    """Return the latest version of each record, excluding deleted records and rows with a missing key."""
    accepted = empty_as_null(
        changes.filter(~is_key_missing(layout.keys)), layout.partition_by
    ).fillna(False, [deletion_mark])
    latest_records = latest_per_key(
        accepted, [*layout.keys, *layout.partition_by], layout.order_by
    )
    return latest_records.filter(~F.col(deletion_mark)).drop(deletion_mark)


def diff_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str], feed: str
) -> DataFrame:
    """Overwrite the ``feed`` directory with the inserts, updates and deletes between two snapshots and return them."""
    changes = changes_between(old, new, keys)
    write_files(changes, feed, mode="overwrite")
    return old.sparkSession.read.schema(changes.schema).parquet(feed)


def audit_upserts(
    changes: DataFrame, layout: RecordLayout = RecordLayout(), batch: str = "batch_no"
) -> DataFrame:
    """Count the records each batch would insert, replace or ignore as stale, starting from an empty table.

    This is a dry run: no table is written. Each record is first aggregated to one row per batch, so its window size
    is bounded by the number of batches.
    """
    record_key = F.when(
        ~is_key_missing(layout.keys), F.struct(*layout.keys, *layout.partition_by)
    )
    versions = (
        empty_as_null(changes, layout.partition_by)
        .groupBy(batch, record_key.alias("record"))
        .agg(
            F.max(F.struct(*layout.order_by)).alias("version"),
            F.count("*").alias("rows"),
        )
    )
    prior_batches_window = (
        Window.partitionBy("record")
        .orderBy(batch)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        versions.withColumn("stored", F.max("version").over(prior_batches_window))
        .groupBy(batch)
        .agg(
            F.sum("rows").alias("row_count"),
            F.expr("sum(if(record IS NULL, rows, 0)) AS rejected_rows"),
            F.expr("count_if(record IS NOT NULL AND stored IS NULL) AS inserted"),
            F.expr("count_if(record IS NOT NULL AND version >= stored) AS replaced"),
            F.expr("count_if(record IS NOT NULL AND version < stored) AS ignored"),
        )
        .withColumn("table_rows", F.sum("inserted").over(Window.orderBy(batch)))
    )


def build_version_history(
    changes: DataFrame, layout: RecordLayout = RecordLayout()
) -> DataFrame:
    """Build an SCD Type 2 history where ``superseded_at`` is the next version's timestamp, or null if current.

    The first ordering column is the version timestamp; the remaining columns are tie-breakers.
    """
    time_col = layout.order_by[0]
    key_cols = [*layout.keys, *layout.partition_by]
    accepted = empty_as_null(
        changes.filter(~is_key_missing(layout.keys)), layout.partition_by
    )
    versions = materialize(
        latest_per_key(accepted, [*key_cols, time_col], layout.order_by),
        "record-versions",
    )
    return OrderedGroups(versions, key_cols, [time_col]).with_neighbours(
        lambda window: {"superseded_at": F.lead(time_col).over(window)}, after=1
    )
