"""Queries that run the keyed-table jobs on the ``record_updates`` and ``record_changes`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brookmill.jobs.records.changes import (
    RecordLayout,
    apply_change_feed,
    audit_upserts,
    diff_snapshots,
    load_records,
    build_snapshot,
    upsert_batches,
    build_version_history,
)
from brookmill.plans.stages import temporary_stages
from brookmill.sources.dataset import load_table
from brookmill.storage import scratch_path

TABLE = "record_updates"
# Break timestamp ties by the latest batch, then by the greatest note.
FULLY_ORDERED_LAYOUT = RecordLayout(order_by=["last_update_time", "batch_no", "note"])
# For ties within a batch, deletes take precedence before notes are compared.
DELETION_AWARE_LAYOUT = RecordLayout(
    order_by=["last_update_time", "batch_no", "is_deleted", "note"]
)


def keyed_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all changes as one batch into a keyed, date-partitioned table, and read it back."""
    work_dir = scratch_path(spark, "keyed-load")
    table = load_records(
        load_table(spark, data_dir, TABLE), f"{work_dir}/table", f"{work_dir}/rejects"
    )
    return table.select("record_id", "creation_date", "last_update_time")


def keyed_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the changes batch by batch into a keyed table, and read it back."""
    work_dir = scratch_path(spark, "keyed-upsert")
    return upsert_batches(
        load_table(spark, data_dir, TABLE),
        f"{work_dir}/table",
        f"{work_dir}/rejects",
        FULLY_ORDERED_LAYOUT,
    )


def keyed_table_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the updates into a keyed table, apply the change feed including deletes, and read the table back."""
    work_dir = scratch_path(spark, "keyed-delete")
    load_records(
        load_table(spark, data_dir, TABLE),
        f"{work_dir}/table",
        f"{work_dir}/load-rejects",
        FULLY_ORDERED_LAYOUT,
    )
    feed = load_table(spark, data_dir, "record_changes").drop("change_id")
    return apply_change_feed(
        feed, f"{work_dir}/table", f"{work_dir}/feed-rejects", DELETION_AWARE_LAYOUT
    )


def keyed_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize snapshots from before and after the change feed, and derive the changes by diffing them."""
    updates = load_table(spark, data_dir, TABLE).withColumn("is_deleted", F.lit(False))
    histories = updates, updates.unionByName(
        load_table(spark, data_dir, "record_changes").drop("change_id")
    )
    with temporary_stages() as stage:
        old, new = (
            stage(
                build_snapshot(df, DELETION_AWARE_LAYOUT).drop("batch_no"), "snapshot"
            )
            for df in histories
        )
        feed = diff_snapshots(
            old, new, ["record_id", "creation_date"], scratch_path(spark, "change-feed")
        )
    return feed.withColumnsRenamed(
        {"old_last_update_time": "old_time", "new_last_update_time": "new_time"}
    )


def keyed_upsert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserted, replaced, ignored and rejected counts for each batch."""
    return audit_upserts(load_table(spark, data_dir, TABLE))


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each record with the time it was superseded, or null if it is current."""
    return build_version_history(
        load_table(spark, data_dir, TABLE), FULLY_ORDERED_LAYOUT
    )
