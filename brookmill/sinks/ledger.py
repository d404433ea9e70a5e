"""Ledgers of processed or quarantined messages. Recording a message is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.functions.times import utc_day
from brookmill.sinks.partitioned import PartitionedTable

# Messages published to a file-based topic have no offsets, so the key also includes the timestamp and a content hash.
LEDGER_COLUMNS = (
    "topic",
    "msg_partition",
    "msg_offset",
    "msg_timestamp",
    "msg_hash",
    "msg_day",
)


def with_ledger_columns(messages_df: DataFrame) -> DataFrame:
    """Add the ``LEDGER_COLUMNS`` that are not part of the message envelope."""
    day = utc_day(F.col("msg_timestamp"))
    return messages_df.withColumns(
        {"msg_hash": F.xxhash64("msg_key", "msg_value"), "msg_day": day}
    )


def filter_new_entries(entries_df: DataFrame, path: str) -> DataFrame:
    """Return rows not yet in the ledger, matching on ``LEDGER_COLUMNS``. Only their ``msg_day`` partitions are read."""
    return _table(entries_df.select(*LEDGER_COLUMNS), path).unseen(
        entries_df, LEDGER_COLUMNS
    )


def append_new_entries(entries_df: DataFrame, path: str) -> None:
    """Append the rows returned by :func:`filter_new_entries`, keeping all their columns."""
    _table(entries_df, path).append(filter_new_entries(entries_df, path))


def _table(entries_df: DataFrame, path: str) -> PartitionedTable:
    return PartitionedTable(
        path=path, schema=entries_df.schema, partition_by=["msg_day"]
    )
