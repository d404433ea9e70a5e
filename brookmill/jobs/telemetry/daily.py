"""Incrementally refresh a daily summary per vehicle, recomputing only the partitions affected by new messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brookmill.functions.times import from_epoch_millis, utc_day
from brookmill.operators.payloads import parse_json
from brookmill.plans.stages import cached
from brookmill.sinks.keyed import KeyedTable
from brookmill.sinks.partitioned import PartitionedTable
from brookmill.sources.topics import ENVELOPE_SCHEMA, MESSAGE_ID_COLUMNS, Topic
from brookmill.streaming.control import DRAIN, start_foreach_batch
from brookmill.streaming.outputs import write_batch

_SUMMARY_INPUT_SCHEMA = "vehicleName string, collectionEventTime bigint, signals map<string, array<struct<time: bigint>>>"


def get_raw_table(path: str) -> KeyedTable:
    """Return the raw message table, partitioned by event day, with the extracted columns that a refresh reads."""
    extracted_ddl = "vehicle_name string, event_time timestamp, sample_count int, signal_names array<string>"
    return KeyedTable(
        path=path,
        schema=f"{ENVELOPE_SCHEMA}, {extracted_ddl}, event_day date",
        partition_by=["event_day"],
        keys=MESSAGE_ID_COLUMNS,
        order_by=["event_time"],
        mostly_inserts=True,
    )


def get_summary_table(path: str) -> PartitionedTable:
    schema = """
        vehicle_name string, event_day date, message_count bigint, sample_count bigint, signal_count bigint,
        last_event_time timestamp, last_delivery date"""
    return PartitionedTable(path=path, schema=schema, partition_by=["event_day"])


def start_refresh(
    spark: SparkSession,
    topic: Topic,
    raw: str,
    summary: str,
    rejects: str,
    checkpoint: str,
    trigger: str | None = DRAIN,
) -> StreamingQuery:
    """Upsert messages received since the last run into the raw table and recompute the affected summary partitions.

    Messages with no vehicle name or event time are written to ``rejects``. If a run fails between the two table
    writes, its checkpoint does not advance, so the next run idempotently replays the messages and refreshes their days.
    """
    raw_table = get_raw_table(raw)
    summary_table = get_summary_table(summary)
    messages = topic.stream_unordered(spark)
    event_time = from_epoch_millis(F.col("collectionEventTime"))
    uploads = parse_json(
        messages, "msg_value", _SUMMARY_INPUT_SCHEMA, keep=messages.columns
    ).select(
        *messages.columns,
        F.col("vehicleName").alias("vehicle_name"),
        event_time.alias("event_time"),
        utc_day(event_time).alias("event_day"),
        F.expr(
            "coalesce(array_size(flatten(array_compact(map_values(signals)))), 0) AS sample_count"
        ),
        F.expr(
            "filter(map_entries(signals), entry -> array_size(entry.value) > 0).key AS signal_names"
        ),
    )
    is_valid = F.isnotnull("vehicle_name") & F.isnotnull("event_time")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            write_batch(
                batch_df.filter(~is_valid).select(messages.columns), rejects, batch_name
            )
            affected_partitions = raw_table.upsert(batch_df.filter(is_valid))
        summary_table.overwrite_partitions(
            _summarize(raw_table.read(batch_df.sparkSession, affected_partitions))
        )

    return start_foreach_batch(
        uploads, process_batch, "telemetry-refresh", checkpoint, trigger
    )


def _summarize(raw: DataFrame) -> DataFrame:
    """Aggregate per vehicle and day. Message and sample counts use only each message's first exploded row."""
    exploded = raw.selectExpr(
        "*", "posexplode_outer(signal_names) AS (signal_no, signal_name)"
    )
    is_first_row = F.expr("coalesce(signal_no, 0) = 0")
    return exploded.groupBy("vehicle_name", "event_day").agg(
        F.count_if(is_first_row).alias("message_count"),
        F.sum(F.when(is_first_row, F.col("sample_count"))).alias("sample_count"),
        F.count_distinct("signal_name").alias("signal_count"),
        F.max("event_time").alias("last_event_time"),
        utc_day(F.max("msg_timestamp")).alias("last_delivery"),
    )
