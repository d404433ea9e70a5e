"""Ingest the telemetry topic into a keyed, time-partitioned catalog table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brookmill.functions.names import Schema, field
from brookmill.functions.times import from_epoch_millis, time_parts
from brookmill.jobs.telemetry.uploads import (
    PAYLOAD_SCHEMA,
    TENANT_DIMENSION,
    UNIT_DIMENSION,
)
from brookmill.operators.payloads import parse_json
from brookmill.operators.reshape import project, promote_entries, sanitize_names
from brookmill.plans.stages import cached
from brookmill.sinks.catalog import (
    create_database_for,
    create_table,
    default_location,
    register_partitions,
)
from brookmill.sinks.files import DEFAULT_FILE_BYTES
from brookmill.sinks.keyed import KeyedTable, is_key_missing
from brookmill.sinks.table_formats import HudiTable, hudi_options
from brookmill.sources.topics import StartPosition, Topic
from brookmill.streaming.control import DRAIN, start_foreach_batch
from brookmill.streaming.outputs import write_batch

Upsert = Callable[[DataFrame], None]


@dataclass(frozen=True)
class TelemetryLayout:
    """Columns, record keys, ordering and partitioning of the telemetry table.

    ``columns`` is a SQL select list over the payload and envelope fields. The table also includes ``vid`` and
    ``tenant_id`` from the configured dimensions, ``event_time`` and its date and hour components from the epoch
    milliseconds in ``time_field``, and ``source_topic``.
    """

    columns: str = """
        campaignName AS campaign_name, vehicleName AS vehicle_name, eventId AS event_id,
        collectionEventTime AS collection_event_time, dimensions, signals,
        msg_key, topic, msg_partition, msg_offset, msg_timestamp"""
    time_field: str = "collectionEventTime"
    vid_dimension: str = UNIT_DIMENSION
    tenant_dimension: str = TENANT_DIMENSION
    keys: Sequence[str] = ("vid", "msg_partition", "msg_offset")
    order_by: Sequence[str] = ("event_time",)
    partition_by: Sequence[str] = (
        "event_year",
        "event_month",
        "event_day",
        "event_hour",
    )
    target_bytes: int = DEFAULT_FILE_BYTES


def table_rows(messages: DataFrame, layout: TelemetryLayout) -> DataFrame:
    """Project messages onto the table schema. For rows missing a record key, ``rejected`` holds the full envelope."""
    event_time = from_epoch_millis(field(layout.time_field))
    derived_columns = {
        "event_time": event_time,
        **time_parts(event_time, "event_"),
        "source_topic": F.col("topic"),
    }
    dimensions = {"vid": layout.vid_dimension, "tenant_id": layout.tenant_dimension}
    return (
        parse_json(messages, "msg_value", PAYLOAD_SCHEMA, keep=messages.columns)
        .transform(promote_entries, "dimensions", dimensions)
        .withColumns({**derived_columns, "rejected": F.struct(*messages.columns)})
        .transform(
            project,
            ", ".join([layout.columns, *dimensions, *derived_columns, "rejected"]),
        )
        .transform(sanitize_names)
        .withColumn("rejected", F.when(is_key_missing(layout.keys), F.col("rejected")))
    )


def start_ingest(
    spark: SparkSession,
    topic: Topic,
    table: str,
    rejects: str,
    checkpoint: str,
    database_location: str | None = None,
    layout: TelemetryLayout = TelemetryLayout(),
    trigger: str | None = DRAIN,
    table_format: Literal["parquet", "hudi"] = "parquet",
    start: StartPosition = "earliest",
) -> StreamingQuery:
    """Upsert the topic's backlog into a catalog table, creating the table and its database if needed.

    Redelivered messages are deduplicated, and late ones are appended to their hourly partition without rewriting it.
    Messages missing a record key are written unchanged to the ``rejects`` directory. ``start`` sets the starting
    position for the first run.
    """
    records = table_rows(topic.stream_unordered(spark, start, checkpoint), layout)
    create_database_for(spark, table, database_location)
    make_upsert = _make_hudi_upsert if table_format == "hudi" else _make_parquet_upsert
    upsert = make_upsert(spark, table, records.drop("rejected").schema, layout)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            write_batch(
                batch_df.filter("rejected IS NOT NULL").select("rejected.*"),
                rejects,
                batch_name,
            )
            upsert(batch_df.filter("rejected IS NULL").drop("rejected"))

    return start_foreach_batch(
        records, process_batch, "telemetry-ingest", checkpoint, trigger
    )


def _make_parquet_upsert(
    spark: SparkSession, table: str, schema: Schema, layout: TelemetryLayout
) -> Upsert:
    target = KeyedTable(
        path=create_table(spark, table, schema, layout.partition_by),
        schema=schema,
        partition_by=layout.partition_by,
        keys=layout.keys,
        order_by=layout.order_by,
        target_bytes=layout.target_bytes,
        mostly_inserts=True,
    )
    return lambda df: register_partitions(spark, table, target.upsert(df))


def _make_hudi_upsert(
    spark: SparkSession, table: str, schema: Schema, layout: TelemetryLayout
) -> Upsert:
    location = default_location(spark, table)
    options = hudi_options(
        table, layout.keys, layout.order_by, layout.partition_by, layout.target_bytes
    )
    return lambda df: HudiTable(location, options).upsert(df.to(schema))
