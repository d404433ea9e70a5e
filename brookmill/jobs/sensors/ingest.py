"""Streaming ingestion from the sensor topic into tables."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brookmill.functions.names import to_data_type
from brookmill.functions.times import utc_day
from brookmill.jobs.sensors.readings import (
    READING_SCHEMA,
    parse_readings,
    validate_readings,
)
from brookmill.operators.payloads import keep_payload_where
from brookmill.plans.stages import cached
from brookmill.session import scoped_settings
from brookmill.sinks.catalog import (
    create_database_for,
    create_table,
    describe_table,
    quote_identifier,
)
from brookmill.sinks.files import MIB, file_size_settings
from brookmill.sinks.table_formats import iceberg_daily_table
from brookmill.sources.topics import ENVELOPE_SCHEMA, StartPosition, Topic
from brookmill.streaming.control import DRAIN, configure_writer, start_foreach_batch
from brookmill.streaming.monitor import BacklogMonitor, observe_message_count
from brookmill.streaming.outputs import write_batch

DEFAULT_TRIGGER = "100 seconds"

VALID_SCHEMA = f"msg_partition int, msg_offset bigint, {READING_SCHEMA}"
QUARANTINE_SCHEMA = f"{ENVELOPE_SCHEMA}, client_id string, verdict string"


def start_ingest(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    database_location: str | None = None,
    target_bytes: int = 512 * MIB,
    table_format: Literal["parquet", "iceberg"] = "parquet",
    table_location: str | None = None,
    start: StartPosition = "earliest",
) -> StreamingQuery:
    """Start a stream that appends each reading exactly once to a catalog table partitioned by reading date.

    Creates the table if it does not exist and prints its description. Readings without a valid timestamp go to the
    null partition. ``start`` sets the starting offsets and applies only to the first run with a given checkpoint.
    """
    readings = parse_readings(
        observe_message_count(topic.stream(spark, start, checkpoint))
    )
    create_database_for(spark, table, database_location)
    if table_format == "iceberg":
        spark.sql(
            iceberg_daily_table(
                table, readings.schema, "reading_time", target_bytes, table_location
            )
        )
        writer = readings.writeStream.option("fanout-enabled", True)
    else:
        dated = readings.withColumn("reading_day", utc_day(F.col("reading_time")))
        create_table(spark, table, dated.schema, ["reading_day"], table_location)
        writer = dated.hint("rebalance", "reading_day").writeStream.partitionBy(
            "reading_day"
        )
    describe_table(spark, table).show(truncate=False)
    with scoped_settings(spark, file_size_settings(target_bytes, partitioned=True)):
        return configure_writer(
            writer.format(table_format), "sensor-ingest", checkpoint, trigger
        ).toTable(quote_identifier(table))


def run_monitored_ingest(
    spark: SparkSession,
    topic: Topic,
    table: str,
    log: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    database_location: str | None = None,
) -> DataFrame:
    """Ingest readings and log each micro-batch's row count, duration and remaining backlog to the ``log`` directory.

    If ``trigger`` is not an interval, the monitor measures against ``DEFAULT_TRIGGER``. Returns the log after the
    stream terminates.
    """
    monitor = BacklogMonitor(
        spark,
        topic,
        checkpoint,
        log,
        DEFAULT_TRIGGER if trigger in (None, DRAIN) else trigger,
    )
    monitor.watch(
        lambda: start_ingest(
            spark, topic, table, checkpoint, trigger, database_location
        )
    )
    return monitor.read()


def start_validation(
    spark: SparkSession,
    topic: Topic,
    valid: str,
    quarantine: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Stream valid, typed readings to the ``valid`` directory and other messages to ``quarantine`` with their verdict.

    The topic is read and parsed once for both sinks, and each message is appended to one of them exactly once.
    """

    def route_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(batch):
            write_batch(
                batch.filter("verdict = 'valid'").select(
                    to_data_type(VALID_SCHEMA).names
                ),
                valid,
                batch_name,
            )
            write_batch(
                batch.filter("verdict != 'valid'").select(
                    to_data_type(QUARANTINE_SCHEMA).names
                ),
                quarantine,
                batch_name,
            )

    validated = keep_payload_where(
        validate_readings(topic.stream(spark)), "verdict != 'valid'"
    )
    return start_foreach_batch(
        validated, route_batch, "sensor-validation", checkpoint, trigger
    )
