"""Relay, replay and archive messages without parsing their payloads."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brookmill.functions.times import utc_day
from brookmill.operators.payloads import decode_envelope
from brookmill.session import scoped_settings
from brookmill.sinks.compaction import compact, file_statistics
from brookmill.sinks.files import DEFAULT_FILE_BYTES, file_size_settings
from brookmill.sources.topics import (
    ENVELOPE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    Offsets,
    StartPosition,
    Topic,
)
from brookmill.streaming.control import StreamFailed, await_all, configure_writer
from brookmill.streaming.outputs import start_with_preview

ARCHIVE_SCHEMA = f"{ENVELOPE_SCHEMA}, msg_day date"


def start_relay(
    spark: SparkSession,
    source: Topic,
    target: Topic,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Publish every message's key and value, byte for byte, to another topic."""
    messages = source.stream(spark).select("msg_key", "msg_value")
    return configure_writer(
        target.stream_writer(messages), f"relay-{target.name}", checkpoint, trigger
    ).start()


def replay(
    spark: SparkSession,
    topic: Topic,
    start: Offsets | None = None,
    end: Offsets | None = None,
) -> DataFrame:
    """Batch-read a topic with keys and values decoded as text, optionally within per-partition offset ranges."""
    decoded = decode_envelope(topic.read(spark, start, end))
    return decoded.select(
        *MESSAGE_ID_COLUMNS,
        "topic",
        "msg_timestamp",
        "key_text",
        "value_text",
        "value_bytes",
    )


def start_tail(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
    start: StartPosition = "latest",
) -> StreamingQuery:
    """Stream a topic's new messages to a directory, with a preview. A restart resumes from the checkpoint."""
    return start_with_preview(
        topic.stream(spark, start, checkpoint), output, "tail", checkpoint, trigger
    )


def archive_topics(
    spark: SparkSession,
    sources: Mapping[str, Topic],
    archive: str,
    checkpoints: str,
    trigger: str | None = None,
    target_bytes: int = DEFAULT_FILE_BYTES,
) -> None:
    """Stream all sources concurrently to ``archive/<source>/topic=<topic>/msg_day=<day>`` and await termination.

    If a stream fails or cannot start, the others are stopped and the error identifies the failed stream.
    """
    with ExitStack() as cleanup:
        streams = []
        for name, topic in sources.items():
            try:
                messages = with_message_day(topic.stream(spark)).hint(
                    "rebalance", "topic", "msg_day"
                )
                writer = messages.writeStream.format("parquet").partitionBy(
                    "topic", "msg_day"
                )
                with scoped_settings(
                    spark, file_size_settings(target_bytes, partitioned=True)
                ):
                    stream = configure_writer(
                        writer, name, f"{checkpoints}/{name}", trigger
                    ).start(f"{archive}/{name}")
            except Exception as error:
                raise StreamFailed(name, error) from error
            cleanup.callback(stream.stop)
            streams.append(stream)
        await_all(*streams)


def with_message_day(messages: DataFrame) -> DataFrame:
    return messages.withColumn("msg_day", utc_day(F.col("msg_timestamp")))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def summarize_volume(messages: DataFrame, *group_columns: str) -> DataFrame:
    """Count rows, null payloads and payload bytes per group."""
    return messages.groupBy(*group_columns).agg(
        F.count("*").alias("row_count"),
        F.expr("count_if(msg_value IS NULL) AS null_payloads"),
        F.expr("sum(coalesce(octet_length(msg_value), 0)) AS value_bytes"),
    )


def compact_archive(
    spark: SparkSession,
    source: str,
    target: str,
    target_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Write a compacted copy of one topic's day-partitioned archive and return row and file statistics per day."""
    compact(spark, source, target, ARCHIVE_SCHEMA, ["msg_day"], target_bytes)
    compacted = read_archive(spark, target)
    return (
        summarize_volume(compacted, "msg_day")
        .drop("null_payloads")
        .join(file_statistics(compacted, ["msg_day"]), "msg_day")
    )
