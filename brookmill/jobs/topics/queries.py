"""Query entry points that run the topic jobs on the message tables."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brookmill.functions.text import lower_hex
from brookmill.jobs.topics import audit, transport
from brookmill.sources.dataset import (
    MESSAGE_TABLES,
    get_captured_topic,
    load_for_parsing,
    load_table,
)
from brookmill.sources.topics import FolderTopic
from brookmill.storage import scratch_path
from brookmill.streaming.control import DRAIN, await_all


def topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the viewing topic to a target topic and return the target's hex-encoded keys and values."""
    work_dir = scratch_path(spark, "relay")
    source = get_captured_topic(data_dir, "viewing_messages")
    target = FolderTopic(f"{work_dir}/out", "viewing_copy")
    await_all(
        transport.start_relay(spark, source, target, f"{work_dir}/checkpoint", DRAIN)
    )
    return target.read(spark).select(
        "topic",
        lower_hex("msg_key").alias("key_hex"),
        lower_hex("msg_value").alias("value_hex"),
    )


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entire viewing topic with keys and values decoded as text."""
    return transport.replay(spark, get_captured_topic(data_dir, "viewing_messages"))


def topics_archive_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all message tables concurrently, partitioned by topic and day, and summarize the archives."""
    work_dir = scratch_path(spark, "archive")
    sources = {table: get_captured_topic(data_dir, table) for table in MESSAGE_TABLES}
    transport.archive_topics(
        spark, sources, f"{work_dir}/archive", f"{work_dir}/checkpoints", DRAIN
    )
    archives = (
        transport.read_archive(spark, f"{work_dir}/archive/{table}").withColumn(
            "source_table", F.lit(table)
        )
        for table in sources
    )
    return transport.summarize_volume(
        functools.reduce(DataFrame.unionByName, archives),
        "source_table",
        "topic",
        "msg_day",
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries, offset gaps and out-of-order timestamps for each partition of the telemetry topic."""
    return audit.audit_offsets(load_table(spark, data_dir, "telemetry_messages"))


def telemetry_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent keys in the telemetry topic."""
    return audit.compute_key_skew(load_table(spark, data_dir, "telemetry_messages"))


def topic_payload_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count telemetry, viewing and sensor payloads per day, breaking down parse failures by reason."""
    tables = (
        load_for_parsing(spark, data_dir, f"{name}_messages")
        for name in ("telemetry", "viewing", "sensor")
    )
    return audit.summarize_payload_health(
        functools.reduce(DataFrame.unionByName, tables)
    )
