"""Queries that run the sensor jobs on the ``sensor_messages`` table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brookmill.jobs.sensors import ingest, replay, reports, streams
from brookmill.jobs.sensors.readings import VALID_RANGES
from brookmill.sinks.catalog import scratch_database
from brookmill.sources.dataset import get_captured_topic, load_for_parsing
from brookmill.sources.topics import MESSAGE_ID_COLUMNS
from brookmill.storage import scratch_path
from brookmill.streaming.control import DRAIN, await_all
from brookmill.streaming.outputs import read_batches

TABLE = "sensor_messages"
TRAIN_BEFORE = datetime(2024, 3, 4, tzinfo=UTC)


def sensor_ingest_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings into a day-partitioned catalog table, and return that table."""
    database, location = scratch_database(spark)
    table = f"{database}.sensor_readings"
    checkpoint = scratch_path(spark, "sensor-ingest")
    await_all(
        ingest.start_ingest(
            spark,
            get_captured_topic(data_dir, TABLE),
            table,
            checkpoint,
            DRAIN,
            location,
        )
    )
    return spark.table(table)


def sensor_validate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into valid and quarantined messages, and return each message's validation result."""
    work_dir = scratch_path(spark, "sensor-validation")
    valid_path = f"{work_dir}/valid"
    quarantine_path = f"{work_dir}/quarantine"
    topic = get_captured_topic(data_dir, TABLE)
    await_all(
        ingest.start_validation(
            spark, topic, valid_path, quarantine_path, f"{work_dir}/checkpoint", DRAIN
        )
    )
    accepted = read_batches(spark, valid_path, ingest.VALID_SCHEMA).withColumn(
        "verdict", F.lit("valid")
    )
    rejected = read_batches(spark, quarantine_path, ingest.QUARANTINE_SCHEMA)
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        *MESSAGE_ID_COLUMNS, "client_id", "verdict"
    )


def sensor_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings, repair timestamps with stray spaces, and return the union of stored and quarantined rows."""
    work_dir = scratch_path(spark, "sensor-replay")
    table_path = f"{work_dir}/readings"
    quarantine_path = f"{work_dir}/quarantine"
    replay.load_readings(
        load_for_parsing(spark, data_dir, TABLE), table_path, quarantine_path
    )
    replay.replay_quarantine(spark, quarantine_path, table_path)
    quarantined = (
        replay.get_quarantine_table(quarantine_path)
        .read(spark)
        .select(*MESSAGE_ID_COLUMNS, F.lit("quarantined").alias("status"))
    )
    combined = (
        replay.get_readings_table(table_path)
        .read(spark)
        .unionByName(quarantined, allowMissingColumns=True)
    )
    return combined.select(
        *MESSAGE_ID_COLUMNS,
        "status",
        "reading_time",
        "reading_day",
        "client_id",
        *VALID_RANGES,
    )


def stream_sensor_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming hourly means per device, excluding readings that arrive more than two hours late."""
    work_dir = scratch_path(spark, "sensor-hourly")
    topic = get_captured_topic(data_dir, TABLE)
    await_all(
        streams.start_hourly(
            spark,
            topic,
            f"{work_dir}/hours",
            f"{work_dir}/set-aside",
            f"{work_dir}/checkpoint",
            DRAIN,
        )
    )
    return streams.read_hourly(spark, f"{work_dir}/hours")


def stream_sensor_online_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream into online periods per device."""
    work_dir = scratch_path(spark, "sensor-online")
    topic = get_captured_topic(data_dir, TABLE)
    await_all(
        streams.start_online_periods(
            spark, topic, f"{work_dir}/periods", f"{work_dir}/checkpoint", DRAIN
        )
    )
    return streams.read_online_periods(spark, f"{work_dir}/periods")


def sensor_fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measurements with the column mean."""
    return reports.impute_measurements(load_for_parsing(spark, data_dir, TABLE))


def sensor_reading_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reading with the previous and next readings from the same device."""
    return reports.compute_reading_changes(load_for_parsing(spark, data_dir, TABLE))


def sensor_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a three-reading moving average of temperature per device."""
    return reports.moving_average(load_for_parsing(spark, data_dir, TABLE))


def sensor_lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lost messages, resent messages and restarts per device."""
    return reports.lost_messages(load_for_parsing(spark, data_dir, TABLE))


def sensor_humidity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on messages sent before ``TRAIN_BEFORE`` and predict humidity for the rest."""
    return reports.predicted_humidity(
        load_for_parsing(spark, data_dir, TABLE), TRAIN_BEFORE
    )
