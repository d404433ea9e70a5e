"""Queries that run the telemetry jobs on the ``telemetry_messages`` and ``signal_catalog`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brookmill.formats.avro_files import read_avro_files
from brookmill.jobs.telemetry import archive, delivery, signals, streams, vehicles
from brookmill.jobs.telemetry.ingest import start_ingest
from brookmill.jobs.telemetry.uploads import CHARGE_SIGNAL, SPEED_SIGNAL
from brookmill.operators.payloads import parse_json
from brookmill.sinks.catalog import scratch_database
from brookmill.sources.dataset import get_captured_topic, load_for_parsing, load_table
from brookmill.sources.topics import FolderTopic
from brookmill.storage import scratch_path
from brookmill.streaming.control import DRAIN, await_all

TABLE = "telemetry_messages"
TOPIC = "vehicle_telemetry"


def telemetry_ingest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's backlog into an hourly partitioned table and return its rows with signal and sample counts."""
    work_dir = scratch_path(spark, "telemetry-ingest")
    database, location = scratch_database(spark)
    topic = get_captured_topic(data_dir, TABLE, TOPIC)
    table = f"{database}.telemetry"
    await_all(
        start_ingest(
            spark,
            topic,
            table,
            f"{work_dir}/rejects",
            f"{work_dir}/checkpoint",
            location,
        )
    )
    return spark.table(table).selectExpr(
        "vid",
        "msg_partition",
        "msg_offset",
        "tenant_id",
        "campaign_name",
        "vehicle_name",
        "event_id",
        "event_time",
        "event_year",
        "event_month",
        "event_day",
        "event_hour",
        "source_topic",
        "coalesce(array_size(map_keys(signals)), 0) AS signal_count",
        "coalesce(array_size(flatten(array_compact(map_values(signals)))), 0) AS sample_count",
    )


def telemetry_avro_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive parseable messages as nested Avro records, then read them back and summarize each record."""
    work_dir = scratch_path(spark, "avro-archive")
    archive.archive_as_avro(
        load_for_parsing(spark, data_dir, TABLE),
        f"{work_dir}/archive",
        f"{work_dir}/rejects",
    )
    return archive.describe_uploads(read_avro_files(spark, f"{work_dir}/archive"))


def stream_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the vehicle state stream and return the latest value per vehicle and signal."""
    work_dir = scratch_path(spark, "vehicle-state")
    topic = get_captured_topic(data_dir, TABLE)
    await_all(
        streams.start_vehicle_state(
            spark, topic, f"{work_dir}/state", f"{work_dir}/checkpoint", DRAIN
        )
    )
    return streams.get_vehicle_state_table(f"{work_dir}/state").read(spark)


def stream_signal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an alert for each out-of-range sample, then read the alerts back from the topic."""
    work_dir = scratch_path(spark, "signal-alerts")
    topic = get_captured_topic(data_dir, TABLE)
    alerts_topic = FolderTopic(f"{work_dir}/alerts", "signal_alerts")
    catalog = load_table(spark, data_dir, "signal_catalog")
    await_all(
        streams.start_signal_alerts(
            spark,
            topic,
            catalog,
            alerts_topic,
            f"{work_dir}/ledger",
            f"{work_dir}/checkpoint",
            DRAIN,
        )
    )
    return parse_json(alerts_topic.read(spark), "msg_value", streams.ALERT_SCHEMA)


def telemetry_signal_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested telemetry to long format, with one row per sample."""
    return signals.to_long_format(load_for_parsing(spark, data_dir, TABLE))


def telemetry_signals_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per message with columns for speed, charge, motor RPM and gear."""
    messages = load_for_parsing(spark, data_dir, TABLE)
    return signals.to_wide_format(
        messages,
        numbers=[SPEED_SIGNAL, CHARGE_SIGNAL, "Vehicle.Motor.Rpm"],
        texts=["Vehicle.Gear"],
    )


def telemetry_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics per tenant and signal."""
    return signals.compute_hourly_statistics(load_for_parsing(spark, data_dir, TABLE))


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of each numeric signal."""
    return signals.approximate_quantiles(load_for_parsing(spark, data_dir, TABLE))


def telemetry_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate samples against the signal catalog and count the results per signal."""
    catalog = load_table(spark, data_dir, "signal_catalog")
    return signals.validate_against_catalog(
        load_for_parsing(spark, data_dir, TABLE), catalog
    )


def telemetry_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by vehicle and event ID, and count the copies of each event."""
    return delivery.deduplicate_events(load_for_parsing(spark, data_dir, TABLE))


def telemetry_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival lag statistics per send hour."""
    return delivery.compute_arrival_lag(load_for_parsing(spark, data_dir, TABLE))


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's trips with their start and end times, top speed and distance."""
    return vehicles.sessionize_trips(load_for_parsing(spark, data_dir, TABLE))


def speed_with_last_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each speed reading to the vehicle's last known battery charge."""
    return vehicles.join_speed_with_charge(load_for_parsing(spark, data_dir, TABLE))


def vehicle_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of vehicle names linked by shared on-board units."""
    return vehicles.find_identity_groups(load_for_parsing(spark, data_dir, TABLE))


def vehicle_unit_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when on-board units moved from one vehicle to another."""
    return vehicles.detect_unit_moves(load_for_parsing(spark, data_dir, TABLE))


def vehicle_driving_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into three driving profiles by mean speed and fraction of zero-speed samples."""
    return vehicles.cluster_driving_profiles(load_for_parsing(spark, data_dir, TABLE))
