"""Streaming aggregations over the sensor topic.

Messages may arrive in any order, so no watermark can safely finalize an hourly window or an online period. These jobs
keep their state in a layered result table instead: each micro-batch writes partial aggregates that are merged on read.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brookmill.functions.labels import first_matching_label
from brookmill.functions.times import utc_hour
from brookmill.jobs.sensors.readings import (
    VALID_RANGES,
    parse_readings,
    parse_timestamped_readings,
)
from brookmill.operators.payloads import keep_payload_where
from brookmill.operators.timeline import session_time_bucket, number_sessions
from brookmill.plans.stages import cached
from brookmill.sinks.layered import LayeredTable
from brookmill.sources.topics import Topic
from brookmill.streaming.control import start_foreach_batch
from brookmill.streaming.outputs import write_batch

SESSION_GAP = timedelta(minutes=15)

_HOUR_KEY = ("client_id", "hour_start")
_SUM_COLUMNS = (
    "reading_count",
    *(f"{name}_{part}" for name in VALID_RANGES for part in ("sum", "count")),
)


def start_hourly(
    spark: SparkSession,
    topic: Topic,
    output: str,
    set_aside: str,
    checkpoint: str,
    trigger: str | None = None,
    max_delay: timedelta = timedelta(hours=2),
) -> StreamingQuery:
    """Start aggregating sums and counts per device and event-time hour; :func:`read_hourly` computes the means.

    Messages with no device ID or reading time, or sent more than ``max_delay`` after the reading, are quarantined
    in ``set_aside``.
    """
    table = _get_hourly_table(output)
    messages = topic.stream_unordered(spark)
    rejection_reason = first_matching_label(
        {
            "no_device": F.isnull("client_id"),
            "no_time": F.isnull("reading_time"),
            "late": F.col("msg_timestamp") > F.col("reading_time") + max_delay,
        }
    )
    readings = parse_readings(
        messages, "client_id", "timestamp", *VALID_RANGES, keep=messages.columns
    )
    flagged_readings = keep_payload_where(
        readings.withColumn("reason", rejection_reason), "reason IS NOT NULL"
    )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(batch):
            write_batch(
                batch.filter("reason IS NOT NULL").select(*messages.columns, "reason"),
                set_aside,
                batch_name,
            )
            table.add(_to_hourly_partials(batch.filter("reason IS NULL")), batch_name)

    return start_foreach_batch(
        flagged_readings, process_batch, "sensor-hourly", checkpoint, trigger
    )


def read_hourly(spark: SparkSession, output: str) -> DataFrame:
    """Return the current hourly statistics per device from the output of :func:`start_hourly`."""
    return (
        _get_hourly_table(output)
        .read(spark)
        .selectExpr(
            "client_id",
            "hour_start",
            "reading_count",
            "try_divide(temperature_sum, temperature_count) AS mean_temperature",
            "max_temperature",
            "try_divide(humidity_sum, humidity_count) AS mean_humidity",
            "try_divide(pressure_sum, pressure_count) AS mean_pressure",
        )
    )


def start_online_periods(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
    max_silence: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Start sessionizing readings into online periods per device. A late reading can extend a period or merge two."""
    table = _get_periods_table(output, max_silence)

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        partial_periods = batch.groupBy(
            "client_id", session_time_bucket("reading_time", max_silence)
        ).agg(
            F.min("reading_time").alias("online_from"),
            F.max("reading_time").alias("online_to"),
            F.count("*").alias("reading_count"),
        )
        table.add(partial_periods, batch_name)

    return start_foreach_batch(
        parse_timestamped_readings(topic.stream_unordered(spark)),
        process_batch,
        "sensor-online",
        checkpoint,
        trigger,
    )


def read_online_periods(
    spark: SparkSession, output: str, max_silence: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the current online periods per device from the output of :func:`start_online_periods`."""
    return _get_periods_table(output, max_silence).read(spark)


def _get_hourly_table(path: str) -> LayeredTable:
    sum_columns_ddl = ", ".join(f"{name} bigint" for name in _SUM_COLUMNS)
    schema = f"client_id string, hour_start timestamp, {sum_columns_ddl}, max_temperature int"
    return LayeredTable(path=path, schema=schema, combine=_merge_hourly_partials)


def _to_hourly_partials(readings: DataFrame) -> DataFrame:
    """Convert each reading to its own partial hourly aggregate."""
    return readings.select(
        "client_id",
        utc_hour(F.col("reading_time")).alias("hour_start"),
        F.lit(1).alias("reading_count"),
        F.col("temperature").alias("max_temperature"),
        *(F.expr(f"{name} AS {name}_sum") for name in VALID_RANGES),
        *(F.expr(f"int({name} IS NOT NULL) AS {name}_count") for name in VALID_RANGES),
    )


def _merge_hourly_partials(rows: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    return rows.groupBy(*_HOUR_KEY).agg(
        *sum_exprs, F.max("max_temperature").alias("max_temperature")
    )


def _get_periods_table(path: str, max_silence: timedelta) -> LayeredTable:
    schema = "client_id string, online_from timestamp, online_to timestamp, reading_count bigint"
    return LayeredTable(
        path=path,
        schema=schema,
        combine=lambda periods: _merge_periods(periods, max_silence),
    )


def _merge_periods(periods: DataFrame, max_silence: timedelta) -> DataFrame:
    return (
        number_sessions(
            periods, ["client_id"], "online_from", "online_to", max_silence, "period"
        )
        .groupBy("client_id", "period")
        .agg(
            F.min("online_from").alias("online_from"),
            F.max("online_to").alias("online_to"),
            F.sum("reading_count").alias("reading_count"),
        )
        .drop("period")
    )
