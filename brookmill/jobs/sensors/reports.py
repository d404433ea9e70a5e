"""Batch reports on sensor messages.

Unnamed devices share one ID, which skews the data, so the reports avoid sorting a device's rows in a single task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from brookmill.jobs.sensors.readings import (
    VALID_RANGES,
    is_in_valid_range,
    parse_readings,
    parse_timestamped_readings,
)
from brookmill.operators.latest import deduplicate_with_counts
from brookmill.operators.models import fit_least_squares
from brookmill.operators.ordered import OrderedGroups
from brookmill.operators.reshape import fill_with_mean
from brookmill.plans.stages import materialize
from brookmill.sources.topics import MESSAGE_ID_COLUMNS


def impute_measurements(messages: DataFrame) -> DataFrame:
    """Return each message's measurements, imputing missing values with the column mean."""
    measurements = materialize(
        parse_readings(messages, *VALID_RANGES, keep=MESSAGE_ID_COLUMNS), "measurements"
    )
    return fill_with_mean(measurements, list(VALID_RANGES))


def compute_reading_changes(messages: DataFrame) -> DataFrame:
    """Compare each reading with the previous and next readings from the same device."""

    def build_change_columns(window: WindowSpec) -> dict[str, Column]:
        previous_temperature = F.lag("temperature").over(window)
        epoch_seconds = F.unix_seconds("reading_time")
        return {
            "previous_temperature": previous_temperature,
            "next_temperature": F.lead("temperature").over(window),
            "temperature_change": F.col("temperature").cast("long")
            - previous_temperature,
            "seconds_since_previous": epoch_seconds - F.lag(epoch_seconds).over(window),
        }

    return _build_temperature_series(messages).with_neighbours(
        build_change_columns, before=1, after=1
    )


def moving_average(messages: DataFrame, preceding_rows: int = 2) -> DataFrame:
    """Compute each device's moving average temperature over the current reading and ``preceding_rows`` prior ones."""

    def build_average_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-preceding_rows, 0)
        return {
            "values_used": F.count("temperature").over(frame).cast("int"),
            "moving_average": F.avg("temperature").over(frame),
        }

    return _build_temperature_series(messages).with_neighbours(
        build_average_columns, before=preceding_rows
    )


def lost_messages(messages: DataFrame) -> DataFrame:
    """Count lost messages, resends and restarts per device from its message counter.

    A gap in the counter indicates lost messages, a decrease indicates a restart, and a duplicate reading is a resend.
    """
    counter_readings = parse_timestamped_readings(messages, "count").filter(
        "message_count IS NOT NULL"
    )
    deduplicated = materialize(
        deduplicate_with_counts(counter_readings, "copies"), "counter-readings"
    )
    lagged = OrderedGroups(
        deduplicated, ["client_id"], ["reading_time", "message_count"]
    ).with_neighbours(
        lambda window: {"previous": F.lag("message_count").over(window)}, before=1
    )
    return lagged.groupBy("client_id").agg(
        F.count("*").alias("reading_count"),
        F.expr("sum(copies - 1) AS resent_messages"),
        F.expr(
            "try_sum(if(message_count > previous, try_subtract(message_count - 1, previous), 0)) AS lost_messages"
        ),
        F.expr("count_if(message_count < previous) AS restart_count"),
    )


def predicted_humidity(messages: DataFrame, train_before: datetime) -> DataFrame:
    """Regress humidity on temperature and pressure for messages sent before ``train_before``, and score the rest."""
    readings = (
        parse_readings(
            messages,
            "temperature",
            "pressure",
            "humidity",
            keep=[*MESSAGE_ID_COLUMNS, "msg_timestamp"],
        )
        .filter(is_in_valid_range("temperature") & is_in_valid_range("pressure"))
        .withColumn(
            "humidity", F.when(is_in_valid_range("humidity"), F.col("humidity"))
        )
    )
    is_before_cutoff = F.col("msg_timestamp") < train_before
    training_set = readings.filter(is_before_cutoff & F.isnotnull("humidity"))
    prediction = fit_least_squares(
        training_set, ["temperature", "pressure"], "humidity"
    )
    return (
        readings.filter(~is_before_cutoff)
        .withColumn("predicted_humidity", prediction)
        .drop("msg_timestamp")
    )


def _build_temperature_series(messages: DataFrame) -> OrderedGroups:
    readings = materialize(
        parse_timestamped_readings(messages, "temperature", keep=MESSAGE_ID_COLUMNS),
        "temperatures",
    )
    return OrderedGroups(readings, ["client_id"], ["reading_time", *MESSAGE_ID_COLUMNS])
