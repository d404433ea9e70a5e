"""Telemetry payload schemas and parsers for signals and samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from brookmill.functions.names import field, pick, quote
from brookmill.functions.text import parse_strict_double
from brookmill.functions.times import from_epoch_millis
from brookmill.operators.payloads import parse_json
from brookmill.plans.stages import with_column_once
from brookmill.sources.topics import MESSAGE_ID_COLUMNS

# Payload schemas as sent by vehicles. Timestamps are epoch milliseconds.
SAMPLE_SCHEMA = "value string, time bigint, dataType string"
PAYLOAD_SCHEMA = f"""
    campaignName string, vehicleName string, eventId string, collectionEventTime bigint,
    dimensions map<string, string>, signals map<string, array<struct<{SAMPLE_SCHEMA}>>>"""

# Keys in ``dimensions`` that identify the on-board unit and the tenant.
UNIT_DIMENSION = "TestVehicle.virtualId"
TENANT_DIMENSION = "TestVehicle.tenantId"

SPEED_SIGNAL = "Vehicle.Speed"
CHARGE_SIGNAL = "Vehicle.Battery.Charge"


def parse_signals(
    messages: DataFrame,
    signal_names: Sequence[str] = (),
    keep: Sequence[str] = MESSAGE_ID_COLUMNS,
    sample_fields: Sequence[str] = (),
) -> DataFrame:
    """Extract ``vehicle_name``, ``tenant_id`` and the ``signals`` map from each parseable message.

    Pass ``signal_names`` or ``sample_fields`` to prune the schema, so the parser skips all other signals or fields.
    """
    samples_type = ArrayType(pick(SAMPLE_SCHEMA, *sample_fields)).simpleString()
    signals_type = f"map<string, {samples_type}>"
    signals_col = F.col("signals")
    if signal_names:
        signals_type = (
            "struct<"
            + ", ".join(f"{quote(name)}: {samples_type}" for name in signal_names)
            + ">"
        )
        signals_col = F.map_from_arrays(
            F.lit(list(signal_names)),
            F.array(*(field("signals", name) for name in signal_names)),
        )
    schema = f"vehicleName string, dimensions struct<{quote(TENANT_DIMENSION)}: string>, signals {signals_type}"
    return parse_json(
        messages, "msg_value", schema, keep=keep, drop_unreadable=True
    ).select(
        *keep,
        F.col("vehicleName").alias("vehicle_name"),
        field("dimensions", TENANT_DIMENSION).alias("tenant_id"),
        signals_col.alias("signals"),
    )


def parse_samples(
    messages: DataFrame,
    signal_names: Sequence[str] = (),
    keep: Sequence[str] = MESSAGE_ID_COLUMNS,
) -> DataFrame:
    """Return one row per sample, including redeliveries. ``value_number`` is set only for plain decimal values."""
    return _explode_samples(
        parse_signals(messages, signal_names, keep).withColumn(
            "signals", F.map_entries("signals")
        ),
        keep,
    )


def parse_deduplicated_samples(messages: DataFrame, *sample_fields: str) -> DataFrame:
    """Like :func:`parse_samples`, but deduplicate messages and parse only the given ``sample_fields``.

    Deduplication shuffles only the parsed values, which are much smaller than the raw payloads. Reports that compute
    a maximum or a set are unaffected by redeliveries and can skip it entirely.
    """
    signals = parse_signals(messages, sample_fields=sample_fields).withColumn(
        "signals", F.map_entries("signals")
    )
    return _explode_samples(signals.distinct(), MESSAGE_ID_COLUMNS)


def _explode_samples(uploads: DataFrame, keep: Sequence[str]) -> DataFrame:
    signals = uploads.selectExpr("*", "inline_outer(signals) AS (signal_name, samples)")
    samples = signals.selectExpr("*", "posexplode(samples) AS (sample_no, sample)")
    columns_by_field = {
        "time": from_epoch_millis(F.col("sample.time")).alias("sample_time"),
        "dataType": F.col("sample.dataType").alias("data_type"),
        "value": F.col("sample.value").alias("value_text"),
    }
    sample_columns = (
        column
        for name, column in columns_by_field.items()
        if name in samples.schema["sample"].dataType.names
    )
    flattened = samples.select(
        *keep, "signal_name", "sample_no", "vehicle_name", "tenant_id", *sample_columns
    )
    return with_column_once(
        flattened, "value_number", parse_strict_double(F.col("value_text"))
    )
