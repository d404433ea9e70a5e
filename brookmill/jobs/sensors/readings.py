"""Schemas, parsing and validation rules for sensor message payloads."""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType, VariantType

from brookmill.functions.json import is_absent_or_null, is_integer_literal, parse_object
from brookmill.functions.labels import first_matching_label
from brookmill.functions.names import to_data_type, pick
from brookmill.functions.times import parse_plain_time
from brookmill.operators.payloads import parse_json
from brookmill.plans.stages import with_column_once

# Schemas of the raw device payload and the parsed reading.
PAYLOAD_SCHEMA = """
    client_id string, timestamp string, humidity int, temperature int, pressure int,
    pitch string, roll string, yaw string, count bigint"""
READING_SCHEMA = """
    client_id string, reading_time timestamp, humidity int, temperature int, pressure int,
    pitch string, roll string, yaw string, message_count bigint"""

# Inclusive bounds on the plausible values of each measurement.
VALID_RANGES = {"humidity": (0, 120), "temperature": (0, 60), "pressure": (0, 1600)}

_COLUMN_NAMES = {"timestamp": "reading_time", "count": "message_count"}


def parse_readings(
    messages: DataFrame,
    *fields: str,
    keep: Sequence[str] = (),
    read_time: Callable[[Column], Column] = parse_plain_time,
) -> DataFrame:
    """Parse the given payload fields (all by default) into ``READING_SCHEMA`` columns, one row per message."""
    readings = parse_json(
        messages, "msg_value", pick(PAYLOAD_SCHEMA, *fields), keep=keep
    )
    if "timestamp" in readings.columns:
        readings = with_column_once(
            readings, "timestamp", read_time(F.col("timestamp"))
        )
    return readings.withColumnsRenamed(_COLUMN_NAMES)


def parse_timestamped_readings(
    messages: DataFrame, *fields: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse readings, keeping only those with a device ID and a valid timestamp."""
    readings = parse_readings(messages, "client_id", "timestamp", *fields, keep=keep)
    return readings.dropna(subset=["client_id", "reading_time"])


def is_in_valid_range(measurement: str) -> Column:
    return F.col(measurement).between(*VALID_RANGES[measurement])


def validate_readings(messages: DataFrame) -> DataFrame:
    """Add the ``READING_SCHEMA`` columns and a ``verdict`` column holding ``valid`` or the first failed rule.

    All fields except ``timestamp`` are required. Only readings with a null column are reparsed from the raw payload,
    as variants, to distinguish type mismatches from missing fields.
    """
    schema = to_data_type(PAYLOAD_SCHEMA)
    required_fields = [name for name in schema.names if name != "timestamp"]
    integer_fields = [
        field.name for field in schema if isinstance(field.dataType, IntegralType)
    ]
    has_null = _any(map(F.isnull, to_data_type(READING_SCHEMA).names))
    variant_schema = StructType(
        [StructField(name, VariantType()) for name in schema.names]
    )
    raw_payload = F.col("written")
    verdict = first_matching_label(
        {
            "unreadable": has_null & raw_payload.isNull(),
            "missing_field": has_null
            & _any(is_absent_or_null(raw_payload[name]) for name in required_fields),
            "wrong_type": has_null
            & _any(~is_integer_literal(raw_payload[name]) for name in integer_fields),
            "bad_time": F.isnull("reading_time")
            & ~is_absent_or_null(raw_payload["timestamp"]),
            "out_of_range": _any(
                F.isnull(name) | ~is_in_valid_range(name) for name in VALID_RANGES
            ),
        },
        otherwise="valid",
    )
    return (
        parse_readings(messages, keep=messages.columns)
        .transform(
            with_column_once,
            "written",
            F.when(has_null, parse_object(F.col("msg_value"), variant_schema)),
        )
        .withColumn("verdict", verdict)
        .drop("written")
    )


def _any(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions)
