"""Parse message payloads into typed rows and serialize them back, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    StructField,
    StructType,
    VariantType,
)

from brookmill.functions.json import json_number, parse_object, row_to_json
from brookmill.functions.names import Schema, to_data_type, field, quote
from brookmill.functions.text import decode_utf8
from brookmill.plans.stages import with_column_once


def with_json(
    df: DataFrame, payload_col: str, schema: str | DataType, output_col: str = "record"
) -> DataFrame:
    """Add the parsed JSON payload as a struct or map column, or null if malformed. See :func:`parse_object`."""
    return with_column_once(
        df, output_col, parse_object(field(payload_col), to_data_type(schema))
    )


def parse_json(
    df: DataFrame,
    payload_col: str,
    schema: Schema,
    *,
    keep: Sequence[str] = (),
    drop_unreadable: bool = False,
) -> DataFrame:
    """Parse the JSON payload and return the ``keep`` columns followed by the fields of ``schema``.

    Malformed payloads produce null fields, or are dropped if ``drop_unreadable`` is set.
    """
    target = to_data_type(schema)
    # Spark coerces quoted strings to decimals, so read decimal fields as variants and validate them afterwards.
    decimal_types = {
        f.name: f.dataType for f in target if isinstance(f.dataType, DecimalType)
    }
    read_fields = [
        StructField(f.name, VariantType()) if f.name in decimal_types else f
        for f in target
    ]
    parsed_df = with_json(df, payload_col, StructType(read_fields), "_record")
    if drop_unreadable:
        parsed_df = parsed_df.filter("_record IS NOT NULL")
    flattened_df = parsed_df.selectExpr(*map(quote, keep), "_record.*")
    return flattened_df.withColumns(
        {name: json_number(field(name), dtype) for name, dtype in decimal_types.items()}
    )


def unpack_payload(
    messages_df: DataFrame, decoded: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, the decoded payload fields and an ``is_corrupt`` flag for each message.

    A payload is corrupt if it is non-null but ``decoded`` is null.
    """
    is_corrupt = "_record IS NULL AND msg_value IS NOT NULL AS is_corrupt"
    return with_column_once(messages_df, "_record", decoded).selectExpr(
        *map(quote, keep), "_record.*", is_corrupt
    )


def to_messages(
    df: DataFrame, key: str | None = None, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Serialize each row as a JSON message, keyed by the ``key`` column cast to string (null if omitted)."""
    key_str = (field(key) if key else F.lit(None)).cast("string")
    return df.select(
        key_str.cast("binary").alias("msg_key"),
        row_to_json(df.columns).cast("binary").alias("msg_value"),
        *keep,
    )


def keep_payload_where(messages_df: DataFrame, condition: str) -> DataFrame:
    """Keep only payloads needed for quarantine and null out the rest, halving the cost to cache or store rows."""
    return messages_df.withColumn(
        "msg_value", F.expr(f"if({condition}, msg_value, NULL)")
    )


def decode_envelope(messages_df: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``value_text`` (null for invalid UTF-8) and the payload size as ``value_bytes``."""
    return messages_df.withColumns(
        {
            "key_text": decode_utf8(F.col("msg_key")),
            "value_text": decode_utf8(F.col("msg_value")),
            "value_bytes": F.octet_length("msg_value"),
        }
    )
