"""Streaming conversions between JSON, Avro, Protobuf and typed rows. Fields are defined solely by the schema file."""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brookmill.formats.avro import AvroSchema, decode_avro, encode_avro
from brookmill.formats.protobuf import MessageType, decode_protobuf, encode_protobuf
from brookmill.functions.names import Schema
from brookmill.operators.payloads import parse_json, unpack_payload
from brookmill.sources.topics import MESSAGE_ID_COLUMNS, Topic
from brookmill.streaming.control import configure_writer
from brookmill.streaming.outputs import start_with_preview

PERSON_SCHEMA = files(__package__) / "person.avsc"
PERSON_DESCRIPTOR = files(__package__) / "person.txtpb"
PERSON_MESSAGE = "Person"


def start_json_to_avro(
    spark: SparkSession,
    source: Topic,
    target: Topic,
    checkpoint: str,
    trigger: str | None = None,
    schema_file: str | Traversable = PERSON_SCHEMA,
) -> StreamingQuery:
    """Publish each JSON message as a raw Avro record with no header. Unparseable fields become null."""
    schema = AvroSchema.load(spark, schema_file)
    return _start_encoding(
        spark,
        source,
        target,
        schema.spark_schema,
        encode_avro(schema),
        checkpoint,
        trigger,
    )


def start_json_to_protobuf(
    spark: SparkSession,
    source: Topic,
    target: Topic,
    checkpoint: str,
    trigger: str | None = None,
    descriptor_file: str | Traversable = PERSON_DESCRIPTOR,
    message: str = PERSON_MESSAGE,
) -> StreamingQuery:
    """Publish each JSON message as a Protobuf message. Unparseable fields are omitted."""
    msg_type = MessageType.load(spark, descriptor_file, message)
    return _start_encoding(
        spark,
        source,
        target,
        msg_type.spark_schema,
        encode_protobuf(msg_type),
        checkpoint,
        trigger,
    )


def start_avro_to_rows(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
    schema_file: str | Traversable = PERSON_SCHEMA,
) -> StreamingQuery:
    """Decode Avro messages to Parquet, flagging corrupt records and previewing each micro-batch."""
    decoded = decode_avro(F.col("msg_value"), AvroSchema.load(spark, schema_file))
    records = unpack_payload(source.stream(spark), decoded, keep=MESSAGE_ID_COLUMNS)
    return start_with_preview(records, output, "avro-to-rows", checkpoint, trigger)


def start_protobuf_to_rows(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
    descriptor_file: str | Traversable = PERSON_DESCRIPTOR,
    message: str = PERSON_MESSAGE,
) -> StreamingQuery:
    """Decode Protobuf messages to Parquet, flagging corrupt records and previewing each micro-batch."""
    decoded = decode_protobuf(
        F.col("msg_value"), MessageType.load(spark, descriptor_file, message)
    )
    records = unpack_payload(source.stream(spark), decoded, keep=MESSAGE_ID_COLUMNS)
    return start_with_preview(records, output, "protobuf-to-rows", checkpoint, trigger)


def _start_encoding(
    spark: SparkSession,
    source: Topic,
    target: Topic,
    schema: Schema,
    encoded_value: Column,
    checkpoint: str,
    trigger: str | None,
) -> StreamingQuery:
    records = parse_json(source.stream(spark), "msg_value", schema)
    messages = records.select(
        F.lit(None).cast("binary").alias("msg_key"), encoded_value.alias("msg_value")
    )
    return configure_writer(
        target.stream_writer(messages), f"encode-{target.name}", checkpoint, trigger
    ).start()
