"""Encode and decode Protobuf messages in batch and streaming DataFrames.

When ``spark-protobuf`` is loaded, Spark's built-in functions are used and messages may be nested. The fallback codec,
:mod:`brookmill.formats.protobuf_binary`, supports only singular scalar fields. Malformed payloads do not fail the job.
"""

from __future__ import annotations

from dataclasses import dataclass
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.protobuf import functions as built_in

from brookmill.formats.protobuf_binary import SCALARS, ProtobufField, decode, encode
from brookmill.functions.names import field
from brookmill.session import has_jvm_class
from brookmill.storage import read_definition

try:
    from google.protobuf import descriptor_pb2, message_factory, text_format
except ImportError:
    descriptor_pb2 = None

_BUILT_IN_CLASS = "org.apache.spark.sql.protobuf.ProtobufDataToCatalyst"
_OPTIONS = {"enums.as.ints": "true", "upcast.unsigned.ints": "true"}


class NestedMessageError(ValueError):
    """Raised when a message has a nested or repeated field, which requires ``spark-protobuf``."""


@dataclass(frozen=True)
class MessageType:
    """A message type defined in a serialized ``FileDescriptorSet``."""

    descriptors: bytes
    name: str

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | Traversable, name: str
    ) -> MessageType:
        """Load a message type from ``protoc --descriptor_set_out`` output, or its text format in a ``.txtpb`` file."""
        if descriptor_pb2 is None:
            raise ImportError("Protobuf descriptors need the 'protobuf' package")
        content = read_definition(spark, path, "Protobuf descriptor")
        if str(path).endswith(".txtpb"):
            content = text_format.Parse(
                content, descriptor_pb2.FileDescriptorSet()
            ).SerializeToString()
        return cls(content, name)

    @property
    def fields(self) -> list[ProtobufField]:
        classes = message_factory.GetMessages(
            descriptor_pb2.FileDescriptorSet.FromString(self.descriptors).file
        )
        if self.name not in classes:
            raise ValueError(
                f"the descriptor has no message {self.name}, only {sorted(classes)}"
            )
        fields = []
        for f in classes[self.name].DESCRIPTOR.fields:
            proto_type = (
                descriptor_pb2.FieldDescriptorProto.Type.Name(f.type)
                .removeprefix("TYPE_")
                .lower()
            )
            if proto_type not in SCALARS or isinstance(f.default_value, list):
                raise NestedMessageError(
                    f"field {f.name} of {self.name} is not a single scalar; load spark-protobuf"
                )
            oneof = f.containing_oneof and f.containing_oneof.name
            fields.append(
                ProtobufField(
                    f.name, f.number, proto_type, f.default_value, f.has_presence, oneof
                )
            )
        return fields

    @property
    def spark_schema(self) -> StructType:
        try:
            fields = self.fields
        except NestedMessageError:
            if not has_jvm_class(_BUILT_IN_CLASS):
                raise
            decoded_df = (
                SparkSession.active().range(0).select(decode_protobuf(F.lit(b""), self))
            )
            return decoded_df.schema[0].dataType.toNullable()
        return StructType(
            [
                StructField(f.name, from_arrow_type(SCALARS[f.kind].column_type))
                for f in fields
            ]
        )


def encode_protobuf(message_type: MessageType) -> Column:
    """Encode the columns named in ``message_type`` as a Protobuf payload, omitting nulls and proto3 defaults."""
    values = [_normalize_field(f) for f in message_type.spark_schema]
    if has_jvm_class(_BUILT_IN_CLASS):
        record = F.struct(*values)
        descriptors = message_type.descriptors
        return built_in.to_protobuf(
            record, message_type.name, options=_OPTIONS, binaryDescriptorSet=descriptors
        )
    fields = message_type.fields

    @F.arrow_udf("binary")
    def to_protobuf(*columns: pa.Array) -> pa.Array:
        return encode(columns, fields)

    return to_protobuf(*values)


def decode_protobuf(payload: Column, message_type: MessageType) -> Column:
    """Decode a message into a struct, or null if it is malformed. Missing fields get their type's default, e.g. 0."""
    if has_jvm_class(_BUILT_IN_CLASS):
        options = {**_OPTIONS, "mode": "PERMISSIVE", "emit.default.values": "true"}
        return built_in.from_protobuf(
            payload,
            message_type.name,
            options=options,
            binaryDescriptorSet=message_type.descriptors,
        )
    fields = message_type.fields

    @F.arrow_udf(message_type.spark_schema)
    def from_protobuf(payloads: pa.Array) -> pa.Array:
        return decode(payloads, fields)

    return from_protobuf(payload)


def _normalize_field(f: StructField) -> Column:
    value = field(f.name).cast(f.dataType)
    # Adding 0 normalizes -0.0 to 0.0, so it is omitted like any other zero.
    return (
        (value + 0).cast(f.dataType)
        if isinstance(f.dataType, FractionalType)
        else value
    ).alias(f.name)
