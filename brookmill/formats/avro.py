"""Encode and decode Avro messages in batch and streaming DataFrames. Malformed payloads do not fail the job.

When ``spark-avro`` is loaded, Spark's built-in functions handle headerless records, including nested ones. Otherwise,
and for messages with mixed schema versions, records must be flat: each field is a primitive, date or timestamp,
optionally in a union with null. This fallback codec skips enum, fixed and multi-type union fields in the writer
schema, and only the payload leaves the JVM.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from importlib.resources.abc import Traversable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructField, StructType, TimestampType
from pyspark.sql.avro import functions as built_in
from pyspark.sql.pandas.types import from_arrow_type

from brookmill.formats.avro_binary import (
    ARROW_TYPES,
    AvroField,
    SkippedField,
    decode,
    encode,
)
from brookmill.functions.labels import first_matching_label
from brookmill.functions.names import field, bind_once
from brookmill.functions.times import from_epoch_millis
from brookmill.plans.stages import with_column_once
from brookmill.session import has_jvm_class
from brookmill.storage import read_definition

logger = logging.getLogger(__name__)

_BUILT_IN_CLASS = "org.apache.spark.sql.avro.CatalystDataToAvro"
# Avro can promote a writer's numeric type to any reader type later in this order.
_TYPE_PROMOTION_ORDER = ("int", "long", "float", "double")


class _LogicalType(NamedTuple):
    column_type: DataType
    from_number: Callable[[Column], Column]
    to_number: Callable[[Column], Column]


# Logical types supported in flat records, with conversions to and from their underlying numeric values.
_LOGICAL_TYPES = {
    "date": _LogicalType(DateType(), F.date_from_unix_date, F.unix_date),
    "timestamp-millis": _LogicalType(TimestampType(), from_epoch_millis, F.unix_millis),
    "timestamp-micros": _LogicalType(
        TimestampType(), F.timestamp_micros, F.unix_micros
    ),
}
# Logical types that require spark-avro. Unknown logical types are read as their underlying type, per the Avro spec.
_SPARK_AVRO_ONLY_TYPES = ("decimal", "local-timestamp-millis", "local-timestamp-micros")


@dataclass(frozen=True)
class SparkAvroSchema:
    """A flat or nested record schema, interpreted by the ``spark-avro`` module."""

    text: str

    @property
    def spark_schema(self) -> StructType:
        jvm = SparkSession.active()._jvm
        parsed = jvm.org.apache.avro.Schema.Parser().parse(self.text)
        sql_type = jvm.org.apache.spark.sql.avro.SchemaConverters.toSqlType(
            parsed
        ).dataType()
        return StructType.fromJson(json.loads(sql_type.json())).toNullable()


@dataclass(frozen=True)
class AvroSchema:
    """The schema of a flat record."""

    fields: tuple[AvroField | SkippedField, ...]
    defaults: Mapping[str, object]
    logical_types: Mapping[str, str]
    text: str

    @classmethod
    def parse(cls, text: str | bytes, *, as_writer: bool = False) -> AvroSchema:
        """Parse a flat schema. Skipped fields are only allowed with ``as_writer``, for use in schema resolution."""
        record = _parse_record_schema(text)
        defaults = {f["name"]: f["default"] for f in record["fields"] if "default" in f}
        named_types = {}
        fields = tuple(
            _parse_field(f["name"], f["type"], named_types, as_writer)
            for f in record["fields"]
        )
        logical_types = {
            f["name"]: type_name
            for f in record["fields"]
            if (type_name := _get_logical_type(f["type"]))
        }
        for name, type_name in logical_types.items():
            if type_name in _SPARK_AVRO_ONLY_TYPES and not as_writer:
                raise ValueError(
                    f"field {name} is a {type_name}, which only the spark-avro module converts"
                )
        return cls(fields, defaults, logical_types, json.dumps(record))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | Traversable
    ) -> AvroSchema | SparkAvroSchema:
        """Load a schema for headerless records. It must be flat unless the ``spark-avro`` module is loaded."""
        text = json.dumps(
            _parse_record_schema(read_definition(spark, path, "Avro schema"))
        )
        return (
            SparkAvroSchema(text) if has_jvm_class(_BUILT_IN_CLASS) else cls.parse(text)
        )

    @property
    def spark_schema(self) -> StructType:
        """The equivalent Spark schema. Fields without a single primitive type map to string columns."""
        avro_types = {
            f.name: f.kind if isinstance(f, AvroField) else "string"
            for f in self.fields
        }
        spark_types = {
            name: from_arrow_type(ARROW_TYPES[avro_type])
            for name, avro_type in avro_types.items()
        }
        spark_types |= {
            name: logical_type.column_type
            for name, logical_type in self.meanings.items()
        }
        return StructType(
            [StructField(name, dtype) for name, dtype in spark_types.items()]
        )

    @property
    def meanings(self) -> dict[str, _LogicalType]:
        """Logical type conversions for the date and timestamp fields, keyed by field name."""
        return {
            name: _LOGICAL_TYPES[kind]
            for name, kind in self.logical_types.items()
            if kind in _LOGICAL_TYPES
        }

    def can_read(self, writer: AvroSchema) -> bool:
        """Return whether this schema can read every record written with ``writer``.

        Each field must be compatible with the writer's field of the same name, or have a default if there is none.
        Fields with different logical types, such as millisecond and microsecond timestamps, are incompatible.
        """
        if any(
            writer.logical_types.get(name, kind) != kind
            for name, kind in self.logical_types.items()
        ):
            return False
        writer_fields = {f.name: f for f in writer.fields}
        return all(
            (
                _is_compatible(writer_fields[f.name], f)
                if f.name in writer_fields
                else f.name in self.defaults
            )
            for f in self.fields
        )


def load_reader_schema(registry_df: DataFrame, version: int) -> AvroSchema:
    """Load a schema version from a registry table with ``schema_version`` and ``avro_schema`` columns."""
    row = registry_df.where(F.col("schema_version") == version).first()
    if row is None:
        raise ValueError(f"schema version {version} is not registered")
    return AvroSchema.parse(row.avro_schema)


def load_writer_schemas(
    registry_df: DataFrame, messages_df: DataFrame
) -> dict[int, AvroSchema | None]:
    """Load the registered schemas referenced by the messages. Non-flat schemas are unreadable and map to None."""
    versions_df = messages_df.select(
        _parse_header_version().alias("schema_version")
    ).distinct()
    writers = {}
    for row in registry_df.join(versions_df, "schema_version", "left_semi").collect():
        try:
            writers[row.schema_version] = AvroSchema.parse(
                row.avro_schema, as_writer=True
            )
        except ValueError as error:
            logger.warning(
                "schema version %d cannot be read: %s", row.schema_version, error
            )
            writers[row.schema_version] = None
    return writers


def encode_avro(schema: AvroSchema | SparkAvroSchema) -> Column:
    """Encode the columns named in ``schema`` as a headerless Avro record."""
    values = {f.name: field(f.name).cast(f.dataType) for f in schema.spark_schema}
    if has_jvm_class(_BUILT_IN_CLASS):
        return built_in.to_avro(
            F.struct(*(value.alias(name) for name, value in values.items())),
            schema.text,
        )
    values |= {
        name: logical_type.to_number(values[name])
        for name, logical_type in schema.meanings.items()
    }
    fields = schema.fields

    @F.arrow_udf("binary")
    def to_avro(*columns: pa.Array) -> pa.Array:
        return encode(columns, fields)

    return to_avro(*values.values())


def encode_versioned_avro(schema: AvroSchema, version: int) -> Column:
    """Encode with :func:`encode_avro` and prepend the version header that :func:`decode_versioned_avro` expects."""
    return F.concat(F.lit(b"\0" + version.to_bytes(4, "big")), encode_avro(schema))


def decode_avro(payload: Column, schema: AvroSchema | SparkAvroSchema) -> Column:
    """Decode a headerless record into a struct, or null if it is malformed. Trailing bytes are ignored."""
    if has_jvm_class(_BUILT_IN_CLASS):
        # Spark returns a row of nulls for a malformed payload. A wrapper, which adds no bytes, yields a null struct.
        wrapper = {
            "type": "record",
            "name": "_Frame",
            "fields": [{"name": "record", "type": json.loads(schema.text)}],
        }
        return built_in.from_avro(payload, json.dumps(wrapper), {"mode": "PERMISSIVE"})[
            "record"
        ]
    return _resolve_record(F.lit(0), payload, {0: schema}, schema)


def decode_versioned_avro(
    messages_df: DataFrame,
    writers: Mapping[int, AvroSchema | None],
    reader: AvroSchema,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode records with mixed schema versions into one reader schema, in a single pass.

    Each payload is a zero magic byte, a 4-byte big-endian ``writer_version`` and a record. Fields are matched by
    name. ``status`` is ``ok``, ``corrupt``, ``unknown_schema`` or ``incompatible``; fields are null unless it is ``ok``.
    """
    compatible = {
        version: writer
        for version, writer in writers.items()
        if writer and reader.can_read(writer)
    }
    version = F.col("writer_version")
    record = _resolve_record(
        F.coalesce(version, F.lit(-1)),
        F.expr("substring(msg_value, 6)"),
        compatible,
        reader,
    )
    status = first_matching_label(
        {
            "ok": F.isnotnull("_record"),
            "corrupt": version.isNull() | version.isin(list(compatible)),
            "incompatible": version.isin(list(writers)),
        },
        otherwise="unknown_schema",
    )
    decoded_df = with_column_once(
        messages_df.withColumn("writer_version", _parse_header_version()),
        "_record",
        record,
    )
    return decoded_df.select(
        *keep, "writer_version", status.alias("status"), "_record.*"
    )


def _parse_header_version() -> Column:
    return F.expr("""
        CASE WHEN length(msg_value) >= 5 AND substring(msg_value, 1, 1) = X'00'
             THEN bigint(conv(hex(substring(msg_value, 2, 4)), 16, 10)) END""")


def _resolve_record(
    version: Column, body: Column, writers: Mapping[int, AvroSchema], reader: AvroSchema
) -> Column:
    """Decode each body with its writer schema into a struct of the reader's fields, or null on failure."""
    fields_by_version = {
        writer_version: writer.fields for writer_version, writer in writers.items()
    }
    reader_fields = [pa.field(f.name, ARROW_TYPES[f.kind]) for f in reader.fields]
    defaults = dict(reader.defaults)

    def decode_and_resolve(
        bodies: pa.Array, writer_fields: Sequence[AvroField]
    ) -> pa.Array:
        decoded, is_valid = decode(bodies, writer_fields)
        columns = [
            (
                decoded[f.name].cast(f.type, safe=False)
                if f.name in decoded
                else pa.repeat(pa.scalar(defaults[f.name], f.type), len(bodies))
            )
            for f in reader_fields
        ]
        return pa.StructArray.from_arrays(
            columns, fields=reader_fields, mask=pa.array(~is_valid)
        )

    @F.arrow_udf(from_arrow_type(pa.struct(reader_fields)))
    def from_avro(versions: pa.Array, bodies: pa.Array) -> pa.Array:
        row_versions = versions.to_numpy()
        chunks = [pa.nulls(1, pa.struct(reader_fields))]
        take_indices = np.zeros(len(row_versions), np.int64)
        for writer_version in fields_by_version.keys() & set(
            np.unique(row_versions).tolist()
        ):
            rows = np.flatnonzero(row_versions == writer_version)
            take_indices[rows] = sum(map(len, chunks)) + np.arange(len(rows))
            chunks.append(
                decode_and_resolve(bodies.take(rows), fields_by_version[writer_version])
            )
        return pa.concat_arrays(chunks).take(take_indices)

    def convert_datetimes(record: Column) -> Column:
        for name, logical_type in reader.meanings.items():
            record = record.withField(name, logical_type.from_number(record[name]))
        return record

    return (
        bind_once(from_avro(version, body), convert_datetimes)
        if reader.meanings
        else from_avro(version, body)
    )


def _parse_record_schema(text: str | bytes) -> dict:
    record = json.loads(text)
    if not isinstance(record, dict) or record.get("type") != "record":
        raise ValueError("an Avro message schema must be a record")
    return record


def _get_logical_type(type_def: object) -> str | None:
    """Return the field's logical type, if any, provided it has exactly one non-null branch."""
    branches = (
        [branch for branch in type_def if branch != "null"]
        if isinstance(type_def, list)
        else [type_def]
    )
    return (
        branches[0].get("logicalType")
        if len(branches) == 1 and isinstance(branches[0], dict)
        else None
    )


def _parse_field(
    name: str, type_def: object, named_types: dict[str, str | int], allow_skip: bool
) -> AvroField | SkippedField:
    """Parse a field definition. ``named_types`` tracks the encoding of each enum and fixed type declared so far."""
    branches = type_def if isinstance(type_def, list) else [type_def]
    branch_types = []
    for branch in branches:
        avro_type = branch["type"] if isinstance(branch, dict) else branch
        if avro_type in ("enum", "fixed"):
            avro_type = branch["name"]
            named_types[avro_type.rpartition(".")[2]] = branch.get("size", "int")
        branch_types.append(str(avro_type).rpartition(".")[2])
    value_types = [avro_type for avro_type in branch_types if avro_type != "null"]
    if (
        len(value_types) == 1
        and value_types[0] in ARROW_TYPES
        and (len(branch_types) == 2) == isinstance(type_def, list)
    ):
        return AvroField(
            name,
            value_types[0],
            branch_types.index("null") if "null" in branch_types else None,
        )
    encodings = {
        "null": 0,
        **{avro_type: avro_type for avro_type in ARROW_TYPES},
        **named_types,
    }
    if not allow_skip or not encodings.keys() >= set(branch_types):
        raise ValueError(
            f"field {name} is not a primitive Avro type or its union with null: {type_def}"
        )
    return SkippedField(
        name,
        tuple(encodings[avro_type] for avro_type in branch_types),
        isinstance(type_def, list),
    )


def _is_compatible(
    writer_field: AvroField | SkippedField, reader_field: AvroField
) -> bool:
    if (
        isinstance(writer_field, SkippedField)
        or writer_field.null_branch is not None
        and reader_field.null_branch is None
    ):
        return False
    if (
        writer_field.kind in _TYPE_PROMOTION_ORDER
        and reader_field.kind in _TYPE_PROMOTION_ORDER
    ):
        return _TYPE_PROMOTION_ORDER.index(
            writer_field.kind
        ) <= _TYPE_PROMOTION_ORDER.index(reader_field.kind)
    return writer_field.kind == reader_field.kind
