"""Non-vectorized reference codecs for Avro and Protobuf, written from the specifications to verify the library."""

from __future__ import annotations

import io
import json
import struct
from collections.abc import Mapping, Sequence

PERSON = {
    "id": "int",
    "firstname": "string",
    "middlename": "string",
    "lastname": "string",
    "dob_year": "int",
    "dob_month": "int",
    "gender": "string",
    "salary": "int",
}
PERSON_AVRO = [(name, [field_type, "null"]) for name, field_type in PERSON.items()]
PERSON_PROTOBUF = {**PERSON, "salary": "double"}

Fields = Sequence[tuple[str, str | list[str]]]

_STRUCT_FORMATS = {"boolean": "?", "float": "<f", "double": "<d"}
_WIRE_TYPES = {"int": 0, "double": 1, "string": 2}


def avro_schema(fields: Fields) -> str:
    """Return an Avro record schema as JSON. Unions whose first branch is null default to null."""
    field_schemas = [
        {
            "name": name,
            "type": field_type,
            **({"default": None} if field_type[0] == "null" else {}),
        }
        for name, field_type in fields
    ]
    return json.dumps({"type": "record", "name": "Test", "fields": field_schemas})


def encode_avro_record(fields: Fields, record: Mapping) -> bytes:
    return b"".join(
        _encode_avro_value(field_type, record[name]) for name, field_type in fields
    )


def decode_avro_record(fields: Fields, payload: bytes) -> dict | None:
    stream = io.BytesIO(payload)
    try:
        return {
            name: _read_avro_value(field_type, stream) for name, field_type in fields
        }
    except ValueError:
        return None


def protobuf_person(record: Mapping) -> bytes:
    payload = b""
    for field_number, (name, field_type) in enumerate(PERSON_PROTOBUF.items(), 1):
        if value := record[name]:
            payload += _encode_varint(field_number << 3 | _WIRE_TYPES[field_type])
            if field_type == "string":
                payload += _encode_varint(len(value.encode())) + value.encode()
            else:
                payload += (
                    _encode_varint(value % 2**64)
                    if field_type == "int"
                    else struct.pack("<d", value)
                )
    return payload


def read_protobuf_person(payload: bytes) -> dict | None:
    record = {
        name: {"int": 0, "double": 0.0, "string": ""}[field_type]
        for name, field_type in PERSON_PROTOBUF.items()
    }
    names_by_tag = {
        field_number << 3 | _WIRE_TYPES[field_type]: name
        for field_number, (name, field_type) in enumerate(PERSON_PROTOBUF.items(), 1)
    }
    stream = io.BytesIO(payload)
    try:
        while stream.tell() < len(payload):
            tag = _read_varint(stream)
            if tag < 8 or tag & 7 not in (0, 1, 2, 5):
                return None
            if tag & 7 == 0:
                value = (_read_varint(stream) + 2**31) % 2**32 - 2**31
            elif tag & 7 == 1:
                (value,) = struct.unpack("<d", _read_exact(stream, 8))
            else:
                value = _read_exact(stream, 4 if tag & 7 == 5 else _read_varint(stream))
            if tag in names_by_tag:
                record[names_by_tag[tag]] = (
                    value.decode() if isinstance(value, bytes) else value
                )
    except ValueError:
        return None
    return record


def _encode_avro_value(field_type: str | list[str], value: object) -> bytes:
    if isinstance(field_type, list):
        branch = (
            field_type.index("null") if value is None else 1 - field_type.index("null")
        )
        return _encode_avro_value("int", branch) + (
            b"" if value is None else _encode_avro_value(field_type[branch], value)
        )
    if field_type in _STRUCT_FORMATS:
        return struct.pack(_STRUCT_FORMATS[field_type], value)
    if field_type in ("int", "long"):
        return _encode_varint(2 * value if value >= 0 else -2 * value - 1)
    raw = value.encode() if field_type == "string" else value
    return _encode_avro_value("long", len(raw)) + raw


def _read_avro_value(field_type: str | list[str], stream: io.BytesIO) -> object:
    if isinstance(field_type, list):
        branch = _check_range(_read_avro_value("long", stream), 0, 1)
        return (
            None
            if field_type[branch] == "null"
            else _read_avro_value(field_type[branch], stream)
        )
    if field_type == "boolean":
        return bool(_check_range(_read_exact(stream, 1)[0], 0, 1))
    if field_type in _STRUCT_FORMATS:
        return struct.unpack(
            _STRUCT_FORMATS[field_type],
            _read_exact(stream, struct.calcsize(_STRUCT_FORMATS[field_type])),
        )[0]
    if field_type in ("int", "long"):
        zigzag = _read_varint(stream)
        limit = 2**31 if field_type == "int" else 2**63
        return _check_range(
            -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2, -limit, limit - 1
        )
    raw = _read_exact(stream, _read_avro_value("long", stream))
    return raw.decode() if field_type == "string" else raw


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _read_varint(stream: io.BytesIO) -> int:
    value = 0
    for shift in range(0, 70, 7):
        byte = _read_exact(stream, 1)[0]
        value += byte % 128 << shift
        if byte < 128:
            return value
    raise ValueError("number too long")


def _read_exact(stream: io.BytesIO, num_bytes: int) -> bytes:
    return stream.read(
        _check_range(num_bytes, 0, len(stream.getvalue()) - stream.tell())
    )


def _check_range(value: int, low: int, high: int) -> int:
    if not low <= value <= high:
        raise ValueError(f"{value} is impossible here")
    return value
