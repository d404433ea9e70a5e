"""Column expressions for strict JSON parsing and validation.

``from_json`` alone accepts trailing content, cannot distinguish a malformed payload from an empty object, and
hides whether a field was missing, null or of the wrong type. These expressions distinguish those cases.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from brookmill.functions.names import field, bind_once
from brookmill.functions.text import decode_utf8

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
    "timeZone": "UTC",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_PLACEHOLDER_SCHEMA = StructType([StructField("unused", StringType())])
# Randomized so that a payload cannot spoof the frame it is wrapped in for parsing.
_SENTINEL_KEY = f"m{secrets.token_hex(8)}"
# Match a numeric object value that Spark would reformat when reading it as a string.
_FLOAT_LOOKAHEAD = r"(?=\s*(?:-?\d+[.eE]|-0))"
_NUMBER_PATTERN = (
    r"\s*(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?)(?=\s*[,}])".replace(
        r"\s", r"[ \t\r\n]"
    )
)

# Map the first three letters of a variant's Spark type name to its JSON type.
_JSON_TYPE_MAP_SQL = """map(
    'VOI', 'null', 'BOO', 'boolean', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
    'STR', 'string', 'ARR', 'array', 'OBJ', 'object')"""


def parse_object(payload: Column, schema: StructType | MapType) -> Column:
    """Parse a string or binary payload into a struct or map, or null unless it is exactly one UTF-8 JSON object.

    Missing fields and type mismatches become null without affecting other fields, or other entries in an array or map
    of records. An array or map of scalars counts as a mismatch if any element has the wrong type. Numbers read into
    string fields keep their original formatting. Valid payloads are parsed once. Only those with errors are rescanned,
    to distinguish type mismatches from syntax errors, and parsed one nesting level at a time.
    """
    text = _quote_numbers(decode_utf8(payload), schema)

    def extract_or_recover(frame: Column) -> Column:
        partial_record = (
            _parse_by_level(text, schema)
            if _has_nested_entries(schema)
            else _extract_record(frame)
        )
        return F.when(_is_valid_frame(frame), _extract_record(frame)).when(
            is_json_object(payload), partial_record
        )

    return bind_once(_parse_framed(text, schema), extract_or_recover)


def is_json_object(payload: Column) -> Column:
    """Check whether a string or binary payload is exactly one complete UTF-8 JSON object. Never returns null."""
    return F.exists(
        F.array(_parse_framed(decode_utf8(payload), _PLACEHOLDER_SCHEMA)),
        _is_valid_frame,
    )


def get_json_type(value: Column) -> Column:
    """Return a variant's JSON type (null, boolean, number, string, array or object), or SQL NULL if it is missing."""
    return F.try_element_at(
        F.expr(_JSON_TYPE_MAP_SQL), F.substring(F.schema_of_variant(value), 1, 3)
    )


def is_absent_or_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def is_integer_literal(value: Column) -> Column:
    """Check for a variant number with no decimal point or exponent. Integers over 64 bits are parsed as decimals."""
    variant_type = F.schema_of_variant(value)
    return F.coalesce(
        (variant_type == "BIGINT")
        | variant_type.rlike(r"\ADECIMAL\((?:19|[23][0-9]),0\)"),
        F.lit(False),
    )


def is_whole_number(value: Column) -> Column:
    """Check whether a variant is a whole number in any notation, such as 7, 7.0 or 7e0."""
    variant_type = F.schema_of_variant(value)
    is_whole = F.when(
        variant_type == "DOUBLE", value.try_cast("double") % 1 == 0
    ).otherwise(variant_type.rlike(r"\A(?:BIGINT|DECIMAL\([0-9]+,0\))\z"))
    return F.coalesce(is_whole, F.lit(False))


def json_number(value: Column, number_type: str | DataType) -> Column:
    """Cast a variant to ``number_type``, returning null if it is quoted, non-numeric or out of range."""
    return F.when(get_json_type(value) == "number", value.try_cast(number_type))


def row_to_json(columns: Sequence[str]) -> Column:
    """Serialize the columns in order as a compact JSON object, omitting nulls and keeping microsecond precision."""
    return F.to_json(F.struct(*map(field, columns)), _WRITE_OPTIONS)


def _parse_framed(text: Column, schema: DataType) -> Column:
    """Parse a payload as the first value of a wrapper map whose second key is a sentinel.

    The sentinel is the second key only if the payload is complete and has no trailing content, so one pass both parses
    and validates it. Returns a struct of the map and the corrupt record column ``faulty``, set on syntax or type errors.
    """
    frame_schema = (
        StructType()
        .add(_SENTINEL_KEY, MapType(StringType(), schema))
        .add("faulty", "string")
    )
    framed_json = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":{{"record":'),
        text,
        F.lit(f',"{_SENTINEL_KEY}":null}}}}'),
    )
    return F.from_json(framed_json, frame_schema, _READ_OPTIONS)


def _extract_record(frame: Column) -> Column:
    return F.get(F.map_values(frame[_SENTINEL_KEY]), 0)


def _is_valid_frame(frame: Column) -> Column:
    has_sentinel = F.get(F.map_keys(frame[_SENTINEL_KEY]), 1).eqNullSafe(_SENTINEL_KEY)
    return frame["faulty"].isNull() & _extract_record(frame).isNotNull() & has_sentinel


def _is_container(dtype: DataType) -> bool:
    return isinstance(dtype, (StructType, MapType, ArrayType))


def _iter_nested_types(
    dtype: DataType,
) -> Iterator[tuple[DataType, str | None, DataType]]:
    """Recursively yield ``(parent type, field name or None, child type)`` for every type nested in ``dtype``."""
    if isinstance(dtype, StructType):
        children = [(f.name, f.dataType) for f in dtype]
    elif isinstance(dtype, MapType):
        children = [(None, dtype.valueType)]
    else:
        children = [(None, dtype.elementType)] if isinstance(dtype, ArrayType) else []
    for name, child_type in children:
        yield dtype, name, child_type
        yield from _iter_nested_types(child_type)


def _has_nested_entries(dtype: DataType) -> bool:
    """Check for an array or map of complex types, where one type mismatch would make Spark drop every entry."""
    return any(
        name is None and _is_container(child_type)
        for _, name, child_type in _iter_nested_types(dtype)
    )


def _to_shallow_type(dtype: DataType) -> DataType:
    """Return a type that reads nested entries, or the struct fields containing them, as raw JSON strings."""
    if isinstance(dtype, StructType):
        field_types = (
            StringType() if _has_nested_entries(f.dataType) else f.dataType
            for f in dtype
        )
        return StructType(list(map(StructField, dtype.names, field_types)))
    return (
        MapType(StringType(), StringType())
        if isinstance(dtype, MapType)
        else ArrayType(StringType())
    )


def _parse_by_level(text: Column, dtype: DataType) -> Column:
    """Parse valid JSON one level at a time, so a type mismatch in one nested entry does not affect the others."""
    if not _has_nested_entries(dtype):
        return _extract_record(_parse_framed(text, dtype))
    top_level = _extract_record(_parse_framed(text, _to_shallow_type(dtype)))
    if isinstance(dtype, MapType):
        entries = F.map_entries(top_level)
        return bind_once(
            entries,
            lambda items: _build_map(
                items, lambda value: _parse_by_level(value, dtype.valueType)
            ),
        )
    if isinstance(dtype, ArrayType):
        return F.transform(
            top_level, lambda value: _parse_by_level(value, dtype.elementType)
        )

    def parse_nested_fields(record: Column) -> Column:
        values = (
            (
                _parse_by_level(record[f.name], f.dataType)
                if _has_nested_entries(f.dataType)
                else record[f.name]
            )
            for f in dtype
        )
        return F.when(
            record.isNotNull(),
            F.struct(*(value.alias(name) for value, name in zip(values, dtype.names))),
        )

    return bind_once(top_level, parse_nested_fields)


def _build_map(entries: Column, convert: Callable[[Column], Column]) -> Column:
    """Build a map with ``convert`` applied to each value, keeping the first occurrence of a duplicate key."""
    deduplicated = F.filter(
        entries,
        lambda entry, index: F.array_position(entries["key"], entry["key"])
        == index + 1,
    )
    return F.map_from_entries(
        F.transform(
            deduplicated, lambda entry: F.struct(entry["key"], convert(entry["value"]))
        )
    )


def _quote_numbers(text: Column, schema: DataType) -> Column:
    """Quote numbers in string fields that Spark would otherwise reformat, such as 1.50 or 1e3."""
    nested_types = list(_iter_nested_types(schema))
    string_fields = {
        name for _, name, dtype in nested_types if name and dtype == StringType()
    }
    non_string_fields = {
        name for _, name, dtype in nested_types if name and dtype != StringType()
    }
    has_string_map = any(
        isinstance(parent, MapType) and dtype == StringType()
        for parent, _, dtype in nested_types
    )
    has_variant_or_numeric_map = any(
        dtype == VariantType()
        or isinstance(parent, MapType)
        and isinstance(dtype, NumericType)
        for parent, _, dtype in nested_types
    )

    def build_key_pattern(names: set[str]) -> str:
        return f'"(?:{"|".join(map(re.escape, sorted(names)))})"\\s{{0,9}}:'

    if has_string_map and not has_variant_or_numeric_map:
        # The quote before the colon must close a key, so exclude the characters that can precede an opening quote.
        key_lookbehind = (
            rf'(?<=[^\s{{\[,:\\]"\s{{0,9}}:)(?<!{build_key_pattern(non_string_fields)})'
        )
    elif string_fields - non_string_fields:
        key_lookbehind = f"(?<={build_key_pattern(string_fields - non_string_fields)})"
    else:
        return text
    return F.regexp_replace(
        text, f":{_FLOAT_LOOKAHEAD}{key_lookbehind}{_NUMBER_PATTERN}", ':"$1"'
    )
