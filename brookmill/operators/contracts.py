"""Validate JSON records against a data contract of required fields and types."""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType, VariantType

from brookmill.functions.json import is_whole_number, get_json_type, parse_object
from brookmill.functions.labels import first_matching_label
from brookmill.functions.names import field
from brookmill.operators.payloads import with_json
from brookmill.plans.stages import with_column_once

JSON_TYPES = ("null", "boolean", "integer", "number", "string", "array", "object")


@dataclass(frozen=True)
class Contract:
    """A data contract defining the required fields and the allowed JSON types of each top-level field.

    Additional fields are allowed. As in JSON Schema, an ``integer`` is any number with no fractional part.
    """

    types: Mapping[str, Sequence[str]]
    required: Sequence[str] = ()

    def __post_init__(self) -> None:
        unknown_types = {
            json_type for allowed in self.types.values() for json_type in allowed
        } - set(JSON_TYPES)
        if unknown_types:
            raise ValueError(f"not JSON types: {sorted(unknown_types)}")

    @classmethod
    def from_json_schema(cls, schema: Mapping) -> Contract:
        """Build a contract from a JSON Schema's ``required`` and per-property ``type``. Other keywords are ignored."""
        declared = {
            name: rules.get("type", JSON_TYPES)
            for name, rules in schema.get("properties", {}).items()
        }
        types = {
            name: [allowed] if isinstance(allowed, str) else allowed
            for name, allowed in declared.items()
        }
        return cls(types, schema.get("required", ()))


def check_contract(df: DataFrame, payload_col: str, contract: Contract) -> DataFrame:
    """Add the first violation as ``reason``: ``not_object``, ``<field>_missing``, ``<field>_type`` or null if valid."""
    names = list(dict.fromkeys([*contract.types, *contract.required]))
    variant_fields = {name: StructField(name, VariantType()) for name in names}
    parsed = with_json(
        df, payload_col, StructType(list(variant_fields.values())), "_record"
    )
    # A field that looks missing may hold a container that VARIANT rejects, such as an object with duplicate keys.
    has_nulls = functools.reduce(
        operator.or_,
        (field("_record", name).isNull() for name in names),
        F.isnull("_record"),
    )
    string_map = parse_object(field(payload_col), MapType(StringType(), StringType()))
    violations = {"not_object": F.isnull("_record") & F.isnull("_texts")}
    for name in names:
        raw = F.try_element_at("_texts", F.lit(name))
        reparsed = parse_object(field(payload_col), StructType([variant_fields[name]]))[
            name
        ]
        value = F.coalesce(
            field("_record", name), F.when(F.map_contains_key("_texts", name), reparsed)
        )
        if name in contract.required:
            violations[f"{name}_missing"] = value.isNull() & raw.isNull()
        if name in contract.types:
            json_type = F.coalesce(
                get_json_type(value),
                F.when(raw.startswith("["), "array").when(raw.isNotNull(), "object"),
            )
            is_allowed = json_type.isin(*contract.types[name])
            violations[f"{name}_type"] = ~(
                is_whole_number(value) | is_allowed
                if "integer" in contract.types[name]
                else is_allowed
            )
    with_fallback = with_column_once(parsed, "_texts", F.when(has_nulls, string_map))
    return with_fallback.withColumn("reason", first_matching_label(violations)).drop(
        "_record", "_texts"
    )
