"""Schema evolution for JSON records: reader schemas, field profiling and drift detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.functions.json import is_integer_literal, get_json_type
from brookmill.functions.labels import first_matching_label
from brookmill.functions.names import Schema, to_data_type, field
from brookmill.operators.joins import balanced_join
from brookmill.operators.ordered import OrderedGroups
from brookmill.operators.payloads import parse_json, with_json
from brookmill.plans.stages import materialize

CORRUPT_RECORD = "_corrupt_record"

_VARIANT_MAP_TYPE = "map<string, variant>"


def conform_to_schema(
    df: DataFrame,
    payload_col: str,
    schema: Schema,
    defaults: Mapping[str, object],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse payloads with a single reader schema, dropping those that are not JSON objects.

    Unknown fields are ignored. Missing fields take their default, or null if there is none; explicit nulls are
    preserved. ``defaulted_fields`` counts the missing fields.
    """
    reader_schema = to_data_type(schema)
    with_keys = df.withColumn(
        "_present", F.json_object_keys(field(payload_col).cast("string"))
    )
    records = parse_json(
        with_keys,
        payload_col,
        reader_schema,
        keep=[*keep, "_present"],
        drop_unreadable=True,
    )
    defaulted_cols = {
        name: F.when(F.array_contains("_present", name), field(name)).otherwise(
            F.lit(default).cast(reader_schema[name].dataType)
        )
        for name, default in defaults.items()
    }
    missing_count = F.array_size(F.array_except(F.lit(reader_schema.names), "_present"))
    return records.withColumns(
        {**defaulted_cols, "defaulted_fields": missing_count}
    ).drop("_present")


def profile_fields(df: DataFrame, payload_col: str) -> DataFrame:
    """Infer a schema from all payloads and return it as ``field_name, field_type, filled_count``.

    Mixed-type and all-null fields are inferred as strings. Payloads that are not JSON objects are counted under
    ``_corrupt_record``.
    """
    corrupt_marker = F.expr(f"map('{CORRUPT_RECORD}', CAST('' AS variant))")
    entries = with_json(df, payload_col, _VARIANT_MAP_TYPE).select(
        F.explode(F.coalesce("record", corrupt_marker))
    )
    value = F.col("value")
    json_type = F.when(is_integer_literal(value), "integer").otherwise(
        get_json_type(value)
    )
    type_counts = entries.groupBy(
        F.col("key").alias("field_name"), json_type.alias("kind")
    ).count()
    fields = type_counts.groupBy("field_name").agg(
        F.expr(
            "array_join(sort_array(collect_set(nullif(kind, 'null'))), ' ') AS kinds"
        ),
        F.expr("sum(if(kind = 'null', 0, count)) AS filled_count"),
    )
    field_type = """
        CASE kinds WHEN 'integer' THEN 'bigint' WHEN 'number' THEN 'double' WHEN 'integer number' THEN 'double'
                   WHEN 'boolean' THEN 'boolean' WHEN 'object' THEN 'struct' WHEN 'array' THEN 'array'
                   ELSE 'string' END AS field_type"""
    return fields.selectExpr("field_name", field_type, "filled_count")


def detect_schema_drift(
    df: DataFrame, payload_col: str, version_field: str
) -> DataFrame:
    """Compare the fields observed in each schema version with those of the previous version.

    Returns one row per ``schema_version`` and ``field_name``, with the field's most frequent ``field_kind``, its
    ``present_count`` and a ``change_kind``: initial, added, removed, retyped or same. ``is_breaking`` is true for
    removed or retyped fields, and for added fields present in every record, since older writers do not send them.
    """
    profile = materialize(
        _profile_fields_by_version(df, payload_col, version_field), "field-census"
    )
    is_version = F.col("field_name") == version_field
    record_counts = profile.filter(is_version).selectExpr(
        "schema_version", "present_count AS record_count"
    )
    versions = OrderedGroups(record_counts, [], ["schema_version"]).with_neighbours(
        lambda window: {
            "earlier_version": F.lag("schema_version").over(window),
            "later_version": F.lead("schema_version").over(window),
        },
        before=1,
        after=1,
    )
    versions = materialize(versions, "versions")
    fields = profile.filter(~is_version)
    previous_fields = (
        balanced_join(fields, versions, ["schema_version"])
        .filter("later_version IS NOT NULL")
        .selectExpr(
            "later_version AS schema_version",
            "field_name",
            "field_kind AS earlier_kind",
        )
    )
    joined = fields.join(previous_fields, ["schema_version", "field_name"], "full")
    compared = balanced_join(joined, versions, ["schema_version"], keys_like=fields)
    change_kind = first_matching_label(
        {
            "initial": F.isnull("earlier_version"),
            "added": F.isnull("earlier_kind"),
            "removed": F.isnull("field_kind"),
            "retyped": F.expr("field_kind != earlier_kind"),
        },
        otherwise="same",
    )
    return compared.withColumn("change_kind", change_kind).selectExpr(
        "schema_version",
        "field_name",
        "field_kind",
        "coalesce(present_count, 0) AS present_count",
        "change_kind",
        """change_kind IN ('removed', 'retyped')
           OR (change_kind = 'added' AND present_count = record_count) AS is_breaking""",
    )


def _profile_fields_by_version(
    df: DataFrame, payload_col: str, version_field: str
) -> DataFrame:
    """Return the record count and most frequent non-null JSON type for each version and field."""
    raw_version = F.try_element_at("record", F.lit(version_field))
    version = F.when(is_integer_literal(raw_version), raw_version.try_cast("long"))
    type_counts = (
        with_json(df, payload_col, _VARIANT_MAP_TYPE)
        .withColumn("schema_version", version)
        .filter("schema_version IS NOT NULL")
        .select("schema_version", F.explode("record").alias("field_name", "value"))
        .groupBy(
            "schema_version", "field_name", get_json_type(F.col("value")).alias("kind")
        )
        .count()
    )
    return type_counts.groupBy("schema_version", "field_name").agg(
        F.expr("min_by(kind, struct(kind = 'null', -count, kind)) AS field_kind"),
        F.sum("count").alias("present_count"),
    )
