"""Upsert into a single users table, handling added, dropped and reordered columns and type changes across versions."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from brookmill.formats.avro import AvroSchema
from brookmill.jobs.users.records import VERSION_FIELD
from brookmill.operators.joins import lookup_join
from brookmill.operators.latest import latest_per_key
from brookmill.operators.payloads import parse_json
from brookmill.plans.stages import Stage, cached
from brookmill.sinks.catalog import (
    create_database_for,
    declare_folder,
    default_location,
)
from brookmill.sinks.keyed import KeyedTable
from brookmill.sinks.ledger import append_new_entries, with_ledger_columns
from brookmill.sources.topics import MESSAGE_ID_COLUMNS

COLUMN_CHANGES_SCHEMA = "schema_version bigint, column_name string, change_kind string, stored_type string, sent_type string"

_ARRIVAL_ORDER = ("msg_timestamp", *MESSAGE_ID_COLUMNS)
_BUCKET_COLUMN = "id_bucket"


def evolve_table(
    messages: DataFrame,
    registry: DataFrame,
    table: str,
    rejects: str,
    database_location: str | None = None,
    buckets: int = 8,
) -> DataFrame:
    """Upsert JSON user records into a catalog table by id, one batch per schema version in ascending order.

    Each batch updates only the columns it contains. Messages without an integer id or a registered version are
    written to ``rejects``. ``buckets`` is fixed by the first batch. Safe to rerun after an interruption.

    Returns each batch's column changes (``added``, ``lacked`` or ``retyped``) relative to the table before its upsert.
    """
    spark = messages.sparkSession
    create_database_for(spark, table, database_location)
    parsed = parse_json(
        messages,
        "msg_value",
        f"id bigint, {VERSION_FIELD} bigint",
        keep=messages.columns,
    )
    registered_versions = registry.select(
        F.col("schema_version").alias(VERSION_FIELD), "schema_version"
    )
    joined = lookup_join(
        parsed,
        registered_versions,
        [VERSION_FIELD],
        "left",
        spread_by=MESSAGE_ID_COLUMNS,
    )
    accepted_version = F.expr("if(id IS NULL, NULL, schema_version)")
    staged = Stage(
        joined.withColumn("schema_version", accepted_version),
        "deliveries",
        partition_by=["schema_version"],
    )
    append_new_entries(
        with_ledger_columns(
            staged.rows.filter("schema_version IS NULL").select(messages.columns)
        ),
        rejects,
    )
    used_schemas = registry.join(
        staged.rows.select("schema_version").distinct(), "schema_version", "left_semi"
    )
    changes = []
    for version, schema_json in sorted(
        used_schemas.select("schema_version", "avro_schema").collect()
    ):
        version_messages = staged.rows.filter(F.col("schema_version") == version)
        writer_schema = AvroSchema.parse(schema_json, as_writer=True).spark_schema
        value_schema = StructType(
            [field for field in writer_schema if field.name != "id"]
        )
        records = parse_json(
            version_messages,
            "msg_value",
            value_schema,
            keep=["id", "schema_version", *_ARRIVAL_ORDER],
        )
        with cached(
            latest_per_key(records, ["id"], _ARRIVAL_ORDER).drop(*_ARRIVAL_ORDER)
        ) as batch:
            changes += [
                (version, *change) for change in upsert_batch(batch, table, buckets)
            ]
    staged.release()
    return spark.createDataFrame(changes, COLUMN_CHANGES_SCHEMA)


def upsert_batch(batch: DataFrame, table: str, buckets: int) -> list[tuple]:
    """Upsert a batch that includes ``id`` and ``schema_version``, and return its diff against the prior table schema."""
    spark = batch.sparkSession
    target = KeyedTable(
        path=default_location(spark, table),
        schema=StructType([*batch.schema, StructField(_BUCKET_COLUMN, IntegerType())]),
        partition_by=[_BUCKET_COLUMN],
        buckets=buckets,
        keys=["id"],
        order_by=["schema_version"],
    )

    def get_data_schema() -> StructType:
        return StructType(
            [
                field
                for field in target.stored_schema(spark)
                if field.name != _BUCKET_COLUMN
            ]
        )

    changes = list(_diff_schemas(get_data_schema(), batch.schema))
    target.upsert(batch)
    declare_folder(spark, table, get_data_schema(), target.path)
    return changes


def _diff_schemas(existing: StructType, incoming: StructType) -> Iterator[tuple]:
    old_types, new_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (existing, incoming)
    )
    for name in old_types | new_types:
        if old_types.get(name) != new_types.get(name):
            change_kind = (
                "added"
                if name not in old_types
                else "lacked" if name not in new_types else "retyped"
            )
            yield name, change_kind, old_types.get(name), new_types.get(name)
