"""Query entry points that run the user jobs on the ``user_messages`` and ``user_schemas`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brookmill.functions.text import lower_hex
from brookmill.jobs.users import records
from brookmill.jobs.users.table import evolve_table
from brookmill.operators.evolution import detect_schema_drift
from brookmill.operators.reshape import cast_to_schema
from brookmill.plans.sizes import repartition_if_few_files
from brookmill.sinks.catalog import scratch_database
from brookmill.sources.dataset import get_captured_topic, load_table
from brookmill.sources.topics import MESSAGE_ID_COLUMNS, FolderTopic
from brookmill.storage import scratch_path

USERS_SCHEMA = "id bigint, schema_version bigint, name string, age string, email string, country string, full_name string"


def user_avro_old_reads_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Avro records of all versions with reader schema version 1."""
    registry = load_table(spark, data_dir, "user_schemas")
    return records.read_avro_as(
        _messages(spark, data_dir, "user_avro"), registry, reader_version=1
    )


def user_avro_new_reads_old(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Avro records of all versions with reader schema version 2, which adds an optional email."""
    registry = load_table(spark, data_dir, "user_schemas")
    return records.read_avro_as(
        _messages(spark, data_dir, "user_avro"), registry, reader_version=2
    )


def user_avro_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish all compatible Avro records as schema version 2 and return the hex-encoded payloads."""
    work_dir = scratch_path(spark, "avro-migration")
    registry = load_table(spark, data_dir, "user_schemas")
    target = FolderTopic(f"{work_dir}/out", "user_avro_v2")
    records.migrate_avro(
        _messages(spark, data_dir, "user_avro"),
        registry,
        2,
        target,
        f"{work_dir}/ledger",
    )
    return target.read(spark).select(lower_hex("msg_value").alias("value_hex"))


def user_json_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform JSON records of all versions to one reader schema, applying defaults for missing fields."""
    return records.conform_json(_messages(spark, data_dir, "user_json"))


def user_contract_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate JSON records against the data contract and return each record's result and failure reason."""
    output_path = scratch_path(spark, "user-contract")
    records.split_by_contract(_messages(spark, data_dir, "user_json"), output_path)
    validated = spark.read.schema(records.VALIDATED_SCHEMA).parquet(output_path)
    return validated.selectExpr(
        *MESSAGE_ID_COLUMNS, "outcome = 'valid' AS is_valid", "reason"
    )


def user_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added fields, removed fields and type changes for each version of the JSON records."""
    return detect_schema_drift(
        _messages(spark, data_dir, "user_json"), "msg_value", records.VERSION_FIELD
    )


def user_table_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert JSON records into a catalog table in version order, evolving its schema, and return the table."""
    database, location = scratch_database(spark)
    table = f"{database}.users"
    registry = load_table(spark, data_dir, "user_schemas")
    evolve_table(
        _messages(spark, data_dir, "user_json"),
        registry,
        table,
        scratch_path(spark, "rejects"),
        location,
    )
    return cast_to_schema(
        spark.table(table) if spark.catalog.tableExists(table) else spark.range(0),
        USERS_SCHEMA,
    )


def _messages(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return repartition_if_few_files(
        get_captured_topic(data_dir, "user_messages", topic).read(spark)
    )
