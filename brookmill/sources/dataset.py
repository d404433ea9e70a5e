"""Input tables for the built-in queries, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brookmill.plans.sizes import repartition_if_few_files
from brookmill.sources.topics import ENVELOPE_SCHEMA, FolderTopic

MESSAGE_TABLES = (
    "telemetry_messages",
    "viewing_messages",
    "sensor_messages",
    "person_messages",
    "user_messages",
)

SCHEMAS = {
    **dict.fromkeys(MESSAGE_TABLES, ENVELOPE_SCHEMA),
    "landing_lines": "file_path string, line_no bigint, folder string, line_text string",
    "record_updates": "record_id string, creation_date string, last_update_time string, note string, batch_no int",
    "record_changes": """
        change_id bigint, record_id string, creation_date string, last_update_time string, note string,
        is_deleted boolean, batch_no int""",
    "employees": """
        employee_id bigint, full_name string, job_role string, home_project string,
        address struct<city: string, country: string>, salary int""",
    "employee_commits": """
        commit_id bigint, employee_id bigint, project string, committed_at timestamp,
        lines_changed int, commit_message string""",
    "purchases": """
        purchase_id bigint, customer_id bigint, region_name string, purchase_date date,
        purchase_amount decimal(12,2), loaded_at timestamp""",
    "signal_catalog": "signal_name string, data_type string, unit_name string, min_allowed double, max_allowed double",
    "user_schemas": "schema_version bigint, avro_schema string",
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def load_for_parsing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with :func:`load_table`, repartitioning it if needed to parallelize per-row text parsing."""
    return repartition_if_few_files(load_table(spark, data_dir, table))


def get_captured_topic(
    data_dir: str, table: str, topic_name: str | None = None
) -> FolderTopic:
    """Return a message table as a topic to replay or stream, optionally filtered to ``topic_name``."""
    return FolderTopic(table_path(data_dir, table), topic_name)
