"""Databases and tables in the session's catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brookmill.functions.names import Schema, to_data_type, quote
from brookmill.operators.skew import Salts
from brookmill.session import scoped_settings
from brookmill.sinks.files import DEFAULT_FILE_BYTES, file_size_settings, write_files
from brookmill.storage import Location, scratch_path

_PARTITIONS_PER_STATEMENT = 500


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} {_location_clause(location)}"
    )


def create_database_for(
    spark: SparkSession, table: str, location: str | None = None
) -> None:
    """Create the database of a qualified table name if it does not exist."""
    database = table.rpartition(".")[0]
    if database:
        create_database(spark, database, location)


def scratch_database(spark: SparkSession) -> tuple[str, str]:
    """Return a unique database name and a location for it in the shared scratch directory."""
    location = scratch_path(spark, "database")
    return "brookmill_" + location.rpartition(".")[2], location


def default_location(spark: SparkSession, table: str) -> str:
    """Return the table's default path: a directory named after the table under its database location."""
    database, _, name = table.rpartition(".")
    uri = spark.catalog.getDatabase(
        quote_identifier(database or spark.catalog.currentDatabase())
    ).locationUri
    return f"{unquote(uri).rstrip('/')}/{name.lower()}"


def create_table_statement(
    name: str,
    schema: Schema,
    partition_by: Sequence[str] = (),
    location: str | None = None,
    table_format: str = "parquet",
    properties: Mapping[str, object] | None = None,
) -> str:
    """Build ``CREATE TABLE IF NOT EXISTS`` DDL. ``partition_by`` takes column names or transforms like ``days(at)``."""
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {quote_identifier(name)} ({to_data_type(schema).toNullable().toDDL()})"
    ]
    clauses.append(f"USING {table_format}")
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(partition_by)})")
    if location:
        clauses.append(_location_clause(location))
    if properties:
        pairs = (
            f"{_sql_literal(key)} = {_sql_literal(str(value))}"
            for key, value in properties.items()
        )
        clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
    return " ".join(clauses)


def create_table(
    spark: SparkSession,
    name: str,
    schema: Schema,
    partition_by: Sequence[str] = (),
    location: str | None = None,
) -> str:
    """Create a Parquet table if it does not exist, and return its location.

    The table is external and picks up any existing data at its location, so a job can be restarted in a session
    whose catalog no longer contains the table.
    """
    if not spark.catalog.tableExists(quote_identifier(name)):
        table_dir = Location(spark, location or default_location(spark, name))
        has_partitions = (
            partition_by and table_dir.exists() and not table_dir.is_stream_output()
        )
        table_dir.make_folder()
        spark.sql(
            create_table_statement(
                name, schema, [quote(column) for column in partition_by], table_dir.path
            )
        )
        if has_partitions:
            register_partitions(spark, name)
        return table_dir.path
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_identifier(name)}").collect()
    return [row.data_type for row in details if row.col_name == "Location"][-1]


def declare_folder(
    spark: SparkSession, name: str, schema: Schema, location: str
) -> None:
    """Register all Parquet files under ``location``, recursively, as the external table ``name`` with ``schema``.

    Spark cannot alter a column's type, so a table with a different schema is recreated. Data files are unaffected.
    """
    table = quote_identifier(name)
    table_schema = to_data_type(schema).toNullable()
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        if spark.table(table).schema.simpleString() != table_schema.simpleString():
            spark.sql(f"DROP TABLE {table}")
    source_clause = (
        f"USING parquet OPTIONS (recursiveFileLookup true) {_location_clause(location)}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({table_schema.toDDL()}) {source_clause}"
    )
    spark.catalog.refreshTable(table)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Return a DataFrame describing a table's columns, data types and partitioning."""
    return spark.sql(f"DESCRIBE TABLE {quote_identifier(name)}")


def register_partitions(
    spark: SparkSession,
    table: str,
    partitions: Sequence[Mapping[str, str | None]] | None = None,
) -> None:
    """Register written partitions in the catalog so that they can be queried by table name.

    If ``partitions`` is omitted, the entire table directory is scanned and the catalog is synced with it.
    """
    if partitions is None:
        spark.sql(f"REPAIR TABLE {quote_identifier(table)} SYNC PARTITIONS")
    specs = [
        ", ".join(f"{quote(key)} = {_sql_literal(value)}" for key, value in p.items())
        for p in partitions or ()
    ]
    for start in range(0, len(specs), _PARTITIONS_PER_STATEMENT):
        clauses = " ".join(
            f"PARTITION ({spec})"
            for spec in specs[start : start + _PARTITIONS_PER_STATEMENT]
        )
        spark.sql(f"ALTER TABLE {quote_identifier(table)} ADD IF NOT EXISTS {clauses}")
    spark.catalog.refreshTable(quote_identifier(table))


def write_partitioned_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str],
    target_bytes: int = DEFAULT_FILE_BYTES,
) -> None:
    """Overwrite a partitioned Parquet table, creating it if it does not exist."""
    spark = df.sparkSession
    location = create_table(spark, table, df.schema, partition_by)
    write_files(df, location, partition_by, mode="overwrite", target_bytes=target_bytes)
    register_partitions(spark, table)


def write_bucketed(
    df: DataFrame,
    table: str,
    keys: Sequence[str],
    buckets: int,
    target_bytes: int = DEFAULT_FILE_BYTES,
) -> None:
    """Overwrite a table, bucketing and sorting it by ``keys`` so that joins on those keys avoid a shuffle.

    Rows are rebalanced by bucket first, so a small bucket is written as a single file. Hot keys and large buckets
    are written by multiple tasks.
    """
    table_dir = Location(df.sparkSession, default_location(df.sparkSession, table))
    table_dir.require_replaceable()
    salted_df = (
        Salts(df, keys).spread(df).withColumn("_bucket", F.pmod(F.hash(*keys), buckets))
    )
    rebalanced_df = salted_df.hint("rebalance", "_bucket", "_salt").drop(
        "_bucket", "_salt"
    )
    writer = (
        rebalanced_df.write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
    )
    with scoped_settings(
        df.sparkSession, file_size_settings(target_bytes, partitioned=True)
    ):
        writer.saveAsTable(
            quote_identifier(table), mode="overwrite", path=table_dir.path
        )


def quote_identifier(name: str) -> str:
    """Quote each part of a dot-separated catalog identifier."""
    return ".".join(map(quote, name.split(".")))


def _location_clause(location: str | None) -> str:
    return f"LOCATION {_sql_literal(location)}" if location else ""


def _sql_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
