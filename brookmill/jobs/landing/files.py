"""Jobs that ingest text files from a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brookmill.operators.evolution import profile_fields
from brookmill.operators.payloads import parse_json, to_messages
from brookmill.operators.reshape import with_processing_time
from brookmill.operators.words import count_words, most_frequent_words, rank_words
from brookmill.plans.stages import materialize
from brookmill.sinks.files import write_repartitioned
from brookmill.sources.text_files import (
    schema_from_profile,
    read_delimited,
    stream_csv,
    stream_json_lines,
    drop_blank_lines,
)
from brookmill.sources.topics import Topic
from brookmill.streaming.control import configure_writer
from brookmill.streaming.outputs import PREVIEW_ROWS, preview

# Schemas for the people CSV files and the tab-separated staff files.
PEOPLE_SCHEMA = "name string, age string"
STAFF_SCHEMA = """
    id int, firstname string, middlename string, lastname string, dob_year int, dob_month int,
    gender string, salary int"""
# Schema for ZIP code records. Field names match the spelling in the source files.
ZIPCODES_SCHEMA = """
    RecordNumber int, Zipcode int, ZipCodeType string, City string, State string, LocationType string,
    Lat decimal(10,6), Long decimal(10,6), Xaxis decimal(10,6), Yaxis decimal(10,6), Zaxis decimal(10,6),
    WorldRegion string, Country string, LocationText string, Location string, Decommisioned boolean"""


def start_csv_to_topic(
    spark: SparkSession,
    folder: str,
    topic: Topic,
    checkpoint: str,
    trigger: str | None = None,
    schema: str = PEOPLE_SCHEMA,
    max_files: int = 1,
) -> StreamingQuery:
    """Stream CSV rows from a directory to a topic as JSON, adding the ingestion time as ``timestamp``."""
    records = with_processing_time(
        stream_csv(spark, folder, schema, max_files=max_files), "timestamp"
    )
    return configure_writer(
        topic.stream_writer(to_messages(records)), "csv-to-topic", checkpoint, trigger
    ).start()


def start_json_to_topic(
    spark: SparkSession,
    folder: str,
    topic: Topic,
    checkpoint: str,
    trigger: str | None = None,
    schema: str = ZIPCODES_SCHEMA,
    max_files: int = 1,
) -> StreamingQuery:
    """Stream JSON Lines records from a directory to a topic, keeping only the fields in ``schema``."""
    records = stream_json_lines(spark, folder, schema, max_files=max_files)
    return configure_writer(
        topic.stream_writer(to_messages(records)), "json-to-topic", checkpoint, trigger
    ).start()


def describe_json(spark: SparkSession, path: str) -> DataFrame:
    """Return the inferred schema and field completeness across all JSON Lines records, and preview the first rows.

    The preview schema is inferred from the previewed rows only, so it stays small even if the files have many fields.
    """
    lines = drop_blank_lines(spark.read.text(path))
    preview_lines = spark.createDataFrame(
        lines.limit(PREVIEW_ROWS).toArrow(), lines.schema
    )
    preview(
        parse_json(
            preview_lines,
            "value",
            schema_from_profile(profile_fields(preview_lines, "value")),
        )
    )
    return profile_fields(lines, "value")


def load_delimited(
    spark: SparkSession,
    path: str,
    output: str,
    schema: str = STAFF_SCHEMA,
    separator: str = "\t",
    files: int = 10,
) -> DataFrame:
    """Convert delimited files to evenly sized Parquet files, flagging malformed lines, and read them back."""
    df = read_delimited(spark, path, schema, separator)
    write_repartitioned(df, output, files)
    return spark.read.schema(df.schema).parquet(output)


def rank_words_in_files(spark: SparkSession, path: str) -> DataFrame:
    """Count and rank all space-separated words in text files, and print the twenty most frequent."""
    counts = materialize(count_words(spark.read.text(path), "value"), "word-counts")
    most_frequent_words(counts).show(truncate=40)
    return rank_words(counts)
