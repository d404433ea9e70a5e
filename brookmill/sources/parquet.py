"""Parquet readers for nested directories without Hive-style partitioning, and for files with evolving schemas."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brookmill.functions.names import Schema, merge_schemas
from brookmill.storage import Location


def read_recursive(
    spark: SparkSession, root: str, schema: Schema | None = None
) -> DataFrame:
    """Recursively read all Parquet files under ``root``, adding each file's ``folder_path`` relative to the root."""
    reader = spark.read.option("recursiveFileLookup", True)
    df = (reader if schema is None else reader.schema(schema)).parquet(root)
    relative_dir_pattern = (
        rf"\A[^/]*(?://[^/]*)?\Q{Location(spark, root).absolute_path()}\E/(.*)/[^/]*\z"
    )
    encoded_path = F.regexp_extract("_metadata.file_path", relative_dir_pattern, 1)
    # A plus sign is literal in a path, so escape it to stop url_decode from turning it into a space.
    return df.withColumn(
        "folder_path", F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    )


def read_with_schema_evolution(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read files as one table even if columns were added, removed or widened between them.

    Columns are matched by name, and are null in files that lack them. Without ``schema``, the result has
    every column in its widest type, which Spark's ``mergeSchema`` does not support.
    """
    return spark.read.schema(schema or infer_merged_schema(spark, path)).parquet(path)


def infer_merged_schema(spark: SparkSession, path: str) -> StructType:
    """Merge the schemas of all files, ordering columns by their position in the files.

    Executors read only the footers. Spark then opens one file per distinct Arrow type to map it to a Spark type.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path")
    fields_df = files_df.mapInArrow(
        _make_footer_reader(), "name string, type string, place bigint, path string"
    )
    fields = (
        fields_df.groupBy("name", "type")
        .agg(F.min("place").alias("place"), F.min("path").alias("path"))
        .collect()
    )
    if not fields:
        raise ValueError(f"{path} holds no Parquet files; declare a schema")
    sample_by_type = {field.type: field for field in fields}
    schemas = {
        file: spark.read.parquet(file).schema
        for file in {field.path for field in sample_by_type.values()}
    }
    spark_types = {
        arrow_type: schemas[field.path][field.name].dataType
        for arrow_type, field in sample_by_type.items()
    }
    sorted_fields = sorted(fields, key=lambda field: (field.place, field.name))
    return merge_schemas(
        spark,
        (
            StructType().add(field.name, spark_types[field.type])
            for field in sorted_fields
        ),
    )


def _make_footer_reader():
    """Return a ``mapInArrow`` function, nested so that it is pickled by value and executors don't need this package."""

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from urllib.parse import quote

        from pyarrow import fs, parquet

        seen = set()
        for batch in batches:
            for path in batch["path"].to_pylist():
                filesystem, file = fs.FileSystem.from_uri(
                    quote(path.replace("s3a://", "s3://", 1), safe=":/@")
                )
                file_schema = parquet.read_schema(file, filesystem=filesystem)
                new = {
                    (field.name, str(field.type), position)
                    for position, field in enumerate(file_schema)
                } - seen
                seen |= new
                if new:
                    yield pa.record_batch(
                        [*map(list, zip(*new)), [path] * len(new)],
                        ["name", "type", "place", "path"],
                    )

    return read_footers
