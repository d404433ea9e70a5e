"""Idempotent ``foreachBatch`` sinks that write each micro-batch exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brookmill.functions.names import Schema
from brookmill.plans.stages import load_or_build_stage
from brookmill.streaming.control import start_foreach_batch

PREVIEW_ROWS = 20


def write_batch(df: DataFrame, output_dir: str, batch_name: str) -> DataFrame:
    """Write a batch to its own subdirectory, unless an earlier attempt did, and return the stored data."""
    return load_or_build_stage(
        df.sparkSession, f"{output_dir}/batch={batch_name}", lambda: df
    )


def read_batches(
    spark: SparkSession, output_dir: str, schema: Schema | None = None
) -> DataFrame:
    """Read all batches that :func:`write_batch` has written to ``output_dir``."""
    return spark.read.load(output_dir, "parquet", schema).drop("batch")


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS, max_width: int = 40) -> None:
    """Print the schema and the first rows of a DataFrame."""
    df.printSchema()
    df.show(num_rows, truncate=max_width)


def start_with_preview(
    df: DataFrame,
    output_dir: str,
    name: str,
    checkpoint: str,
    trigger: str | None,
    preview_rows: int = PREVIEW_ROWS,
) -> StreamingQuery:
    """Write a stream to ``output_dir`` and print the schema and the first rows of each batch."""

    def write_and_preview(batch_df: DataFrame, batch_name: str) -> None:
        stored_df = write_batch(batch_df, output_dir, batch_name)
        if preview_rows:
            preview(stored_df, preview_rows)

    return start_foreach_batch(df, write_and_preview, name, checkpoint, trigger)
