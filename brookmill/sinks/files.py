"""Parquet writers that control file size, file count or sort order."""

from __future__ import annotations

import math
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from brookmill.functions.names import Schema, field
from brookmill.operators.joins import lookup_join
from brookmill.plans.sizes import sampled_bytes
from brookmill.session import scoped_settings, shuffle_partitions
from brookmill.storage import Location

MIB = 2**20
DEFAULT_FILE_BYTES = 128 * MIB
MAX_OPEN_FILES = 8
# By default, a task sorts all its rows by partition before writing, and the uncompressed rows are many times larger
# than the output files. Concurrent writers skip that sort, falling back to it once the open file limit is reached.
CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES
}


def file_size_settings(target_bytes: int, partitioned: bool) -> dict[str, object]:
    """Return settings that make a ``rebalance`` hint give each write task up to ``target_bytes`` of shuffle data.

    Parquet is more compact than shuffle data, so output files are at or below that size. Table partitions never
    share a file, so small ones stay in separate tasks and are written in parallel.
    """
    return {
        "spark.sql.adaptive.enabled": True,
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": True,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_bytes,
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": partitioned,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
        **CONCURRENT_WRITER_SETTINGS,
    }


def isolated_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with a random attempt ID, so that it commits only its own files.

    Hadoop's committer also commits completed task output that a crashed job left under the same attempt ID,
    which would duplicate those rows when an append is retried.
    """
    return df.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    )


def write_files(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    mode: str = "errorifexists",
    target_bytes: int = DEFAULT_FILE_BYTES,
) -> None:
    """Write Hive-style partitions, using one file for a small partition and many tasks and files for a large one.

    ``mode`` is either a Spark save mode, where ``overwrite`` replaces the entire table, or
    ``overwrite_partitions``, which dynamically overwrites only the partitions present in ``df``.
    """
    if mode == "overwrite":
        Location(df.sparkSession, path).require_replaceable(partition_by)
    dynamic_overwrite = mode == "overwrite_partitions"
    writer = isolated_writer(df.hint("rebalance", *partition_by)).partitionBy(
        *partition_by
    )
    writer = writer.option(
        "partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static"
    )
    with scoped_settings(
        df.sparkSession, file_size_settings(target_bytes, bool(partition_by))
    ):
        writer.mode("overwrite" if dynamic_overwrite else mode).parquet(path)


def append_deduplicated(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[Column],
    target_bytes: int = DEFAULT_FILE_BYTES,
) -> None:
    """Deduplicate ``df`` by partition and key, keeping the row with the highest ``order_by``, and append the result.

    A single range shuffle on the partition and key columns both co-locates duplicates and lays out the files. This
    suits wide rows with few duplicates; for heavily duplicated keys, aggregate first and use :func:`write_files`.
    """
    key_cols = [field(name) for name in dict.fromkeys([*partition_by, *keys])]
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(*map(F.desc, order_by))
    )
    deduplicated_df = (
        df.repartitionByRange(*key_cols)
        .withColumn("_place", row_number)
        .filter("_place = 1")
    )
    # AQE coalesces adjacent range partitions that are too small, but cannot split one that is too large.
    num_partitions = max(
        shuffle_partitions(df.sparkSession), math.ceil(sampled_bytes(df) / target_bytes)
    )
    aqe_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_bytes,
    }
    with scoped_settings(df.sparkSession, aqe_settings):
        isolated_writer(deduplicated_df.drop("_place")).partitionBy(
            *partition_by
        ).parquet(path, mode="append")


def write_repartitioned(
    df: DataFrame, path: str, files: int, mode: str = "errorifexists"
) -> None:
    """Distribute rows round-robin over ``files`` files. Unlike ``coalesce``, this preserves upstream parallelism."""
    df.repartition(files).write.mode(mode).option("maxRecordsPerFile", 0).parquet(path)


def write_sorted(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    mode: str = "errorifexists",
) -> None:
    """Write files that are globally sorted by ``order_by`` when read in name order. Each task sorts one range."""
    df.orderBy(*order_by).write.mode(mode).parquet(path)


def read_with_row_numbers(
    spark: SparkSession, path: str, schema: Schema, output_col: str
) -> DataFrame:
    """Read an export and add 1-based row numbers by file name and row index, without sorting the rows."""
    df = spark.read.schema(schema).parquet(path)
    indexed_df = df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    running_total = F.sum("count").over(Window.orderBy("_file"))
    offsets_df = (
        indexed_df.groupBy("_file")
        .count()
        .select("_file", (running_total - F.col("count")).alias("_before"))
    )
    joined_df = lookup_join(indexed_df, offsets_df, ["_file"], spread_by=["_index"])
    return joined_df.select(
        *df.columns, F.expr("_before + _index + 1").alias(output_col)
    )
