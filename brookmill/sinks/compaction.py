"""Compact the small files of a partitioned dataset into fewer files of a target size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brookmill.functions.json import row_to_json
from brookmill.functions.names import Schema
from brookmill.operators.joins import lookup_join
from brookmill.session import scoped_settings
from brookmill.sinks.files import DEFAULT_FILE_BYTES, CONCURRENT_WRITER_SETTINGS
from brookmill.storage import Location

MAX_OVERSHOOT = 1.25
# Whether each attempt may bin-pack whole files. The final attempts shuffle, which also splits oversized row groups.
ATTEMPTS = (True, True, False, False)


def file_statistics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``file_count``, ``total_file_bytes`` and ``largest_file_bytes`` per group of a file-backed DataFrame."""
    files_df = df.select(*keys, "_metadata.file_path", "_metadata.file_size").distinct()
    return files_df.groupBy(*keys).agg(
        F.count("*").alias("file_count"),
        F.sum("file_size").alias("total_file_bytes"),
        F.max("file_size").alias("largest_file_bytes"),
    )


def compact(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    schema: Schema,
    partition_by: Sequence[str],
    target_bytes: int = DEFAULT_FILE_BYTES,
) -> None:
    """Write a compacted copy of a partitioned Parquet dataset, aiming for files of 50-100% of ``target_bytes``.

    The source is never modified, so an interrupted run loses no data and is safe to retry. Partitions large enough
    to keep all cores busy are bin-packed without a shuffle; smaller partitions share a single shuffle. Small files
    compress worse than large ones, so the output is measured and partitions that miss the target are rewritten
    based on their actual size. Raises a ``ValueError`` listing any partitions that still miss the target.
    """
    first, second = sorted(
        Location(spark, path).absolute_path() + "/"
        for path in (source_path, target_path)
    )
    if second.startswith(first):
        raise ValueError(
            "the source and the target of a compaction must not contain each other"
        )

    def read_dataset(path: str) -> DataFrame:
        return (
            spark.read.schema(schema)
            .parquet(path)
            .withColumn("_partition", row_to_json(partition_by))
        )

    def collect_partition_bytes(stats_df: DataFrame) -> dict[str, int]:
        return dict(stats_df.select("_partition", "total_file_bytes").collect())

    partition = F.col("_partition")
    has_oversized_file = F.col("largest_file_bytes") > MAX_OVERSHOOT * target_bytes
    has_too_many_files = (F.col("file_count") - 1) * (target_bytes / 2) > F.col(
        "total_file_bytes"
    )
    source_df = read_dataset(source_path)
    source_bytes = pending = collect_partition_bytes(
        file_statistics(source_df, ["_partition"])
    )
    Location(spark, target_path).make_folder()
    for allow_bin_packing in ATTEMPTS:
        if not pending:
            return
        file_counts = {
            name: math.ceil(size / target_bytes) for name, size in pending.items()
        }
        for name in pending:
            if (
                allow_bin_packing
                and file_counts[name] >= spark.sparkContext.defaultParallelism
            ):
                bytes_per_file = math.ceil(source_bytes[name] / file_counts.pop(name))
                _write_compacted(
                    source_df.filter(partition == name),
                    bytes_per_file,
                    target_path,
                    partition_by,
                )
        if file_counts:
            _write_shuffled(
                source_df.filter(partition.isin(*file_counts)),
                file_counts,
                target_path,
                partition_by,
            )
        output_stats_df = file_statistics(
            read_dataset(target_path).filter(partition.isin(*pending)), ["_partition"]
        )
        pending = collect_partition_bytes(
            output_stats_df.filter(has_oversized_file | has_too_many_files)
        )
    if pending:
        raise ValueError(
            f"all rows are copied, but these partitions cannot meet the size: {', '.join(pending)}"
        )


def _write_compacted(
    df: DataFrame, source_bytes_per_file: int, path: str, partition_by: Sequence[str]
) -> None:
    """Bin-pack one partition's files into scan tasks of the given size, writing one file per task."""
    scan_settings = {
        "spark.sql.files.maxPartitionBytes": source_bytes_per_file,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.files.minPartitionNum": 1,
    }
    with scoped_settings(df.sparkSession, scan_settings):
        _overwrite_partitions(df, path, partition_by)


def _write_shuffled(
    df: DataFrame,
    file_counts: Mapping[str, int],
    path: str,
    partition_by: Sequence[str],
) -> None:
    """Write exactly ``file_counts[partition]`` evenly sized files per partition, using one task per file."""
    *task_offsets, num_tasks = accumulate(file_counts.values(), initial=0)
    layout = pa.table(
        {
            "_partition": list(file_counts),
            "_files": list(file_counts.values()),
            "_first_task": task_offsets,
        },
        pa.schema(
            {"_partition": pa.string(), "_files": pa.int32(), "_first_task": pa.int32()}
        ),
    )
    indexed_df = df.selectExpr(
        "*", "xxhash64(_metadata.file_path) AS _file", "_metadata.row_index AS _index"
    )
    joined_df = lookup_join(
        indexed_df,
        df.sparkSession.createDataFrame(layout),
        ["_partition"],
        spread_by=["_index"],
    )
    # The shuffle preserves each scan task's original row order, so the rows still compress well.
    shuffled_df = joined_df.repartitionById(
        num_tasks, F.expr("_first_task + pmod(hash(_file, _index), _files)")
    )
    _overwrite_partitions(
        shuffled_df.drop("_files", "_first_task", "_file", "_index"), path, partition_by
    )


def _overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    writer = df.drop("_partition").write.partitionBy(*partition_by)
    with scoped_settings(df.sparkSession, CONCURRENT_WRITER_SETTINGS):
        writer.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0).parquet(
            path, mode="overwrite"
        )
