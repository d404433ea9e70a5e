"""Materialized intermediate results that truncate lineage and survive executor loss."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brookmill.session import scoped_settings
from brookmill.storage import Location, scratch_folder

logger = logging.getLogger(__name__)

# Small row groups reduce memory use on write and let a file be split across tasks on read.
STAGE_ROW_GROUP_BYTES = 16 * 2**20


class Stage:
    """A DataFrame materialized as Parquet in the shared scratch directory. Upstream shuffle files are cleaned up."""

    def __init__(
        self, rows: DataFrame, label: str = "stage", partition_by: Sequence[str] = ()
    ):
        spark = rows.sparkSession
        self._folder = scratch_folder(spark, label)
        with scoped_settings(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
        ):
            writer = rows.write.option("parquet.block.size", STAGE_ROW_GROUP_BYTES)
            writer.partitionBy(*partition_by).parquet(self._folder.path)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def release(self) -> None:
        """Delete the stage's files. Call this only when no pending computation depends on them."""
        self._folder.remove()


def materialize(rows: DataFrame, label: str = "stage") -> DataFrame:
    """Materialize ``rows`` as a :class:`Stage` that lasts until the application ends, and return its DataFrame."""
    return Stage(rows, label).rows


@contextmanager
def temporary_stages() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a function like :func:`materialize` whose stages are released when the context exits."""
    with ExitStack() as stack:

        def materialize_temporary(rows: DataFrame, label: str) -> DataFrame:
            stage = Stage(rows, label)
            stack.callback(stage.release)
            return stage.rows

        yield materialize_temporary


def load_or_build_stage(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the stage stored at ``path``, calling ``build`` only if no earlier attempt completed it."""
    stage_dir = Location(spark, path)
    if stage_dir.is_complete():
        logger.info("reusing what an earlier attempt saved in %s", path)
        return spark.read.parquet(path)
    stage_dir.require_replaceable()
    df = build()
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path, mode="overwrite"
    )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors until the context exits. Lost partitions are recomputed from lineage."""
    # Without this setting, even a tiny batch would be cached with the full number of shuffle partitions.
    with scoped_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True},
    ):
        rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def with_column_once(rows: DataFrame, name: str, costly: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    The optimizer inlines a regular column's expression into every filter that references it. It does not
    inline through a generator, so the expression is wrapped in one.
    """
    return rows.withColumn(name, F.explode_outer(F.array(costly)))
