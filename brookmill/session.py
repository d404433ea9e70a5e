"""Create a SparkSession and read or temporarily override its configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this type has statistics that let predicate pushdown skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch can need more generated classes than the default 100, forcing recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str = "brookmill",
    master: str | None = None,
    settings: Mapping[str, object] | None = None,
) -> SparkSession:
    """Return the active session, or create one with the library defaults. ``settings`` are applied in both cases.

    If ``master`` is omitted, the master configured by the launcher is used.
    """
    defaults = (
        {}
        if SparkSession.getActiveSession()
        else {"spark.app.name": app_name, **DEFAULT_SETTINGS}
    )
    builder = SparkSession.builder.config(map={**defaults, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override SQL settings. A streaming query started in the context keeps them for its lifetime."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def has_jvm_class(class_name: str) -> bool:
    """Return whether the active session can load a JVM class, such as one from an optional module on the classpath."""
    return getattr(
        SparkSession.active()._jvm, "org.apache.spark.util.Utils"
    ).classIsLoadable(class_name)
