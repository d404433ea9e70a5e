"""DataFrame size estimation for choosing join strategies and parallelism."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from brookmill.functions.names import quote

FIELD_BYTES = 8
# Spark may not split files in this size range, and a few of them take longer to parse than to shuffle.
UNSPLIT_FILE_BYTES = range(2**21, 2**27)


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative where broadcasting is switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate that the optimizer uses to choose a join strategy. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measured_bytes(df: DataFrame) -> int:
    """Compute the uncompressed size of ``df`` in a single scan."""
    size_exprs = [str(FIELD_BYTES * (len(df.columns) + 1))]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quote(field.name)}), 0L)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(
                f"coalesce(octet_length(to_json({quote(field.name)})), 0L)"
            )
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def sampled_bytes(df: DataFrame, fraction: float = 0.02) -> float:
    """Estimate :func:`measured_bytes` from a sample of the rows."""
    return measured_bytes(df.sample(fraction=fraction, seed=0)) / fraction


def has_too_few_files(df: DataFrame) -> bool:
    """Return whether scanning ``df`` would leave most cores idle because it reads only a few mid-sized files."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    if size_bytes > num_cores * UNSPLIT_FILE_BYTES.stop:
        return False
    num_files = len(df.inputFiles())
    return (
        0 < num_files < num_cores / 2 and size_bytes // num_files in UNSPLIT_FILE_BYTES
    )


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few input files before expensive per-row work. Other scans are not shuffled."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if has_too_few_files(df)
        else df
    )
