"""Data skew detection and hot key salting."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brookmill.functions.names import field, get_hashable_columns
from brookmill.session import shuffle_partitions

logger = logging.getLogger(__name__)

SAMPLES_PER_TASK = 200
# A key is hot above this fraction of the average rows per task, and is split into chunks of about that size.
HOT_TASK_FRACTION = 0.25

_SAMPLE_SEED = 20240229


def planning_sample(rows: DataFrame, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` rows. The sample only guides partitioning and never affects query results."""
    return rows.sample(
        fraction=min(1.0, sample_size / max(rows.count(), 1)), seed=_SAMPLE_SEED
    )


def key_hash(keys: Sequence[Column | str]) -> Column:
    """Return a 64-bit hash of a single or composite key of any type."""
    return F.xxhash64(
        F.lit(0), *(field(key) if isinstance(key, str) else key for key in keys)
    )


def is_in_hashes(hash_col: str, hashes: Sequence[int]) -> Column:
    """Build the equivalent of ``isin`` for a long list of key hashes in a single JVM call."""
    return F.expr(
        f"{hash_col} IN ({', '.join(f'{value}L' for value in hashes)})"
        if hashes
        else "false"
    )


def find_hot_keys(rows: DataFrame, key: Column) -> dict[object, int]:
    """Map each key that would overload a task to the number of splits it needs. Finds at most four keys per task."""
    sample_size = SAMPLES_PER_TASK * shuffle_partitions(rows.sparkSession)
    num_splits = F.ceil(F.count("*") / (SAMPLES_PER_TASK * HOT_TASK_FRACTION)).alias(
        "pieces"
    )
    sample_df = planning_sample(rows.select(key.alias("key")), sample_size)
    return dict(sample_df.groupBy("key").agg(num_splits).filter("pieces > 1").collect())


class Salts:
    """Salts hot keys with a secondary shuffle key, ``_salt``, which is 0 for all other keys."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        # Equal keys must have the same hash even if another table stores them in a wider type.
        self._key = key_hash(
            [field(name).try_cast(rows.schema[name].dataType) for name in keys]
        )
        hot_keys = find_hot_keys(rows, self._key)
        self.count = max(hot_keys.values(), default=1)
        self._salts_of_key = F.when(
            is_in_hashes("_key", list(hot_keys)), self.count
        ).otherwise(1)
        logger.info("%d hot values of %s get %d salts", len(hot_keys), keys, self.count)

    def spread(self, rows: DataFrame, hash_cols: Sequence[str] = ()) -> DataFrame:
        """Salt each row by hashing ``hash_cols`` (default: all hashable columns). Deterministic across task retries."""
        hash_inputs = map(field, hash_cols or get_hashable_columns(rows.schema))
        hashed_df = rows.withColumns(
            {"_key": self._key, "_salt": F.hash(*hash_inputs, _file_row_id(rows))}
        )
        return hashed_df.withColumn("_salt", F.pmod("_salt", self._salts_of_key)).drop(
            "_key"
        )

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per possible salt value of its key."""
        all_salts = F.explode(F.sequence(F.lit(0), self._salts_of_key - 1))
        return (
            rows.withColumn("_key", self._key)
            .withColumn("_salt", all_salts)
            .drop("_key")
        )


def key_distribution(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's ``row_count``, ``row_share`` of the table and ratio to the mean count (``times_mean``)."""
    counts_df = rows.groupBy(*keys).agg(F.count("*").alias("row_count"))
    overall_stats = counts_df.selectExpr(
        "struct(sum(row_count) AS total, avg(row_count) AS mean)"
    ).scalar()
    return counts_df.withColumn("_overall", overall_stats).selectExpr(
        *keys,
        "row_count",
        "row_count / _overall.total AS row_share",
        "row_count / _overall.mean AS times_mean",
    )


def frequent_values(
    rows: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return ``column_name, key_text, row_count`` for each value that occurs in at least ``min_share`` of the rows.

    A frequent-items sketch finds at most ``2 / min_share`` candidates per column, and a second pass counts
    only those. There is no shuffle over all distinct values, so high-cardinality columns cost no more.
    """
    strings_df = rows.select(
        *(field(name).cast("string").alias(f"c{i}") for i, name in enumerate(columns))
    )
    frequent_items = strings_df.freqItems(strings_df.columns, min_share / 2).first()
    candidate_exprs = []
    for name, alias, candidates in zip(columns, strings_df.columns, frequent_items):
        col = F.col(alias)
        is_candidate = col.isNull() | col.isin(
            [value for value in candidates if value is not None]
        )
        candidate_exprs.append(
            F.when(
                is_candidate,
                F.struct(F.lit(name).alias("column_name"), col.alias("key_text")),
            )
        )
    return (
        strings_df.select(F.inline(F.array(*candidate_exprs)))
        .filter("column_name IS NOT NULL")
        .groupBy("column_name", "key_text")
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") >= rows.agg(F.count("*")).scalar() * min_share)
    )


def _file_row_id(rows: DataFrame) -> Column:
    """Return the Parquet row index, or 0 if unavailable. It distinguishes duplicates and is stable across retries."""
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return F.lit(0)
    return (
        metadata["row_index"]
        if "row_index" in rows.select(metadata).schema[0].dataType.names
        else F.lit(0)
    )
