"""Pairwise comparison within groups, with bounded task size regardless of group size.

Each group is split into blocks, and a *tile* is a single block or a pair of blocks. Member pairs exist only as array
elements in the task that processes a tile and are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from brookmill.functions.names import to_data_type
from brookmill.llm.arrays import is_run_start
from brookmill.operators.joins import balanced_join
from brookmill.session import shuffle_partitions

TILE_KEY = ("group", "low_block", "high_block")

_OUTPUT_ROWS = 10_000


def assign_tiles(
    members: DataFrame,
    block_size: int,
    *,
    among_leading: bool,
    weight: Column | None = None,
) -> DataFrame:
    """Replicate each row of the materialized table ``members`` (``group, id, leading``) for each of its tiles.

    Within a group, each pair of a leading and a non-leading member is assigned to exactly one tile. With
    ``among_leading``, so is each pair of leading members. A block's total ``weight`` (1 per member by default) is
    about ``block_size``. Adds the row's ``block`` and the tile's ``low_block`` and ``high_block``; leading blocks are
    numbered first.
    """
    weight = F.lit(1) if weight is None else weight
    is_leading = F.col("leading")
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_leading, weight).otherwise(0)) / block_size)
        .cast("int")
        .alias("n_leading"),
        F.ceil(F.sum(F.when(is_leading, 0).otherwise(weight)) / block_size)
        .cast("int")
        .alias("n_other"),
    )
    first_partner = "0" if among_leading else "n_leading"
    block_counts = block_counts.where(
        f"n_leading > 0 AND {first_partner} < n_leading + n_other"
    )
    partners_sql = f"if(leading, sequence({first_partner}, n_leading + n_other - 1), sequence(0, n_leading - 1))"
    return (
        balanced_join(members, block_counts, ["group"], spread_by=["id"])
        .withColumn(
            "block",
            F.expr(
                "if(leading, pmod(hash(id), n_leading), n_leading + pmod(hash(id), n_other))"
            ),
        )
        .withColumn("partner", F.explode(F.expr(partners_sql)))
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .drop("n_leading", "n_other", "partner")
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    schema: str,
    min_partitions: int = 0,
) -> DataFrame:
    """Group by the integer columns ``keys`` and apply ``func``, which must return columns matching ``schema``.

    Groups must be bounded in size. Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    Group size is a poor predictor of cost, so the partition count is fixed at no less than the session's shuffle
    partitions.
    """
    result_schema = to_arrow_schema(to_data_type(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffered_count = [], 0
        for group in _iter_groups(batches, keys):
            results.append(func(group))
            buffered_count += len(results[-1][0]) + 1
            if buffered_count >= _OUTPUT_ROWS:
                yield _to_record_batch(results, result_schema)
                results, buffered_count = [], 0
        if results:
            yield _to_record_batch(results, result_schema)

    partitioned = df.repartition(
        max(min_partitions, shuffle_partitions(df.sparkSession)), *keys
    )
    return partitioned.sortWithinPartitions(*keys).mapInArrow(process_partition, schema)


def get_block_indices(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's low and high blocks, which are identical for a single-block tile."""
    blocks = tile["block"].to_numpy()
    return tuple(
        np.flatnonzero(blocks == tile[name][0].as_py())
        for name in ("low_block", "high_block")
    )


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    chunks, current_key = [], None
    for batch in batches:
        columns = [batch[name].to_numpy() for name in keys]
        starts = np.flatnonzero(
            np.logical_or.reduce([is_run_start(column) for column in columns])
        )
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            key = [column[start] for column in columns]
            if chunks and key != current_key:
                yield pa.concat_batches(chunks)
                chunks = []
            chunks.append(batch.slice(start, stop - start))
            current_key = key
    if chunks:
        yield pa.concat_batches(chunks)


def _to_record_batch(
    results: Sequence[Sequence[np.ndarray]], schema: pa.Schema
) -> pa.RecordBatch:
    return pa.record_batch(
        [np.concatenate(chunks) for chunks in zip(*results)], names=schema.names
    ).cast(schema)
