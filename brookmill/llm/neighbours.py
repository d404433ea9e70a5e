"""Approximate nearest neighbours by multiprobe cross-polytope LSH, reranked by exact Euclidean distance.

Each vector is hashed into every table, and each query generates a list of buckets to probe per table. Buckets are
grouped into shards, and a single shuffle co-locates vectors and queries. Neither side is broadcast or collected.
"""

from __future__ import annotations

import functools
import logging
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brookmill.functions.names import field
from brookmill.llm.arrays import lists, pieces, find_run_boundaries, spans
from brookmill.llm.cross_polytope import CrossPolytopeHash
from brookmill.llm.tiles import TILE_KEY, assign_tiles, map_groups, get_block_indices
from brookmill.llm.vectors import is_valid_vector, to_matrix, vector_as_array
from brookmill.plans.stages import materialize, temporary_stages

logger = logging.getLogger(__name__)

BUCKET_ROWS = 32
SHARD_COMPONENTS = 2**19
RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

_CHUNK_COMPONENTS = 2**16
_PIECE_PROBES = 2**18
_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MEMBER_SCHEMA = "group bigint, id bigint, buckets array<bigint>"

Store = Callable[[DataFrame, str], DataFrame]


class _Index(NamedTuple):
    hashing: CrossPolytopeHash
    tables: int
    shards: int


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.97,
    tables: int = 12,
    tuning_queries: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query as ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance. Ties are broken by ascending id, and the vector with the query's own id is
    excluded. All vectors are indexed. The probe count is the minimum that achieves ``recall`` against brute force on
    ``tuning_queries`` sampled queries. Queries with fewer than ``k`` candidates fall back to brute force.

    Vectors and queries are dropped if they are null or zero, contain null or non-finite components, or have a null id.
    Rows are deduplicated by id. Vectors of different dimensions are searched separately. Other columns are ignored,
    and empty input returns no rows.
    """
    if not 0 < recall <= 1 or min(k, tables, tuning_queries) < 1:
        raise ValueError(
            "recall must be above 0 and at most 1, and k, tables and tuning_queries at least 1"
        )
    search = functools.partial(
        _approximate_search,
        k=k,
        recall=recall,
        tables=tables,
        tuning_queries=tuning_queries,
        seed=seed,
    )
    return _search_per_dimension(vectors, queries, k, id_column, vector_column, search)


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Compute :func:`nearest_neighbours` exactly by blockwise brute force, to measure recall on a small query set."""
    return _search_per_dimension(
        vectors,
        queries,
        k,
        id_column,
        vector_column,
        functools.partial(_brute_force_search, k=k),
    )


def _search_per_dimension(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str,
    vector_column: str,
    search: Callable,
) -> DataFrame:
    def clean(df: DataFrame) -> DataFrame:
        selected = df.select(
            field(id_column).cast("bigint"), vector_as_array(df, vector_column)
        )
        selected = selected.toDF("id", "vector")
        return selected.filter(
            F.col("id").isNotNull() & is_valid_vector(F.col("vector"))
        ).dropDuplicates(["id"])

    # Ties are broken by id, so keep only the first k identical vectors, plus one in case the query is among them.
    row_num = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    result = vectors.sparkSession.createDataFrame([], RESULT_SCHEMA).limit(0)
    with temporary_stages() as store:
        indexed = store(
            clean(vectors)
            .withColumn("place", row_num)
            .filter(f"place <= {k + 1}")
            .drop("place"),
            "vectors",
        )
        valid_queries = store(clean(queries), "queries")
        for (dim,) in valid_queries.select(F.size("vector")).distinct().collect():
            has_dim = F.size("vector") == dim
            top_k = search(
                indexed.filter(has_dim),
                valid_queries.filter(has_dim),
                max(SHARD_COMPONENTS // dim, 1),
                store,
            )
            result = result.union(materialize(top_k, "neighbours"))
    return result


def _approximate_search(
    vectors: DataFrame,
    queries: DataFrame,
    shard_rows: int,
    store: Store,
    *,
    k: int,
    recall: float,
    tables: int,
    tuning_queries: int,
    seed: int,
) -> DataFrame:
    sample = store(
        queries.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(tuning_queries),
        "sample",
    )
    # Both broadcast tables have at most k rows per sampled query.
    ground_truth = (
        vectors.join(
            F.broadcast(_brute_force_search(vectors, sample, shard_rows, store, k)),
            F.col("id") == F.col("vec_id"),
        )
        .join(F.broadcast(sample.toDF("query_id", "query")), "query_id")
        .select("query_id", "rank", "query", "vector")
        .toArrow()
        .sort_by([("query_id", "ascending"), ("rank", "ascending")])
    )
    if not len(ground_truth):
        return vectors.sparkSession.createDataFrame([], RESULT_SCHEMA)
    query_vectors, neighbours = (
        to_matrix(ground_truth[name].combine_chunks()) for name in ("query", "vector")
    )
    n_vectors = vectors.count()
    centre = np.median(neighbours, axis=0)
    radius = float(np.median(np.linalg.norm(neighbours - centre, axis=1))) or 1.0
    bits = max(1, math.ceil(math.log2(n_vectors / BUCKET_ROWS)))
    index = _Index(
        CrossPolytopeHash(centre, radius, bits, seed),
        tables,
        math.ceil(n_vectors / shard_rows),
    )
    probes = _probes_for_recall(index, query_vectors, neighbours, recall)

    vector_buckets = vectors.mapInArrow(
        functools.partial(_place, index=index, probes=1), _MEMBER_SCHEMA
    )
    query_buckets = queries.mapInArrow(
        functools.partial(_place, index=index, probes=probes), _MEMBER_SCHEMA
    )
    top_k = store(
        _rerank(
            vectors, queries, vector_buckets, query_buckets, 2 * shard_rows, store, k
        ),
        "found",
    )
    incomplete = store(
        queries.join(
            top_k.filter(f"rank = {k}"), F.col("id") == F.col("query_id"), "left_anti"
        ),
        "short",
    )
    if not incomplete.count():
        return top_k
    complete = top_k.join(incomplete, F.col("id") == F.col("query_id"), "left_anti")
    return complete.union(
        _brute_force_search(vectors, incomplete, shard_rows, store, k)
    )


def _probes_for_recall(
    index: _Index, queries: np.ndarray, neighbours: np.ndarray, recall: float
) -> int:
    """Return the minimum probes per table that achieve ``recall`` on row-aligned query-neighbour pairs."""
    required = np.full(len(queries), np.inf)
    max_probes = 16
    while np.isfinite(required).mean() < recall:
        max_probes = 4 * max_probes
        missed = np.flatnonzero(np.isinf(required))
        chunk_size = max(_PIECE_PROBES // max_probes, 1)
        for rows in np.split(missed, range(chunk_size, len(missed), chunk_size)):
            required[rows] = _probes_until_found(
                index, queries[rows], neighbours[rows], max_probes
            )
    probes = int(np.sort(required)[math.ceil(recall * len(required)) - 1])
    logger.info(
        "%d of %d buckets give a recall of %.3f",
        probes,
        2**index.hashing.bits,
        (required <= probes).mean(),
    )
    return probes


def _probes_until_found(
    index: _Index, queries: np.ndarray, neighbours: np.ndarray, max_probes: int
) -> np.ndarray:
    """Return the probes per table each query needs to find its paired neighbour, or infinity beyond ``max_probes``."""
    lsh = index.hashing
    distinct, inverse = np.unique(queries, axis=0, return_inverse=True)
    unit_queries = lsh.to_sphere(distinct)
    targets = lsh.to_sphere(neighbours)
    required = np.full(len(queries), np.inf)
    for table in range(index.tables):
        hits = (
            lsh.probes(unit_queries, table, max_probes)[inverse]
            == lsh.buckets(targets, table)[:, None]
        )
        required = np.minimum(
            required, np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf)
        )
    return required


def _place(
    batches: Iterator[pa.RecordBatch], index: _Index, probes: int
) -> Iterator[pa.RecordBatch]:
    """Hash vectors into buckets and emit one row per vector and shard, listing the vector's buckets in that shard."""
    lsh = index.hashing
    for chunk in pieces(batches, _CHUNK_COMPONENTS // (probes // 256 + 1) + 1):
        unit_vecs = lsh.to_sphere(to_matrix(chunk["vector"]))
        for table in range(index.tables):
            buckets = (
                lsh.probes(unit_vecs, table, probes)
                if probes > 1
                else lsh.buckets(unit_vecs, table)[:, None]
            )
            row_shard_keys = (
                np.arange(len(chunk))[:, None] * index.shards + buckets % index.shards
            ).ravel()
            order = np.argsort(row_shard_keys, kind="stable")
            bounds = find_run_boundaries(row_shard_keys[order])
            rows, shards = np.divmod(row_shard_keys[order][bounds[:-1]], index.shards)
            columns = [
                table * index.shards + shards,
                chunk["id"].take(rows),
                lists(buckets.ravel()[order], bounds),
            ]
            yield pa.record_batch(columns, ["group", "id", "buckets"])


def _brute_force_search(
    vectors: DataFrame, queries: DataFrame, shard_rows: int, store: Store, k: int
) -> DataFrame:
    """Search exhaustively by assigning all vectors and queries to a single bucket."""
    vector_buckets, query_buckets = (
        df.selectExpr("0L AS group", "id", "array(0L) AS buckets")
        for df in (vectors, queries)
    )
    return _rerank(
        vectors, queries, vector_buckets, query_buckets, shard_rows, store, k
    )


def _rerank(
    vectors: DataFrame,
    queries: DataFrame,
    vector_buckets: DataFrame,
    query_buckets: DataFrame,
    block_rows: int,
    store: Store,
    k: int,
) -> DataFrame:
    def tag_and_union(vector_df: DataFrame, query_df: DataFrame) -> DataFrame:
        return vector_df.withColumn("leading", F.lit(False)).union(
            query_df.withColumn("leading", F.lit(True))
        )

    tiles = assign_tiles(
        store(tag_and_union(vector_buckets, query_buckets), "tables"),
        block_rows,
        among_leading=False,
    )
    tiles = tiles.join(tag_and_union(vectors, queries), ["id", "leading"])
    candidates = map_groups(
        tiles, TILE_KEY, functools.partial(_nearest_in_tile, k=k), _CANDIDATE_SCHEMA
    )
    # Multiple hash tables may return the same vector. These duplicate rows share a dense rank.
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(f"rank <= {k}")
        .distinct()
    )


def _nearest_in_tile(tile: pa.RecordBatch, k: int) -> list[np.ndarray]:
    ids = tile["id"].to_numpy()
    vectors = to_matrix(tile["vector"])
    buckets = tile["buckets"].values.to_numpy()
    offsets = tile["buckets"].offsets.to_numpy()
    query_rows, vector_rows = get_block_indices(tile)
    vector_rows = vector_rows[np.argsort(buckets[offsets[vector_rows]])]
    vector_buckets = buckets[offsets[vector_rows]]
    results = [(ids[:0], ids[:0], np.empty(0))]
    for query_row in query_rows:
        query_buckets = buckets[offsets[query_row] : offsets[query_row + 1]]
        starts = np.searchsorted(vector_buckets, query_buckets)
        candidates = vector_rows[
            spans(
                starts, np.searchsorted(vector_buckets, query_buckets, "right") - starts
            )
        ]
        candidates = candidates[ids[candidates] != ids[query_row]]
        distances = np.linalg.norm(vectors[candidates] - vectors[query_row], axis=1)
        top_k = np.lexsort((ids[candidates], distances))[:k]
        results.append(
            (
                np.full(len(top_k), ids[query_row]),
                ids[candidates[top_k]],
                distances[top_k],
            )
        )
    return [np.concatenate(column) for column in zip(*results)]
