"""Near-duplicate embedding detection by collision counting over sorted one-dimensional projections.

Two vectors *collide* in a random projection if one lies in a window centred on the other (Huang et al., 2015). Near
duplicates collide in most projections and other pairs in few. Cosine similarity is computed only for pairs that reach
a minimum collision count, calibrated to the target recall.

A window covers a fixed fraction of all vectors, so counting across an entire label would be quadratic. Large labels
are first partitioned into cells by the signs of additional projections, using as many independent layouts (hash
tables) as the target recall requires. Each pair is counted only in the first layout where it shares a cell.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.functions.names import field
from brookmill.llm.arrays import pieces, mix64
from brookmill.llm.links import find_min_component_ids, merge_components
from brookmill.llm.tiles import TILE_KEY, assign_tiles, map_groups, get_block_indices
from brookmill.llm.vectors import (
    is_valid_vector,
    to_matrix,
    normalize_rows,
    vector_as_array,
)
from brookmill.operators.joins import balanced_join
from brookmill.plans.stages import materialize, temporary_stages

_CHUNK_COMPONENTS = 2**18


@dataclass(frozen=True)
class CollisionSearch:
    """Parameters and random projections for collision-counting LSH.

    ``recall`` is the probability of finding a pair exactly at ``threshold``; it is higher for more similar pairs. The
    window half-width is ``window`` times the distance at the threshold. Cells hold about ``cell_rows`` vectors.
    """

    threshold: float = 0.98
    recall: float = 0.9999
    projections: int = 32
    window: float = 2.0
    cell_rows: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and projections from 1 to 255"
            )

    @property
    def reach(self) -> float:
        return self.window * math.sqrt(2 - 2 * self.threshold)

    @property
    def required_collisions(self) -> int:
        """The highest collision threshold that uses at most half of the false-negative budget, ``1 - recall``."""
        p = math.erf(self.window / math.sqrt(2))
        n = self.projections
        binomial_pmf = [
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        ]
        return int(
            np.searchsorted(np.cumsum(binomial_pmf), (1 - self.recall) / 2, "right")
        )

    def layouts(self, bits: int) -> int:
        """Return how many layouts of ``bits`` sign bits are needed to stay within half of the false-negative budget."""
        p_same_cell = (1 - math.acos(self.threshold) / math.pi) ** bits
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-p_same_cell))
            if bits
            else 1
        )

    def cells(self, unit_vecs: np.ndarray, bits: int) -> np.ndarray:
        """Return the cell id of each vector in each layout."""
        n_layouts = self.layouts(bits)
        signs = (
            unit_vecs
            @ self._directions(unit_vecs.shape[1], n_layouts * bits, purpose=0)
            > 0
        )
        return signs.reshape(len(unit_vecs), n_layouts, bits) @ (1 << np.arange(bits))

    def collisions(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Count the projections in which each of ``vectors`` falls within the window around each query."""
        directions = self._directions(queries.shape[1], self.projections, purpose=1)
        counts = np.zeros((len(queries), len(vectors)), np.uint8)
        rank_dtype = np.min_scalar_type(2 * len(vectors))
        for centres, values in zip((queries @ directions).T, (vectors @ directions).T):
            order = np.argsort(values)
            start = np.searchsorted(values[order], centres - self.reach).astype(
                rank_dtype
            )
            stop = np.searchsorted(values[order], centres + self.reach, "right").astype(
                rank_dtype
            )
            # Ranks below the window start wrap around to large unsigned values, so one comparison checks both bounds.
            counts += (
                np.argsort(order).astype(rank_dtype) - start[:, None]
                < (stop - start)[:, None]
            )
        return counts

    def _directions(self, dimensions: int, count: int, purpose: int) -> np.ndarray:
        return np.random.default_rng([self.seed, purpose]).standard_normal(
            (dimensions, count)
        )


def near_duplicate_vectors(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    search: CollisionSearch = CollisionSearch(),
) -> DataFrame:
    """Cluster near-duplicate vectors into connected components.

    Returns one row per vector with its id, ``n_links``, ``component_id`` (the component's minimum id) and ``kept``.
    Candidate pairs are linked if their double-precision cosine similarity meets the threshold. With ``label_column``,
    only vectors with the same label are compared. Identical vectors are searched once and always linked to each other.

    Vectors are left unlinked if they are null or zero, contain null or non-finite components, or have a null label.
    Vectors of different dimensions are never linked. Ids must be integers; rows with a null id are dropped and the
    rest are deduplicated by id. Other columns are ignored, and empty input returns no rows.
    """
    label = field(label_column) if label_column else F.lit(0)
    vector = vector_as_array(embeddings, vector_column)
    is_valid = is_valid_vector(vector) & label.isNotNull()
    df = embeddings.filter(field(id_column).isNotNull()).select(
        field(id_column).cast("bigint").alias("id"),
        F.when(is_valid, vector).alias("vector"),
        F.xxhash64(label, F.size(vector)).alias("space"),
        F.when(
            is_valid,
            F.struct(*(F.xxhash64(F.lit(seed), label, vector) for seed in (0, 1))),
        ).alias("content"),
    )
    with temporary_stages() as store:
        df = store(df.dropDuplicates(["id"]), "vectors")
        by_content = df.filter("content IS NOT NULL").groupBy("content")
        by_content = store(
            by_content.agg(F.min("id").alias("first"), F.count("*").alias("copies")),
            "contents",
        )
        distinct = df.join(by_content.selectExpr("first AS id", "copies"), "id").drop(
            "content"
        )
        bits = F.greatest(
            F.ceil(F.log2(F.count("*") / search.cell_rows)), F.lit(0)
        ).alias("bits")
        distinct = store(distinct, "distinct")
        distinct = balanced_join(
            distinct, store(distinct.groupBy("space").agg(bits), "spaces"), ["space"]
        )
        assign = functools.partial(_assign_cells, search=search)
        cells = distinct.select("id", "space", "bits", "vector").mapInArrow(
            assign, "group long, id long, layout long"
        )
        cells = store(cells, "cells").withColumn("leading", F.lit(True))
        tiles = assign_tiles(cells, 2 * search.cell_rows, among_leading=True).join(
            distinct, "id"
        )
        find_links = functools.partial(_link_tile, search=search)
        links = store(
            map_groups(
                tiles, TILE_KEY, find_links, "a bigint, b bigint, partners bigint"
            ),
            "links",
        )
        degrees = links.groupBy(F.col("a").alias("first")).agg(
            F.sum("partners").alias("partners")
        )
        components = find_min_component_ids(links).withColumnRenamed("id", "first")
        clustered = by_content.join(degrees, "first", "left").join(
            components, "first", "left"
        )
        result = balanced_join(
            df.select("id", "content"), clustered, ["content"], "left", spread_by=["id"]
        ).select(
            F.col("id").alias(id_column),
            F.expr("coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links"),
            F.expr("coalesce(component_id, first, id) AS component_id"),
            F.expr("coalesce(component_id, first, id) = id AS kept"),
        )
        return materialize(result, "duplicates")


def _assign_cells(
    batches: Iterator[pa.RecordBatch], search: CollisionSearch
) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches, _CHUNK_COMPONENTS):
        shape_keys = (
            chunk["vector"].value_lengths().to_numpy().astype(np.int64) << 8
            | chunk["bits"].to_numpy()
        )
        for shape_key in np.unique(shape_keys):
            rows = chunk.filter(shape_keys == shape_key)
            cells = search.cells(
                normalize_rows(to_matrix(rows["vector"])), rows["bits"][0].as_py()
            )
            layouts = np.broadcast_to(np.arange(cells.shape[1]), cells.shape)
            groups = mix64(
                mix64((rows["space"].to_numpy()[:, None] + layouts).view("u8"))
                + cells.view("u8")
            )
            ids = np.repeat(rows["id"].to_numpy(), cells.shape[1])
            yield pa.record_batch(
                {
                    "group": groups.view(np.int64).ravel(),
                    "id": ids,
                    "layout": layouts.ravel(),
                }
            )


def _link_tile(tile: pa.RecordBatch, search: CollisionSearch) -> list[np.ndarray]:
    """Return each linked vector's id, the minimum id in its tile-local component, and its degree weighted by copies."""
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    unit_vecs = normalize_rows(to_matrix(tile["vector"]))
    low, high = get_block_indices(tile)
    is_candidate = (
        search.collisions(unit_vecs[low], unit_vecs[high]) >= search.required_collisions
    )
    if tile["low_block"][0] == tile["high_block"][0]:
        is_candidate &= low[:, None] < high
    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    low = low[row_mask]
    high = high[column_mask]
    is_candidate = is_candidate[row_mask][:, column_mask]
    for prev_cells in search.cells(unit_vecs, tile["bits"][0].as_py()).T[
        : tile["layout"][0].as_py()
    ]:
        is_candidate &= prev_cells[low, None] != prev_cells[high]
    is_linked = is_candidate & (unit_vecs[low] @ unit_vecs[high].T >= search.threshold)
    roots = np.arange(len(ids))
    degrees = np.zeros(len(ids), np.int64)
    for row in np.flatnonzero(is_linked.any(axis=1)):
        neighbours = high[is_linked[row]]
        merge_components(roots, low[row], neighbours)
        degrees[low[row]] += copies[neighbours].sum()
        degrees[neighbours] += copies[low[row]]
    return [column[degrees > 0] for column in (ids, ids[roots], degrees)]
