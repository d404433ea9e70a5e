"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

Similar sets share a prefix token under *every* global token ordering (Rong et al., 2013). The first ordering generates
candidates; within a task, the prefix filters of all orderings are intersected before a pair is verified.

1. Estimate shingle and word frequencies with corpus-wide counters. Every ordering puts rare tokens first.
2. Deduplicate documents with identical shingle sets.
3. Build candidate groups. A token's *anchor* is the smallest document id with that token in its prefix, and a
   *candidate group* holds all documents with a prefix token of the same anchor. Every candidate pair falls in some
   group, and a thousand near-duplicates produce a few groups rather than a million pairs.
4. Self-join each group in blocks. A few *pivots* are replicated to every block of a large group, which connects most
   of its near-duplicates at linear cost. Only the remaining members are then compared against all blocks.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brookmill.functions.names import field
from brookmill.llm.arrays import lists, pieces
from brookmill.llm.jaccard_tiles import cluster_similar_sets
from brookmill.llm.links import find_min_component_ids
from brookmill.llm.shingles import (
    TIEBREAK_BITS,
    HashLists,
    counter_indices,
    frequency_levels,
    prefix_lengths,
    extract_prefixes,
    shingle_sets,
    word_hashes,
)
from brookmill.llm.tiles import TILE_KEY, assign_tiles, map_groups
from brookmill.operators.joins import balanced_join, lookup_join
from brookmill.plans.stages import materialize, temporary_stages

BLOCK_SHINGLES = 2**18
NUM_PIVOTS = 16

_COUNTER_SLICES = 64
_CHUNK_BYTES = 2 * 2**20
# Fixed overhead added to a document's shingle count when sizing blocks. This bounds the size of a tile's pair matrix.
_DOCUMENT_WEIGHT = 256
# Extend the first ordering's prefix by one token per this many shingles. Each extra token raises the guaranteed prefix
# overlap of a similar pair by one.
_SHINGLES_PER_EXTRA_TOKEN = 32


class _JoinConfig(NamedTuple):
    """Similarity join settings. ``levels`` holds counter frequency levels: row 0 for shingles, row 1 for words."""

    width: int
    threshold: Fraction
    orders: int
    block_shingles: int
    levels: Broadcast

    def sets_of(self, texts: pa.Array) -> HashLists:
        return shingle_sets(word_hashes(texts), self.width, self.levels.value[1])


def similar_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    counter_bits: int = 22,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's id, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Two documents are connected if their sets of ``width``-word shingles (see :mod:`brookmill.llm.shingles`) have a
    Jaccard similarity of at least ``threshold``, evaluated in integer arithmetic. Shingles are compared by 57-bit
    hashes. ``orders``, ``counter_bits`` and ``block_shingles`` only affect performance. Two tables of
    ``2 ** counter_bits`` bytes are broadcast; larger corpora benefit from larger tables.

    Texts that are null or have no words never match. Ids must be integers: rows with a null id are dropped, and
    duplicate rows count once. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or min(width, orders) < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width and orders at least 1"
        )
    texts = documents.select(
        field(id_column).cast("bigint").alias("id"), field(text_column).alias("text")
    )
    texts = texts.filter("id IS NOT NULL")
    levels = texts.sparkSession.sparkContext.broadcast(
        _count_shingles(texts, width, 2**counter_bits)
    )
    config = _JoinConfig(
        width,
        Fraction(threshold).limit_denominator(10**6),
        orders,
        block_shingles,
        levels,
    )
    with temporary_stages() as store:
        profile_schema = (
            "id bigint, size bigint, hash1 bigint, hash2 bigint, prefix array<bigint>"
        )
        profiles = store(
            texts.mapInArrow(
                functools.partial(_profile_documents, join=config), profile_schema
            ),
            "profiles",
        )
        canonical_ids = materialize(
            _mark_exact_duplicates(profiles.drop("prefix")), "copies"
        )
        duplicates = canonical_ids.filter("id != first").select("id", "hash1")
        distinct = lookup_join(profiles, duplicates, duplicates.columns, "left_anti")
        members = store(
            _build_candidate_groups(
                store(_shared_prefix_tokens(distinct, config), "postings"), config
            ),
            "families",
        )
        member_texts = store(
            lookup_join(texts, members.select("id").distinct(), ["id"], "left_semi"),
            "texts",
        )
        edges = _link_candidate_groups(members, member_texts, config, store)
        components = find_min_component_ids(edges).withColumnRenamed("id", "first")
        labelled = balanced_join(
            canonical_ids, components, ["first"], "left", spread_by=["id"]
        )
    levels.unpersist()
    per_id = labelled.groupBy("id").agg(
        F.max("size"), F.min(F.coalesce("component_id", "first"))
    )
    return per_id.toDF(id_column, "n_shingles", "component_id")


def drop_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", **options: object
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`similar_groups` component, with all its columns.

    Rows with a null id and texts without words never match and are retained. Duplicate rows are reduced to one.
    """
    groups = materialize(similar_groups(documents, id_column, **options), "groups")
    duplicate_ids = groups.filter(field(id_column) != F.col("component_id")).select(
        field(id_column)
    )
    keyed = documents.filter(field(id_column).isNotNull())
    # Avoid the dropDuplicates shuffle unless the input has duplicate rows.
    keyed = (
        keyed.dropDuplicates([id_column]) if keyed.count() > groups.count() else keyed
    )
    deduped = lookup_join(
        keyed, duplicate_ids, [id_column], "left_anti", spread_by=[id_column]
    ).select(*map(field, keyed.columns))
    return deduped.union(documents.filter(field(id_column).isNull()))


def _count_shingles(texts: DataFrame, width: int, n_counters: int) -> np.ndarray:
    """Return the frequency level of each counter. Counts are computed per partition, then summed by slice."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = None
        for chunk in pieces(batches, _CHUNK_BYTES):
            counts = np.zeros((2, n_counters), np.uint32) if counts is None else counts
            words = word_hashes(chunk["text"])
            for counters, hashes in zip(counts, (shingle_sets(words, width), words)):
                np.add.at(
                    counters, counter_indices(hashes.values, n_counters), np.uint32(1)
                )
        if counts is not None:
            parts = [
                zstandard.compress(part.tobytes(), 1)
                for part in counts.reshape(_COUNTER_SLICES, -1)
            ]
            yield pa.record_batch(
                {"slice": np.arange(_COUNTER_SLICES), "counts": parts}
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for chunk in pieces(batches):
            for slice_id, part in zip(
                chunk["slice"].to_pylist(), chunk["counts"].to_pylist()
            ):
                totals[slice_id] = totals.get(slice_id, np.int64(0)) + np.frombuffer(
                    zstandard.decompress(part), np.uint32
                )
        for slice_id, total in totals.items():
            yield pa.record_batch(
                {"slice": [slice_id], "levels": [frequency_levels(total).tobytes()]}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "slice bigint, counts binary"
    )
    slices = sorted(
        partial_counts.repartition("slice")
        .mapInArrow(merge_counts, "slice bigint, levels binary")
        .collect()
    )
    return np.frombuffer(
        b"".join(row.levels for row in slices) or bytes(2 * n_counters), np.uint8
    ).reshape(2, -1)


def _profile_documents(
    batches: Iterator[pa.RecordBatch], join: _JoinConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle count, 128-bit shingle set hash, and prefix under the first ordering."""
    for chunk in pieces(batches, _CHUNK_BYTES):
        sets = join.sets_of(chunk["text"])
        sizes = sets.sizes()
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, sets.each())), np.int64
        )
        lengths = np.minimum(
            sizes,
            prefix_lengths(sizes, join.threshold) + sizes // _SHINGLES_PER_EXTRA_TOKEN,
        )
        prefix = extract_prefixes(sets, lengths, join.levels.value[0], order=0)
        columns = [
            chunk["id"],
            sizes,
            digests[::2],
            digests[1::2],
            lists(prefix.values.view(np.int64), prefix.offsets),
        ]
        yield pa.record_batch(columns, ["id", "size", "hash1", "hash2", "prefix"])


def _mark_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Add ``first``, the smallest id with an identical shingle set. Empty sets are not treated as duplicates."""
    canonical_ids = (
        profiles.filter("size > 0")
        .groupBy("hash1", "hash2")
        .agg(F.min("id").alias("first"))
    )
    joined = balanced_join(
        profiles, canonical_ids, ["hash1", "hash2"], "left", spread_by=["id"]
    )
    return joined.withColumn("first", F.coalesce("first", "id"))


def _extra_prefix_tokens(join: _JoinConfig) -> Column:
    """Return a lower bound on the extra prefix tokens of any set similar to one of ``size`` shingles.

    Under the first ordering, a similar pair shares strictly more than this many prefix tokens.
    """
    min_match_size = (
        f"size * {join.threshold.numerator} div {join.threshold.denominator}"
    )
    return F.expr(f"{min_match_size} div {_SHINGLES_PER_EXTRA_TOKEN}")


def _shared_prefix_tokens(profiles: DataFrame, join: _JoinConfig) -> DataFrame:
    """Return ``token, id, size`` postings for sets with enough shared prefix tokens to possibly match.

    Tokens estimated to be frequent are assumed to be shared, so only rare tokens are used as shuffle keys here.
    """
    postings = profiles.selectExpr("explode(prefix) AS token", "id", "size")
    is_rare = F.col("token") < 2**TIEBREAK_BITS
    rare = postings.filter(is_rare).withColumn(
        "holders", F.count("*").over(Window.partitionBy("token"))
    )
    shared = rare.filter("holders > 1").drop("holders").union(postings.filter(~is_rare))
    with_counts = shared.withColumn(
        "n_shared", F.count("*").over(Window.partitionBy("id"))
    )
    return with_counts.filter(F.col("n_shared") > _extra_prefix_tokens(join)).drop(
        "n_shared"
    )


def _build_candidate_groups(postings: DataFrame, join: _JoinConfig) -> DataFrame:
    """Return ``group, id, size`` for each member of each candidate group.

    Most of a long document's groups come from one or two tokens shared by chance. Prune the memberships backed by the
    fewest tokens, discarding at most half its extra prefix tokens. Even with both sides pruned, every similar pair
    still shares at least one token.
    """
    anchors = (
        postings.groupBy("token")
        .agg(F.min("id").alias("group"), F.max("id").alias("last"))
        .filter("group < last")
    )
    memberships = (
        balanced_join(postings, anchors, ["token"], spread_by=["id"])
        .groupBy("group", "id", "size")
        .count()
    )
    cumulative_tokens = F.sum("count").over(
        Window.partitionBy("id").orderBy("count", "group")
    )
    retained = memberships.withColumn("given_up", cumulative_tokens).filter(
        2 * F.col("given_up") > _extra_prefix_tokens(join)
    )
    return retained.select("group", "id", "size")


def _link_candidate_groups(
    members: DataFrame,
    texts: DataFrame,
    join: _JoinConfig,
    store: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Return edges ``a, b`` that form the same connected components as the similar pairs in each candidate group."""
    weight = F.least(F.col("size") + _DOCUMENT_WEIGHT, F.lit(join.block_shingles))
    block_roots = store(
        _join_tiles(_assign_blocks_with_pivots(members, weight, join), texts, join),
        "blocks",
    )
    edges = block_roots.selectExpr("id AS a", "root AS b")
    multi_block = block_roots.filter("divided")
    if not multi_block.count():
        return edges
    component_sizes = multi_block.groupBy("group", "root").count()
    largest_components = component_sizes.groupBy("group").agg(
        F.max(F.struct("count", "root")).alias("core")
    )
    flagged_members = (
        balanced_join(multi_block, largest_components, ["group"], spread_by=["id"])
        .groupBy("group", "id", "size", "divided")
        .agg(F.bool_and(F.expr("root != core.root")).alias("leading"))
    )
    tiles = assign_tiles(
        store(flagged_members, "strays"),
        join.block_shingles,
        among_leading=True,
        weight=weight,
    )
    return edges.union(
        _join_tiles(tiles.withColumn("pilot", F.lit(False)), texts, join).select(
            "id", "root"
        )
    )


def _assign_blocks_with_pivots(
    members: DataFrame, weight: Column, join: _JoinConfig
) -> DataFrame:
    group_sizes = members.groupBy("group").agg(
        F.ceil(F.sum(weight) / join.block_shingles).cast("int").alias("n_blocks"),
        F.count("*").alias("n_members"),
    )
    is_pivot = (
        f"pmod(xxhash64(id), n_members) < least({NUM_PIVOTS}, n_members div n_blocks)"
    )
    blocks = "if(pilot, sequence(0, n_blocks - 1), array(pmod(hash(id), n_blocks)))"
    return (
        balanced_join(
            members, group_sizes.filter("n_members > 1"), ["group"], spread_by=["id"]
        )
        .withColumn("pilot", F.expr(is_pivot))
        .selectExpr(
            "group",
            "id",
            "pilot",
            "n_blocks > 1 AS divided",
            f"explode({blocks}) AS block",
        )
        .withColumns({"low_block": F.col("block"), "high_block": F.col("block")})
    )


def _join_tiles(tiles: DataFrame, texts: DataFrame, join: _JoinConfig) -> DataFrame:
    """Label each tile member with the ``root`` of its connected component within that tile.

    The root is a pivot (flagged by the ``pilot`` column) if the component has one, otherwise its smallest id.
    """

    def join_tile(tile: pa.RecordBatch) -> list[np.ndarray]:
        tile = tile.take(
            np.lexsort(
                (tile["id"].to_numpy(), ~tile["pilot"].to_numpy(zero_copy_only=False))
            )
        )
        ids = tile["id"].to_numpy()
        blocks = tile["block"].to_numpy()
        sets = join.sets_of(tile["text"])
        pair_mask = ~np.tri(len(tile), dtype=bool)
        if tile["low_block"][0] != tile["high_block"][0]:
            pair_mask &= blocks[:, None] != blocks
        roots = cluster_similar_sets(
            sets, pair_mask, join.threshold, join.levels.value[0], join.orders
        )
        return [
            tile["group"].to_numpy(),
            ids,
            sets.sizes(),
            tile["divided"].to_numpy(zero_copy_only=False),
            ids[roots],
        ]

    rows = tiles.join(texts, "id").select(
        *TILE_KEY, "block", "id", "pilot", "divided", "text"
    )
    return map_groups(
        rows,
        TILE_KEY,
        join_tile,
        "group bigint, id bigint, size bigint, divided boolean, root bigint",
    )
