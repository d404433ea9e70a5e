"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Each document gets a sampling hash (the ``lot`` column) derived from its id. A source with a target of 1.4 times its
size contributes every document once, plus a second copy of those whose hash is below a threshold. The threshold is
found by refining a histogram of size by hash: locate the bucket where the budget is exhausted, subdivide it, and
repeat. Samples are nested, so increasing the budget only ever adds documents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brookmill.functions.names import field, quote
from brookmill.operators.joins import lookup_join
from brookmill.operators.ordered import OrderedGroups
from brookmill.plans.stages import materialize, temporary_stages

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 12
PLAN_COLUMNS = ("size", "source_size", "target", "copies")


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def plan_mix(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    size: Column,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its ``copies`` in the mix.

    A total of ``budget`` times the corpus size is allocated across sources by ``weights``: either a mapping, where
    missing sources have weight 0, or a sequence cycled over the sources in code point order, nulls last. Each target
    is capped at ``max_epochs`` times the source size, and the excess is redistributed. A source's sampled size is
    within half a document of its target. The mix is deterministic for the same ids and ``seed``, regardless of
    partitioning.

    Null is treated as a regular source, and a null size as 0. Rows of a source with duplicate or null ids share a hash
    and are sampled together. Existing columns with the same names as the output columns are overwritten. Empty input
    returns no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "at least one weight is needed, and weights, budget and max_epochs cannot be negative"
        )
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), field(id_column)), 64 - SAMPLING_HASH_BITS
    )
    passthrough = F.struct(*map(field, documents.drop(*PLAN_COLUMNS).columns))
    hashed_docs = documents.select(
        field(source_column).cast("string").alias("source"),
        F.coalesce(size.cast("bigint"), F.lit(0)).alias("size"),
        sampling_hash.alias("lot"),
        passthrough.alias("row"),
    )
    with temporary_stages() as store:
        hashes = store(hashed_docs.drop("row"), "lots")
        sources = store(
            hashes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
        )
        targets = _compute_target_sizes(
            store(_with_weights(sources, weights), "weights"), budget, max_epochs
        )
        thresholds = materialize(
            _compute_sampling_thresholds(hashes, targets, store), "thresholds"
        )
        joined = lookup_join(
            hashed_docs,
            thresholds,
            ["source"],
            null_safe=["source"],
            spread_by=["lot"],
            keys_like=hashes,
        )
    return joined.selectExpr(
        "row.*",
        "size",
        "source_size",
        "target",
        "epochs + if(lot < threshold, 1, 0) AS copies",
    )


def mix(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
    **options: float,
) -> DataFrame:
    """Return as many copies of each document as :func:`plan_mix` assigns, with its columns unchanged."""
    packed = documents.select(
        field(id_column).alias("doc_id"),
        field(source_column).alias("source"),
        size.alias("size"),
        F.struct(*map(quote, documents.columns)).alias("document"),
    )
    planned = plan_mix(packed, weights, F.col("size"), **options)
    return planned.select(F.inline(F.array_repeat("document", F.col("copies"))))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return lookup_join(
            sources, source_weights, ["source"], "left", null_safe=["source"]
        ).fillna(0.0, ["weight"])
    numbered = OrderedGroups(
        sources, [], [F.col("source").isNull(), "source"]
    ).numbered("place")
    weight_array = F.lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", F.get(weight_array, F.expr(f"int((place - 1) % {len(weights)})"))
    ).drop("place")


def _compute_target_sizes(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources to the rest (water-filling)."""
    max_size = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_size
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, max_size).otherwise(0.0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * scale, max_size).alias("target"),
            )
        scale = next_scale


def _compute_sampling_thresholds(
    hashes: DataFrame, targets: DataFrame, store: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Add each source's number of full ``epochs`` and the hash ``threshold`` below which documents get an extra copy.

    While a source is unresolved (``open``), its threshold is the lower bound of its boundary bucket, and ``missing`` is
    the size still to be sampled from that bucket.
    """
    state = targets.selectExpr(
        "*",
        "coalesce(int(try_divide(target, source_size)), 0) AS epochs",
        "0L AS threshold",
    )
    state = state.selectExpr(
        "*", "target - epochs * source_size AS missing"
    ).withColumn("open", F.expr("missing > 0"))
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = _refine_boundary_buckets(
            hashes, state.filter("open").select("source", "threshold", "missing"), shift
        )
        joined = state.join(boundaries, F.expr("source <=> boundary_source"), "left")
        state_updates = {
            "threshold": F.expr(
                f"""CASE WHEN bucket IS NULL THEN threshold
                         WHEN first_lot < last_lot THEN shiftleft(bucket, {shift})
                         ELSE first_lot + if(2 * (missing - before) >= size, 1, 0) END"""
            ),
            "missing": F.expr("missing - before"),
            "open": F.expr("coalesce(first_lot < last_lot, false)"),
        }
        state = store(
            joined.withColumns(state_updates).select(*state.columns), "thresholds"
        )
        if not state.filter("open").count():
            break
    return state.drop("missing", "open")


def _refine_boundary_buckets(
    hashes: DataFrame, unresolved_sources: DataFrame, shift: int
) -> DataFrame:
    """Subdivide each source's boundary bucket and return the sub-bucket where its budget is exhausted."""
    boundary_rows = lookup_join(
        hashes, unresolved_sources, ["source"], null_safe=["source"], spread_by=["lot"]
    ).filter(
        f"size > 0 AND shiftright(lot, {shift + BUCKET_BITS}) = shiftright(threshold, {shift + BUCKET_BITS})"
    )
    histogram = boundary_rows.groupBy(
        "source", "missing", F.shiftright("lot", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.min("lot").alias("first_lot"),
        F.max("lot").alias("last_lot"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - F.col("size")
    return (
        histogram.withColumn("before", preceding_size)
        .filter("before <= missing AND missing < before + size")
        .selectExpr(
            "source AS boundary_source",
            "bucket",
            "size",
            "before",
            "first_lot",
            "last_lot",
        )
    )
