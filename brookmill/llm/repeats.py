"""Exact substring deduplication of a corpus using a bucketed suffix array.

1. Sample suffixes to choose splitters, which range-partition the suffixes by prefix.
2. Each task converts its texts to suffix runs (see :mod:`brookmill.llm.suffix_runs`), deduplicates them map-side,
   and shuffles the distinct runs to their buckets as compressed payloads.
3. Sort each bucket with multikey quicksort and mark the bytes of equal adjacent entries for removal.

Prefixes frequent enough to span a bucket boundary are hot keys (``Splitters.ties``). Suffixes are checked against them
before the shuffle. A matching suffix is partitioned on a longer key, and a full-length match is a known duplicate of a
suffix across the boundary, so its text is not shuffled. This prevents data skew, however common a passage is.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brookmill.functions.names import field, quote
from brookmill.llm.arrays import flatten_bytes, pieces, mix64
from brookmill.llm.suffix_runs import (
    RUN_DTYPE,
    SPAN_DTYPE,
    Runs,
    gram_length,
    merge_spans,
    find_repeated_windows,
    runs_from_parts,
    runs_from_texts,
)
from brookmill.llm.suffix_sort import KEY_BYTES
from brookmill.llm.tiles import map_groups
from brookmill.plans.stages import materialize

MAX_LENGTH = 2048
BUCKET_BYTES = 16 * 2**20
BUCKETS_PER_TASK = 4
SAMPLES_PER_BUCKET = 32
# The sample only affects partitioning. Above this size, ranges are further partitioned by hash.
MAX_SAMPLE_BYTES = 48 * 2**20

_HOT_KEY_SAMPLE_THRESHOLD = 8
_RUNS_PER_SAMPLE = 32
_PAYLOAD_SCHEMA = "bucket bigint, n_runs int, n_spans int, parcel binary"


class Splitters(NamedTuple):
    """Sorted range boundaries (``cuts``), sorted hot keys (``ties``), and the number of buckets per range."""

    cuts: np.ndarray
    ties: np.ndarray
    buckets_per_range: int

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        words = keys.view(np.uint64).reshape(len(keys), keys.itemsize // KEY_BYTES)
        hashes = mix64(
            words @ (mix64(np.arange(words.shape[1], dtype=np.uint64)) | np.uint64(1))
        )
        sub_buckets = (hashes % np.uint64(self.buckets_per_range)).astype(np.int64)
        return np.searchsorted(self.cuts, keys) * self.buckets_per_range + sub_buckets

    def is_tie(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ties, keys, "right") > np.searchsorted(
            self.ties, keys
        )


def remove_repeats(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 200,
    **tuning_options: int,
) -> DataFrame:
    """Add ``removed_spans`` (sorted, zero-based ``start, stop`` byte offsets) and ``kept`` (the remaining bytes).

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs at another position, including
    same-document and overlapping occurrences. All copies are removed. ``kept`` is binary because a span may start
    inside a multi-byte character.

    Null text is treated as empty, and texts shorter than ``length`` bytes are unchanged. Ids must be integers. Rows
    with a null id are excluded from matching and left unchanged; duplicate rows count as ordinary duplicates. Existing
    columns with either output name are overwritten, and all other columns pass through.
    """
    repeated_spans = find_repeated_spans(
        documents, id_column, text_column, length, **tuning_options
    )
    spans_by_doc = repeated_spans.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )
    joined = documents.join(
        spans_by_doc, documents[quote(id_column)] == spans_by_doc["id"], "left"
    )
    removed_spans = F.coalesce(spans_by_doc["spans"], F.array())
    text_bytes = F.coalesce(documents[quote(text_column)].cast("binary"), F.lit(b""))
    gap_starts = F.concat(F.array(F.lit(0)), removed_spans["stop"])
    gap_stops = F.concat(removed_spans["start"], F.array(F.octet_length(text_bytes)))

    def remove_spans(data: Column) -> Column:
        gaps = F.zip_with(
            gap_starts,
            gap_stops,
            lambda start, stop: data.substr(start + 1, stop - start),
        )
        return F.array_join(gaps.cast("array<string>"), "").cast("binary")

    passthrough_columns = [
        documents[quote(name)]
        for name in documents.drop("removed_spans", "kept").columns
    ]
    return joined.select(
        *passthrough_columns,
        removed_spans.alias("removed_spans"),
        F.transform(F.array(text_bytes), remove_spans)[0].alias("kept"),
    )


def find_repeated_spans(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 200,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return ``id, start, stop`` for each maximal span that :func:`remove_repeats` removes.

    ``bucket_bytes`` is the approximate amount of data a task sorts at once; it does not affect the result.
    """
    if not KEY_BYTES <= length <= MAX_LENGTH:
        raise ValueError(
            f"length must be from {KEY_BYTES} to {MAX_LENGTH} bytes, not {length}"
        )
    texts = documents.select(
        field(id_column).cast("bigint"), field(text_column).cast("binary")
    ).toDF("id", "text")
    texts = texts.filter(f"id IS NOT NULL AND octet_length(text) >= {length}")
    splitters = _choose_splitters(texts, length, bucket_bytes)
    # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions("id", "text")
    payloads = sorted_texts.mapInArrow(
        functools.partial(_partition_runs, splitters=splitters, length=length),
        _PAYLOAD_SCHEMA,
    )
    n_tasks = (
        (len(splitters.cuts) + 1) * splitters.buckets_per_range // BUCKETS_PER_TASK
    )
    sort_bucket = functools.partial(_sort_bucket, length=length)
    spans = materialize(
        map_groups(
            payloads, ["bucket"], sort_bucket, "id bigint, start int, stop int", n_tasks
        )
    )
    span_window = Window.partitionBy("id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = F.when(
        prev_max_stop.isNull() | (F.col("start") > prev_max_stop), F.col("start")
    )
    return (
        spans.withColumn("opening", merged_start)
        .select("id", F.max("opening").over(span_window).alias("start"), "stop")
        .groupBy("id", "start")
        .agg(F.max("stop").alias("stop"))
    )


def _choose_splitters(texts: DataFrame, length: int, bucket_bytes: int) -> Splitters:
    windows_per_run = (length - gram_length(length) + 2) / 2
    run_bytes = length + windows_per_run
    n_runs = max(
        (texts.selectExpr("sum(octet_length(text))").first()[0] or 0) / windows_per_run,
        1,
    )
    n_buckets = math.ceil(n_runs * run_bytes / bucket_bytes)
    n_ranges = max(
        n_buckets, BUCKETS_PER_TASK * texts.sparkSession.sparkContext.defaultParallelism
    )
    n_ranges = min(n_ranges, int(MAX_SAMPLE_BYTES / run_bytes / SAMPLES_PER_BUCKET))
    rate = min(1.0, n_ranges * SAMPLES_PER_BUCKET / n_runs)
    document_rate = min(1.0, rate * _RUNS_PER_SAMPLE)
    sample_runs = functools.partial(
        _sample_runs, rate=rate / document_rate, length=length
    )
    sample, _ = _deserialize_payloads(
        texts.sample(fraction=document_rate, seed=0)
        .mapInArrow(sample_runs, _PAYLOAD_SCHEMA)
        .toArrow(),
        length,
    )

    hot_keys = [sample.pick(slice(0)).cores()]

    def detect_hot_keys(keys: np.ndarray) -> np.ndarray:
        unique_keys, inverse, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        hot_keys.append(unique_keys[counts >= _HOT_KEY_SAMPLE_THRESHOLD])
        return counts[inverse] >= _HOT_KEY_SAMPLE_THRESHOLD

    _, keys, _ = _split_hot_keys(sample, detect_hot_keys)
    step = max(1, len(keys) // n_ranges)
    boundaries = np.unique(np.sort(keys)[step::step])
    return Splitters(
        boundaries,
        np.unique(np.concatenate(hot_keys)),
        max(1, round(n_buckets / (len(boundaries) + 1))),
    )


def _sample_runs(
    batches: Iterator[pa.RecordBatch], rate: float, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield a hash-based sample of the runs that :func:`_partition_runs` would shuffle."""
    for runs, _ in _deduplicate_runs(batches, length):
        hashes = mix64(
            mix64(runs.rows["id"].astype(np.uint64))
            + runs.rows["anchor"].astype(np.uint64)
        )
        sampled = runs.pick(hashes <= rate * 2.0**64)
        yield _serialize_buckets(
            sampled,
            np.zeros(len(sampled.rows), np.int64),
            np.empty(0, SPAN_DTYPE),
            np.empty(0, np.int64),
        )


def _partition_runs(
    batches: Iterator[pa.RecordBatch], splitters: Splitters, length: int
) -> Iterator[pa.RecordBatch]:
    """Partition runs into per-bucket payloads. Spans already resolved as duplicates can go to any bucket."""
    n_buckets = (len(splitters.cuts) + 1) * splitters.buckets_per_range
    for runs, duplicate_runs in _deduplicate_runs(batches, length):
        runs, keys, hot_windows = _split_hot_keys(runs, splitters.is_tie)
        resolved_spans = merge_spans(duplicate_runs.plus(hot_windows).covered())
        yield _serialize_buckets(
            runs,
            splitters.buckets(keys),
            resolved_spans,
            resolved_spans["id"] % n_buckets,
        )


def _deduplicate_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[tuple[Runs, Runs]]:
    """For each chunk, yield its runs deduplicated by text, and all runs whose text is duplicated within it."""
    for chunk in pieces(batches):
        for runs in runs_from_texts(chunk["id"].to_numpy(), chunk["text"], length):
            text_codes = runs.texts().dictionary_encode().indices.to_numpy()
            _, first_indices, counts = np.unique(
                text_codes, return_index=True, return_counts=True
            )
            yield runs.pick(first_indices), runs.pick(counts[text_codes] > 1)


def _split_hot_keys(
    runs: Runs, is_hot_key: Callable[[np.ndarray], np.ndarray]
) -> tuple[Runs, np.ndarray, Runs]:
    """Return the runs to sort, their partition keys, and the individual windows that are themselves hot keys.

    The initial key is the anchor n-gram, which every window contains regardless of its lead (offset to the anchor).
    When a key is hot, the lead range is bisected so that the windows in each half share a longer key. Identical
    windows are always routed the same way.
    """
    low = np.zeros(len(runs.rows), np.int64)
    high = np.full(len(runs.rows), runs.length - gram_length(runs.length))
    runs_to_sort = hot_windows = runs.pick(slice(0))
    partition_keys = [runs_to_sort.cores()]
    while len(runs.rows):
        keys = runs.with_leads(low, high).cores()
        is_hot = is_hot_key(keys)
        runs_to_sort = runs_to_sort.plus(runs.pick(~is_hot))
        hot_windows = hot_windows.plus(runs.pick(is_hot & (low == high)))
        partition_keys.append(keys[~is_hot])
        is_hot &= low < high
        runs = runs.pick(is_hot).plus(runs.pick(is_hot))
        middle = (low[is_hot] + high[is_hot]) // 2
        low = np.append(low[is_hot], middle + 1)
        high = np.append(middle, high[is_hot])
        runs = runs.with_leads(
            np.maximum(runs.rows["least"], low), np.minimum(runs.rows["most"], high)
        )
        has_windows = runs.spread() >= 0
        runs = runs.pick(has_windows)
        low = low[has_windows]
        high = high[has_windows]
    return runs_to_sort, np.concatenate(partition_keys), hot_windows


def _sort_bucket(parcels: pa.RecordBatch, length: int) -> list[np.ndarray]:
    runs, resolved_spans = _deserialize_payloads(parcels, length)
    repeated_spans = np.append(resolved_spans, find_repeated_windows(runs).covered())
    return [repeated_spans[name] for name in SPAN_DTYPE.names]


def _serialize_buckets(
    runs: Runs,
    run_buckets: np.ndarray,
    resolved_spans: np.ndarray,
    span_buckets: np.ndarray,
) -> pa.RecordBatch:
    """Return one row per bucket, with a compressed payload of its runs, resolved spans and run texts."""
    run_order = np.argsort(run_buckets, kind="stable")
    span_order = np.argsort(span_buckets, kind="stable")
    runs, resolved_spans = runs.pick(run_order), resolved_spans[span_order]
    data, offsets = flatten_bytes(runs.texts())
    bucket_ids = np.union1d(run_buckets, span_buckets)
    run_offsets = np.append(
        np.searchsorted(run_buckets[run_order], bucket_ids), len(run_buckets)
    )
    span_offsets = np.append(
        np.searchsorted(span_buckets[span_order], bucket_ids), len(resolved_spans)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(
            runs.rows[a:b].tobytes()
            + resolved_spans[c:d].tobytes()
            + data[offsets[a] : offsets[b]].tobytes()
        )
        for (a, b), (c, d) in zip(pairwise(run_offsets), pairwise(span_offsets))
    ]
    counts = (
        pa.array(np.diff(bucket_offsets), pa.int32())
        for bucket_offsets in (run_offsets, span_offsets)
    )
    return pa.record_batch(
        [bucket_ids, *counts, pa.array(payloads, pa.binary())],
        ["bucket", "n_runs", "n_spans", "parcel"],
    )


def _deserialize_payloads(
    parcels: pa.RecordBatch | pa.Table, length: int
) -> tuple[Runs, np.ndarray]:
    rows = []
    resolved_spans = [np.empty(0, SPAN_DTYPE)]
    texts = []
    decompress = zstandard.ZstdDecompressor().decompress
    for n_runs, n_spans, payload in zip(
        *(parcels[name].to_pylist() for name in ("n_runs", "n_spans", "parcel"))
    ):
        content = decompress(payload)
        rows.append(np.frombuffer(content, RUN_DTYPE, n_runs))
        resolved_spans.append(
            np.frombuffer(content, SPAN_DTYPE, n_spans, rows[-1].nbytes)
        )
        texts.append(
            np.frombuffer(content, np.uint8)[
                rows[-1].nbytes + resolved_spans[-1].nbytes :
            ]
        )
    return runs_from_parts(rows, texts, length), np.concatenate(resolved_spans)
