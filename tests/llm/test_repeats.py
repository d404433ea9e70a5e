"""Tests for suffix-array deduplication against a brute-force sliding-window count."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brookmill.llm import queries, repeats
from brookmill.llm.repeats import remove_repeats
from brookmill.llm.suffix_runs import (
    merge_spans,
    find_repeated_windows,
    runs_from_texts,
)
from brookmill.llm.suffix_sort import multikey_quicksort
from tests.llm.support import replace_random_words, random_text, records
from tests.support import assert_rows, create_df, collect_sorted_rows, run_sql


def brute_force_remove_repeats(texts, length):
    """Yield the removed spans and the remaining bytes for each text."""
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield list(map(tuple, spans)), np.frombuffer(text, np.uint8)[~removed].tobytes()


def assert_matches_brute_force(spark, texts, length, **options):
    result_df = remove_repeats(
        create_df(spark, enumerate(texts), "doc_id bigint, text string"),
        length=length,
        **options,
    )
    rows = sorted(records(result_df), key=lambda row: row["doc_id"])
    actual = [
        ([tuple(span.values()) for span in row["removed_spans"]], row["kept"])
        for row in rows
    ]
    assert actual == list(
        brute_force_remove_repeats([(text or "").encode() for text in texts], length)
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=300))
def test_multikey_quicksort_orders_suffixes(content):
    data = np.array(content + [0] * 48, np.uint8)
    prefixes = [
        data[start : start + 40].tobytes()
        for start in multikey_quicksort(data, np.arange(len(content)), 40)
    ]
    assert prefixes == sorted(
        data[start : start + 40].tobytes() for start in range(len(content))
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0" * 5, b"ab", b"abc" * 7, b"c"]), max_size=30)
    ),
    st.integers(8, 60),
)
def test_sorted_runs_find_repeats_in_periodic_texts(fragment_lists, length):
    texts = [b"".join(fragments) for fragments in fragment_lists]
    run_batches = runs_from_texts(
        np.arange(len(texts)), pa.array(texts, pa.binary()), length
    )
    actual = [
        span
        for runs in run_batches
        for span in merge_spans(find_repeated_windows(runs).covered()).tolist()
    ]
    assert actual == [
        (i, *span)
        for i, (spans, _) in enumerate(brute_force_remove_repeats(texts, length))
        for span in spans
    ]


def test_handles_length_threshold_overlaps_and_document_boundaries(spark):
    rng = random.Random(1)
    exact_match, short_match, split_match = (rng.randbytes(100).hex() for _ in range(3))
    texts = [
        f"a{exact_match}b",
        f"c{exact_match}d",
        f"e{short_match[1:]}f",
        f"g{short_match[1:]}h",
        None,
        "",
        "x" * 200,
        "y" * 201,
    ]
    # Add two texts whose concatenation contains a third, and a match that ends inside a multi-byte character.
    texts += [
        random_text(rng, 50) + split_match[:100],
        split_match[100:] + random_text(rng, 50),
        split_match,
    ]
    texts += [exact_match[::-1] + ending for ending in "éè"]
    assert_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(200, repeats.BUCKET_BYTES), (200, 4000), (50, 4000)]
)
def test_handles_duplicates_shared_passages_and_long_texts(spark, length, bucket_bytes):
    rng = random.Random(2)
    passage = random_text(rng, 70)
    line = random_text(rng, 12)
    original = random_text(rng, 300)
    texts = [
        f"{random_text(rng, 40)} {rng.choice([passage, line])} {random_text(rng, 40)}"
        for _ in range(200)
    ]
    texts += (
        [original] * 100
        + [replace_random_words(rng, original, 4) for _ in range(20)]
        + ["la " * 2000]
    )
    texts.append(random_text(rng, 30_000) + passage + random_text(rng, 100) * 2)
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, length, bucket_bytes=bucket_bytes)


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    rng = random.Random(3)
    passage = random_text(rng, 30)
    texts = [
        f"{random_text(rng, 15)} {passage} {random_text(rng, 15)}".encode()
        for _ in range(3000)
    ]
    df = create_df(spark, enumerate(texts), "id bigint, text binary")
    splitters = repeats._choose_splitters(df, 200, 40_000)
    partitioned_runs = pa.Table.from_batches(
        repeats._partition_runs(iter(df.toArrow().to_batches()), splitters, 200)
    )
    bucket_sizes = (
        partitioned_runs.group_by("bucket")
        .aggregate([("n_runs", "sum")])["n_runs_sum"]
        .to_numpy()
    )
    assert len(splitters.ties) and bucket_sizes.max() < 0.1 * bucket_sizes.sum()


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = random_text(random.Random(4), 60)
    schema = "`doc.id` int, id string, kept int, spans int, start int"
    rows = [(None, text + "!", 1, 2, 3), (7, text, 1, 2, None), (7, text, 1, 2, None)]
    result_df = remove_repeats(create_df(spark, rows, schema), "doc.id", "id")
    assert result_df.columns == [
        "doc.id",
        "id",
        "spans",
        "start",
        "removed_spans",
        "kept",
    ]
    assert_rows(
        result_df.drop("id", "removed_spans"),
        [(None, 2, 3, f"{text}!".encode())] + [(7, 2, None, b"")] * 2,
    )
    assert_rows(remove_repeats(create_df(spark, [], schema), "doc.id", "id"), [])


def test_repeated_passages_query_on_sample_data(spark, small_sample_dir):
    ids, texts = zip(
        *collect_sorted_rows(
            run_sql("SELECT doc_id, encode(text) FROM documents", small_sample_dir)
        )
    )
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, text, (spans, remaining) in zip(
            ids, texts, brute_force_remove_repeats(texts, 200)
        )
    ]
    assert_rows(queries.repeated_passages(spark, small_sample_dir), expected)
