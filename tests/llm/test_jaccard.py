"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from brookmill.llm import queries
from brookmill.llm.jaccard import drop_near_duplicates, similar_groups
from brookmill.llm.jaccard_tiles import candidate_pairs
from brookmill.llm.shingles import shingle_sets, word_hashes
from tests.llm.support import connected_components, replace_random_words, random_text
from tests.support import assert_rows, create_df, collect_sorted_rows, run_sql

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def similar_pairs(sets, threshold_pct):
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    return [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def brute_force_clusters(rows, width, threshold_pct):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    return [
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in connected_components(
            sets, similar_pairs(sets, threshold_pct)
        ).items()
    ]


def test_handles_case_whitespace_short_texts_and_threshold_boundary(spark):
    tokens = [f"w{i}" for i in range(23)]
    texts = [
        None,
        "",
        " \t\n",
        "",
        "One",
        "oNE\x0b",
        "one one",
        "É",
        "é",
        "a b",
        "a b",
        "a b c",
        "a\fb\rc ",
    ]
    # Against the 20-shingle set, the 17-shingle subset has Jaccard similarity of exactly 0.85; the 16-shingle one is below it.
    texts += [
        " ".join(tokens),
        " ".join(tokens[:20]),
        " ".join(tokens[4:]),
        "la " * 4,
        "la " * 900,
    ]
    rows = [(2**40 - i * 2**37, text) for i, text in enumerate(texts)]
    assert_rows(
        similar_groups(
            create_df(spark, rows, DOCUMENT_SCHEMA), width=4, threshold=0.85
        ),
        brute_force_clusters(rows, 4, 85),
    )


@pytest.mark.usefixtures("no_broadcast")
def test_handles_large_clusters_chains_and_shared_passages_with_small_blocks(spark):
    rng = random.Random(5)
    original = random_text(rng, 90)
    passage = random_text(rng, 50)
    long_text = random_text(rng, 30_000)
    texts = [original] * 100 + [
        replace_random_words(rng, original, rng.randint(1, 3)) for _ in range(100)
    ]
    texts += [
        f"{passage} {random_text(rng, rng.randint(2, 14))}" for _ in range(60)
    ] + [long_text, replace_random_words(rng, long_text, 99)]
    texts.append(random_text(rng, 60))
    for _ in range(40):
        texts.append(replace_random_words(rng, texts[-1], 1))
    rng.shuffle(texts)
    result_df = similar_groups(
        create_df(spark, enumerate(texts), DOCUMENT_SCHEMA),
        counter_bits=12,
        block_shingles=6000,
    )
    assert_rows(result_df, brute_force_clusters(enumerate(texts), 5, 80))


def test_additional_orderings_prune_candidates_without_losing_similar_pairs():
    rng = random.Random(6)
    phrases = [random_text(rng, 7) for _ in range(40)]
    texts = [" ".join(rng.sample(phrases, 9)) for _ in range(80)]
    texts += [replace_random_words(rng, text, 1) for text in texts[:20]]
    sets = shingle_sets(word_hashes(pa.array(texts)), 5)
    pair_mask = ~np.tri(len(texts), dtype=bool)
    after_one, after_two, after_three = (
        candidate_pairs(sets, pair_mask, Fraction(4, 5), np.zeros(64, np.uint8), n)
        for n in (1, 2, 3)
    )
    true_pairs = similar_pairs(
        {i: shingles(text, 5) for i, text in enumerate(texts)}, 80
    )
    assert (
        after_one.sum() > after_two.sum() > after_three.sum()
        and len(true_pairs) == 20
        and all(after_three[pair] for pair in true_pairs)
    )


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    schema = "component_id int, doc_id bigint, text string, id string"
    expected = [
        (9, 1, "same words", "x"),
        (9, None, "same words", None),
        (None, 3, None, "z"),
        (9, 4, "", "z"),
    ]
    result_df = drop_near_duplicates(
        create_df(spark, [*expected, expected[0], (9, 2, "Same  words", "y")], schema)
    )
    assert result_df.columns == ["component_id", "doc_id", "text", "id"]
    assert_rows(result_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows(similar_groups(create_df(spark, [], DOCUMENT_SCHEMA)), [])


def test_near_duplicate_documents_query_on_sample_data(spark, small_sample_dir):
    rows = collect_sorted_rows(
        run_sql("SELECT doc_id, text FROM documents", small_sample_dir)
    )
    assert_rows(
        queries.near_duplicate_documents(spark, small_sample_dir),
        brute_force_clusters(rows, 4, 85),
    )
