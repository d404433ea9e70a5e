"""Tests for source mixing by hash threshold against a reference that sorts by the same hash."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brookmill.llm import queries
from brookmill.llm.mixing import mix, plan_mix, word_count
from brookmill.llm.sql import DOCUMENT_SIZES
from tests.llm.support import records
from tests.support import assert_matches_sql, assert_rows, create_df

DOCUMENT_SIZE_SCHEMA = "doc_id bigint, source string, size int"


def group_by_source(plan_df):
    rows_by_source = defaultdict(list)
    for row in records(plan_df):
        rows_by_source[row["source"]].append(row)
    return rows_by_source


def test_word_count_splits_on_ascii_whitespace(spark):
    expected = [
        (None, 0),
        ("", 0),
        (" \t\r\n", 0),
        ("a\x0bb\fc", 3),
        ("a b\x1fc", 1),
        ("w " * 100_000, 100_000),
    ]
    assert_rows(
        create_df(spark, expected, "text string, n int").select(
            "text", word_count(F.col("text"))
        ),
        expected,
    )


def test_assigns_weights_in_code_point_order_and_redistributes_excess(spark):
    sizes = {"B": 10, "a": 400, "～": 125, "\U0001f600": 265, None: 200}
    df = create_df(
        spark,
        [(i, source, size) for i, (source, size) in enumerate(sizes.items())],
        DOCUMENT_SIZE_SCHEMA,
    )
    plan_df = plan_mix(df, [3, 1, 2], F.col("size"), budget=1.5, max_epochs=2)
    # Two sources hit max_epochs immediately; the fourth hits it only after their excess is redistributed.
    assert_rows(
        plan_df.select("source", "target"),
        zip(sizes, [20.0, 350.0, 250.0, 530.0, 350.0]),
    )


def test_samples_hash_ordered_prefix_closest_to_target_and_nests_across_budgets(spark):
    rng = random.Random(8)
    sources = ["hot"] * 5 + ["a", "b", None]
    df = create_df(
        spark,
        [(i, rng.choice(sources), rng.randrange(99)) for i in range(40_000)],
        DOCUMENT_SIZE_SCHEMA,
    )
    df = df.withColumn("lot", F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4))
    copies = []
    for budget, num_partitions in ((0.3, 1), (1.4, 5)):
        plan = group_by_source(
            plan_mix(
                df.repartition(num_partitions),
                [3, 1, 2],
                F.col("size"),
                budget,
                max_epochs=2,
            )
        )
        for rows in plan.values():
            rows.sort(key=lambda row: row["lot"])
            sampled_size = sum(row["size"] * row["copies"] for row in rows)
            counts = [row["copies"] for row in rows]
            assert (
                counts == sorted(counts, reverse=True)
                and counts[0] - counts[-1] <= 1
                and counts[0] <= 2
            )
            assert abs(sampled_size - rows[0]["target"]) <= 49
        copies.append(
            {row["doc_id"]: row["copies"] for rows in plan.values() for row in rows}
        )
    assert len(copies[0]) == 40_000 and all(
        count <= copies[1][doc_id] for doc_id, count in copies[0].items()
    )


def test_mix_replicates_rows_with_nulls_duplicates_and_conflicting_columns(spark):
    schema = "doc_id bigint, source string, size int, copies string, document int"
    rows_to_upsample = [
        (1, None, 5, "x", 0),
        (1, None, 5, "x", 0),
        (None, None, None, None, None),
    ]
    df = create_df(
        spark,
        [*rows_to_upsample, (2, "unweighted", 10, "y", 0), (3, "wordless", 0, "z", 0)],
        schema,
    )
    mixed_df = mix(
        df, {None: 1, "wordless": 1, "absent": 1}, F.col("size"), max_epochs=2
    )
    assert mixed_df.columns == df.columns
    assert_rows(mixed_df, rows_to_upsample * 2)
    assert_rows(mix(df.limit(0), [1], F.col("size")), [])


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(create_df(spark, [], DOCUMENT_SIZE_SCHEMA), [1, -1], F.col("size"))


def test_source_mix_query_on_sample_data(spark, sample_dir):
    result_df = queries.source_mix(spark, sample_dir)
    assert_matches_sql(
        result_df.select("doc_id", "size", "source_size"), DOCUMENT_SIZES, sample_dir
    )
    sources = group_by_source(result_df).values()
    assert sum(rows[0]["target"] for rows in sources) == pytest.approx(
        1.5 * sum(r[0]["source_size"] for r in sources)
    )
    for rows in sources:
        assert 2 * abs(sum(row["taken"] for row in rows) - rows[0]["target"]) <= max(
            row["size"] for row in rows
        )
