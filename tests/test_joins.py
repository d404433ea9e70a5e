"""Test that salted and size-aware joins return the same rows as regular joins."""

import random

import pytest
from pyspark.sql import functions as F

from brookmill.operators.joins import balanced_join, equi_join, lookup_join, salted_join
from brookmill.operators.skew import frequent_values
from brookmill.plans.stages import materialize
from brookmill.session import scoped_settings
from tests.support import assert_rows, create_df, physical_plan, collect_sorted_rows


@pytest.fixture
def facts(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice([1, 1, 1, None, None, rng.randrange(40)]), i // 2)
        for i in range(900)
    ]
    return create_df(spark, rows, "key int, fact int")


@pytest.fixture
def details(spark):
    rows = [
        (1, "first"),
        (1, "second"),
        (None, "nobody"),
        (2**40, "wide"),
        *((key, "other") for key in range(2, 20)),
    ]
    return create_df(spark, rows, "key bigint, detail string")


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("null_safe", [[], ["key"]])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_equi_join(facts, details, how, null_safe):
    salted_df = salted_join(facts, details, ["key"], how, null_safe=null_safe)
    assert "_salt" in physical_plan(salted_df)
    assert_rows(
        salted_df,
        collect_sorted_rows(
            equi_join(facts, details, ["key"], how, null_safe=null_safe)
        ),
    )


def test_salted_join_rejects_full_outer_join(facts, details):
    with pytest.raises(ValueError, match="full"):
        salted_join(facts, details, ["key"], "full")


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    skewed_df = materialize(
        spark.range(30_000).selectExpr("if(id % 2 = 0, 0, id) AS key")
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = salted_join(skewed_df, spark.range(30_000).toDF("key"), ["key"])
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 9_000


def test_null_keys_match_only_in_null_safe_joins(spark):
    left = create_df(spark, [(1, "foo"), (2, None)], "id int, value string")
    right = create_df(spark, [("bar",), (None,)], "value string")
    assert_rows(equi_join(left, right, ["value"]), [])
    assert_rows(equi_join(left, right, ["value"], null_safe=["value"]), [(2, None)])
    assert_rows(
        equi_join(left, right, ["value"], "right", null_safe=["value"]),
        [(2, None), (None, "bar")],
    )
    assert_rows(
        equi_join(left, right, ["value"], "full", null_safe=["value"]),
        [(1, "foo"), (2, None), (None, "bar")],
    )


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_join_broadcasts_only_within_size_limit(facts, details):
    broadcast_df, shuffled_df = (
        lookup_join(facts, details, ["key"], max_bytes=limit) for limit in (10_000, 100)
    )
    assert "BroadcastHashJoin" in physical_plan(broadcast_df)
    assert "Broadcast" not in physical_plan(shuffled_df)
    assert_rows(broadcast_df, collect_sorted_rows(shuffled_df))


def test_balanced_join_skips_salting_when_spark_broadcasts(facts, details):
    plan = physical_plan(balanced_join(facts, details, ["key"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_finds_frequent_values_in_high_cardinality_columns(spark):
    key_expr = "CASE WHEN id < 1000 THEN -1 WHEN id % 50 = 0 THEN NULL WHEN id % 500 = 1 THEN -2 ELSE id END AS key"
    frequent_df = frequent_values(
        spark.range(100_000).selectExpr(key_expr, "id"), ["key", "id"], min_share=0.01
    )
    assert_rows(frequent_df, [("key", "-1", 1000), ("key", None, 1980)])
