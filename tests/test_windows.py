"""Tests that sliced windows match native Spark windows and split large groups."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from brookmill.operators.ordered import (
    OrderedGroups,
    RunningAggregate,
    descending,
    running_count,
)
from brookmill.operators.ranking import exact_quantiles, with_ranks
from brookmill.operators.timeline import (
    as_of_join,
    fill_missing_days,
    number_sessions,
    with_rolling_sum,
)
from tests.support import assert_rows, create_df, collect_sorted_rows

START = datetime(2024, 1, 1)
ORDER_VALUES = {
    "double": [None, float("-inf"), -0.0, 0.0, 0.1 + 0.2, 0.3, float("nan")],
    "string": [None, "", "a", "a\0", 'q"', "～", "\U0001f600"],
    "timestamp": [None, datetime(1, 1, 1), START, START + timedelta(microseconds=1)],
    "timestamp_ntz": [None, START, START + timedelta(microseconds=1)],
    "date": [None, date(1969, 12, 31), date(2024, 2, 29)],
    "decimal(30,10)": [
        None,
        Decimal("-1e-10"),
        Decimal("12345678901234567890.0000000001"),
    ],
}


def make_skewed_df(spark, order_type="double", count=300):
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None] * 3 + list("abcdef")
    rows = [
        (
            rng.choice(keys),
            rng.choice(ORDER_VALUES[order_type]),
            i,
            rng.choice([None, -3, 1, 50]),
        )
        for i in range(count)
    ]
    return create_df(
        spark, rows, f"key string, rank_by {order_type}, id int, value int"
    )


def running_columns(window):
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return [
        F.row_number().over(window),
        F.sum("value").over(running_window),
        F.min("value").over(running_window),
    ]


RUNNING_AGGREGATES = {
    "place": running_count(),
    "total": RunningAggregate(F.sum, "value"),
    "least": RunningAggregate(F.min, "value"),
}


@pytest.mark.parametrize("kind", ORDER_VALUES)
def test_running_aggregates_match_native_window_for_each_order_type(spark, kind):
    df = make_skewed_df(spark, kind)
    expected_df = df.select(
        "id", *running_columns(Window.partitionBy("key").orderBy("rank_by", "id"))
    )
    sliced_df = OrderedGroups(df, ["key"], ["rank_by", "id"]).with_running(
        RUNNING_AGGREGATES
    )
    assert_rows(
        sliced_df.select("id", *RUNNING_AGGREGATES), collect_sorted_rows(expected_df)
    )


@pytest.mark.parametrize("slices", [1, 5, 1000])
def test_unpartitioned_running_aggregates_in_descending_order(spark, slices):
    df = make_skewed_df(spark)
    expected_df = df.select(
        "id", *running_columns(Window.orderBy(F.desc_nulls_last("value"), "id"))
    )
    sliced_df = OrderedGroups(
        df, [], [*descending("value"), "id"], slices
    ).with_running(RUNNING_AGGREGATES)
    assert_rows(
        sliced_df.select("id", *RUNNING_AGGREGATES), collect_sorted_rows(expected_df)
    )


@pytest.mark.parametrize("slices", [1, 20, 1000])
def test_with_neighbours_handles_slices_smaller_than_window_frame(spark, slices):
    def build_window_columns(window):
        return {
            "back": F.lag("id", 3).over(window),
            "ahead": F.lead("id", 2).over(window),
            "mean": F.avg("value").over(window.rowsBetween(-3, 2)),
        }

    df = make_skewed_df(spark)
    expected_df = df.withColumns(
        build_window_columns(Window.partitionBy("key").orderBy("rank_by", "id"))
    )
    sliced_df = OrderedGroups(df, ["key"], ["rank_by", "id"], slices).with_neighbours(
        build_window_columns, before=3, after=2
    )
    assert_rows(
        sliced_df.drop("rank_by"), collect_sorted_rows(expected_df.drop("rank_by"))
    )


def test_hot_key_is_split_into_small_window_partitions(spark):
    df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, -1, id % 5000) AS key")
    numbered_df = OrderedGroups(df, ["key"], ["id"]).with_neighbours(
        lambda window: {"n": F.row_number().over(window)}
    )
    assert numbered_df.agg(F.max("n")).first()[0] < 4_000


def test_row_numbering_handles_empty_input(spark):
    assert_rows(
        OrderedGroups(make_skewed_df(spark, count=0), ["key"], ["id"]).numbered(
            "place"
        ),
        [],
    )


@pytest.mark.usefixtures("no_broadcast")
def test_ranks_with_many_ties_and_null_groups(spark):
    df = make_skewed_df(spark)
    window = Window.partitionBy("key").orderBy("value")
    expected_df = df.select("id", F.rank().over(window), F.dense_rank().over(window))
    assert_rows(
        with_ranks(df, "value", ["key"]).select("id", "rank", "dense_rank"),
        collect_sorted_rows(expected_df),
    )


def test_exact_quantiles_use_nearest_rank(spark):
    rows = (
        [("a", i) for i in range(1, 21)]
        + [(None, i // 10) for i in range(21)]
        + [("b", 5), ("b", None)]
    )
    quantiles = {"half": Fraction(1, 2), "most": Fraction(19, 20), "all": Fraction(1)}
    quantiles_df = exact_quantiles(
        create_df(spark, rows, "key string, value int"), ["key"], "value", quantiles
    )
    assert_rows(quantiles_df, [("a", 10, 19, 20), (None, 1, 1, 2), ("b", 5, 5, 5)])


def test_as_of_join_matches_latest_row_at_or_before_left_time(spark):
    left_df = create_df(
        spark, [("a", time) for time in range(6)] + [("b", 9)], "key string, time int"
    )
    right_rows = [("a", 1, "x"), ("a", 3, None), ("a", 5, "z"), ("c", 0, "y")]
    right_df = create_df(spark, right_rows, "key string, time int, value string")
    matches = [(None, None), (1, "x"), (1, "x"), (3, None), (3, None), (5, "z")]
    expected = [("a", time, *row) for time, row in enumerate(matches)] + [
        ("b", 9, None, None)
    ]
    assert_rows(
        as_of_join(left_df, right_df, ["key"], "time", right_time_as="since"), expected
    )


def test_session_includes_gap_boundary_and_nested_intervals(spark):
    minutes = [(0, 60), (1, 2), (70, 70), (80.0001, 81)]
    intervals = [
        ("a", *(START + timedelta(minutes=minute) for minute in interval))
        for interval in minutes
    ]
    df = create_df(spark, intervals, "key string, start timestamp, end timestamp")
    sessions_df = number_sessions(
        df, ["key"], "start", "end", timedelta(minutes=10), "no"
    )
    assert_rows(
        sessions_df,
        [
            (*interval, session_no)
            for interval, session_no in zip(intervals, [1, 1, 1, 2])
        ],
    )


def test_rolling_sum_includes_day_seven_but_not_day_eight(spark):
    daily_df = create_df(
        spark,
        [(date(2024, 1, 1), 1), (date(2024, 1, 8), 10), (date(2024, 1, 9), 100)],
        "day date, n int",
    )
    assert_rows(
        with_rolling_sum(daily_df, [], "day", "n", 7, "total").select("total"),
        [(1,), (11,), (110,)],
    )


def test_fill_missing_days_inserts_zeros_and_preserves_negative_values(spark):
    first_day = date(2024, 2, 28)
    middle_day = date(2024, 2, 29)
    last_day = date(2024, 3, 1)
    daily_df = create_df(
        spark,
        [("a", first_day, -5), (None, last_day, 2)],
        "key string, day date, n int",
    )
    zero_rows = [
        ("a", middle_day, 0),
        ("a", last_day, 0),
        (None, first_day, 0),
        (None, middle_day, 0),
    ]
    assert_rows(
        fill_missing_days(daily_df, ["key"], "day"),
        collect_sorted_rows(daily_df) + zero_rows,
    )
