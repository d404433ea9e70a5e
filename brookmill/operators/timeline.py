"""Event-time operators: sessionization, as-of joins, rolling sums, date gap filling and cohort retention."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brookmill.functions.times import to_micros, period_index
from brookmill.operators.ordered import OrderedGroups, RunningAggregate


def session_time_bucket(time_col: str, gap: timedelta) -> Column:
    """Return the index of a timestamp's tumbling time bucket as ``cell``, using the session gap as the width.

    A key's events in one bucket always share a session, so they can be aggregated before sessionization.
    This leaves at most one row per key and bucket, regardless of the number of events.
    """
    return period_index(F.col(time_col), gap).alias("cell")


def number_sessions(
    df: DataFrame, keys: Sequence[str], start: str, end: str, gap: timedelta, alias: str
) -> DataFrame:
    """Number each key's sessions from 1, starting a new session after more than ``gap`` of inactivity.

    ``df`` holds possibly overlapping intervals: events aggregated by :func:`session_time_bucket`, or earlier sessions.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.unix_micros(start) <= F.try_add(
        F.unix_micros(max_previous_end), F.lit(to_micros(gap))
    )
    return (
        df.withColumn("_opens", F.when(is_same_session, 0).otherwise(1))
        .withColumn(alias, F.sum("_opens").over(window))
        .drop("_opens")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    right_time_as: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp, or to nulls if none.

    Both sides must be materialized, with one row per key and non-null timestamp. They are unioned into a single
    timeline and the right-side values are forward-filled, so no candidate row pairs are generated.
    """
    value_cols = [
        name for name in right.columns if name != time_col and name not in keys
    ]
    struct_df = right.select(
        *keys,
        time_col,
        F.struct(F.col(time_col).alias(right_time_as), *value_cols).alias("_known"),
    )
    timeline_df = left.unionByName(struct_df, allowMissingColumns=True)
    return (
        OrderedGroups(timeline_df, keys, [time_col, F.col("_known").isNull()])
        .with_running({"_last": RunningAggregate(F.max, "_known")})
        .filter("_known IS NULL")
        .select(*left.columns, "_last.*")
    )


def with_rolling_sum(
    df: DataFrame, keys: Sequence[str], date_col: str, value: str, days: int, alias: str
) -> DataFrame:
    """Add a rolling sum of ``value`` over each row's date and the preceding ``days`` days.

    ``df`` has one row per key and day, so the date range bounds the size of each window partition.
    """
    window = (
        Window.partitionBy(*keys).orderBy(F.unix_date(date_col)).rangeBetween(-days, 0)
    )
    return df.withColumn(alias, F.sum(value).over(window))


def fill_missing_days(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Zero-fill a materialized table of daily sums so that every key covers the table's full date range."""
    measure_cols = [
        name for name in df.columns if name != date_col and name not in keys
    ]
    min_date, max_date = (
        F.lit(bound).cast("date")
        for bound in df.agg(F.min(date_col), F.max(date_col)).first()
    )
    date_spine_df = (
        df.select(*keys)
        .distinct()
        .withColumn(date_col, F.explode(F.sequence(min_date, max_date)))
    )
    return (
        df.unionByName(date_spine_df, allowMissingColumns=True)
        .groupBy(*keys, date_col)
        .agg(*(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in measure_cols))
    )


def monthly_retention(
    activity_df: DataFrame, member_col: str, date_col: str
) -> DataFrame:
    """Compute ``active``, ``cohort_size`` and ``retention_rate`` per ``cohort_month`` and ``month_offset``.

    A member's ``cohort_month`` is their first active month.
    """
    active_months_df = activity_df.select(
        member_col, F.trunc(date_col, "month").alias("month")
    ).distinct()
    cohort_size = F.max("active").over(Window.partitionBy("cohort_month"))
    return (
        active_months_df.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(member_col))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        )
        .agg(F.count("*").alias("active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention_rate", F.expr("active / cohort_size"))
    )
