"""Reports over a table of viewing messages."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brookmill.functions.times import utc_day
from brookmill.jobs.viewing.events import (
    impression,
    parse_events,
    parse_timestamped_events,
)
from brookmill.operators.joins import balanced_join
from brookmill.operators.ranking import top_per_group
from brookmill.operators.recommend import recommend
from brookmill.operators.timeline import session_time_bucket, number_sessions
from brookmill.plans.stages import materialize
from brookmill.sources.topics import MESSAGE_ID_COLUMNS

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_impression_report(messages: DataFrame) -> DataFrame:
    """Compute the event count, distinct viewer count and event share per genre, location and impression."""
    total_events = F.sum("event_count").over(
        Window.partitionBy("genre", "user_location")
    )
    return (
        parse_events(messages, "userid", "user_location", "genre", "watchfrequency")
        .groupBy(
            "genre",
            "user_location",
            impression(F.col("watchfrequency")).alias("impression"),
        )
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("userid").alias("viewer_count"),
        )
        .withColumn("event_share", F.col("event_count") / total_events)
    )


def get_top_titles(messages: DataFrame, limit: int = 3) -> DataFrame:
    """Return the titles with the most distinct viewers in each genre and location."""
    viewer_counts = (
        parse_events(messages, "genre", "user_location", "title", "userid")
        .dropna()
        .groupBy("genre", "user_location", "title")
        .agg(F.count_distinct("userid").alias("viewer_count"))
    )
    ranked = top_per_group(
        viewer_counts,
        ["genre", "user_location"],
        [F.desc("viewer_count"), "title"],
        limit,
        "title_rank",
    )
    return ranked.select(
        "genre", "user_location", "title_rank", "title", "viewer_count"
    )


def get_first_and_last_views(messages: DataFrame) -> DataFrame:
    """Return the first and last view of each viewer.

    Uses an aggregation so that a skewed key, such as a shared account, is never sorted in a single task.
    """
    event = F.struct("event_time", *MESSAGE_ID_COLUMNS, "title")
    return (
        parse_timestamped_events(messages, "userid", "title", keep=MESSAGE_ID_COLUMNS)
        .filter("userid IS NOT NULL")
        .groupBy("userid")
        .agg(
            F.min(event).alias("earliest"),
            F.max(event).alias("latest"),
            F.count("*").alias("event_count"),
        )
        .selectExpr(
            "userid",
            "earliest.event_time AS first_time",
            "earliest.title AS first_title",
            "latest.event_time AS last_time",
            "latest.title AS last_title",
            "event_count",
        )
    )


def sessionize_events(
    messages: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each viewer's events into sessions. Inactivity longer than ``gap`` starts a new session."""
    time_bounds = [F.min("start").alias("start"), F.max("end").alias("end")]
    title_stats = (
        parse_timestamped_events(messages, "userid", "title")
        .filter("userid IS NOT NULL")
        .groupBy("userid", session_time_bucket("event_time", gap), "title")
        .agg(
            F.min("event_time").alias("start"),
            F.max("event_time").alias("end"),
            F.count("*").alias("events"),
        )
    )
    title_stats = materialize(title_stats, "titles-per-cell")
    buckets = number_sessions(
        title_stats.groupBy("userid", "cell").agg(*time_bounds),
        ["userid"],
        "start",
        "end",
        gap,
        "session_no",
    )
    return (
        balanced_join(
            title_stats,
            buckets.drop("start", "end"),
            ["userid", "cell"],
            spread_by=["title"],
        )
        .groupBy("userid", "session_no")
        .agg(
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            F.sum("events").alias("event_count"),
            F.count_distinct("title").alias("title_count"),
        )
    )


def build_daily_viewer_sketches(messages: DataFrame) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of viewers per channel and day."""
    # The sketch ignores empty strings, so hash the user ID first.
    viewer_sketch = F.hll_sketch_agg(F.xxhash64("userid"), HLL_LG_CONFIG_K)
    return (
        parse_timestamped_events(messages, "userid", "channelid")
        .dropna()
        .groupBy("channelid", utc_day(F.col("event_time")).alias("view_day"))
        .agg(F.count("*").alias("event_count"), viewer_sketch.alias("viewers"))
    )


def estimate_distinct_viewers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct viewers per channel and day from stored daily sketches.

    Each channel also gets a rollup row with a null ``view_day``.
    """
    channel_totals = sketches.groupBy("channelid").agg(
        F.sum("event_count").alias("event_count"),
        F.hll_union_agg("viewers").alias("viewers"),
    )
    return sketches.unionByName(channel_totals, allowMissingColumns=True).select(
        "channelid",
        "view_day",
        "event_count",
        F.hll_sketch_estimate("viewers").alias("viewer_estimate"),
    )


def recommend_titles(
    messages: DataFrame, cutoff_date: date, limit: int = 10
) -> DataFrame:
    """Recommend unwatched titles to each viewer, training only on events before ``cutoff_date``."""
    views = (
        parse_timestamped_events(messages, "userid", "title")
        .dropna()
        .filter(utc_day(F.col("event_time")) < cutoff_date)
        .selectExpr("userid AS user", "title AS item")
    )
    return recommend(views, limit).toDF("userid", "title_rank", "title")
