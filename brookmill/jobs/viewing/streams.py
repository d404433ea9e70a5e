"""Jobs that read or write the viewing topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brookmill.functions.json import row_to_json
from brookmill.functions.times import HOUR, parse_iso_time, period_index, utc_day
from brookmill.jobs.viewing.events import (
    LIKE_TO,
    PAYLOAD_SCHEMA,
    label_events,
    parse_events,
    parse_timestamped_events,
)
from brookmill.operators.payloads import to_messages
from brookmill.operators.skew import is_in_hashes
from brookmill.plans.stages import cached
from brookmill.session import scoped_settings
from brookmill.sinks.keyed import KeyedTable
from brookmill.sinks.layered import LayeredTable
from brookmill.sources.topics import StartPosition, Topic
from brookmill.streaming.control import configure_writer, start_foreach_batch

# Stored events are bucketed by hour (wrapping after about seven years), or by digest if they have no timestamp.
_HOUR_SLOTS = 2**16


def start_ingest(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
    start: StartPosition = "earliest",
) -> StreamingQuery:
    """Label each viewing event with its impression and append it to a Parquet directory exactly once.

    ``start`` sets the starting position and only applies to the first run with a given checkpoint.
    """
    writer = label_events(topic.stream(spark, start, checkpoint)).writeStream.format(
        "parquet"
    )
    return configure_writer(writer, "viewing-ingest", checkpoint, trigger).start(output)


def publish_events(events: DataFrame, topic: Topic) -> None:
    """Publish typed viewing events as JSON messages keyed by user."""
    topic.publish(to_messages(events, key="userid"))


def read_distinct_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated events written by :func:`start_deduplication`."""
    return _get_distinct_events_table(output).read(spark).drop("slot", "digest")


def _get_distinct_events_table(path: str) -> LayeredTable:
    return LayeredTable(
        path=path,
        schema=f"{PAYLOAD_SCHEMA}, slot bigint, digest binary",
        sort_by=["slot", "digest"],
    )


def start_deduplication(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append each distinct viewing event once, no matter how late its duplicates arrive.

    A watermark would miss late duplicates, and a state store without one would grow unbounded. Duplicates have the same
    hour and SHA-256 digest, so each micro-batch is instead anti-joined with the stored digests for the hours it covers.
    """
    table = _get_distinct_events_table(output)
    events = parse_events(topic.stream_unordered(spark)).dropna(how="all")

    def append_new_events(batch: DataFrame, batch_name: str) -> None:
        hour = F.pmod(
            period_index(parse_iso_time(F.col("lastactive")), HOUR), _HOUR_SLOTS
        )
        slot = F.coalesce(
            hour, F.expr("-1 - bigint(conv(hex(substring(digest, 1, 2)), 16, 10))")
        )
        hashed_events = batch.distinct().withColumn(
            "digest", F.unhex(F.sha2(row_to_json(batch.columns), 256))
        )
        with cached(hashed_events.withColumn("slot", slot)) as candidates:
            slots = [row.slot for row in candidates.select("slot").distinct().collect()]
            stored_digests = (
                table.read(batch.sparkSession)
                .filter(is_in_hashes("slot", slots))
                .select("digest")
            )
            duplicate_digests = stored_digests.join(
                candidates.select("digest"), "digest", "left_semi"
            )
            table.add(
                candidates.join(duplicate_digests, "digest", "left_anti"), batch_name
            )

    return start_foreach_batch(
        events, append_new_events, "viewing-deduplication", checkpoint, trigger
    )


def get_channel_activity_table(path: str) -> KeyedTable:
    return KeyedTable(
        path=path,
        schema="channelid int, window_start timestamp, event_count bigint, favorite_count bigint, week date",
        partition_by=["week"],
        keys=["channelid", "window_start"],
        order_by=["event_count"],
    )


def start_channel_activity(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
    length: str = "1 hour",
    slide: str = "15 minutes",
    max_lateness: str | None = None,
    state_partitions: int = 8,
) -> StreamingQuery:
    """Upsert event counts per channel and sliding window into the channel activity table.

    The state holds two counters per channel and window. It grows with time rather than event volume, so a few
    partitions are enough. By default, events are counted no matter how late they arrive. A ``max_lateness`` such as
    ``"30 days"`` sets a watermark, letting Spark evict older windows and drop late events for them.
    """
    table = get_channel_activity_table(output)
    events = parse_timestamped_events(
        topic.stream_unordered(spark), "channelid", "watchfrequency"
    ).filter("channelid IS NOT NULL")
    if max_lateness:
        events = events.withWatermark("event_time", max_lateness)
    counts = (
        events.groupBy("channelid", F.window("event_time", length, slide))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("watchfrequency") > LIKE_TO).alias("favorite_count"),
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "week": F.trunc(utc_day(F.col("window.start")), "week"),
            }
        )
    )

    def upsert_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(batch):
            table.upsert(batch)

    with scoped_settings(spark, {"spark.sql.shuffle.partitions": state_partitions}):
        return start_foreach_batch(
            counts, upsert_batch, "channel-activity", checkpoint, trigger, "update"
        )
