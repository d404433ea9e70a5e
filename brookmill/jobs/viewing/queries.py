"""Query entry points that run the viewing jobs on the ``viewing_messages`` table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brookmill.jobs.viewing import reports, streams
from brookmill.jobs.viewing.events import parse_events
from brookmill.plans.stages import materialize
from brookmill.sources.dataset import get_captured_topic, load_for_parsing
from brookmill.sources.topics import FolderTopic
from brookmill.storage import scratch_path
from brookmill.streaming.control import DRAIN, await_all

TABLE = "viewing_messages"
HOLDOUT_START_DATE = date(2024, 3, 11)


def viewing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events to Parquet with an impression label and return the written rows."""
    work_dir = scratch_path(spark, "viewing-ingest")
    await_all(
        streams.start_ingest(
            spark,
            get_captured_topic(data_dir, TABLE),
            f"{work_dir}/out",
            f"{work_dir}/checkpoint",
            DRAIN,
        )
    )
    return spark.read.parquet(f"{work_dir}/out")


def viewing_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish parseable events as JSON keyed by user and return the topic's keys and values."""
    topic = FolderTopic(scratch_path(spark, "viewing-publish"), "viewing_typed")
    streams.publish_events(
        parse_events(load_for_parsing(spark, data_dir, TABLE), drop_unreadable=True),
        topic,
    )
    return topic.read(spark).selectExpr(
        "string(msg_key) AS msg_key", "string(msg_value) AS msg_value"
    )


def stream_viewing_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream into an output directory and return the distinct events."""
    work_dir = scratch_path(spark, "viewing-deduplicate")
    topic = get_captured_topic(data_dir, TABLE)
    await_all(
        streams.start_deduplication(
            spark, topic, f"{work_dir}/out", f"{work_dir}/checkpoint", DRAIN
        )
    )
    return streams.read_distinct_events(spark, f"{work_dir}/out")


def stream_channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streaming events per channel in one-hour windows that slide every 15 minutes."""
    work_dir = scratch_path(spark, "channel-activity")
    topic = get_captured_topic(data_dir, TABLE)
    await_all(
        streams.start_channel_activity(
            spark, topic, f"{work_dir}/out", f"{work_dir}/checkpoint", DRAIN
        )
    )
    return (
        streams.get_channel_activity_table(f"{work_dir}/out").read(spark).drop("week")
    )


def viewing_impression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize viewer impressions by location and genre."""
    return reports.build_impression_report(load_for_parsing(spark, data_dir, TABLE))


def top_titles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three titles by viewer count for each genre and location."""
    return reports.get_top_titles(load_for_parsing(spark, data_dir, TABLE))


def viewer_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's first and last views with their timestamps."""
    return reports.get_first_and_last_views(load_for_parsing(spark, data_dir, TABLE))


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each viewer's events. A gap longer than 30 minutes starts a new session."""
    return reports.sessionize_events(load_for_parsing(spark, data_dir, TABLE))


def approx_distinct_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a viewer sketch per channel and day, then estimate daily and overall distinct viewers from them."""
    sketches = reports.build_daily_viewer_sketches(
        load_for_parsing(spark, data_dir, TABLE)
    )
    return reports.estimate_distinct_viewers(materialize(sketches, "viewer-sketches"))


def title_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unwatched titles per viewer, holding out the last week for evaluation."""
    return reports.recommend_titles(
        load_for_parsing(spark, data_dir, TABLE), HOLDOUT_START_DATE
    )
