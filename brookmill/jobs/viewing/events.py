"""Viewing event payload schema, parsers and derived columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brookmill.functions.names import pick
from brookmill.functions.times import parse_iso_time
from brookmill.operators.payloads import parse_json
from brookmill.plans.stages import with_column_once

# Payload schema as sent by producers.
PAYLOAD_SCHEMA = """
    userid string, user_location string, channelid int, genre string, lastactive string, title string,
    watchfrequency int, etags string"""

# Inclusive range of watch frequencies classified as "like".
LIKE_FROM, LIKE_TO = 3, 10


def parse_events(
    messages: DataFrame,
    *fields: str,
    keep: Sequence[str] = (),
    drop_unreadable: bool = False,
) -> DataFrame:
    """Parse each message into a row with the given payload fields, or all fields if none are specified."""
    return parse_json(
        messages,
        "msg_value",
        pick(PAYLOAD_SCHEMA, *fields),
        keep=keep,
        drop_unreadable=drop_unreadable,
    )


def parse_timestamped_events(
    messages: DataFrame, *fields: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse events, converting ``lastactive`` to ``event_time`` and dropping rows without a valid timestamp."""
    events = parse_events(messages, "lastactive", *fields, keep=keep)
    timestamped = with_column_once(
        events, "event_time", parse_iso_time(F.col("lastactive"))
    )
    return timestamped.filter("event_time IS NOT NULL").drop("lastactive")


def impression(frequency: Column, unknown: str | None = "favorite") -> Column:
    """Classify a watch frequency as ``neutral``, ``like`` or ``favorite``. Nulls get the label passed as ``unknown``."""
    return (
        F.when(frequency < LIKE_FROM, "neutral")
        .when(frequency <= LIKE_TO, "like")
        .when(frequency > LIKE_TO, "favorite")
        .otherwise(unknown)
    )


def label_events(messages: DataFrame) -> DataFrame:
    """Parse every message into an event, add its ``impression`` label and drop ``etags``."""
    return (
        parse_events(messages)
        .withColumn("impression", impression(F.col("watchfrequency")))
        .drop("etags")
    )
