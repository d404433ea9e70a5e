"""Data quality reports for captured topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from brookmill.functions.json import is_json_object
from brookmill.functions.labels import first_matching_label
from brookmill.functions.text import decode_utf8
from brookmill.functions.times import utc_day
from brookmill.operators.latest import deduplicate_with_counts
from brookmill.operators.ordered import OrderedGroups
from brookmill.operators.ranking import top_rows
from brookmill.operators.skew import key_distribution
from brookmill.plans.stages import materialize
from brookmill.sources.topics import MESSAGE_ID_COLUMNS


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Count redelivered rows, missing offsets and timestamps earlier than the previous message's, per partition."""

    def build_sequence_checks(window: WindowSpec) -> dict[str, Column]:
        return {
            "skipped": F.col("msg_offset") - F.lag("msg_offset").over(window) - 1,
            "is_backward": F.col("msg_timestamp") < F.lag("msg_timestamp").over(window),
        }

    deduplicated = materialize(
        deduplicate_with_counts(
            messages.select(*MESSAGE_ID_COLUMNS, "msg_timestamp"), "copies"
        ),
        "offsets",
    )
    return (
        OrderedGroups(deduplicated, ["msg_partition"], ["msg_offset"])
        .with_neighbours(build_sequence_checks, before=1)
        .groupBy("msg_partition")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("message_count"),
            F.expr("sum(copies - 1) AS redelivered_rows"),
            F.expr("count_if(skipped > 0) AS gap_count"),
            F.expr("coalesce(sum(skipped), 0) AS missing_offsets"),
            F.count_if("is_backward").alias("backward_steps"),
        )
    )


def compute_key_skew(messages: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent message keys, with their share of all rows and their ratio to the mean rows per key."""
    ranked = top_rows(
        key_distribution(messages, ["msg_key"]),
        [F.desc("row_count"), "msg_key"],
        limit,
        "key_rank",
    )
    key_text = decode_utf8(F.col("msg_key")).alias("key_text")
    return ranked.select("key_rank", key_text, "row_count", "row_share", "times_mean")


def summarize_payload_health(messages: DataFrame) -> DataFrame:
    """Count JSON payloads per topic, day and state (readable, or the reason parsing fails).

    Each row includes the partition and offset of an example message to replay and inspect.
    """
    payload = F.col("msg_value")
    payload_state = first_matching_label(
        {
            "missing": payload.isNull(),
            "empty": F.octet_length(payload) == 0,
            "readable": is_json_object(payload),
            "not_utf8": decode_utf8(payload).isNull(),
            "broken_object": decode_utf8(payload).rlike(r"\A\s*\{"),
        },
        otherwise="not_object",
    )
    daily_total = F.sum("row_count").over(Window.partitionBy("topic", "msg_day"))
    return (
        messages.groupBy(
            "topic",
            utc_day(F.col("msg_timestamp")).alias("msg_day"),
            payload_state.alias("payload_state"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min(F.struct(*MESSAGE_ID_COLUMNS)).alias("example"),
        )
        .withColumn("row_share", F.col("row_count") / daily_total)
        .selectExpr(
            "*",
            "example.msg_partition AS example_partition",
            "example.msg_offset AS example_offset",
        )
        .drop("example")
    )
