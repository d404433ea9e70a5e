"""Event deduplication and arrival lag metrics for telemetry."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.functions.names import pick
from brookmill.functions.times import floor_divide, from_epoch_millis, utc_hour
from brookmill.jobs.telemetry.uploads import PAYLOAD_SCHEMA
from brookmill.operators.latest import latest_per_key
from brookmill.operators.payloads import parse_json
from brookmill.operators.ranking import exact_quantiles
from brookmill.plans.stages import materialize
from brookmill.sources.topics import MESSAGE_ID_COLUMNS

HOUR_MILLIS = 3_600_000
LAG_QUANTILES = {"median_lag_ms": Fraction(1, 2), "p95_lag_ms": Fraction(19, 20)}


def deduplicate_events(messages: DataFrame) -> DataFrame:
    """Keep the last-collected message per vehicle and event ID, breaking ties by lowest partition and offset."""
    event_schema = pick(PAYLOAD_SCHEMA, "vehicleName", "eventId", "collectionEventTime")
    events = parse_json(
        messages, "msg_value", event_schema, keep=MESSAGE_ID_COLUMNS
    ).dropna(subset=["vehicleName", "eventId"])
    order_by = ["collectionEventTime", *map(F.bitwise_not, MESSAGE_ID_COLUMNS)]
    return latest_per_key(
        events, ["vehicleName", "eventId"], order_by, count_as="copy_count"
    ).select(
        F.col("vehicleName").alias("vehicle_name"),
        F.col("eventId").alias("event_id"),
        from_epoch_millis(F.col("collectionEventTime")).alias("event_time"),
        *MESSAGE_ID_COLUMNS,
        "copy_count",
    )


def compute_arrival_lag(messages: DataFrame) -> DataFrame:
    """Compute exact quantiles of collection-to-send lag and the number of distinct event hours per send hour."""
    collected_ms = F.col("collectionEventTime")
    lags = (
        parse_json(
            messages,
            "msg_value",
            pick(PAYLOAD_SCHEMA, "collectionEventTime"),
            keep=[*MESSAGE_ID_COLUMNS, "msg_timestamp"],
        )
        .filter(collected_ms.isNotNull())
        .distinct()
        .select(
            utc_hour(F.col("msg_timestamp")).alias("sent_hour"),
            F.try_subtract(F.unix_millis("msg_timestamp"), collected_ms).alias("lag"),
            floor_divide(collected_ms, HOUR_MILLIS).alias("event_hour"),
        )
    )
    lags = materialize(lags, "arrival-lags")
    hourly_stats = lags.groupBy("sent_hour").agg(
        F.count("*").alias("message_count"),
        F.max("lag").alias("max_lag_ms"),
        F.count_if(F.col("lag") > HOUR_MILLIS).alias("late_count"),
        F.count_distinct("event_hour").alias("event_hours"),
    )
    return hourly_stats.join(
        exact_quantiles(lags, ["sent_hour"], "lag", LAG_QUANTILES), "sent_hour", "left"
    ).select(
        "sent_hour",
        "message_count",
        *LAG_QUANTILES,
        "max_lag_ms",
        "late_count",
        "event_hours",
    )
