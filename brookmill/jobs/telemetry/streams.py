"""Streaming jobs over the telemetry topic: latest signal values and out-of-range alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brookmill.functions.names import to_data_type
from brookmill.functions.times import utc_day
from brookmill.jobs.telemetry.signals import breach
from brookmill.jobs.telemetry.uploads import parse_samples
from brookmill.operators.joins import lookup_join
from brookmill.operators.latest import latest_per_key
from brookmill.operators.payloads import to_messages
from brookmill.plans.stages import cached
from brookmill.sinks.layered import LayeredTable
from brookmill.sinks.partitioned import PartitionedTable
from brookmill.sources.topics import MESSAGE_ID_COLUMNS, Topic
from brookmill.streaming.control import start_foreach_batch

SAMPLE_ID_SCHEMA = (
    "msg_partition int, msg_offset bigint, signal_name string, sample_no int"
)
ALERT_SCHEMA = f"{SAMPLE_ID_SCHEMA}, vehicle_name string, sample_time timestamp, value_number double, breach string"


def get_vehicle_state_table(path: str) -> LayeredTable:
    return LayeredTable(
        path=path,
        schema="vehicle_name string, signal_name string, sample_time timestamp, value_text string",
        combine=lambda df: latest_per_key(
            df, ["vehicle_name", "signal_name"], ["sample_time", "value_text"]
        ),
    )


def start_vehicle_state(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Maintain a table of the latest sample per vehicle and signal. Late data never overwrites a newer sample."""
    table = get_vehicle_state_table(output)
    samples = (
        parse_samples(topic.stream_unordered(spark))
        .select(to_data_type(table.schema).names)
        .dropna()
    )
    return start_foreach_batch(samples, table.add, "vehicle-state", checkpoint, trigger)


def start_signal_alerts(
    spark: SparkSession,
    topic: Topic,
    catalog: DataFrame,
    target: Topic,
    ledger: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Publish a JSON alert for each sample outside its signal's limits in the catalog.

    The table at ``ledger``, partitioned by message send date, tracks alerted samples to deduplicate redeliveries.
    Delivery is at-least-once: a crash may republish the last batch's alerts but never loses any.
    """
    ledger_table = PartitionedTable(
        path=ledger,
        schema=f"{SAMPLE_ID_SCHEMA}, msg_day date",
        partition_by=["msg_day"],
    )
    limits = catalog.select("signal_name", "min_allowed", "max_allowed")
    samples = parse_samples(
        topic.stream_unordered(spark), keep=[*MESSAGE_ID_COLUMNS, "msg_timestamp"]
    )

    def publish_new_alerts(batch_df: DataFrame, batch_name: str) -> None:
        breaches = (
            lookup_join(batch_df, limits, ["signal_name"], spread_by=MESSAGE_ID_COLUMNS)
            .withColumns(
                {"breach": breach(), "msg_day": utc_day(F.col("msg_timestamp"))}
            )
            .filter("breach IS NOT NULL")
            .select(*to_data_type(ALERT_SCHEMA).names, "msg_day")
        )
        with cached(breaches.distinct()) as alerts:
            new_alerts = ledger_table.unseen(
                alerts, to_data_type(SAMPLE_ID_SCHEMA).names
            )
            target.publish(to_messages(new_alerts.drop("msg_day"), key="vehicle_name"))
            ledger_table.append(new_alerts)

    return start_foreach_batch(
        samples, publish_new_alerts, "signal-alerts", checkpoint, trigger
    )
