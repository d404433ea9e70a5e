"""Load readings, quarantine those without a valid timestamp, and replay them with a corrected parsing rule."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brookmill.functions.times import parse_plain_time, utc_day
from brookmill.jobs.sensors.readings import READING_SCHEMA, parse_readings
from brookmill.operators.payloads import keep_payload_where
from brookmill.plans.stages import cached, temporary_stages
from brookmill.sinks.keyed import KeyedTable
from brookmill.sources.topics import ENVELOPE_SCHEMA, MESSAGE_ID_COLUMNS

STORED_READING_SCHEMA = f"""
    msg_partition int, msg_offset bigint, msg_timestamp timestamp, status string, {READING_SCHEMA}, reading_day date"""

# Default repair rule: remove all spaces, then reinsert one between the date and the time.
NORMALIZED_TIMESTAMP_SQL = (
    "regexp_replace(replace(timestamp, ' ', ''), '^.{10}', '$0 ')"
)


def get_readings_table(path: str) -> KeyedTable:
    return KeyedTable(
        path=path,
        schema=STORED_READING_SCHEMA,
        partition_by=["reading_day"],
        keys=MESSAGE_ID_COLUMNS,
        order_by=["msg_timestamp"],
        mostly_inserts=True,
    )


def get_quarantine_table(path: str) -> KeyedTable:
    """Return the table of quarantined messages and their raw payloads.

    A released message leaves only a tombstone with its ID, which prevents it from being quarantined again.
    """
    return KeyedTable(
        path=path,
        schema=f"{ENVELOPE_SCHEMA}, is_released boolean, msg_day date",
        partition_by=["msg_day"],
        keys=MESSAGE_ID_COLUMNS,
        order_by=["is_released"],
        deletion_mark="is_released",
    )


def load_readings(messages: DataFrame, table: str, quarantine: str) -> None:
    """Upsert readings with a valid timestamp into the day-partitioned table and quarantine all other messages."""
    with cached(
        keep_payload_where(
            _parse_with_day_columns(messages, parse_plain_time), "reading_time IS NULL"
        )
    ) as parsed:
        rejected = parsed.filter("reading_time IS NULL")
        get_quarantine_table(quarantine).upsert(
            rejected.withColumn("is_released", F.lit(False))
        )
        get_readings_table(table).upsert(
            parsed.filter("reading_time IS NOT NULL").withColumn(
                "status", F.lit("loaded")
            )
        )


def replay_quarantine(
    spark: SparkSession,
    quarantine: str,
    table: str,
    rule: str = NORMALIZED_TIMESTAMP_SQL,
) -> None:
    """Move quarantined messages whose timestamp parses after applying ``rule`` to the table, with status ``repaired``.

    ``rule`` is a SQL expression that normalizes the ``timestamp`` string to ``yyyy-MM-dd HH:mm:ss``. Readings are
    upserted before their messages are released, and both steps are idempotent, so an interrupted replay can be rerun.
    """
    quarantine_table = get_quarantine_table(quarantine)
    reparsed = _parse_with_day_columns(
        quarantine_table.read(spark), lambda _: parse_plain_time(F.expr(rule))
    )
    with temporary_stages() as stage:
        repaired = stage(
            keep_payload_where(reparsed.filter("reading_time IS NOT NULL"), "false"),
            "rescued",
        )
        get_readings_table(table).upsert(
            repaired.withColumn("status", F.lit("repaired"))
        )
        quarantine_table.upsert(repaired.withColumn("is_released", F.lit(True)))


def _parse_with_day_columns(
    messages: DataFrame, parse_timestamp: Callable[[Column], Column]
) -> DataFrame:
    day_cols = {
        "reading_day": utc_day(F.col("reading_time")),
        "msg_day": utc_day(F.col("msg_timestamp")),
    }
    return parse_readings(
        messages, keep=messages.columns, read_time=parse_timestamp
    ).withColumns(day_cols)
