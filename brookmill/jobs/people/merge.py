"""Merge JSON, Avro and Protobuf updates into the latest record for each person."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.formats.avro import AvroSchema, decode_avro
from brookmill.formats.protobuf import MessageType, decode_protobuf
from brookmill.functions.json import parse_object
from brookmill.functions.labels import first_matching_label
from brookmill.functions.names import to_data_type
from brookmill.jobs.people.conversions import (
    PERSON_DESCRIPTOR,
    PERSON_MESSAGE,
    PERSON_SCHEMA,
)
from brookmill.operators.latest import latest_per_key
from brookmill.operators.payloads import keep_payload_where
from brookmill.plans.stages import temporary_stages, with_column_once
from brookmill.sinks.layered import LayeredTable
from brookmill.sinks.ledger import append_new_entries, with_ledger_columns

# Common person schema, using each field's widest type across the three formats.
PERSON_DDL = """
    id int, firstname string, middlename string, lastname string, dob_year int, dob_month int,
    gender string, salary double"""


@dataclass(frozen=True)
class PersonTopics:
    """Topic names for each serialization format."""

    json_topic: str = "person_json"
    avro_topic: str = "person_avro"
    protobuf_topic: str = "person_protobuf"


def get_people_table(path: str) -> LayeredTable:
    return LayeredTable(
        path=path,
        schema=f"{PERSON_DDL}, topic string, msg_timestamp timestamp, msg_partition int, msg_offset bigint",
        combine=lambda df: latest_per_key(
            df, ["id"], ["msg_timestamp", "topic", "msg_partition", "msg_offset"]
        ),
    )


def decode_people(
    messages: DataFrame, topics: PersonTopics = PersonTopics()
) -> DataFrame:
    """Add the decoded ``PERSON_DDL`` fields to each message, with a rejection ``reason`` for invalid messages.

    Each decoder is applied only to messages from its own topic.
    """
    spark = messages.sparkSession
    payload = F.col("msg_value")
    schema = to_data_type(PERSON_DDL)
    decoders = {
        topics.json_topic: parse_object(payload, schema),
        topics.avro_topic: decode_avro(
            payload, AvroSchema.load(spark, PERSON_SCHEMA)
        ).cast(schema),
        topics.protobuf_topic: decode_protobuf(
            payload, MessageType.load(spark, PERSON_DESCRIPTOR, PERSON_MESSAGE)
        ),
    }
    decoded = messages.filter(~F.col("topic").isin(*decoders)).withColumn(
        "person", F.lit(None).cast(schema)
    )
    for topic, decoder in decoders.items():
        decoded = decoded.union(
            with_column_once(
                messages.filter(F.col("topic") == topic), "person", decoder
            )
        )
    rejection_reason = first_matching_label(
        {
            "unknown_topic": ~F.col("topic").isin(*decoders),
            "no_payload": F.isnull("msg_value"),
            "corrupt": F.isnull("person"),
            # Protobuf cannot distinguish a missing ID from 0.
            "no_id": F.expr("coalesce(person.id, 0) = 0"),
        }
    )
    return decoded.select(
        *messages.columns, "person.*", rejection_reason.alias("reason")
    )


def merge_people(
    messages: DataFrame,
    table: str,
    quarantine: str,
    topics: PersonTopics = PersonTopics(),
) -> None:
    """Upsert valid messages into a table keyed by person ID and append rejected messages to ``quarantine``.

    The merge is idempotent: replaying the same messages leaves both outputs unchanged.
    """
    people_table = get_people_table(table)
    with temporary_stages() as materialize:
        decoded = materialize(
            keep_payload_where(decode_people(messages, topics), "reason IS NOT NULL"),
            "people",
        )
        append_new_entries(
            with_ledger_columns(
                decoded.filter("reason IS NOT NULL").select(*messages.columns, "reason")
            ),
            quarantine,
        )
        people_table.add(
            decoded.filter("reason IS NULL").select(
                to_data_type(people_table.schema).names
            )
        )
