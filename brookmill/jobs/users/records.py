"""Read and validate user records across schema versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.formats.avro import (
    decode_versioned_avro,
    encode_versioned_avro,
    load_reader_schema,
    load_writer_schemas,
)
from brookmill.operators.contracts import Contract, check_contract
from brookmill.operators.evolution import conform_to_schema
from brookmill.operators.joins import lookup_join
from brookmill.operators.payloads import keep_payload_where
from brookmill.plans.stages import temporary_stages
from brookmill.sinks.ledger import (
    append_new_entries,
    filter_new_entries,
    with_ledger_columns,
)
from brookmill.sources.topics import ENVELOPE_SCHEMA, MESSAGE_ID_COLUMNS, Topic

VERSION_FIELD = "schemaVersion"
READER_SCHEMA = "name string, age int, email string, country string"
READER_DEFAULTS = {"country": "unknown"}
USER_CONTRACT = Contract(types={"id": ["integer"], "name": ["string"]}, required=["id"])

VALIDATED_SCHEMA = f"{ENVELOPE_SCHEMA}, reason string, outcome string"

_DECODE_STATUS_COLUMNS = ("writer_version", "status", "lost_fields")


def read_avro_as(
    messages: DataFrame, registry: DataFrame, reader_version: int
) -> DataFrame:
    """Decode versioned Avro messages with the ``reader_version`` schema, adding a decode status to each row."""
    reader_schema = load_reader_schema(registry, reader_version)
    return decode_versioned_avro(
        messages,
        load_writer_schemas(registry, messages),
        reader_schema,
        keep=MESSAGE_ID_COLUMNS,
    )


def migrate_avro(
    messages: DataFrame, registry: DataFrame, version: int, target: Topic, ledger: str
) -> DataFrame:
    """Republish mixed-version Avro messages with a single schema version and report any data loss.

    The ``ledger`` directory records each message's ``status`` and ``lost_fields`` (writer fields missing from the
    target schema). It also retains the payloads of messages that lost fields or failed to decode. Messages already in
    the ledger are skipped, so they are only published twice after a crash between publishing and the ledger write.

    Returns the ledger's message counts by writer version, status and lost fields.
    """
    reader_schema = load_reader_schema(registry, version)
    writer_schemas = load_writer_schemas(registry, messages)
    reader_fields = set(reader_schema.spark_schema.names)
    lost_fields = [
        (v, [f.name for f in schema.fields if f.name not in reader_fields])
        for v, schema in writer_schemas.items()
        if schema
    ]
    lost_fields = messages.sparkSession.createDataFrame(
        lost_fields, "writer_version bigint, lost_fields array<string>"
    )
    new_messages = filter_new_entries(with_ledger_columns(messages), ledger)
    decoded = decode_versioned_avro(
        new_messages, writer_schemas, reader_schema, keep=new_messages.columns
    )
    joined = lookup_join(
        decoded, lost_fields, ["writer_version"], "left", spread_by=MESSAGE_ID_COLUMNS
    )
    with temporary_stages() as materialize_stage:
        records = materialize_stage(
            keep_payload_where(joined, "status != 'ok' OR size(lost_fields) > 0"),
            "migrated",
        )
        target.publish(
            records.filter("status = 'ok'").withColumn(
                "msg_value", encode_versioned_avro(reader_schema, version)
            )
        )
        new_entries = records.select(*new_messages.columns, *_DECODE_STATUS_COLUMNS)
        append_new_entries(new_entries, ledger)
    ledger_entries = messages.sparkSession.read.schema(new_entries.schema).parquet(
        ledger
    )
    return ledger_entries.groupBy(*_DECODE_STATUS_COLUMNS).agg(
        F.count("*").alias("message_count")
    )


def conform_json(messages: DataFrame) -> DataFrame:
    """Conform JSON records of any version to the current reader schema."""
    return conform_to_schema(
        messages, "msg_value", READER_SCHEMA, READER_DEFAULTS, keep=MESSAGE_ID_COLUMNS
    )


def split_by_contract(
    messages: DataFrame, output_path: str, contract: Contract = USER_CONTRACT
) -> None:
    """Write each message unchanged to ``outcome=valid``, or to ``outcome=quarantine`` with its failure reason.

    Both partitions are written in a single pass and commit, so every message lands in exactly one of them.
    """
    validated = check_contract(messages, "msg_value", contract)
    classified = validated.selectExpr(
        "*", "if(reason IS NULL, 'valid', 'quarantine') AS outcome"
    )
    classified.write.partitionBy("outcome").parquet(output_path)
