"""Entry points that run the person jobs against the ``person_messages`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brookmill.functions.text import lower_hex
from brookmill.jobs.people import conversions
from brookmill.jobs.people.merge import PersonTopics, merge_people, get_people_table
from brookmill.sources.dataset import get_captured_topic, load_for_parsing
from brookmill.sources.topics import MESSAGE_ID_COLUMNS, FolderTopic
from brookmill.storage import scratch_path
from brookmill.streaming.control import DRAIN, await_all
from brookmill.streaming.outputs import read_batches

TABLE = "person_messages"
TOPICS = PersonTopics()


def person_json_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the JSON topic to Avro and return the published payloads as hex strings."""
    work_dir = scratch_path(spark, "json-to-avro")
    source = get_captured_topic(data_dir, TABLE, TOPICS.json_topic)
    target = FolderTopic(f"{work_dir}/out", "as_avro")
    await_all(
        conversions.start_json_to_avro(
            spark, source, target, f"{work_dir}/checkpoint", DRAIN
        )
    )
    return target.read(spark).select(lower_hex("msg_value").alias("value_hex"))


def person_json_to_protobuf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the JSON topic to Protobuf and return the published payloads as hex strings."""
    work_dir = scratch_path(spark, "json-to-protobuf")
    source = get_captured_topic(data_dir, TABLE, TOPICS.json_topic)
    target = FolderTopic(f"{work_dir}/out", "as_protobuf")
    await_all(
        conversions.start_json_to_protobuf(
            spark, source, target, f"{work_dir}/checkpoint", DRAIN
        )
    )
    return target.read(spark).select(lower_hex("msg_value").alias("value_hex"))


def person_avro_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Avro topic with a streaming query and return the resulting rows."""
    work_dir = scratch_path(spark, "avro-to-rows")
    source = get_captured_topic(data_dir, TABLE, TOPICS.avro_topic)
    await_all(
        conversions.start_avro_to_rows(
            spark, source, f"{work_dir}/out", f"{work_dir}/checkpoint", DRAIN
        )
    )
    return read_batches(spark, f"{work_dir}/out")


def person_protobuf_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Protobuf topic with a streaming query and return the resulting rows."""
    work_dir = scratch_path(spark, "protobuf-to-rows")
    source = get_captured_topic(data_dir, TABLE, TOPICS.protobuf_topic)
    await_all(
        conversions.start_protobuf_to_rows(
            spark, source, f"{work_dir}/out", f"{work_dir}/checkpoint", DRAIN
        )
    )
    return read_batches(spark, f"{work_dir}/out")


def person_topics_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert from the JSON, Avro and Protobuf topics and return the latest record for each person."""
    work_dir = scratch_path(spark, "people")
    merge_people(
        load_for_parsing(spark, data_dir, TABLE),
        f"{work_dir}/table",
        f"{work_dir}/quarantine",
    )
    return get_people_table(f"{work_dir}/table").read(spark).drop(*MESSAGE_ID_COLUMNS)
