"""Tests for the rows and options passed by the Kafka, Hudi and Iceberg adapters, using fake connectors."""

import json
import pickle
import uuid

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)
from pyspark.sql.streaming import DataStreamWriter

from brookmill.jobs.records.changes import load_records, upsert_batches
from brookmill.jobs.sensors import ingest as sensor_ingest
from brookmill.jobs.telemetry.ingest import start_ingest
from brookmill.jobs.topics.transport import replay, start_relay
from brookmill.operators.payloads import to_messages
from brookmill.sinks.catalog import create_table_statement
from brookmill.sources.dataset import SCHEMAS
from brookmill.sources.topics import FolderTopic, KafkaTopic
from brookmill.streaming.control import DRAIN, await_all
from tests.support import NOON, assert_rows, deliver, create_df, message

KAFKA_RECORD = (b"key", b"value", "events", 3, 7, NOON, 0)


def register_fake_format(spark, format_name, output_dir):
    """Register a fake data source that reads one Kafka record and saves each write task's options and rows."""

    class Reader(DataSourceReader):
        def read(self, partition):
            yield KAFKA_RECORD

    class StreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return iter([KAFKA_RECORD][start["read"] :]), {"read": 1}

    class Writer(DataSourceWriter, DataSourceStreamWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            (output_dir / f"{uuid.uuid4()}.task").write_bytes(
                pickle.dumps((self.options, list(rows)))
            )
            return WriterCommitMessage()

        def commit(self, *args):
            pass

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, kind int"

        def reader(self, schema):
            return Reader()

        def simpleStreamReader(self, schema):
            return StreamReader()

        def writer(self, schema, overwrite):
            return Writer({**self.options, "overwrite": overwrite})

        streamWriter = writer

    spark.dataSource.register(FakeDataSource)


def read_task_outputs(output_dir):
    return [pickle.loads(file.read_bytes()) for file in output_dir.glob("*.task")]


@pytest.fixture
def topic(spark, tmp_path, monkeypatch):
    register_fake_format(spark, "kafka_stand_in", tmp_path)
    monkeypatch.setattr("brookmill.sources.topics.KAFKA_FORMAT", "kafka_stand_in")
    return KafkaTopic("broker:9092", "events")


def test_kafka_records_are_converted_to_envelopes(spark, topic):
    assert_rows(
        replay(spark, topic),
        [(3, 7, "events", NOON.replace(tzinfo=None), "key", "value", 5)],
    )


def test_relay_forwards_only_key_and_value(spark, topic, tmp_path):
    stream = start_relay(
        spark, topic, KafkaTopic("broker:9092", "copy"), str(tmp_path / "checkpoint")
    )
    stream.processAllAvailable()
    await_all(stream, timeout=0)
    ((options, rows),) = read_task_outputs(tmp_path)
    assert options["topic"] == "copy" and [row.asDict() for row in rows] == [
        {"key": b"key", "value": b"value"}
    ]


def test_each_kafka_partition_is_written_in_order_by_one_task(spark, topic, tmp_path):
    df = spark.range(300, 0, -1).selectExpr("id", "id % 40 AS customer")
    topic.publish_in_order(
        to_messages(df, key="customer", keep=["id"]), "id", partitions=3
    )
    rows_by_task = [rows for _, rows in read_task_outputs(tmp_path)]
    assert sorted(sorted({row.partition for row in rows}) for rows in rows_by_task) == [
        [0],
        [1],
        [2],
    ]
    assert sum(len({row.key for row in rows}) for rows in rows_by_task) == 40
    ids_by_task = [
        [json.loads(row.value)["id"] for row in rows] for rows in rows_by_task
    ]
    assert (
        all(ids == sorted(ids) for ids in ids_by_task)
        and sum(map(len, ids_by_task)) == 300
    )


def test_hudi_receives_valid_telemetry_and_record_key_fields(spark, tmp_path):
    register_fake_format(spark, "hudi", tmp_path)
    deliver(
        tmp_path / "in",
        [message(0, {"dimensions": {"TestVehicle.virtualId": "u"}}), message(1, {})],
    )
    paths = (str(tmp_path / name) for name in ("rejects", "checkpoint", "lake"))
    await_all(
        start_ingest(
            spark,
            FolderTopic(str(tmp_path / "in")),
            "lake.uploads",
            *paths,
            table_format="hudi",
        )
    )
    ((options, rows),) = read_task_outputs(tmp_path)
    assert [row.vid for row in rows] == ["u"] and options["path"].endswith(
        "/lake/uploads"
    )
    assert (
        options["hoodie.datasource.write.recordkey.field"]
        == "vid,msg_partition,msg_offset"
    )


def test_records_are_loaded_upserted_and_read_back_through_hudi(spark, tmp_path):
    register_fake_format(spark, "hudi", tmp_path)
    paths = (str(tmp_path / "records"), str(tmp_path / "rejects"))
    schema = SCHEMAS["record_updates"]
    load_records(
        create_df(spark, [("a", "01", "t", "", 1), ("", "01", "t", "", 1)], schema),
        *paths,
        table_format="hudi",
    )
    result_df = upsert_batches(
        create_df(spark, [("b", "01", "t", "", 2)], schema), *paths, table_format="hudi"
    )
    options_by_id = {
        row.record_id: options
        for options, rows in read_task_outputs(tmp_path)
        for row in rows
    }
    assert {key: options["overwrite"] for key, options in options_by_id.items()} == {
        "a": True,
        "b": False,
    }
    assert (
        options_by_id["b"]["hoodie.table.name"] == "records" and result_df.count() == 1
    )


def test_iceberg_ingest_writes_readings_to_given_table_location(
    spark, tmp_path, monkeypatch
):
    def build_parquet_ddl(table, schema, time, target_bytes, location):
        return create_table_statement(table, schema, location=location)

    def capture_format(writer, name):
        formats.append(name)
        return original_format(writer, "parquet")

    formats = []
    original_format = DataStreamWriter.format
    monkeypatch.setattr(sensor_ingest, "iceberg_daily_table", build_parquet_ddl)
    monkeypatch.setattr(DataStreamWriter, "format", capture_format)
    deliver(tmp_path / "in", [message(0, {"count": 4})])
    args = (
        spark,
        FolderTopic(str(tmp_path / "in")),
        "frozen.readings",
        str(tmp_path / "checkpoint"),
        DRAIN,
    )
    await_all(
        sensor_ingest.start_ingest(
            *args, table_format="iceberg", table_location=str(tmp_path / "here")
        )
    )
    assert formats == ["iceberg"]
    assert_rows(
        spark.read.parquet(str(tmp_path / "here")).select("message_count"), [(4,)]
    )
