"""Test that streaming results are unaffected by micro-batch boundaries, restarts and replay after a crash."""

import json
import random
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from brookmill.jobs.landing import files
from brookmill.jobs.people import conversions
from brookmill.jobs.sensors import ingest as sensor_ingest
from brookmill.jobs.sensors import sql as sensor_sql
from brookmill.jobs.sensors import streams as sensors
from brookmill.jobs.telemetry import daily
from brookmill.jobs.telemetry import ingest as telemetry_ingest
from brookmill.jobs.telemetry import sql as telemetry_sql
from brookmill.jobs.telemetry import streams as telemetry
from brookmill.jobs.topics import transport
from brookmill.jobs.viewing import sql as viewing_sql
from brookmill.jobs.viewing import streams as viewing
from brookmill.operators.payloads import parse_json
from brookmill.session import scoped_settings
from brookmill.sources.dataset import load_table, table_path
from brookmill.sources.topics import MESSAGE_ID_COLUMNS, FolderTopic
from brookmill.streaming.control import DRAIN, StreamFailed, await_all
from brookmill.streaming.outputs import read_batches
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_rows,
    data_files,
    deliver,
    interrupt,
    message,
    collect_sorted_rows,
)


@dataclass
class StreamHarness:
    """Source topic and output, side output and checkpoint paths for a single streaming test."""

    folder: Path
    data_dir: str

    def __post_init__(self):
        self.topic = FolderTopic(str(self.folder / "topic"), max_files=1)
        self.output, self.side, self.checkpoint = (
            str(self.folder / name) for name in ("out", "side", "checkpoint")
        )

    def deliver(self, rows):
        deliver(self.folder / "topic", rows)

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in commits_dir.iterdir():
            if file.name.lstrip(".").split(".")[0] == str(last_batch_id):
                file.unlink()

    def run_roughly(self, table_name: str, start_query: Callable):
        """Stream a table's rows in random order over three micro-batches, simulating a crash after the second."""
        rows = pq.read_table(table_path(self.data_dir, table_name))
        shuffled_indices = random.Random(8).sample(range(len(rows)), len(rows))
        self.deliver(rows.take(shuffled_indices[0::3]))
        self.deliver(rows.take(shuffled_indices[1::3]))
        await_all(start_query())
        self.forget_last_commit()
        self.deliver(rows.take(shuffled_indices[2::3]))
        await_all(start_query())

    def expect(self, actual_df, expected_sql):
        assert_matches_sql(actual_df, expected_sql, self.data_dir)


@pytest.fixture
def rig(tmp_path, odd_dir):
    return StreamHarness(tmp_path, odd_dir)


def test_viewing_ingest(spark, rig):
    args = spark, rig.topic, rig.output, rig.checkpoint, DRAIN
    rig.run_roughly("viewing_messages", lambda: viewing.start_ingest(*args))
    rig.expect(spark.read.parquet(rig.output), viewing_sql.LABELLED_EVENTS)


def test_viewing_deduplication(spark, rig):
    args = spark, rig.topic, rig.output, rig.checkpoint, DRAIN
    rig.run_roughly("viewing_messages", lambda: viewing.start_deduplication(*args))
    rig.expect(
        viewing.read_distinct_events(spark, rig.output), viewing_sql.DISTINCT_EVENTS
    )


def test_channel_activity(spark, rig):
    args = spark, rig.topic, rig.output, rig.checkpoint, DRAIN
    rig.run_roughly("viewing_messages", lambda: viewing.start_channel_activity(*args))
    rig.expect(
        viewing.get_channel_activity_table(rig.output).read(spark).drop("week"),
        viewing_sql.CHANNEL_ACTIVITY,
    )


def test_channel_activity_drops_events_beyond_max_lateness(spark, rig):
    for days in (["01", "20"], ["20"], ["01"]):
        rig.deliver(
            [
                message(
                    0, {"channelid": int(day), "lastactive": f"2024-03-{day}T12:00:00"}
                )
                for day in days
            ]
        )
        args = spark, rig.topic, rig.output, rig.checkpoint, DRAIN
        await_all(
            viewing.start_channel_activity(
                *args, max_lateness="2 days", state_partitions=1
            )
        )
    counts_df = (
        viewing.get_channel_activity_table(rig.output)
        .read(spark)
        .select("channelid", "event_count")
    )
    assert_rows(counts_df, [(1, 1), (20, 2)] * 4)


def test_telemetry_ingest(spark, rig):
    args = spark, rig.topic, "fleet.uploads", rig.side, rig.checkpoint, rig.output
    rig.run_roughly("telemetry_messages", lambda: telemetry_ingest.start_ingest(*args))
    columns = ["vid", *MESSAGE_ID_COLUMNS, "event_time", "event_hour"]
    uploads_df = spark.table("fleet.uploads")
    rig.expect(
        uploads_df.select(columns),
        f"SELECT {', '.join(columns)} FROM ({telemetry_sql.INGESTED_UPLOADS})",
    )
    missing_unit_sql = f"""
        SELECT topic, msg_partition, msg_offset, msg_timestamp, msg_key, msg_value FROM telemetry_messages
        ANTI JOIN ({telemetry_sql.INGESTED_UPLOADS}) USING (msg_partition, msg_offset)"""
    rig.expect(read_batches(spark, rig.side), missing_unit_sql)


def test_telemetry_ingest_with_custom_layout(spark, rig):
    layout = telemetry_ingest.TelemetryLayout(
        columns="eventId AS `event.id`",
        vid_dimension="unit",
        keys=["vid"],
        partition_by=["event_year"],
    )
    for offset, time in enumerate([5, 9, 7]):
        rig.deliver(
            [
                message(
                    offset,
                    {
                        "eventId": time,
                        "collectionEventTime": time,
                        "dimensions": {"unit": "u"},
                    },
                )
            ]
        )
    args = spark, rig.topic, "units.latest", rig.side, rig.checkpoint, rig.output
    await_all(telemetry_ingest.start_ingest(*args, layout))
    assert_rows(
        spark.table("units.latest").select("vid", "event_id", "event_year"),
        [("u", "9", 1970)],
    )


def test_ingest_resumes_after_table_is_dropped_from_catalog(spark, rig):
    for day in (1, 2):
        upload = {
            "collectionEventTime": day * 86_400_000,
            "dimensions": {"TestVehicle.virtualId": "u"},
        }
        rig.deliver(
            [
                message(
                    day,
                    {**upload, "timestamp": f"2024-03-0{day} 00:00:00", "count": day},
                )
            ]
        )
        spark.sql("DROP TABLE IF EXISTS forgetful.uploads")
        spark.sql("DROP TABLE IF EXISTS forgetful.readings")
        location = f"{rig.output}/50% full"
        telemetry_args = (
            rig.topic,
            "forgetful.uploads",
            rig.side,
            f"{rig.checkpoint}/uploads",
            location,
        )
        sensor_args = (
            rig.topic,
            "forgetful.readings",
            f"{rig.checkpoint}/readings",
            DRAIN,
            location,
        )
        await_all(
            telemetry_ingest.start_ingest(spark, *telemetry_args),
            sensor_ingest.start_ingest(spark, *sensor_args),
        )
    assert_rows(spark.table("forgetful.uploads").select("msg_offset"), [(1,), (2,)])
    assert_rows(spark.table("forgetful.readings").select("message_count"), [(1,), (2,)])
    assert sorted(folder.name for folder in Path(location).iterdir()) == [
        "readings",
        "uploads",
    ]


def test_vehicle_state(spark, rig):
    args = spark, rig.topic, rig.output, rig.checkpoint, DRAIN
    rig.run_roughly("telemetry_messages", lambda: telemetry.start_vehicle_state(*args))
    rig.expect(
        telemetry.get_vehicle_state_table(rig.output).read(spark),
        telemetry_sql.VEHICLE_STATE,
    )


def test_signal_alerts(spark, rig):
    alerts_topic = FolderTopic(rig.output, "alerts")
    catalog_df = load_table(spark, rig.data_dir, "signal_catalog")
    args = spark, rig.topic, catalog_df, alerts_topic, rig.side, rig.checkpoint, DRAIN
    rig.run_roughly("telemetry_messages", lambda: telemetry.start_signal_alerts(*args))
    rig.expect(
        parse_json(alerts_topic.read(spark), "msg_value", telemetry.ALERT_SCHEMA),
        telemetry_sql.SIGNAL_ALERTS,
    )


def test_sensor_ingest(spark, rig):
    args = spark, rig.topic, "plant.readings", rig.checkpoint, DRAIN, rig.output
    rig.run_roughly("sensor_messages", lambda: sensor_ingest.start_ingest(*args))
    rig.expect(spark.table("plant.readings"), sensor_sql.READINGS_BY_DAY)


def test_sensor_ingest_splits_large_partition_into_multiple_files(spark, rig, tmp_path):
    for file_index in range(4):
        readings = (
            {"timestamp": "2024-03-01 12:00:00", "yaw": f"{file_index}-{i}"}
            for i in range(5000)
        )
        rig.deliver([message(0, {}), *(message(1, reading) for reading in readings)])
    args = (
        spark,
        FolderTopic(rig.topic.path),
        "busy.readings",
        rig.checkpoint,
        DRAIN,
        rig.output,
    )
    with scoped_settings(spark, {"spark.sql.files.minPartitionNum": 4}):
        await_all(sensor_ingest.start_ingest(*args, target_bytes=50_000))
    file_counts = Counter(file.parent.name for file in data_files(tmp_path / "out"))
    assert (
        file_counts["reading_day=2024-03-01"]
        > 1
        == file_counts["reading_day=__HIVE_DEFAULT_PARTITION__"]
    )


def test_sensor_validation(spark, rig):
    args = spark, rig.topic, rig.output, rig.side, rig.checkpoint, DRAIN
    rig.run_roughly("sensor_messages", lambda: sensor_ingest.start_validation(*args))
    validation_sql = f"(SELECT msg_partition, msg_offset, verdict FROM ({sensor_sql.VALIDATION_RESULTS}))"
    for output_path, condition, columns in [
        (
            rig.output,
            "verdict = 'valid'",
            [*MESSAGE_ID_COLUMNS, "reading_time", "humidity", "pitch", "message_count"],
        ),
        (rig.side, "verdict != 'valid'", [*MESSAGE_ID_COLUMNS, "msg_value", "verdict"]),
    ]:
        expected_sql = f"""{sensor_sql.READINGS_CTE} SELECT {", ".join(columns)}
            FROM readings NATURAL JOIN sensor_messages NATURAL JOIN {validation_sql} WHERE {condition}"""
        rig.expect(read_batches(spark, output_path).select(columns), expected_sql)


def test_sensor_hourly(spark, rig):
    args = spark, rig.topic, rig.output, rig.side, rig.checkpoint, DRAIN
    rig.run_roughly("sensor_messages", lambda: sensors.start_hourly(*args))
    hourly_df = sensors.read_hourly(spark, rig.output)
    rig.expect(hourly_df, sensor_sql.HOURLY_MEANS)
    aggregated_count = hourly_df.groupBy().sum("reading_count").first()[0]
    assert (
        aggregated_count + read_batches(spark, rig.side).count()
        == rig.topic.read(spark).count()
    )


def test_reading_is_late_only_when_delay_exceeds_two_hours(spark, rig):
    reading = {"client_id": "a", "timestamp": "2024-03-01 12:00:00"}
    cutoff = NOON + timedelta(hours=2)
    rig.deliver(
        [
            message(0, reading, sent=cutoff),
            message(1, reading, sent=cutoff + timedelta(milliseconds=1)),
        ]
    )
    await_all(
        sensors.start_hourly(
            spark, rig.topic, rig.output, rig.side, rig.checkpoint, DRAIN
        )
    )
    assert_rows(
        read_batches(spark, rig.side).select("msg_offset", "reason"), [(1, "late")]
    )


def test_sensor_online_periods(spark, rig):
    args = spark, rig.topic, rig.output, rig.checkpoint, DRAIN
    rig.run_roughly("sensor_messages", lambda: sensors.start_online_periods(*args))
    rig.expect(
        sensors.read_online_periods(spark, rig.output), sensor_sql.ONLINE_PERIODS
    )


def test_relay(spark, rig):
    target = FolderTopic(rig.output, "copy")
    rig.run_roughly(
        "viewing_messages",
        lambda: transport.start_relay(spark, rig.topic, target, rig.checkpoint, DRAIN),
    )
    rig.expect(
        target.read(spark).select("msg_key", "msg_value"),
        "SELECT msg_key, msg_value FROM viewing_messages",
    )


@pytest.mark.parametrize(
    ("encode", "decode"),
    [
        (conversions.start_json_to_avro, conversions.start_avro_to_rows),
        (conversions.start_json_to_protobuf, conversions.start_protobuf_to_rows),
    ],
)
def test_encode_decode_round_trip_across_restarts(spark, rig, capsys, encode, decode):
    encoded_topic = FolderTopic(rig.side, "binary")
    for record_id in (1, 2):
        rig.deliver([message(record_id, {"id": record_id, "lastname": "Ω"})])
        await_all(
            encode(spark, rig.topic, encoded_topic, f"{rig.checkpoint}/encode", DRAIN)
        )
        await_all(
            decode(spark, encoded_topic, rig.output, f"{rig.checkpoint}/decode", DRAIN)
        )
    assert_rows(
        read_batches(spark, rig.output).select("id", "lastname"), [(1, "Ω"), (2, "Ω")]
    )
    assert "dob_year: integer" in capsys.readouterr().out


def test_tail_starts_from_latest_then_resumes_from_checkpoint(spark, rig):
    for batch in (
        [message(5, "old")],
        [message(6, "new"), message(0, "new", partition=1)],
        [message(9, "new")],
    ):
        rig.deliver(batch)
        await_all(
            transport.start_tail(spark, rig.topic, rig.output, rig.checkpoint, DRAIN)
        )
    assert_rows(
        read_batches(spark, rig.output).select(*MESSAGE_ID_COLUMNS),
        [(0, 6), (1, 0), (0, 9)],
    )


def test_each_csv_file_is_published_once_in_its_own_batch(spark, rig, tmp_path):
    landing_dir = tmp_path / "landing"
    topic = FolderTopic(rig.output, "people")
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        '\n  \n\u3000\nname,age\n"b, \\"c\\"",1\n\u00a0\n d ,\n\n'
    )
    (landing_dir / "b.csv").write_text('name,age\nname,age\n"",2,surplus\n')
    for _ in range(2):
        await_all(
            files.start_csv_to_topic(
                spark, str(landing_dir), topic, rig.checkpoint, DRAIN
            )
        )
    records = [
        json.loads(value)
        for (value,) in collect_sorted_rows(topic.read(spark).select("msg_value"))
    ]
    assert len({record.pop("timestamp") for record in records}) == 2
    expected = [
        {"name": 'b, "c"', "age": "1"},
        {"name": " d "},
        {"name": "name", "age": "age"},
        {"age": "2"},
    ]
    assert sorted(records, key=str) == sorted(expected, key=str)


def test_json_files_are_projected_to_declared_schema(spark, rig, tmp_path):
    landing_dir = tmp_path / "landing"
    topic = FolderTopic(rig.output, "zipcodes")
    landing_dir.mkdir()
    contents = {
        "a": '{"Lat": 17.96, "Other": 1, "RecordNumber": 1, "Zipcode": "704"}\n\n',
        "b": '{"City": "cu',
    }
    for name, content in contents.items():
        (landing_dir / name).write_text(content)
        await_all(
            files.start_json_to_topic(
                spark, str(landing_dir), topic, rig.checkpoint, DRAIN
            )
        )
    published_df = topic.read(spark).select("msg_key", "msg_value")
    assert_rows(
        published_df, [(None, b'{"RecordNumber":1,"Lat":17.960000}'), (None, b"{}")]
    )


def test_archive_rerun_appends_only_new_messages(spark, rig):
    for batch in ([message(0, "x")], [], [message(1, None)]):
        rig.deliver(batch)
        transport.archive_topics(
            spark, {"only": rig.topic}, rig.output, rig.checkpoint, DRAIN
        )
    archived_df = transport.read_archive(spark, f"{rig.output}/only")
    assert_rows(
        archived_df.select(rig.topic.read(spark).columns),
        collect_sorted_rows(rig.topic.read(spark)),
    )


@pytest.mark.parametrize(
    "exists", [True, False], ids=["fails while running", "fails to start"]
)
def test_stream_failure_reports_name_and_stops_other_streams(
    spark, rig, tmp_path, exists
):
    rig.deliver([message(0, "x")])
    if exists:
        (tmp_path / "side").mkdir()
        (tmp_path / "side" / "damaged.parquet").write_text(
            "made up for the test: not a Parquet file"
        )
    sources = {"fine": rig.topic, "broken": FolderTopic(rig.side)}
    with pytest.raises(StreamFailed, match="stream broken"):
        transport.archive_topics(spark, sources, rig.output, rig.checkpoint)
    assert not spark.streams.active


def test_processing_time_stream_runs_until_timeout(spark, rig):
    rig.deliver([message(0, {"watchfrequency": 1})])
    query = viewing.start_ingest(
        spark, rig.topic, rig.output, rig.checkpoint, "1 second"
    )
    query.processAllAvailable()
    assert query.isActive
    await_all(query, timeout=0.1)
    assert not query.isActive
    assert_rows(spark.read.parquet(rig.output).select("impression"), [("neutral",)])


def test_monitor_tracks_backlog_across_restarts(spark, rig):
    topic = replace(rig.topic, name="test")
    for batch_sizes in ([2, 2], [3, 3]):
        for batch_size in batch_sizes:
            rig.deliver(
                [
                    message(0, {}, topic="other"),
                    *(message(offset, {}) for offset in range(batch_size)),
                ]
            )
        args = (
            spark,
            topic,
            "watched.readings",
            rig.side,
            rig.checkpoint,
            DRAIN,
            rig.output,
        )
        log_df = sensor_ingest.run_monitored_ingest(*args)
    assert_rows(
        log_df.select("batch_id", "input_rows", "backlog_rows"),
        [(0, 2, 2), (1, 2, 0), (2, 3, 3), (3, 3, 0)],
    )
    assert_rows(
        log_df.selectExpr("interval_ms", "keeps_up", "duration_ms > 0").distinct(),
        [(100_000, True, True)],
    )


def test_backlog_is_accurate_after_unmonitored_batches(spark, rig):
    args = spark, rig.topic, "unwatched.readings"
    rig.deliver([message(offset, {}) for offset in range(5)])
    await_all(sensor_ingest.start_ingest(*args, rig.checkpoint, DRAIN, rig.output))
    (consumed_file,) = (rig.folder / "topic").iterdir()
    consumed_file.write_bytes(
        b"damaged on purpose: counting the whole topic would fail"
    )
    for _ in range(3):
        rig.deliver([message(9, {})])
    with scoped_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": 2}):
        log_df = sensor_ingest.run_monitored_ingest(
            *args, rig.side, rig.checkpoint, DRAIN, rig.output
        )
    assert_rows(
        log_df.select("batch_id", "input_rows", "backlog_rows"),
        [(0, None, 3), (1, 1, 2), (2, 1, 1), (3, 1, 0)],
    )


def test_ingest_jobs_can_start_from_latest_offsets(spark, rig):
    for offset in (1, 2):
        payload = {
            "channelid": offset,
            "count": offset,
            "dimensions": {"TestVehicle.virtualId": "u"},
        }
        rig.deliver([message(offset, payload)])
        viewing_ckpt, sensor_ckpt, telemetry_ckpt = (
            f"{rig.checkpoint}/{name}" for name in "abc"
        )
        await_all(
            viewing.start_ingest(
                spark,
                rig.topic,
                f"{rig.side}/events",
                viewing_ckpt,
                DRAIN,
                start="latest",
            ),
            sensor_ingest.start_ingest(
                spark,
                rig.topic,
                "late.readings",
                sensor_ckpt,
                DRAIN,
                rig.output,
                start="latest",
            ),
            telemetry_ingest.start_ingest(
                spark,
                rig.topic,
                "late.uploads",
                rig.side,
                telemetry_ckpt,
                start="latest",
            ),
        )
    assert_rows(spark.read.parquet(f"{rig.side}/events").select("channelid"), [(2,)])
    assert_rows(spark.table("late.readings").select("message_count"), [(2,)])
    assert_rows(spark.table("late.uploads").select("msg_offset"), [(2,)])


def test_daily_refresh_recomputes_only_affected_days_and_recovers_from_crash(
    spark, rig, tmp_path, monkeypatch
):
    def run_refresh():
        await_all(
            daily.start_refresh(
                spark,
                rig.topic,
                str(tmp_path / "raw"),
                rig.output,
                rig.side,
                rig.checkpoint,
            )
        )

    def make_upload(offset, day, **signals):
        return message(
            offset,
            {
                "vehicleName": "v",
                "collectionEventTime": day * 86_400_000,
                "signals": signals,
            },
        )

    rig.deliver(
        [
            make_upload(0, 0, a=[{}]),
            make_upload(1, 1, a=[{}, {}], b=[]),
            message(2, "{"),
        ]
    )
    run_refresh()
    (unaffected_file,) = (tmp_path / "raw/event_day=1970-01-01").glob("*.parquet")
    unaffected_file.write_bytes(b"damaged on purpose: reading this file would fail")
    rig.deliver(
        [make_upload(1, 1, a=[{}, {}], b=[]), make_upload(3, 1, a=[{}], c=[None])]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamFailed):
        patch.setattr(daily, "_summarize", interrupt)
        run_refresh()
    run_refresh()
    files_before_rerun = data_files(tmp_path / "out")
    run_refresh()
    summary_df = (
        daily.get_summary_table(rig.output)
        .read(spark)
        .select("message_count", "sample_count", "signal_count")
    )
    assert_rows(summary_df, [(1, 1, 1), (2, 4, 2)])
    assert (
        data_files(tmp_path / "out") == files_before_rerun
        and read_batches(spark, rig.side).count() == 1
    )
