"""Tests for topic, text file and Parquet sources."""

import json
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brookmill.jobs.landing.files import (
    describe_json,
    load_delimited,
    rank_words_in_files,
)
from brookmill.jobs.topics.transport import replay, start_relay
from brookmill.operators.payloads import to_messages
from brookmill.sources.parquet import (
    read_with_schema_evolution,
    read_recursive,
    infer_merged_schema,
)
from brookmill.sources.text_files import read_json_lines
from brookmill.sources.topics import FolderTopic, KafkaTopic, open_topic
from brookmill.streaming.control import DRAIN, await_all, start_foreach_batch
from tests.support import assert_rows, deliver, create_df, message


def test_replay_between_offsets(spark, tmp_path):
    deliver(
        tmp_path,
        [
            message(offset, "x", partition=partition)
            for partition in range(3)
            for offset in range(4)
        ],
    )
    deliver(tmp_path, [message(2, "x", topic="other")])
    replayed_df = replay(
        spark, FolderTopic(str(tmp_path), "test"), start={0: 1, 1: 3}, end={0: 3, 2: 1}
    )
    assert_rows(
        replayed_df.select("msg_partition", "msg_offset"),
        [(0, 1), (0, 2), (1, 3), (2, 0)],
    )


def test_publish_in_order_continues_from_last_offset(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), "numbers")
    for start_id in (0, 3):
        topic.publish_in_order(
            to_messages(spark.range(start_id, start_id + 3), keep=["id"]),
            "id",
            partitions=1,
        )
    published_df = topic.read(spark).selectExpr("msg_offset", "string(msg_value)")
    assert_rows(published_df, [(i, f'{{"id":{i}}}') for i in range(6)])


def test_batch_write_to_streaming_sink_is_rejected(spark, tmp_path):
    deliver(tmp_path / "in", [message(0, "x")])
    source = FolderTopic(str(tmp_path / "in"))
    target = FolderTopic(str(tmp_path / "out"), "copy")
    await_all(start_relay(spark, source, target, str(tmp_path / "checkpoint"), DRAIN))
    with pytest.raises(ValueError, match="written by a stream"):
        target.publish(source.read(spark))


def test_only_unordered_stream_splits_large_file_across_partitions(spark, tmp_path):
    rng, rows_by_mode = random.Random(0), {}
    deliver(
        tmp_path / "in",
        [message(offset, rng.randbytes(3000).hex()) for offset in range(1000)],
    )
    topic = FolderTopic(str(tmp_path / "in"))
    parallelism = spark.sparkContext.defaultParallelism
    for mode, stream_df in {
        "ordered": topic.stream(spark),
        "unordered": topic.stream_unordered(spark),
    }.items():
        rows = rows_by_mode[mode] = []
        tagged_df = stream_df.selectExpr("spark_partition_id() AS task", "msg_offset")
        checkpoint = str(tmp_path / mode)
        await_all(
            start_foreach_batch(
                tagged_df,
                lambda df, _: rows.extend(df.collect()),
                mode,
                checkpoint,
                DRAIN,
            )
        )
    assert [row.msg_offset for row in rows_by_mode["ordered"]] == list(range(1000))
    assert sorted(row.msg_offset for row in rows_by_mode["unordered"]) == list(
        range(1000)
    )
    assert len({row.task for row in rows_by_mode["unordered"]}) == (
        parallelism if parallelism > 2 else 1
    )


def test_unordered_kafka_stream_defaults_min_partitions_to_parallelism(
    spark, monkeypatch
):
    monkeypatch.setattr(
        KafkaTopic,
        "stream",
        lambda topic, spark, start, checkpoint: topic.source_options(start),
    )
    options = KafkaTopic("broker:9092", "events").stream_unordered(spark, "latest")
    assert (options["minPartitions"], options["startingOffsets"]) == (
        str(spark.sparkContext.defaultParallelism),
        "latest",
    )
    assert (
        KafkaTopic("broker:9092", "events", {"minPartitions": "3"}).stream_unordered(
            spark
        )["minPartitions"]
        == "3"
    )


def test_open_topic_parses_and_validates_uris():
    assert open_topic("s3a://bucket/t?name=a&max_files=2") == FolderTopic(
        "s3a://bucket/t", "a", 2
    )
    assert open_topic("kafka://a:1,b:2/t?minPartitions=5") == KafkaTopic(
        "a:1,b:2", "t", {"minPartitions": "5"}
    )
    with pytest.raises(ValueError, match="nmae"):
        open_topic("/folder?nmae=a")


def test_kafka_options_and_backlog():
    # Dummy credential, used only in this test.
    topic = KafkaTopic(
        "broker:9092", "events", {"kafka.sasl.jaas.config": "made-up-secret"}
    )
    options = topic.source_options({0: 5}, "latest")
    assert json.loads(options.pop("startingOffsets")) == {"events": {"0": 5}}
    assert options.pop("endingOffsets") == "latest"
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "events",
        **topic.options,
    }
    assert topic.sink_options()["kafka.acks"] == "all"
    assert "made-up-secret" not in repr(topic)
    source_progress = {
        "endOffset": {"events": {"0": 5}},
        "latestOffset": {"events": {"0": 9, "1": 2}},
    }
    assert topic.backlog_meter(None, "checkpoint")(source_progress) == 6


def test_word_count_preserves_empty_tokens_case_and_tabs(spark, tmp_path, capsys):
    (tmp_path / "words.txt").write_text("a  b \n\nA a\tb a\n")
    ranked_df = rank_words_in_files(spark, str(tmp_path))
    assert_rows(
        ranked_df, [("", 3, 1), ("a", 2, 2), ("A", 1, 3), ("a\tb", 1, 4), ("b", 1, 5)]
    )
    assert "word_rank" in capsys.readouterr().out


def test_malformed_delimited_lines_are_flagged_not_dropped(spark, tmp_path):
    (tmp_path / "rows.txt").write_text(
        '1| "a" |1.5\n\n  \n||\n+2|b\nx|c|2\n3|d|3|more\n'
    )
    df = load_delimited(
        spark,
        f"{tmp_path}/rows.txt",
        f"{tmp_path}/out",
        "n int, s string, d decimal(3,1)",
        "|",
    )
    valid_rows = [(1, ' "a" ', Decimal("1.5"), False), (None, None, None, False)]
    assert_rows(
        df,
        [
            *valid_rows,
            (2, "b", None, True),
            (None, "c", Decimal("2.0"), True),
            (3, "d", Decimal("3.0"), True),
        ],
    )


def test_json_schema_is_inferred_from_all_lines(spark, tmp_path):
    lines = [
        '{"n": 1, "x": 1, "mixed": "", "a.b": true}',
        '{"n": 2, "x": 1.0, "mixed": 1, "never": null}',
    ]
    lines += [" ", '[{"n": 3}]']
    (tmp_path / "rows.json").write_text("\n".join(lines))
    df, profile_df = read_json_lines(spark, str(tmp_path))
    expected_fields = [
        ("a.b", "boolean", 1),
        ("mixed", "string", 2),
        ("n", "bigint", 2),
    ]
    expected_fields += [("never", "string", 0), ("x", "double", 2)]
    assert_rows(profile_df, [*expected_fields, ("_corrupt_record", "string", 1)])
    assert df.dtypes == [field[:2] for field in expected_fields]
    assert_rows(df, [(True, "", 1, None, 1.0), (None, "1", 2, None, 1.0), (None,) * 5])


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        ('{"city": 1, "City": [2]}', [("city", "bigint", 1), ("City", "array", 1)]),
        ("{}", []),
        ("", []),
    ],
    ids=["names that differ in case", "no fields", "no lines"],
)
def test_describe_json_edge_cases(spark, tmp_path, content, expected):
    (tmp_path / "rows.json").write_text(content)
    assert_rows(describe_json(spark, str(tmp_path)), expected)


def test_describe_json_handles_many_distinct_fields(spark, tmp_path):
    (tmp_path / "rows.json").write_text(
        "\n".join(f'{{"f{i}": 1}}' for i in range(10_001))
    )
    assert_rows(
        describe_json(spark, str(tmp_path)),
        [(f"f{i}", "bigint", 1) for i in range(10_001)],
    )


def test_relay_preserves_message_order_in_large_file(spark, tmp_path):
    payloads = [random.Random(seed).randbytes(3000) for seed in range(1000)]
    deliver(tmp_path / "in", map(message, range(1000), payloads))
    source = FolderTopic(str(next((tmp_path / "in").iterdir())))
    target = FolderTopic(str(tmp_path / "out"), "copy")
    await_all(start_relay(spark, source, target, str(tmp_path / "checkpoint"), DRAIN))
    assert target.read(spark).toArrow()["msg_value"].to_pylist() == payloads


def test_read_recursive_adds_relative_folder_column(spark, tmp_path):
    root = tmp_path / "my tree"
    folders = ["", "2024", "2024/07", "a b+c/100%/year=1"]
    for row_id, folder in enumerate(folders):
        create_df(spark, [(row_id,)], "id int").write.parquet(
            str(root / folder), mode="append"
        )
    assert_rows(read_recursive(spark, f"{root}/"), enumerate(folders))


def test_schema_evolution_merges_columns_and_widens_types(spark, tmp_path):
    path = str(tmp_path / "50% evolved")
    create_df(spark, [(1, 0.5, "x")], "id int, score float, gone string").write.parquet(
        path, mode="append"
    )
    create_df(
        spark, [(True, 2**40, 0.1)], "added boolean, id bigint, score double"
    ).write.parquet(path, mode="append")
    merged_df = read_with_schema_evolution(spark, path).select(
        "id", "score", "gone", "added"
    )
    assert_rows(merged_df, [(1, 0.5, "x", None), (2**40, 0.1, None, True)])


def test_infer_merged_schema_handles_many_distinct_schemas(spark, tmp_path):
    for mask in range(1, 1024):
        pq.write_table(
            pa.table({f"c{bit}": [1] for bit in range(10) if mask >> bit & 1}),
            tmp_path / str(mask),
        )
    assert infer_merged_schema(spark, str(tmp_path)).names == [
        f"c{bit}" for bit in range(10)
    ]
