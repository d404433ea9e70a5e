"""Tests for the command-line interface."""

import pytest

from brookmill import cli
from brookmill.session import get_session
from tests.support import assert_rows, deliver, create_df, message


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    queries = [["query", name] for name in cli.discover_queries()]
    for command in [[], ["query"], *([name] for name in cli.JOBS), *queries]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "usage: brookmill" in capsys.readouterr().out


def test_drain_trigger_processes_available_messages(spark, tmp_path):
    deliver(
        tmp_path / "in",
        [message(0, {"watchfrequency": 5}), message(1, {}, topic="other")],
    )
    path_args = [
        "--output",
        str(tmp_path / "out"),
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    cli.main(
        [
            "viewing-ingest",
            "--topic",
            f"{tmp_path}/in?name=test",
            *path_args,
            "--trigger",
            "drain",
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).select("impression"), [("like",)]
    )


def test_failed_stream_exits_with_stream_name(spark, tmp_path):
    (tmp_path / "in.parquet").write_text("made up for the test: not a Parquet file")
    path_args = [
        "--output",
        str(tmp_path / "out"),
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    with pytest.raises(SystemExit, match="stream viewing-ingest"):
        cli.main(
            ["viewing-ingest", "--topic", str(tmp_path / "in.parquet"), *path_args]
        )


def test_accepts_table_paths_and_column_lists_as_options(spark, tmp_path, capsys):
    create_df(
        spark, [(1, "a", 1), (1, "a", 42)], "id int, part string, version int"
    ).write.parquet(str(tmp_path / "in"))
    path_args = [
        f"--records={tmp_path}/in",
        f"--location={tmp_path}/table",
        f"--rejects={tmp_path}/rejects",
    ]
    cli.main(
        [
            "load-records",
            *path_args,
            "--keys",
            "id",
            "--partition-by",
            "part",
            "--order-by",
            "version",
            "id",
        ]
    )
    assert "|  1|   a|     42|" in capsys.readouterr().out


def test_save_to_writes_query_result(spark, sample_dir, tmp_path):
    cli.main(
        [
            "query",
            "top_words",
            "--data-dir",
            sample_dir,
            "--save-to",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20


def test_get_session_preserves_active_session_config(spark):
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    assert get_session().conf.get("spark.sql.session.timeZone") == time_zone != "UTC"
