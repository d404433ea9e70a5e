"""Tests for deletes, snapshot diffs, quarantine replay and schema evolution, using hand-written rows."""

from datetime import date

import pytest

from brookmill.jobs.records.changes import apply_change_feed
from brookmill.jobs.records.queries import DELETION_AWARE_LAYOUT
from brookmill.jobs.sensors import replay
from brookmill.jobs.users.table import evolve_table
from brookmill.operators.differences import changes_between
from brookmill.sinks.keyed import KeyedTable
from brookmill.sources.dataset import SCHEMAS
from tests import wire
from tests.odd_tables import USER_SCHEMAS
from tests.support import (
    SimulatedCrash,
    assert_rows,
    data_files,
    create_df,
    interrupt,
    messages,
)


def test_tombstones_persist_across_runs_and_block_only_older_rows(spark, tmp_path):
    def apply_batch(batch_no, changes):
        rows = [
            (0, key, "01", updated_at, None, is_deleted, batch_no)
            for key, updated_at, is_deleted in changes
        ]
        feed_df = create_df(spark, rows, SCHEMAS["record_changes"])
        table_df = apply_change_feed(
            feed_df,
            str(tmp_path / "table"),
            str(tmp_path / "rejects"),
            DELETION_AWARE_LAYOUT,
        )
        return table_df.select("record_id", "last_update_time")

    batch_1 = [
        ("gone", "5", True),
        ("back", "5", True),
        ("kept", "5", None),
        ("tie", "5", False),
        ("tie", "5", True),
    ]
    assert_rows(apply_batch(1, batch_1), [("kept", "5")])
    batch_2 = [("gone", "4", False), ("back", "6", None), ("kept", "4", True)]
    assert_rows(apply_batch(2, batch_2), [("kept", "5"), ("back", "6")])


def test_snapshot_diff_reports_inserts_updates_and_deletes(spark):
    old_df = create_df(
        spark,
        [(None, None), (1, "a"), (2, None), (3, None), (5, "a")],
        "id int, note string",
    )
    new_rows = [
        (None, None, None),
        (1, None, None),
        (4, None, None),
        (3, None, None),
        (5, "a", 9),
    ]
    assert_rows(
        changes_between(
            old_df, create_df(spark, new_rows, "id int, note string, size int"), ["id"]
        ),
        [
            (1, "update", "a", None, None, None),
            (2, "delete", None, None, None, None),
            (4, "insert", None, None, None, None),
            (5, "update", "a", None, "a", 9),
        ],
    )


def test_interrupted_replay_moves_each_repaired_reading_exactly_once(
    spark, tmp_path, monkeypatch
):
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    timestamps = [
        "2024-03-01 10:00:00",
        " 2024 -03-02 10: 00:00",
        "2024-03-0210:00:00",
        "2024-03-02\t10:00:00",
        None,
    ]
    replay.load_readings(
        messages(spark, [{"timestamp": ts} for ts in timestamps]),
        table_path,
        quarantine_path,
    )
    initial_files = data_files(tmp_path / "table")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "_publish", interrupt)
        replay.replay_quarantine(spark, quarantine_path, table_path)
    for _ in range(2):
        replay.replay_quarantine(spark, quarantine_path, table_path)
    stored_df = (
        replay.get_readings_table(table_path)
        .read(spark)
        .select("msg_offset", "status", "reading_day")
    )
    assert_rows(
        stored_df,
        [
            (0, "loaded", date(2024, 3, 1)),
            *((i, "repaired", date(2024, 3, 2)) for i in (1, 2)),
        ],
    )
    assert_rows(
        replay.get_quarantine_table(quarantine_path).read(spark).select("msg_offset"),
        [(3,), (4,)],
    )
    assert initial_files < data_files(tmp_path / "table")


def test_schema_evolution_recovers_from_crash_during_type_change(
    spark, tmp_path, monkeypatch
):
    registry_df = create_df(
        spark,
        [(v, wire.avro_schema(USER_SCHEMAS[v])) for v in (2, 4)],
        SCHEMAS["user_schemas"],
    )
    users = [
        {"id": user_id, "schemaVersion": 2, "name": "old", "age": 30, "email": "m"}
        for user_id in (1, 2)
    ]
    users += [
        {"id": 2, "schemaVersion": 4, "age": "forty"},
        {"id": "3", "schemaVersion": 2},
        {"id": 4},
    ]
    args = (
        messages(spark, users),
        registry_df,
        "evolving.users",
        str(tmp_path / "rejects"),
        str(tmp_path / "db"),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("brookmill.storage.Location.move_files_into", interrupt)
        evolve_table(*args)
    evolve_table(*args)
    assert_rows(
        spark.table("evolving.users"),
        [(1, 2, "old", "30", "m"), (2, 4, None, "forty", "m")],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "rejects")).select("msg_offset"), [(3,), (4,)]
    )
    report_df = evolve_table(*args[:2], "evolving.again", *args[3:]).filter(
        "column_name IN ('age', 'email')"
    )
    added = [(2, "age", "added", None, "int"), (2, "email", "added", None, "string")]
    assert_rows(
        report_df,
        [
            *added,
            (4, "age", "retyped", "int", "string"),
            (4, "email", "lacked", "string", None),
        ],
    )
