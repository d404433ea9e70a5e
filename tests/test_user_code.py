"""Tests that the resource passed to a user function is opened once per task and always closed."""

import contextlib
import threading

import pytest
from pyspark.errors import PythonException

from brookmill.operators.user_code import map_rows
from brookmill.session import scoped_settings
from tests.support import assert_rows


@pytest.fixture
def journal(tmp_path):
    return tmp_path / "journal"


@pytest.fixture
def open_lock(journal):
    @contextlib.contextmanager
    def setup():
        with journal.open("a", buffering=1) as log_file:
            log_file.write("opened\n")
            try:
                yield threading.Lock()
            finally:
                log_file.write("closed\n")

    return setup


def test_resource_is_opened_once_per_task(spark, open_lock, journal):
    def double_odd(row, lock):
        with lock:
            return {"twice": 2 * row["id"] if row["id"] % 2 else None, **row}

    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        doubled_df = map_rows(
            spark.range(0, 60, 1, 3), double_odd, open_lock, "id bigint, twice int"
        )
        assert_rows(doubled_df, [(i, 2 * i if i % 2 else None) for i in range(60)])
    assert sorted(journal.read_text().split()) == ["closed"] * 3 + ["opened"] * 3


def test_resource_is_closed_after_error(spark, open_lock, journal):
    with pytest.raises(PythonException, match="KeyError"):
        map_rows(
            spark.range(0, 1, 1, 1),
            lambda row, lock: row["missing"],
            open_lock,
            "id bigint",
        ).collect()
    assert journal.read_text().split() == ["opened", "closed"]
