"""Test reports on small inputs against hand-calculated results, independently of the reference SQL."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from brookmill.jobs.commits import reports as commit_reports
from brookmill.jobs.purchases import reports as purchase_reports
from brookmill.jobs.sensors import reports as sensor_reports
from brookmill.jobs.telemetry import delivery, signals, vehicles
from brookmill.jobs.topics import audit
from brookmill.jobs.viewing import reports as viewing_reports
from brookmill.sources.dataset import SCHEMAS
from brookmill.sources.topics import ENVELOPE_SCHEMA
from tests.support import NOON, assert_rows, create_df, message, messages

NOON_MILLIS = int(NOON.timestamp()) * 1000


def at(minutes):
    return NOON.replace(tzinfo=None) + timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [
        (1, 7, "n", date(2024, 1, 24), Decimal(10)),
        (2, 7, "n", date(2024, 1, 31), None),
        (3, 7, "s", date(2024, 2, 1), Decimal(-4)),
        (4, 8, "n", date(2024, 1, 31), Decimal(6)),
        (5, 9, "n", None, Decimal(1)),
    ]
    return create_df(spark, [(*row, NOON) for row in rows], SCHEMAS["purchases"])


def test_purchase_totals_and_ranks(purchases):
    assert_rows(
        purchase_reports.compute_region_totals(purchases),
        [("n", 4, 3, 17, 3), ("s", 1, 1, -4, 1)],
    )
    assert_rows(
        purchase_reports.rank_customers_by_spending(purchases),
        [(7, 6, 1, 1), (8, 6, 1, 1), (9, 1, 3, 2)],
    )
    ranks_df = purchase_reports.rank_purchases_in_region(purchases).select(
        "purchase_id", "rank_in_region"
    )
    assert_rows(ranks_df, [(2, 1), (5, 2), (4, 3), (1, 4), (3, 1)])
    daily_df = (
        purchase_reports.region_days(purchases)
        .filter("purchase_date >= '2024-01-31'")
        .drop("purchase_date")
    )
    assert_rows(daily_df, [("n", 2, 6), ("n", 0, 0), ("s", 0, 0), ("s", 1, -4)])


def test_purchase_window_totals_and_cohort_retention(purchases):
    running_df = purchase_reports.compute_running_totals(purchases).drop(
        "customer_id", "purchase_date"
    )
    assert_rows(
        running_df, [(1, 1, 10, 10.0), (2, 2, 10, 10.0), (3, 3, 6, 3.0), (4, 1, 6, 6.0)]
    )
    rolling_df = purchase_reports.compute_rolling_totals(purchases).drop(
        "customer_id", "purchase_date"
    )
    assert_rows(rolling_df, [(1, 10, 10), (2, 16, 10), (3, 2, -4), (4, 16, 6)])
    retention_df = purchase_reports.compute_cohort_retention(purchases)
    assert_rows(
        retention_df.select(retention_df.columns[1], "active_customers"),
        [(0, 2), (1, 1)],
    )


def test_commit_reports_join_commits_to_employees(spark):
    employees = create_df(
        spark,
        [(1, "A", "Architect", None, None, 0), (2, "B", "Tester", "p", None, 0)],
        SCHEMAS["employees"],
    )
    commit_rows = [(10, 1, None), (10, 1, None), (11, 1, "p"), (12, 3, "p")]
    commits = create_df(
        spark, [(*row, NOON, 5, "") for row in commit_rows], SCHEMAS["employee_commits"]
    )
    per_project_df = commit_reports.count_commits_per_project(commits, employees)
    assert_rows(
        per_project_df, [(1, None, "A", "Architect", 1), (1, "p", "A", "Architect", 1)]
    )
    assert_rows(
        commit_reports.filter_home_project_commits(commits, employees),
        [(10, 1, None, "Architect", True)] * 2,
    )
    for join_fn in (
        commit_reports.commits_with_authors,
        lambda *dfs: commit_reports.filter_commits_by_role(*dfs, "Architect"),
    ):
        assert_rows(
            join_fn(commits, employees).select("commit_id", "full_name"),
            [(10, "A"), (10, "A"), (11, "A")],
        )
    wide_df = commit_reports.denormalize_commits(commits, employees).select(
        "commit_id", "commit_month", "author_known"
    )
    assert_rows(
        wide_df, [(10, "2024-03", True), (11, "2024-03", True), (12, "2024-03", False)]
    )
    reconciled_df = commit_reports.reconcile(commits, employees).select(
        "employee_id", "found_in", "commit_count"
    )
    assert_rows(
        reconciled_df,
        [(1, "both", 2), (2, "employees_only", 0), (3, "commits_only", 1)],
    )


def test_sensor_reports_handle_gaps_duplicates_and_nulls(spark):
    series = [(0, 10, 1), (5, None, 4), (5, None, 4), (15, 16, 0)]
    readings = [
        {"client_id": "d", "timestamp": str(at(m)), "temperature": t, "count": n}
        for m, t, n in series
    ]
    df = messages(spark, readings)
    assert_rows(sensor_reports.lost_messages(df), [("d", 3, 1, 2, 1)])
    averages_df = sensor_reports.moving_average(df).select(
        "msg_offset", "moving_average"
    )
    assert_rows(averages_df, [(0, 10.0), (1, 10.0), (2, 10.0), (3, 16.0)])
    changes_df = sensor_reports.compute_reading_changes(df).select(
        "previous_temperature", "seconds_since_previous"
    )
    assert_rows(changes_df, [(None, None), (10, 300), (None, 0), (None, 600)])
    assert_rows(
        sensor_reports.impute_measurements(df).select("temperature"),
        [(10.0,), (13.0,), (13.0,), (16.0,)],
    )


def test_viewing_rankings_sessions_and_impressions(spark):
    views = [("u", 0, "b", 2), ("u", 30, "a", 3), ("u", 61, "b", 3), ("v", 0, "b", 11)]
    fields = ("userid", "lastactive", "title", "watchfrequency")
    defaults = {"genre": "g", "user_location": "l"}
    df = messages(
        spark,
        [
            dict(zip(fields, (u, at(m).isoformat(), *rest)), **defaults)
            for u, m, *rest in views
        ],
    )
    assert_rows(
        viewing_reports.get_top_titles(df),
        [("g", "l", 1, "b", 2), ("g", "l", 2, "a", 1)],
    )
    assert_rows(
        viewing_reports.get_first_and_last_views(df).filter("userid = 'u'"),
        [("u", at(0), "b", at(61), "b", 3)],
    )
    sessions_df = viewing_reports.sessionize_events(df).filter("userid = 'u'")
    assert_rows(
        sessions_df, [("u", 1, at(0), at(30), 2, 2), ("u", 2, at(61), at(61), 1, 1)]
    )
    impressions_df = viewing_reports.build_impression_report(df).drop(
        "genre", "user_location"
    )
    assert_rows(
        impressions_df,
        [("neutral", 1, 1, 0.25), ("like", 2, 1, 0.5), ("favorite", 1, 1, 0.25)],
    )


def test_telemetry_reports_deduplicate_redelivered_upload(spark):
    speeds = [
        {"value": value, "time": NOON_MILLIS + m * 60_000}
        for m, value in [(0, "0"), (5, "120"), (11, "30")]
    ]
    upload = {
        "vehicleName": "v",
        "eventId": "e",
        "collectionEventTime": NOON_MILLIS - 3_600_001,
    }
    df = create_df(
        spark,
        [message(0, {**upload, "signals": {"Vehicle.Speed": speeds}})] * 2,
        ENVELOPE_SCHEMA,
    )
    assert_rows(
        vehicles.sessionize_trips(df),
        [("v", 1, at(0), at(5), 2, 120.0, 5.0), ("v", 2, at(11), at(11), 1, 30.0, 0.0)],
    )
    assert_rows(
        signals.compute_hourly_statistics(df),
        [(None, "Vehicle.Speed", at(0), 3, 1, 0.0, 120.0, 50.0)],
    )
    assert_rows(
        delivery.deduplicate_events(df).drop("event_time"), [("v", "e", 0, 0, 2)]
    )
    assert_rows(
        delivery.compute_arrival_lag(df),
        [(at(0), 1, 3_600_001, 3_600_001, 3_600_001, 1, 1)],
    )
    catalog_df = create_df(
        spark,
        [("Vehicle.Speed", "DOUBLE", None, None, None)],
        SCHEMAS["signal_catalog"],
    )
    assert_rows(
        signals.validate_against_catalog(df, catalog_df),
        [("Vehicle.Speed", "wrong_type", 3, 1)],
    )


def test_clock_reset_does_not_produce_false_unit_move(spark):
    events = [("old", NOON_MILLIS), ("new", NOON_MILLIS + 1000), ("new", 5000)]
    unit_fields = {"dimensions": {"TestVehicle.virtualId": "u"}}
    df = messages(
        spark,
        [
            {"vehicleName": name, "collectionEventTime": time, **unit_fields}
            for name, time in events
        ],
    )
    assert_rows(
        vehicles.detect_unit_moves(df), [("u", "old", at(0), "new", at(1 / 60))]
    )
    assert_rows(
        vehicles.find_identity_groups(df), [("new", "new", 2, 1), ("old", "new", 2, 1)]
    )


def test_topic_audit_reports_offsets_key_skew_and_payload_health(spark):
    earlier_timestamp = datetime(2024, 3, 1, tzinfo=UTC)
    rows = [
        message(3, {}, key=b"k"),
        message(3, {}, key=b"k"),
        message(7, '{"id":1}],"x":[', sent=earlier_timestamp),
    ]
    df = create_df(spark, rows, ENVELOPE_SCHEMA)
    assert_rows(audit.audit_offsets(df), [(0, 3, 7, 2, 1, 1, 3, 1)])
    assert_rows(
        audit.compute_key_skew(df),
        [(1, "k", 2, 2 / 3, 4 / 3), (2, None, 1, 1 / 3, 2 / 3)],
    )
    states_df = audit.summarize_payload_health(df).select("payload_state", "row_count")
    assert_rows(states_df, [("readable", 2), ("broken_object", 1)])
