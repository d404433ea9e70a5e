"""Test that every query expressible in SQL returns the same columns, types and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from brookmill.jobs.commits import queries as commits
from brookmill.jobs.commits import sql as commits_sql
from brookmill.jobs.landing import queries as landing
from brookmill.jobs.landing import sql as landing_sql
from brookmill.jobs.purchases import queries as purchases
from brookmill.jobs.purchases import sql as purchases_sql
from brookmill.jobs.records import queries as records
from brookmill.jobs.records import sql as records_sql
from brookmill.jobs.sensors import queries as sensors
from brookmill.jobs.sensors import sql as sensors_sql
from brookmill.jobs.telemetry import queries as telemetry
from brookmill.jobs.telemetry import sql as telemetry_sql
from brookmill.jobs.topics import queries as topics
from brookmill.jobs.topics import sql as topics_sql
from brookmill.jobs.users import queries as users
from brookmill.jobs.users import sql as users_sql
from brookmill.jobs.viewing import queries as viewing
from brookmill.jobs.viewing import sql as viewing_sql
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    viewing.viewing_ingest: viewing_sql.LABELLED_EVENTS,
    viewing.viewing_publish: viewing_sql.PUBLISHED_EVENTS,
    viewing.stream_viewing_deduplicate: viewing_sql.DISTINCT_EVENTS,
    viewing.stream_channel_activity: viewing_sql.CHANNEL_ACTIVITY,
    viewing.viewing_impression_report: viewing_sql.IMPRESSION_REPORT,
    viewing.top_titles_per_genre: viewing_sql.TOP_TITLES,
    viewing.viewer_first_last: viewing_sql.FIRST_AND_LAST,
    viewing.viewing_sessions: viewing_sql.SESSIONS,
    telemetry.telemetry_ingest_upsert: telemetry_sql.INGESTED_UPLOADS,
    telemetry.stream_vehicle_state: telemetry_sql.VEHICLE_STATE,
    telemetry.stream_signal_alerts: telemetry_sql.SIGNAL_ALERTS,
    telemetry.telemetry_signal_samples: telemetry_sql.LONG_TABLE,
    telemetry.telemetry_signals_wide: telemetry_sql.WIDE_TABLE,
    telemetry.telemetry_hourly_stats: telemetry_sql.HOURLY_STATISTICS,
    telemetry.telemetry_catalog_check: telemetry_sql.CATALOG_VALIDATION_RESULTS,
    telemetry.telemetry_deduplicate_events: telemetry_sql.DISTINCT_EVENTS,
    telemetry.telemetry_arrival_lag: telemetry_sql.ARRIVAL_LAG,
    telemetry.vehicle_trips: telemetry_sql.TRIPS,
    telemetry.speed_with_last_charge: telemetry_sql.SPEED_WITH_CHARGE,
    telemetry.vehicle_identity_groups: telemetry_sql.IDENTITY_GROUPS,
    telemetry.vehicle_unit_moves: telemetry_sql.UNIT_MOVES,
    sensors.sensor_ingest_by_day: sensors_sql.READINGS_BY_DAY,
    sensors.sensor_validate_stream: sensors_sql.VALIDATION_RESULTS,
    sensors.stream_sensor_hourly: sensors_sql.HOURLY_MEANS,
    sensors.stream_sensor_online_periods: sensors_sql.ONLINE_PERIODS,
    sensors.sensor_fill_mean: sensors_sql.IMPUTED_MEASUREMENTS,
    sensors.sensor_reading_changes: sensors_sql.READING_CHANGES,
    sensors.sensor_moving_average: sensors_sql.MOVING_AVERAGE,
    sensors.sensor_lost_messages: sensors_sql.LOST_MESSAGES,
    users.user_json_conform: users_sql.CONFORMED_RECORDS,
    users.user_contract_validate: users_sql.CONTRACT_OUTCOMES,
    users.user_schema_drift: users_sql.SCHEMA_DRIFT,
    records.keyed_table_load: records_sql.LOADED_TABLE,
    records.keyed_table_upsert: records_sql.UPSERTED_TABLE,
    records.keyed_upsert_audit: records_sql.UPSERT_AUDIT,
    records.record_version_history: records_sql.VERSION_HISTORY,
    telemetry.telemetry_avro_archive: telemetry_sql.ARCHIVED_UPLOADS,
    sensors.sensor_quarantine_replay: sensors_sql.REPLAYED_READINGS,
    users.user_table_evolve: users_sql.EVOLVED_USERS,
    records.keyed_table_delete: records_sql.TABLE_AFTER_DELETIONS,
    records.keyed_snapshot_diff: records_sql.SNAPSHOT_CHANGES,
    commits.commits_per_employee_project: commits_sql.COMMITS_PER_PROJECT,
    commits.architect_commits: commits_sql.ARCHITECT_COMMITS,
    commits.commits_skewed_join: commits_sql.COMMITS_WITH_AUTHORS,
    commits.commits_null_safe_join: commits_sql.HOME_PROJECT_COMMITS,
    commits.commits_denormalize: commits_sql.DENORMALIZED_COMMITS,
    commits.commits_deduplicate: commits_sql.COMMIT_COPIES,
    commits.employees_with_commits: commits_sql.AUTHORS,
    commits.employees_without_commits: commits_sql.NON_AUTHORS,
    commits.employee_commit_reconcile: commits_sql.RECONCILIATION,
    commits.employees_filter_project: commits_sql.WELL_PAID_STAFF,
    commits.commits_bucketed_tables: commits_sql.ROLE_TOTALS,
    commits.commit_report_resume: commits_sql.MONTHLY_ROLE_TOTALS,
    purchases.region_purchase_totals: purchases_sql.REGION_TOTALS,
    purchases.region_day_grid: purchases_sql.REGION_DAYS,
    purchases.purchase_rank_in_region: purchases_sql.RANKS_IN_REGION,
    purchases.customer_spending_rank: purchases_sql.SPENDING_RANKS,
    purchases.customer_running_totals: purchases_sql.RUNNING_TOTALS,
    purchases.rolling_seven_day_total: purchases_sql.ROLLING_TOTALS,
    purchases.customer_retention: purchases_sql.RETENTION,
    purchases.purchases_partitioned_table: purchases_sql.PARTITION_TOTALS,
    purchases.purchases_backfill_months: purchases_sql.BACKFILLED_TABLE,
    purchases.purchases_sorted_export: purchases_sql.EXPORT_POSITIONS,
    purchases.purchases_user_function: purchases_sql.DOUBLED_AMOUNTS,
    topics.topic_relay: topics_sql.RELAYED_MESSAGES,
    topics.topic_replay: topics_sql.REPLAYED_MESSAGES,
    topics.topics_archive_all: topics_sql.ARCHIVE_VOLUME,
    topics.topic_offset_audit: topics_sql.OFFSET_AUDIT,
    topics.telemetry_key_skew: topics_sql.KEY_SKEW,
    topics.topic_payload_health: topics_sql.PAYLOAD_HEALTH,
    landing.top_words: landing_sql.TOP_WORDS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Run the selected comparisons in a thread pool, since one query on these small tables leaves most cores idle."""

    def run_comparison(query, tables):
        session = spark.newSession()
        data_dir = sample_dir if tables == "sample" else odd_dir
        if tables == "odd":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        assert_matches_sql(query(session, data_dir), REFERENCE_SQL[query], data_dir)

    selected_cases = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case.id: pool.submit(run_comparison, **case.params) for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_query_matches_reference_sql(request, comparisons, query, tables):
    comparisons[request.node.callspec.id].result()
