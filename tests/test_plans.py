"""Test the physical plan properties that queries rely on to scale."""

import re

import pytest

from brookmill.jobs.commits import queries as commits
from brookmill.jobs.purchases import queries as purchases
from brookmill.jobs.telemetry import queries as telemetry
from brookmill.jobs.telemetry import signals
from brookmill.jobs.telemetry.ingest import start_ingest
from brookmill.jobs.topics import queries as topics
from brookmill.jobs.users import queries as users
from brookmill.jobs.viewing import queries as viewing
from brookmill.plans.sizes import repartition_if_few_files
from brookmill.sinks.catalog import write_bucketed
from brookmill.sources.dataset import load_table
from brookmill.sources.topics import FolderTopic
from brookmill.streaming.control import await_all
from tests.support import deliver, executed_plans, message, physical_plan


@pytest.mark.parametrize(
    "query",
    [
        viewing.top_titles_per_genre,
        telemetry.telemetry_hourly_stats,
        telemetry.vehicle_trips,
    ],
)
def test_filters_do_not_duplicate_json_parsing(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))
    # A single plan node parses each payload once. Its other from_json calls run only for malformed payloads.
    (parse_node,) = (node for node in plan.splitlines() if "from_json(" in node)
    assert (
        parse_node.partition("CASE WHEN")[0].count("from_json(") == 1
        and plan.count("FileScan") == 1
    )
    assert "Python" not in plan


def test_signal_reports_parse_before_shuffle(spark, sample_dir):
    messages_df, catalog_df = (
        load_table(spark, sample_dir, name)
        for name in ("telemetry_messages", "signal_catalog")
    )
    reports = signals.compute_hourly_statistics(
        messages_df
    ), signals.approximate_quantiles(messages_df)
    for report_df in (
        *reports,
        signals.validate_against_catalog(messages_df, catalog_df),
    ):
        downstream_plan, _, upstream_plan = physical_plan(report_df).partition(
            "from_json("
        )
        assert (
            "msg_value" not in downstream_plan and "Exchange hash" not in upstream_plan
        )


def test_telemetry_ingest_shuffles_signals_once(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("rejects", "checkpoint", "lake")]
    for offsets in ([0, 0, 1], [1, 2]):
        deliver(
            tmp_path / "in",
            [
                message(offset, {"dimensions": {"TestVehicle.virtualId": "u"}})
                for offset in offsets
            ],
        )
        with executed_plans(spark) as plans:
            await_all(
                start_ingest(
                    spark, FolderTopic(str(tmp_path / "in")), "planned.uploads", *paths
                )
            )
        exchanges = re.findall(
            r"\) Exchange\nInput .*signals#.*\nArguments: (.*), \[plan_id",
            "".join(plans),
        )
        assert len(set(exchanges)) == 1
    assert spark.table("planned.uploads").count() == 3


def test_avro_decoding_runs_one_python_udf_after_topic_filter_pushdown(
    spark, sample_dir
):
    plan = physical_plan(
        users.user_avro_new_reads_old(spark, sample_dir).filter(
            "status = 'ok' AND age > 5"
        )
    )
    assert (
        plan.count("ArrowEvalPython") == 1
        and "EqualTo(topic,user_avro)" in plan
        and "Exchange" not in plan
    )


def test_key_skew_scans_only_the_key_column(spark, sample_dir):
    plan = physical_plan(topics.telemetry_key_skew(spark, sample_dir))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {"struct<msg_key:binary>"}
    assert "TakeOrderedAndProject" in plan


def test_top_n_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*, 3, Partial",
        physical_plan(viewing.top_titles_per_genre(spark, sample_dir)),
    )


def test_architect_commits_uses_broadcast_join_without_shuffle(spark, sample_dir):
    plan = physical_plan(commits.architect_commits(spark, sample_dir))
    assert (
        "BroadcastHashJoin" in plan
        and "EqualTo(job_role,Architect)" in plan
        and "hashpartitioning" not in plan
    )


def test_region_day_grid_requires_no_join(spark, sample_dir):
    assert not re.search(
        "Join|Cartesian", physical_plan(purchases.region_day_grid(spark, sample_dir))
    )


@pytest.mark.usefixtures("no_broadcast")
def test_bucketed_tables_join_without_a_shuffle(spark):
    for name in ("bucketed_left", "bucketed_right"):
        write_bucketed(spark.range(100), name, ["id"], buckets=4)
        assert len(spark.table(name).inputFiles()) == 4
    joined_df = spark.table("bucketed_left").join(spark.table("bucketed_right"), "id")
    assert "Exchange" not in physical_plan(joined_df) and joined_df.count() == 100


def test_bucketed_write_splits_hot_key_across_tasks(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    write_bucketed(skewed_df, "bucketed_hot", ["key"], buckets=8)
    rows_per_file_df = (
        spark.table("bucketed_hot")
        .filter("key = 0")
        .groupBy("_metadata.file_name")
        .count()
    )
    assert tuple(
        rows_per_file_df.selectExpr("sum(count)", "max(count) < 6000").first()
    ) == (15_000, True)


def test_repartitions_only_inputs_with_few_mid_sized_files(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for name, num_rows, num_files in [
        ("tiny", 10, 1),
        ("single", 100_000, 1),
        ("many", 100_000 * cores, cores),
    ]:
        spark.range(0, num_rows, 1, num_files).selectExpr(
            "md5(string(id))"
        ).write.parquet(str(tmp_path / name))
        plan = physical_plan(
            repartition_if_few_files(spark.read.parquet(str(tmp_path / name)))
        )
        assert ("Exchange" in plan) == (name == "single" and cores > 2)
