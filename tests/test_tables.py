"""Tests for keyed tables, file sizing, compaction, catalog tables and persisted stages."""

import random
import shutil
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from brookmill.jobs.commits import stored
from brookmill.jobs.commits.sql import MONTHLY_ROLE_TOTALS
from brookmill.jobs.purchases.exports import backfill_months, overwrite_month_partitions
from brookmill.jobs.records.changes import load_records, upsert_batches
from brookmill.plans.stages import load_or_build_stage, temporary_stages
from brookmill.session import scoped_settings
from brookmill.sinks import catalog
from brookmill.sinks.compaction import compact, file_statistics
from brookmill.sinks.files import (
    MAX_OPEN_FILES,
    read_with_row_numbers,
    write_repartitioned,
    write_files,
    write_sorted,
)
from brookmill.sinks.keyed import KeyedTable
from brookmill.sinks.layered import LayeredTable
from brookmill.sinks.table_formats import hudi_options, iceberg_daily_table
from brookmill.sources.dataset import SCHEMAS, table_path
from brookmill.storage import Location, scratch_path
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    data_files,
    executed_plans,
    create_df,
    interrupt,
    collect_sorted_rows,
)

RECORD_SCHEMA = "id string, day string, version int, note string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        path=str(tmp_path),
        schema=RECORD_SCHEMA,
        partition_by=["day"],
        keys=["id"],
        order_by=["version"],
    )


def test_upsert_applies_newer_and_equal_versions_and_ignores_stale_ones(spark, table):
    assert_rows(table.read(spark), [])
    table.upsert(
        create_df(
            spark,
            [(key, "01", 5, "old") for key in ("newer", "older", "tied", "timeless")],
            RECORD_SCHEMA,
        )
    )
    versions = {
        "newer": 6,
        "older": 4,
        "tied": 5,
        "timeless": None,
        "fresh": None,
        "": 9,
        None: 9,
    }
    batch_df = create_df(
        spark,
        [(key, "01", version, None) for key, version in versions.items()],
        RECORD_SCHEMA,
    )
    unchanged_rows = [("older", "01", 5, "old"), ("timeless", "01", 5, "old")]
    for _ in range(2):
        table.upsert(batch_df)
        assert_rows(
            table.read(spark),
            unchanged_rows
            + [(key, "01", versions[key], None) for key in ("newer", "tied", "fresh")],
        )
    assert_rows(table.rejected(batch_df).select("id"), [("",), (None,)])


@pytest.mark.parametrize("mostly_inserts", [False, True])
def test_upsert_of_distinct_versions_is_independent_of_batch_order(
    spark, table, mostly_inserts
):
    rng = random.Random(6)
    changes = [
        (str(rng.randrange(15)), rng.choice(["01", "02", None]), version, "")
        for version in range(120)
    ]
    latest_by_key = {change[:2]: change for change in changes}
    rng.shuffle(changes)
    for offset in range(3):
        replace(table, mostly_inserts=mostly_inserts).upsert(
            create_df(spark, changes[offset::3], RECORD_SCHEMA)
        )
    assert_rows(table.read(spark), latest_by_key.values())


def test_upsert_handles_nulls_and_special_characters_in_partition_values(spark, table):
    days = [
        "01",
        "1",
        None,
        "a/b",
        "x=y",
        "50%",
        "%41",
        " ",
        "[1]{2}*?",
        "a,b}",
        "back\\slash",
        "t:1#'\"^",
        "é+",
    ]
    table.upsert(
        create_df(spark, [("kept", day, 1, "") for day in days], RECORD_SCHEMA)
    )
    table.upsert(
        create_df(spark, [("added", day or "", 1, "") for day in days], RECORD_SCHEMA)
    )
    assert_rows(
        table.read(spark),
        [(key, day, 1, "") for day in days for key in ("kept", "added")],
    )


def test_upsert_neither_reads_nor_rewrites_other_partitions(spark, table, tmp_path):
    table.upsert(
        create_df(spark, [("a", "01", 1, ""), ("a", "02", 1, "")], RECORD_SCHEMA)
    )
    (untouched_file,) = (tmp_path / "day=02").glob("*.parquet")
    untouched_file.write_bytes(b"damaged on purpose: reading this file would fail")
    assert table.upsert(create_df(spark, [("a", "01", 2, "")], RECORD_SCHEMA)) == [
        {"day": "01"}
    ]
    assert untouched_file.exists() and not list(tmp_path.glob("_staged/*/*.parquet"))


def test_mostly_inserts_mode_rewrites_only_partitions_with_newer_versions(
    spark, table, tmp_path
):
    insert_heavy_table = replace(table, mostly_inserts=True)
    insert_heavy_table.upsert(
        create_df(
            spark,
            [
                ("a", None, 1, "stored"),
                ("a", "02", 1, "stored"),
                ("z", "02", 1, "stored"),
            ],
            RECORD_SCHEMA,
        )
    )
    files_before = data_files(tmp_path)
    new_rows = [
        ("b", None, 1, "new"),
        ("a", "02", 2, "newer"),
        ("b", "02", 1, "new"),
        ("a", "03", None, "new"),
    ]
    for _ in range(2):
        insert_heavy_table.upsert(
            create_df(
                spark, [("a", None, 1, "again"), *new_rows, *new_rows], RECORD_SCHEMA
            )
        )
        assert_rows(
            insert_heavy_table.read(spark),
            [("a", None, 1, "stored"), ("z", "02", 1, "stored"), *new_rows],
        )
    assert [file.parent.name for file in files_before - data_files(tmp_path)] == [
        "day=02"
    ]


def test_upsert_recovers_partition_lost_in_crash(spark, table, tmp_path, monkeypatch):
    table.upsert(
        create_df(spark, [("a", "01", 1, ""), ("b", "01", 1, "")], RECORD_SCHEMA)
    )
    batch_df = create_df(spark, [("a", "01", 2, "")], RECORD_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "_publish", interrupt)
        table.upsert(batch_df)
    # Simulate the worst case: a crash after the old partition is deleted but before the new one is published.
    shutil.rmtree(tmp_path / "day=01")
    table.upsert(batch_df)
    table.upsert(create_df(spark, [("c", "01", 1, "")], RECORD_SCHEMA))
    table.upsert(create_df(spark, [("d", "02", 1, "")], RECORD_SCHEMA))
    assert_rows(
        table.read(spark).select("id", "version"),
        [("a", 2), ("b", 1), ("c", 1), ("d", 1)],
    )


@pytest.mark.parametrize(
    "step",
    [
        "sinks.partitioned.write_files",
        "sinks.partitioned.PartitionedTable.overwrite_partitions",
        "storage.Location.write_bytes",
        "storage.Location.rename",
        "storage.WorkFolder.remove",
    ],
)
def test_upsert_can_be_retried_after_crash_at_any_step(spark, table, monkeypatch, step):
    table.upsert(
        create_df(spark, [("a", "01", 1, ""), ("b", "01", 1, "")], RECORD_SCHEMA)
    )
    batch_rows = [("a", "01", 2, ""), ("c", "02", 1, "")]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(f"brookmill.{step}", interrupt)
        table.upsert(create_df(spark, batch_rows, RECORD_SCHEMA))
    table.upsert(create_df(spark, batch_rows, RECORD_SCHEMA))
    assert_rows(table.read(spark), [("b", "01", 1, ""), *batch_rows])


def test_stale_rows_and_inserts_do_not_rewrite_files(spark, table, tmp_path):
    table.upsert(
        create_df(spark, [("a", "01", 5, ""), ("a", "02", 5, "")], RECORD_SCHEMA)
    )
    files_before = data_files(tmp_path)
    table.upsert(
        create_df(spark, [("a", "01", 4, ""), ("a", "02", None, "")], RECORD_SCHEMA)
    )
    assert data_files(tmp_path) == files_before
    table.upsert(
        create_df(
            spark,
            [("a", "01", 4, ""), ("b", "01", 1, ""), ("a", "02", 6, "")],
            RECORD_SCHEMA,
        )
    )
    assert [file.parent.name for file in files_before - data_files(tmp_path)] == [
        "day=02"
    ]


def test_upsert_supports_schema_evolution(spark, table):
    def upsert(schema, *rows):
        replace(table, schema=schema).upsert(create_df(spark, rows, schema))

    upsert(
        RECORD_SCHEMA,
        ("1", "01", 1, "one"),
        ("2", "01", 1, "two"),
        ("9", "02", 1, "nine"),
    )
    upsert(
        "version int, day string, id string, size int",
        (2, "01", "2", 20),
        (1, "01", "3", 30),
    )
    stored_rows = [
        ("1", "01", 1, "one", None),
        ("2", "01", 2, "two", 20),
        ("3", "01", 1, None, 30),
    ]
    assert_rows(table.read(spark), [*stored_rows, ("9", "02", 1, "nine", None)])
    upsert(
        "id string, day string, version bigint, size string",
        ("9", "02", 2**40, "large"),
    )
    rows_with_string_size = [(*row[:4], row[4] and str(row[4])) for row in stored_rows]
    assert_rows(
        table.read(spark), [*rows_with_string_size, ("9", "02", 2**40, "nine", "large")]
    )


@pytest.mark.parametrize("other", [{"buckets": 64}, {"keys": ["note"]}])
def test_upsert_rejects_mismatched_bucket_count_or_keys(spark, table, other):
    bucketed_table = replace(table, buckets=16)
    df = create_df(spark, [("a", None, 1, "x")], RECORD_SCHEMA)
    bucketed_table.upsert(df)
    with pytest.raises(ValueError, match="'buckets': 16"):
        replace(bucketed_table, **other).upsert(df)
    assert bucketed_table.read(spark).count() == 1


def make_sum_table(table_dir, **options):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return LayeredTable(
        path=str(table_dir), schema="id bigint, n bigint", combine=sum_by_id, **options
    )


@pytest.mark.parametrize(
    "step",
    [
        "sinks.layered.write_files",
        "storage.Location.write_bytes",
        "sinks.layered._first_to_merge",
    ],
)
def test_named_batch_is_added_exactly_once_after_crash_at_any_step(
    spark, tmp_path, monkeypatch, step
):
    sum_table = make_sum_table(tmp_path, max_layers=1)
    batch_df = create_df(spark, [(1, 1)], sum_table.schema)
    sum_table.add(batch_df, "first")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(f"brookmill.{step}", interrupt)
        sum_table.add(batch_df, "second")
    sum_table.add(batch_df, "second")
    sum_table.add(batch_df, "second")
    assert_rows(sum_table.read(spark), [(1, 2)])


def test_small_batches_preserve_base_layer_and_keep_file_count_bounded(spark, tmp_path):
    sum_table = make_sum_table(tmp_path, max_layers=5)
    sum_table.add(spark.range(100_000).withColumn("n", F.lit(1)))
    base_files = data_files(tmp_path)
    for batch_id in range(30):
        sum_table.add(
            create_df(spark, [(batch_id % 3, 10)], sum_table.schema), str(batch_id)
        )
        assert (
            base_files < data_files(tmp_path)
            and len(data_files(tmp_path) - base_files) <= 5
        )
    assert sum_table.spent_folders(spark) == []
    assert_rows(
        sum_table.read(spark).filter("id < 4"), [(0, 101), (1, 101), (2, 101), (3, 1)]
    )


def test_layers_from_previous_application_are_merged_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    sum_table = make_sum_table(tmp_path, max_layers=1)
    sum_table.add(create_df(spark, [(1, 1)], sum_table.schema))
    (previous_layer,) = tmp_path.glob("layer.*")
    monkeypatch.setattr("brookmill.sinks.layered._own_folders", {})
    sum_table.add(create_df(spark, [(1, 2)], sum_table.schema))
    assert sum_table.spent_folders(spark) == [str(previous_layer)]
    assert_rows(sum_table.read(spark), [(1, 3)])


def test_orphan_files_from_crashed_append_are_not_published(spark, table, tmp_path):
    batch_df = create_df(spark, [("a", "01", 1, "")], RECORD_SCHEMA)
    batch_df.write.partitionBy("day").parquet(
        str(tmp_path / "_temporary/0/task_202403010000_0001_m_000000")
    )
    table.upsert(batch_df)
    assert_rows(table.read(spark), collect_sorted_rows(batch_df))


def test_key_columns_must_exist_in_schema(table):
    with pytest.raises(ValueError, match="VID"):
        replace(table, keys=["VID"])


def test_full_load_overwrites_table_and_retains_rejects(spark, tmp_path):
    paths = str(tmp_path / "table"), str(tmp_path / "rejects")
    schema = SCHEMAS["record_updates"]
    load_records(
        create_df(spark, [("old", "01", "t", "", 1), (None, "01", "t", "", 1)], schema),
        *paths,
    )
    loaded_df = load_records(
        create_df(spark, [("new", "02", "t", "", 2), ("", "02", "t", "", 2)], schema),
        *paths,
    )
    assert_rows(loaded_df, [("new", "02", "t", "", 2)])
    assert_rows(
        spark.read.parquet(paths[1]).drop("rejected_at"),
        [(None, "01", "t", "", 1), ("", "02", "t", "", 2)],
    )


def test_replayed_batches_do_not_duplicate_rejects(spark, tmp_path):
    paths = str(tmp_path / "table"), str(tmp_path / "rejects")
    for batch_no in (1, 2, 2):
        upsert_batches(
            create_df(
                spark, [(None, "01", "t", "", batch_no)], SCHEMAS["record_updates"]
            ),
            *paths,
        )
    assert_rows(spark.read.parquet(paths[1]).select("batch_no"), [(1,), (2,)])


def test_backfill_preserves_files_of_unaffected_months(spark, tmp_path):
    early_ts = datetime(2024, 3, 1, tzinfo=UTC)
    late_ts = datetime(2024, 4, 1, tzinfo=UTC)
    arrivals = [
        (date(2024, 1, 5), early_ts),
        (date(2024, 2, 5), early_ts),
        (date(2024, 2, 6), late_ts),
        (None, late_ts),
    ]
    rows = [
        (i, 1, "north", day, Decimal(1), loaded_at)
        for i, (day, loaded_at) in enumerate(arrivals)
    ]
    overwrite_month_partitions(
        create_df(spark, rows[:2], SCHEMAS["purchases"]), str(tmp_path), 1
    )
    files_before = data_files(tmp_path)
    for _ in range(2):
        backfill_months(
            create_df(spark, rows, SCHEMAS["purchases"]),
            str(tmp_path),
            2,
            since=late_ts,
        )
    assert [file.parent.name for file in files_before & data_files(tmp_path)] == [
        "purchase_month=2024-01"
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path)).select("purchase_id", "load_no"),
        [(0, 1), (1, 2), (2, 2), (3, 2)],
    )


@pytest.fixture
def one_large_day(spark):
    ids_df = spark.range(0, 60_000, 1, 30)
    return ids_df.selectExpr(
        "id", "sha2(string(id), 256) AS text", "if(id % 50 = 0, NULL, 1) AS day"
    )


def test_large_partition_is_split_into_multiple_files(one_large_day, spark, tmp_path):
    write_files(one_large_day, str(tmp_path / "out"), ["day"], target_bytes=500_000)
    stats_by_day = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            file_statistics(spark.read.parquet(str(tmp_path / "out")), ["day"])
        )
    }
    assert (
        stats_by_day[None][0] == 1
        and stats_by_day[1][0] > 4
        and stats_by_day[1][2] <= 1.25 * 500_000
    )


def assert_written_without_a_sort(plans):
    write_plans = [plan for plan in plans if "WriteFiles" in plan]
    assert write_plans and not any(") Sort" in plan for plan in write_plans)


def test_partitioned_write_does_not_sort(one_large_day, spark, tmp_path):
    with executed_plans(spark) as plans:
        write_files(one_large_day, str(tmp_path / "out"), ["day"])
    assert_written_without_a_sort(plans)
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")), collect_sorted_rows(one_large_day)
    )


def test_writes_one_file_per_partition_when_partitions_exceed_max_open_files(
    spark, tmp_path
):
    num_days = 3 * MAX_OPEN_FILES
    df = spark.range(1000).selectExpr("id", f"int(nullif(id % {num_days}, 0)) AS day")
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        write_files(df, str(tmp_path / "out"), ["day"])
    assert len(data_files(tmp_path / "out")) == num_days
    assert_rows(spark.read.parquet(str(tmp_path / "out")), collect_sorted_rows(df))


@pytest.mark.parametrize(
    ("codec", "files"),
    [("snappy", 30), ("uncompressed", 30), ("gzip", 30), ("snappy", 1)],
)
def test_compaction_meets_target_size_for_any_codec_and_file_count(
    one_large_day, spark, tmp_path, codec, files
):
    source = str(tmp_path / "small")
    target = str(tmp_path / "compact")
    target_bytes = 400_000
    df = one_large_day.withColumn("text", F.repeat("text", 4))
    df.coalesce(files).write.partitionBy("day").parquet(source, compression=codec)
    files_before = data_files(tmp_path / "small")
    compact(spark, source, target, df.schema, ["day"], target_bytes)
    for _, file_count, total_bytes, max_bytes in collect_sorted_rows(
        file_statistics(spark.read.parquet(target), ["day"])
    ):
        assert max_bytes <= 1.25 * target_bytes and file_count <= 1 + total_bytes // (
            target_bytes // 2
        )
    assert (
        spark.read.parquet(target).count() == 60_000
        and df.exceptAll(spark.read.parquet(target)).isEmpty()
    )
    assert data_files(tmp_path / "small") == files_before


def test_large_partition_is_compacted_without_shuffle(spark, tmp_path, monkeypatch):
    source = str(tmp_path / "small")
    target = str(tmp_path / "compact")
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 6000 * cores, 1, 6 * cores).selectExpr(
        "sha2(string(id), 256) AS text", "1 AS day"
    )
    df.write.partitionBy("day").parquet(source)
    monkeypatch.setattr("brookmill.sinks.compaction._write_shuffled", interrupt)
    compact(spark, source, target, df.schema, ["day"], target_bytes=250_000)
    assert len(data_files(tmp_path / "compact")) <= 3 * cores
    assert spark.read.parquet(target).count() == 6000 * cores


@pytest.mark.parametrize("size", [300_000, 3_000_000, 30_000_000])
def test_compaction_preserves_row_order_without_sorting(
    one_large_day, spark, tmp_path, no_broadcast, size
):
    source = str(tmp_path / "small")
    target = str(tmp_path / "compact")
    one_large_day.write.partitionBy("day").parquet(source)
    with executed_plans(spark) as plans:
        compact(spark, source, target, one_large_day.schema, ["day"], size)
    assert_written_without_a_sort(plans)
    assert_rows(spark.read.parquet(target), collect_sorted_rows(one_large_day))
    source_df = spark.read.parquet(source).selectExpr(
        "id", "_metadata.file_path AS origin", "_metadata.row_index AS was"
    )
    compacted_df = spark.read.parquet(target).select(
        "id", "_metadata.file_path", "_metadata.row_index"
    )
    previous_index = F.lag("was").over(
        Window.partitionBy("file_path", "origin").orderBy("row_index")
    )
    assert (
        compacted_df.join(source_df, "id")
        .withColumn("previous", previous_index)
        .filter("previous > was")
        .isEmpty()
    )


def test_compaction_error_lists_partitions_that_cannot_meet_target_size(
    spark, tmp_path
):
    create_df(spark, [(1, 7)], "id int, day int").write.partitionBy("day").parquet(
        str(tmp_path / "small")
    )
    with pytest.raises(ValueError, match='"day":7'):
        compact(
            spark,
            str(tmp_path / "small"),
            str(tmp_path / "compact"),
            "id int, day int",
            ["day"],
            100,
        )


def test_compaction_rejects_overlapping_source_and_target(spark, tmp_path):
    with pytest.raises(ValueError, match="contain each other"):
        compact(
            spark, str(tmp_path / "archive"), str(tmp_path), "id int, day int", ["day"]
        )


def test_write_repartitioned_distributes_rows_evenly_across_files(spark, tmp_path):
    output = str(tmp_path / "out")
    write_repartitioned(spark.range(0, 1000, 1, 2), output, files=10)
    assert_rows(
        spark.read.parquet(output)
        .groupBy("_metadata.file_name")
        .count()
        .select("count"),
        [(100,)] * 10,
    )


def test_row_numbers_are_consecutive_across_sorted_files(spark, tmp_path):
    output = str(tmp_path / "out")
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": False}):
        write_sorted(spark.range(500), output, [F.desc("id")])
    assert len(data_files(tmp_path)) > 1
    assert_rows(
        read_with_row_numbers(spark, output, "id bigint", "place"),
        [(i, 500 - i) for i in range(500)],
    )


def test_exports_do_not_overwrite_existing_path_by_default(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_repartitioned(spark.range(1), str(tmp_path), files=1)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_sorted(spark.range(1), str(tmp_path), ["id"])


def test_directory_with_unrelated_content_is_not_overwritten(spark, table, tmp_path):
    (tmp_path / "another_table").mkdir()
    df = create_df(spark, [("a", "01", 1, "")], RECORD_SCHEMA)
    with pytest.raises(FileExistsError, match="another_table"):
        table.load(df)
    with pytest.raises(FileExistsError, match="another_table"):
        load_or_build_stage(spark, str(tmp_path), lambda: df)
    assert (tmp_path / "another_table").exists()


def test_catalog_partitions_stay_in_sync_after_overwrite(spark, tmp_path):
    catalog.create_database(spark, "shop", str(tmp_path / "it's here"))
    for rows in ([(1, "a"), (2, None)], [(3, "b/c"), (4, None)]):
        catalog.write_partitioned_table(
            create_df(spark, rows, "id int, region string"), "shop.sales", ["region"]
        )
        assert_rows(spark.table("shop.sales"), rows)
    assert spark.sql("SHOW PARTITIONS shop.sales").count() == 2
    assert "# Partition Information" in [
        row.col_name for row in catalog.describe_table(spark, "shop.sales").collect()
    ]


def test_report_reuses_complete_stage_and_rebuilds_partial_stage(
    spark, odd_dir, tmp_path
):
    input_paths = table_path(odd_dir, "employee_commits"), table_path(
        odd_dir, "employees"
    )
    missing_path = str(tmp_path / "gone")
    stage_path = tmp_path / "stage"
    report_path = tmp_path / "report"
    spark.range(1).write.parquet(str(stage_path))
    (stage_path / "_SUCCESS").unlink()
    stored.save_commits_with_roles(spark, *input_paths, str(stage_path))
    resumed_df = stored.monthly_role_report(
        spark, missing_path, missing_path, str(stage_path), str(report_path)
    )
    assert_matches_sql(resumed_df, MONTHLY_ROLE_TOTALS, odd_dir)
    report_files = data_files(report_path)
    stored.monthly_role_report(
        spark, missing_path, missing_path, missing_path, str(report_path)
    )
    assert data_files(report_path) == report_files


def test_scratch_path_is_under_checkpoint_dir(spark, tmp_path):
    with scoped_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with scoped_settings(spark, {"spark.checkpoint.dir": tmp_path}):
            assert scratch_path(spark, "stage").startswith(f"{tmp_path}/")


def test_json_value_is_recovered_after_interrupted_write(spark, tmp_path):
    location = Location(spark, tmp_path / "value.json")
    for draft, expected in (("[1, ", None), ("[1, 2]", [1, 2])):
        (tmp_path / "value.json.draft").write_text(draft)
        assert location.read_json() == expected
    location.write_json([3])
    assert location.read_json() == [3]


def test_temporary_stages_are_deleted_on_exit(spark):
    with temporary_stages() as materialize:
        (file,) = materialize(spark.range(0, 5, 1, 1), "numbers").inputFiles()
        assert Location(spark, file).exists()
    assert not Location(spark, file).exists()


def test_hudi_options_and_iceberg_ddl(spark):
    options = hudi_options(
        "raw.telemetry", ["vid", "msg_offset"], ["event_time"], ["year", "month"]
    )
    assert options["hoodie.table.name"] == "telemetry"
    assert options["hoodie.datasource.hive_sync.database"] == "raw"
    assert options["hoodie.datasource.write.recordkey.field"] == "vid,msg_offset"
    ddl = iceberg_daily_table(
        "lake.raw.readings", "id int, at timestamp", "at", 512, "/lake/readings"
    )
    assert "USING iceberg PARTITIONED BY (days(`at`)) LOCATION '/lake/readings'" in ddl
    spark._jsparkSession.sessionState().sqlParser().parsePlan(ddl)
