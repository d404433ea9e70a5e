"""Jobs for persisted commit data: denormalized tables, bucketed tables, nested directories and checkpointed stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brookmill.functions.times import format_month, utc_day
from brookmill.jobs.commits.reports import denormalize_commits
from brookmill.operators.joins import balanced_join
from brookmill.operators.skew import find_hot_keys
from brookmill.plans.stages import load_or_build_stage
from brookmill.session import scoped_settings, shuffle_partitions
from brookmill.sinks.catalog import create_database, quote_identifier, write_bucketed
from brookmill.sources.dataset import SCHEMAS
from brookmill.sources.parquet import read_recursive
from brookmill.storage import Location


def store_denormalized(
    commits: DataFrame, employees: DataFrame, output: str
) -> DataFrame:
    """Overwrite the denormalized table of commits and author details and read it back."""
    spark = commits.sparkSession
    denormalized = denormalize_commits(commits, employees)
    Location(spark, output).require_replaceable()
    denormalized.write.parquet(output, mode="overwrite")
    return spark.read.schema(denormalized.schema).parquet(output)


def store_bucketed(
    commits: DataFrame,
    employees: DataFrame,
    database: str,
    location: str | None = None,
    buckets: int | None = None,
) -> None:
    """Write both tables identically bucketed by employee. ``buckets`` defaults to the shuffle partition count."""
    spark = commits.sparkSession
    create_database(spark, database, location)
    for table, df in (("employees", employees), ("employee_commits", commits)):
        write_bucketed(
            df,
            f"{database}.{table}",
            ["employee_id"],
            buckets or shuffle_partitions(spark),
        )


def compute_bucketed_role_totals(spark: SparkSession, database: str) -> DataFrame:
    """Count authors, distinct commits and changed lines per role from the tables written by :func:`store_bucketed`.

    Each bucket is deduplicated, aggregated and joined in a single task without a shuffle. Hot keys that would
    overload that task are processed separately and deduplicated by commit ID across all tasks.
    """
    commits = spark.table(quote_identifier(f"{database}.employee_commits")).filter(
        "employee_id IS NOT NULL"
    )
    employees = spark.table(quote_identifier(f"{database}.employees"))
    join_key = F.col("employee_id")
    # Disable bucketed scans, or hot key detection would itself read each hot key in a single task.
    with scoped_settings(spark, {"spark.sql.sources.bucketing.enabled": False}):
        is_hot_key = join_key.isin(list(find_hot_keys(commits, join_key)))

    def aggregate_by_author(distinct_commits: DataFrame) -> DataFrame:
        agg_exprs = [
            F.count("*").alias("commits"),
            F.expr("sum(coalesce(lines_changed, 0)) AS lines"),
        ]
        return distinct_commits.groupBy("employee_id").agg(*agg_exprs)

    non_skewed_totals = aggregate_by_author(
        commits.filter(~is_hot_key).dropDuplicates(["employee_id", "commit_id"])
    )
    skewed_totals = aggregate_by_author(
        commits.filter(is_hot_key).dropDuplicates(["commit_id"])
    )
    return (
        non_skewed_totals.join(employees, "employee_id")
        .unionByName(skewed_totals.join(employees.filter(is_hot_key), "employee_id"))
        .groupBy("job_role")
        .agg(
            F.count("*").alias("author_count"),
            F.sum("commits").alias("commit_count"),
            F.sum("lines").alias("total_lines"),
        )
    )


def compute_folder_totals(spark: SparkSession, root_dir: str) -> DataFrame:
    """Read a commit log recursively from any directory layout and count rows and changed lines per directory."""
    return (
        read_recursive(spark, root_dir, SCHEMAS["employee_commits"])
        .groupBy("folder_path")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("sum(coalesce(lines_changed, 0)) AS total_lines"),
        )
    )


def save_commits_with_roles(
    spark: SparkSession, commits: str, employees: str, stage: str
) -> DataFrame:
    """Checkpoint the expensive first stage of :func:`monthly_role_report`. Inputs are not read if already saved."""

    def build_stage() -> DataFrame:
        commit_log = spark.read.schema(SCHEMAS["employee_commits"]).parquet(commits)
        roles = (
            spark.read.schema(SCHEMAS["employees"])
            .parquet(employees)
            .select("employee_id", "job_role")
        )
        month = format_month(utc_day(F.col("committed_at"))).alias("commit_month")
        deduped = commit_log.select(
            "commit_id", "employee_id", month, "lines_changed"
        ).distinct()
        return balanced_join(
            deduped,
            roles,
            ["employee_id"],
            spread_by=["commit_id"],
            keys_like=commit_log,
        )

    return load_or_build_stage(spark, stage, build_stage)


def monthly_role_report(
    spark: SparkSession, commits: str, employees: str, stage: str, report: str
) -> DataFrame:
    """Idempotently write commit, author and changed line counts per role and month to the ``report`` directory.

    Safe to rerun after a failure: completed stages are reused and partially written stages are recomputed.
    """

    def build_report() -> DataFrame:
        return (
            save_commits_with_roles(spark, commits, employees, stage)
            .groupBy("job_role", "commit_month")
            .agg(
                F.count("*").alias("commit_count"),
                F.count_distinct("employee_id").alias("author_count"),
                F.expr("sum(coalesce(lines_changed, 0)) AS total_lines"),
            )
        )

    return load_or_build_stage(spark, report, build_report)
