"""Entry points that run the commit jobs against the ``employee_commits`` and ``employees`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brookmill.jobs.commits import reports, stored
from brookmill.operators.joins import semi_join, anti_join
from brookmill.operators.latest import deduplicate_with_counts
from brookmill.operators.skew import frequent_values
from brookmill.sinks.catalog import scratch_database
from brookmill.sinks.files import write_repartitioned
from brookmill.sources.dataset import load_table, table_path
from brookmill.storage import scratch_path

EMPLOYEE_COLUMNS = ("employee_id", "full_name", "job_role", "home_project")


def commits_per_employee_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write commit counts per employee and project to at most ten Parquet files and read them back."""
    counts = reports.count_commits_per_project(*_load_tables(spark, data_dir))
    output_path = scratch_path(spark, "commit-counts")
    write_repartitioned(counts, output_path, files=10)
    return spark.read.schema(counts.schema).parquet(output_path)


def architect_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commits made by architects, with author names."""
    return reports.filter_commits_by_role(
        *_load_tables(spark, data_dir), role="Architect"
    )


def commits_skewed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join commits to their authors, salting the build account's hot key to spread it across tasks."""
    return reports.commits_with_authors(*_load_tables(spark, data_dir))


def commits_null_safe_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commits that employees made to their home project."""
    return reports.filter_home_project_commits(*_load_tables(spark, data_dir))


def commits_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalized table of commits and author details and read it back."""
    return stored.store_denormalized(
        *_load_tables(spark, data_dir), scratch_path(spark, "wide-commits")
    )


def commits_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the commit log, adding an occurrence count to each row."""
    return deduplicate_with_counts(load_table(spark, data_dir, "employee_commits"))


def employees_with_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with at least one commit."""
    commits, employees = _load_tables(spark, data_dir)
    return semi_join(employees.select(*EMPLOYEE_COLUMNS), commits, ["employee_id"])


def employees_without_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with no commits."""
    commits, employees = _load_tables(spark, data_dir)
    return anti_join(employees.select(*EMPLOYEE_COLUMNS), commits, ["employee_id"])


def employee_commit_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the employees table with the authors in the commit log."""
    return reports.reconcile(*_load_tables(spark, data_dir))


def employees_filter_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location, monthly salary and an architect flag for employees whose salary is at least 50,000 or null."""
    columns = """
        employee_id, `address.city`, `address.country`, salary / 12 AS monthly_salary,
        salary IS NULL AS salary_missing, job_role <=> 'Architect' AS is_architect"""
    employees = load_table(spark, data_dir, "employees")
    return reports.select_employees(
        employees, "salary >= 50000 OR salary IS NULL", columns
    )


def approx_hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hot author and project keys, returning all with at least 1% of rows and none below 0.5%."""
    commits = load_table(spark, data_dir, "employee_commits")
    hot_keys = frequent_values(commits, ["employee_id", "project"], min_share=0.0075)
    return hot_keys.withColumnRenamed("row_count", "row_estimate")


def commits_bucketed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both tables bucketed by employee, then compute totals per role from the bucketed tables."""
    database, location = scratch_database(spark)
    stored.store_bucketed(*_load_tables(spark, data_dir), database, location)
    return stored.compute_bucketed_role_totals(spark, database)


def commit_report_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart of the monthly role report: checkpoint the first stage, then resume from it."""
    work_dir = scratch_path(spark, "commit-report")
    input_paths = table_path(data_dir, "employee_commits"), table_path(
        data_dir, "employees"
    )
    stored.save_commits_with_roles(spark, *input_paths, f"{work_dir}/stage")
    return stored.monthly_role_report(
        spark, *input_paths, f"{work_dir}/stage", f"{work_dir}/report"
    )


def _load_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "employee_commits"), load_table(
        spark, data_dir, "employees"
    )
