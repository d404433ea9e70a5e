"""Reports that join commits to their authors.

A build account may own a large share of all commits, which skews the join key. Aggregate reports therefore
pre-aggregate before joining, and commit-level reports spread that account's rows across multiple tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.functions.times import format_month, utc_day
from brookmill.operators.joins import balanced_join, lookup_join, salted_join
from brookmill.operators.reshape import flatten_struct, project, sanitize_names


def count_commits_per_project(commits: DataFrame, employees: DataFrame) -> DataFrame:
    """Count distinct commits per employee and project."""
    counts = commits.groupBy("employee_id", "project").agg(
        F.count_distinct("commit_id").alias("commit_count")
    )
    joined = counts.join(employees, "employee_id")
    return joined.select(
        "employee_id", "project", "full_name", "job_role", "commit_count"
    )


def filter_commits_by_role(
    commits: DataFrame, employees: DataFrame, role: str
) -> DataFrame:
    """Return commits and author names for ``role``. Commits are not shuffled if the role has few employees."""
    authors = employees.filter(F.col("job_role") == role).select(
        "employee_id", "full_name"
    )
    joined = lookup_join(commits, authors, ["employee_id"], spread_by=["commit_id"])
    return joined.select(
        "commit_id",
        "employee_id",
        "project",
        "committed_at",
        "lines_changed",
        "full_name",
    )


def commits_with_authors(commits: DataFrame, employees: DataFrame) -> DataFrame:
    """Add the author's name and role to each commit row, dropping rows with no matching employee."""
    joined = salted_join(commits, employees, ["employee_id"], spread_by=["commit_id"])
    return joined.select(
        "commit_id", "employee_id", "project", "lines_changed", "full_name", "job_role"
    )


def filter_home_project_commits(commits: DataFrame, employees: DataFrame) -> DataFrame:
    """Return commit rows for the author's home project, using a null-safe join on project."""
    home_projects = employees.selectExpr(
        "employee_id", "home_project AS project", "job_role"
    )
    joined = balanced_join(
        commits,
        home_projects,
        ["employee_id", "project"],
        null_safe=["project"],
        spread_by=["commit_id"],
    )
    return joined.selectExpr(
        "commit_id",
        "employee_id",
        "project",
        "job_role",
        "project IS NULL AS matched_on_null",
    )


def denormalize_commits(commits: DataFrame, employees: DataFrame) -> DataFrame:
    """Deduplicate commits, add the commit month and left join author details."""
    columns = ["commit_id", "employee_id", "project", "committed_at", "lines_changed"]
    authors = employees.selectExpr(
        "employee_id", "true AS known", "full_name", "job_role", "address.*"
    )
    deduped = commits.select(*columns).distinct()
    joined = balanced_join(
        deduped,
        authors,
        ["employee_id"],
        "left",
        spread_by=["commit_id"],
        keys_like=commits,
    )
    return joined.select(
        *columns,
        format_month(utc_day(F.col("committed_at"))).alias("commit_month"),
        F.isnotnull("known").alias("author_known"),
        "full_name",
        "job_role",
        "city",
        "country",
    )


def reconcile(commits: DataFrame, employees: DataFrame) -> DataFrame:
    """Report whether each employee ID appears in the employees table, the commit log or both."""
    author_stats = commits.groupBy("employee_id").agg(
        F.count_distinct("commit_id").alias("commits"),
        F.max("committed_at").alias("last_commit_at"),
    )
    employee_roles = employees.selectExpr("employee_id", "job_role", "true AS on_staff")
    return employee_roles.join(author_stats, "employee_id", "full").selectExpr(
        "employee_id",
        """CASE WHEN on_staff IS NULL THEN 'commits_only' WHEN commits IS NULL THEN 'employees_only'
                ELSE 'both' END AS found_in""",
        "job_role",
        "coalesce(commits, 0) AS commit_count",
        "last_commit_at",
    )


def select_employees(employees: DataFrame, condition: str, columns: str) -> DataFrame:
    """Filter and project employees using SQL expressions.

    The address struct is flattened to ``address.city`` and ``address.country``, which must be quoted with
    backticks. Dots in output column names are replaced with underscores.
    """
    return sanitize_names(
        project(flatten_struct(employees, "address").filter(condition), columns)
    )
