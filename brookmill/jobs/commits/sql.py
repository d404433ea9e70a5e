"""DuckDB reference SQL for the commit queries."""

from brookmill.jobs.sql_parts import utc

_DISTINCT_COMMITS = "(SELECT DISTINCT * FROM employee_commits)"
_MONTH = f"strftime({utc('committed_at')}, '%Y-%m')"
_HAS_COMMIT = "EXISTS (FROM employee_commits c WHERE c.employee_id = e.employee_id)"

COMMITS_PER_PROJECT = """
SELECT employee_id, project, full_name, job_role, count(DISTINCT commit_id) AS commit_count
FROM employee_commits JOIN employees USING (employee_id) GROUP BY ALL"""

ARCHITECT_COMMITS = """
SELECT commit_id, employee_id, project, committed_at, lines_changed, full_name
FROM employee_commits JOIN employees USING (employee_id) WHERE job_role = 'Architect'"""

COMMITS_WITH_AUTHORS = """
SELECT commit_id, employee_id, project, lines_changed, full_name, job_role
FROM employee_commits JOIN employees USING (employee_id)"""

HOME_PROJECT_COMMITS = """
SELECT commit_id, employee_id, project, job_role, project IS NULL AS matched_on_null
FROM employee_commits JOIN employees USING (employee_id) WHERE project IS NOT DISTINCT FROM home_project"""

DENORMALIZED_COMMITS = f"""
SELECT commit_id, c.employee_id, project, committed_at, lines_changed, {_MONTH} AS commit_month,
       e.employee_id IS NOT NULL AS author_known, full_name, job_role, address.city, address.country
FROM {_DISTINCT_COMMITS} c LEFT JOIN employees e ON c.employee_id = e.employee_id"""

COMMIT_COPIES = "SELECT *, count(*) AS copy_count FROM employee_commits GROUP BY ALL"

AUTHORS = f"SELECT employee_id, full_name, job_role, home_project FROM employees e WHERE {_HAS_COMMIT}"

NON_AUTHORS = f"SELECT employee_id, full_name, job_role, home_project FROM employees e WHERE NOT {_HAS_COMMIT}"

RECONCILIATION = """
SELECT coalesce(e.employee_id, c.employee_id) AS employee_id,
       CASE WHEN e.employee_id IS NULL THEN 'commits_only' WHEN c.commit_id IS NULL THEN 'employees_only'
            ELSE 'both' END AS found_in,
       job_role, count(DISTINCT commit_id) AS commit_count, max(committed_at) AS last_commit_at
FROM employees e FULL JOIN employee_commits c ON c.employee_id = e.employee_id GROUP BY ALL"""

WELL_PAID_STAFF = """
SELECT employee_id, address.city AS address_city, address.country AS address_country,
       salary / 12 AS monthly_salary, salary IS NULL AS salary_missing,
       coalesce(job_role = 'Architect', false) AS is_architect
FROM employees WHERE coalesce(salary >= 50000, true)"""

KEY_FREQUENCIES = """
SELECT 'employee_id' AS column_name, employee_id::VARCHAR AS key_text, count(*) AS row_count
FROM employee_commits GROUP BY ALL
UNION ALL
SELECT 'project', project, count(*) FROM employee_commits GROUP BY ALL"""

ROLE_TOTALS = f"""
SELECT job_role, count(DISTINCT employee_id) AS author_count, count(*) AS commit_count,
       coalesce(sum(lines_changed), 0)::BIGINT AS total_lines
FROM {_DISTINCT_COMMITS} JOIN employees USING (employee_id) GROUP BY ALL"""

MONTHLY_ROLE_TOTALS = f"""
SELECT job_role, {_MONTH} AS commit_month, count(*) AS commit_count,
       count(DISTINCT employee_id) AS author_count, coalesce(sum(lines_changed), 0)::BIGINT AS total_lines
FROM {_DISTINCT_COMMITS} JOIN employees USING (employee_id) GROUP BY ALL"""
