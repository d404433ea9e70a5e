"""DuckDB reference SQL for the expected results of the purchase queries."""

from brookmill.jobs.sql_parts import utc

_TOTAL_TYPE = "DECIMAL(22,2)"
_MONTH = "strftime(purchase_date, '%Y-%m')"

REGION_TOTALS = f"""
SELECT region_name, count(*) AS purchase_count, count(purchase_amount) AS priced_count,
       sum(purchase_amount)::{_TOTAL_TYPE} AS total_amount, count(DISTINCT customer_id) AS customer_count
FROM purchases GROUP BY ALL"""

REGION_DAYS = f"""
WITH dated AS (FROM purchases WHERE purchase_date IS NOT NULL),
grid AS (
    SELECT region_name,
           unnest((SELECT generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY) FROM dated))
               AS day
    FROM (SELECT DISTINCT region_name FROM dated)
)
SELECT g.region_name, g.day::DATE AS purchase_date, count(purchase_id) AS purchase_count,
       coalesce(sum(purchase_amount), 0)::{_TOTAL_TYPE} AS total_amount
FROM grid g LEFT JOIN dated p ON p.region_name IS NOT DISTINCT FROM g.region_name AND p.purchase_date = g.day
GROUP BY 1, 2"""

RANKS_IN_REGION = """
SELECT purchase_id, region_name, purchase_amount,
       row_number() OVER (PARTITION BY region_name ORDER BY purchase_amount NULLS FIRST, purchase_id)
           AS rank_in_region
FROM purchases"""

SPENDING_RANKS = f"""
SELECT *, rank() OVER w AS spending_rank, dense_rank() OVER w AS dense_spending_rank
FROM (SELECT customer_id, coalesce(sum(purchase_amount), 0)::{_TOTAL_TYPE} AS total_spent
      FROM purchases WHERE customer_id IS NOT NULL GROUP BY ALL)
WINDOW w AS (ORDER BY total_spent DESC)"""

RUNNING_TOTALS = f"""
SELECT purchase_id, customer_id, purchase_date, count(*) OVER w AS running_count,
       (sum(purchase_amount) OVER w)::{_TOTAL_TYPE} AS running_total, avg(purchase_amount) OVER w AS running_average
FROM purchases WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY purchase_date, purchase_id)"""

ROLLING_TOTALS = f"""
SELECT purchase_id, customer_id, purchase_date,
       coalesce(sum(purchase_amount) OVER everyone, 0)::{_TOTAL_TYPE} AS overall_total,
       CASE WHEN customer_id IS NOT NULL THEN coalesce(sum(purchase_amount) OVER own, 0) END::{_TOTAL_TYPE}
           AS customer_total
FROM purchases WHERE purchase_date IS NOT NULL
WINDOW everyone AS (ORDER BY purchase_date RANGE INTERVAL 7 DAYS PRECEDING),
       own AS (PARTITION BY customer_id ORDER BY purchase_date RANGE INTERVAL 7 DAYS PRECEDING)"""

RETENTION = """
WITH dated AS (
    SELECT customer_id, purchase_date,
           date_trunc('month', min(purchase_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM purchases WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, purchase_date)::INTEGER AS month_offset,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention_rate
FROM dated JOIN cohorts USING (cohort_month) GROUP BY cohort_month, month_offset, cohort_size"""

PARTITION_TOTALS = f"""
SELECT {_MONTH} AS purchase_month, nullif(region_name, '') AS region_name, count(*) AS purchase_count,
       sum(purchase_amount)::{_TOTAL_TYPE} AS total_amount
FROM purchases GROUP BY 1, 2"""

BACKFILLED_TABLE = f"""
SELECT purchase_id, {_MONTH} AS purchase_month, purchase_amount,
       CASE WHEN max({utc("loaded_at")}) OVER (PARTITION BY {_MONTH}) >= TIMESTAMP '2024-11-01' THEN 2 ELSE 1 END
           AS load_no
FROM purchases"""

EXPORT_POSITIONS = """
SELECT purchase_id, row_number() OVER (ORDER BY purchase_amount DESC NULLS LAST, purchase_id) AS sort_position,
       customer_id, purchase_amount
FROM purchases"""

DOUBLED_AMOUNTS = """
SELECT purchase_id, purchase_amount, (purchase_amount * 2)::DECIMAL(13,2) AS doubled_amount FROM purchases"""
