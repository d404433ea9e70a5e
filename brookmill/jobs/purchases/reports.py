"""Purchase reports. The data is skewed: walk-in buyers share a customer ID, and one region has over a third of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brookmill.operators.joins import balanced_join, lookup_join
from brookmill.operators.ordered import OrderedGroups, RunningAggregate, running_count
from brookmill.operators.ranking import with_ranks
from brookmill.operators.timeline import (
    fill_missing_days,
    monthly_retention,
    with_rolling_sum,
)
from brookmill.plans.stages import materialize

TOTAL_TYPE = "decimal(22,2)"


def compute_region_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate purchase counts, total amount and distinct customers by region."""
    return purchases.groupBy("region_name").agg(
        F.count("*").alias("purchase_count"),
        F.count("purchase_amount").alias("priced_count"),
        F.sum("purchase_amount").cast(TOTAL_TYPE).alias("total_amount"),
        F.count_distinct("customer_id").alias("customer_count"),
    )


def region_days(purchases: DataFrame) -> DataFrame:
    """Return the daily purchase count and total amount per region, filling missing dates with zeros."""
    daily_totals = (
        purchases.filter("purchase_date IS NOT NULL")
        .groupBy("region_name", "purchase_date")
        .agg(F.count("*").alias("purchase_count"), _sum_amounts().alias("total_amount"))
    )
    return fill_missing_days(
        materialize(daily_totals, "region-days"), ["region_name"], "purchase_date"
    )


def rank_purchases_in_region(purchases: DataFrame) -> DataFrame:
    """Rank purchases within each region by ascending amount."""
    amounts = purchases.select("purchase_id", "region_name", "purchase_amount")
    return OrderedGroups(
        amounts, ["region_name"], ["purchase_amount", "purchase_id"]
    ).numbered("rank_in_region")


def rank_customers_by_spending(purchases: DataFrame) -> DataFrame:
    """Return each customer's total spend with its global rank and dense rank, highest first."""
    totals = (
        purchases.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(_sum_amounts().alias("total_spent"))
    )
    return with_ranks(
        materialize(totals, "customer-totals"),
        "total_spent",
        greatest_first=True,
        rank_as="spending_rank",
        dense_rank_as="dense_spending_rank",
    )


def compute_running_totals(purchases: DataFrame) -> DataFrame:
    """Return each purchase with the customer's running count, total and average."""
    dated = purchases.dropna(subset=["customer_id", "purchase_date"])
    running_totals = OrderedGroups(
        dated, ["customer_id"], ["purchase_date", "purchase_id"]
    ).with_running(
        {
            "running_count": running_count(),
            "priced": running_count("purchase_amount IS NOT NULL"),
            "total": RunningAggregate(F.sum, "purchase_amount"),
        }
    )
    return running_totals.selectExpr(
        "purchase_id",
        "customer_id",
        "purchase_date",
        "running_count",
        f"CAST(total AS {TOTAL_TYPE}) AS running_total",
        "try_divide(double(total), priced) AS running_average",
    )


def compute_rolling_totals(purchases: DataFrame, days: int = 7) -> DataFrame:
    """Return each purchase with overall and per-customer rolling totals over its date and the prior ``days`` days.

    The windows run over daily aggregates, which are then joined back to the purchases.
    """
    dated = purchases.filter("purchase_date IS NOT NULL")
    join_keys = ["customer_id", "purchase_date"]
    customer_daily = materialize(
        dated.groupBy(*join_keys).agg(_sum_amounts().alias("amount")), "customer-days"
    )
    daily = customer_daily.groupBy("purchase_date").agg(F.sum("amount").alias("amount"))
    overall = materialize(
        with_rolling_sum(daily, [], "purchase_date", "amount", days, "overall"),
        "rolling-days",
    )
    per_customer = with_rolling_sum(
        customer_daily.dropna(), ["customer_id"], "purchase_date", "amount", days, "own"
    )
    joined = balanced_join(
        dated, per_customer.drop("amount"), join_keys, "left", spread_by=["purchase_id"]
    )
    joined = lookup_join(
        joined,
        overall.drop("amount"),
        ["purchase_date"],
        spread_by=["purchase_id"],
        keys_like=dated,
    )
    return joined.selectExpr(
        "purchase_id",
        *join_keys,
        f"CAST(overall AS {TOTAL_TYPE}) AS overall_total",
        f"CAST(own AS {TOTAL_TYPE}) AS customer_total",
    )


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention rates for customer cohorts defined by month of first purchase."""
    dated = purchases.dropna(subset=["customer_id", "purchase_date"])
    return monthly_retention(dated, "customer_id", "purchase_date").withColumnRenamed(
        "active", "active_customers"
    )


def _sum_amounts() -> Column:
    """Sum the purchase amounts, defaulting to 0 when there are no non-null values."""
    return F.expr(f"CAST(coalesce(sum(purchase_amount), 0) AS {TOTAL_TYPE})")
