"""Entry points that run the purchase jobs against the ``purchases`` table."""

from __future__ import annotations

import io
from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brookmill.jobs.purchases import exports, reports
from brookmill.operators.payloads import parse_json
from brookmill.operators.user_code import map_batches
from brookmill.sinks.catalog import scratch_database
from brookmill.sinks.files import read_with_row_numbers
from brookmill.sources.dataset import SCHEMAS, load_table
from brookmill.sources.topics import MESSAGE_ID_COLUMNS, FolderTopic
from brookmill.storage import scratch_path

TABLE = "purchases"
FIRST_LOAD_CUTOFF = datetime(2024, 11, 1, tzinfo=UTC)


def region_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count and total amount per region."""
    return reports.compute_region_totals(load_table(spark, data_dir, TABLE))


def region_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals for every region and calendar day."""
    return reports.region_days(load_table(spark, data_dir, TABLE))


def purchase_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank purchases by amount within each region."""
    return reports.rank_purchases_in_region(load_table(spark, data_dir, TABLE))


def customer_spending_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by total spending."""
    return reports.rank_customers_by_spending(load_table(spark, data_dir, TABLE))


def customer_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with its customer's running count, total and average."""
    return reports.compute_running_totals(load_table(spark, data_dir, TABLE))


def rolling_seven_day_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with rolling totals over its purchase date and the preceding seven days."""
    return reports.compute_rolling_totals(load_table(spark, data_dir, TABLE))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning customers in each subsequent month, by first-purchase month cohort."""
    return reports.compute_cohort_retention(load_table(spark, data_dir, TABLE))


def purchases_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write purchases to a catalog table partitioned by month and region, then query its totals per partition."""
    database, location = scratch_database(spark)
    exports.store_by_month_and_region(
        load_table(spark, data_dir, TABLE), f"{database}.purchases", location
    )
    return (
        spark.table(f"{database}.purchases")
        .groupBy("purchase_month", "region_name")
        .agg(
            F.count("*").alias("purchase_count"),
            F.sum("purchase_amount").alias("total_amount"),
        )
    )


def purchases_backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load up to ``FIRST_LOAD_CUTOFF``, backfill months with later arrivals and return the table."""
    purchases = load_table(spark, data_dir, TABLE)
    output_path = scratch_path(spark, "monthly-purchases")
    exports.overwrite_month_partitions(
        purchases.filter(F.col("loaded_at") < FIRST_LOAD_CUTOFF), output_path, load_no=1
    )
    exports.backfill_months(purchases, output_path, load_no=2, since=FIRST_LOAD_CUTOFF)
    backfilled = spark.read.schema(
        f"{SCHEMAS[TABLE]}, load_no int, purchase_month string"
    ).parquet(output_path)
    return backfilled.select(
        "purchase_id", "purchase_month", "purchase_amount", "load_no"
    )


def purchases_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export purchases sorted by descending amount and return each row's position across the output files."""
    output_path = scratch_path(spark, "sorted-purchases")
    exports.export_by_amount(load_table(spark, data_dir, TABLE), output_path)
    exported = read_with_row_numbers(
        spark, output_path, SCHEMAS[TABLE], "sort_position"
    )
    return exported.select(
        "purchase_id", "sort_position", "customer_id", "purchase_amount"
    )


def purchases_publish_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish purchases to eight partitions, ordered per customer, and return each message's partition and offset."""
    topic = FolderTopic(scratch_path(spark, "purchase-topic"), "purchases")
    exports.publish_by_customer(load_table(spark, data_dir, TABLE), topic)
    published = parse_json(
        topic.read(spark),
        "msg_value",
        "purchase_id bigint",
        keep=["msg_key", *MESSAGE_ID_COLUMNS],
    )
    return published.selectExpr(
        "purchase_id", "string(msg_key) AS msg_key", *MESSAGE_ID_COLUMNS
    )


def purchases_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each amount in Python by a factor read from a file handle that cannot be serialized to executors."""

    def open_factor_reader() -> io.BufferedReader:
        return io.BufferedReader(io.BytesIO(b"2"))

    def multiply_amounts(
        batch: pa.RecordBatch, reader: io.BufferedReader
    ) -> pa.RecordBatch:
        factor = Decimal(reader.peek().decode())
        return batch.append_column(
            "doubled_amount", pc.multiply(batch["purchase_amount"], factor)
        )

    amounts = load_table(spark, data_dir, TABLE).select(
        "purchase_id", "purchase_amount"
    )
    schema = "purchase_id bigint, purchase_amount decimal(12,2), doubled_amount decimal(13,2)"
    return map_batches(amounts, multiply_amounts, open_factor_reader, schema)
