"""Export purchases to tables, files and topics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.functions.times import format_month
from brookmill.operators.joins import lookup_join
from brookmill.operators.payloads import to_messages
from brookmill.sinks.catalog import create_database_for, write_partitioned_table
from brookmill.sinks.files import write_files, write_sorted
from brookmill.sources.topics import Topic


def with_purchase_month(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn("purchase_month", format_month(F.col("purchase_date")))


def store_by_month_and_region(
    purchases: DataFrame, table: str, database_location: str | None = None
) -> None:
    """Overwrite an entire catalog table with ``purchases``, partitioned by month and region."""
    create_database_for(purchases.sparkSession, table, database_location)
    write_partitioned_table(
        with_purchase_month(purchases), table, ["purchase_month", "region_name"]
    )


def overwrite_month_partitions(purchases: DataFrame, output: str, load_no: int) -> None:
    """Overwrite the monthly partitions present in ``purchases``, tagging each row with ``load_no``."""
    tagged_purchases = with_purchase_month(purchases).withColumn(
        "load_no", F.lit(load_no)
    )
    write_files(
        tagged_purchases, output, ["purchase_month"], mode="overwrite_partitions"
    )


def backfill_months(
    purchases: DataFrame, output: str, load_no: int, since: datetime
) -> None:
    """Fully reload monthly partitions with purchases loaded at or after ``since``. Other partitions are untouched."""
    with_month = with_purchase_month(purchases)
    join_keys = ["purchase_month"]
    affected_months = (
        with_month.filter(F.col("loaded_at") >= since).select(*join_keys).distinct()
    )
    overwrite_month_partitions(
        lookup_join(
            with_month,
            affected_months,
            join_keys,
            "left_semi",
            null_safe=join_keys,
            spread_by=["purchase_id"],
        ),
        output,
        load_no,
    )


def export_by_amount(purchases: DataFrame, output: str) -> None:
    """Write purchases globally sorted by descending amount, with file names following the sort order."""
    write_sorted(
        purchases, output, [F.desc_nulls_last("purchase_amount"), "purchase_id"]
    )


def publish_by_customer(
    purchases: DataFrame, topic: Topic, partitions: int = 8
) -> None:
    """Publish purchases as JSON keyed by customer, so consumers receive each customer's purchases in ID order."""
    topic.publish_in_order(
        to_messages(purchases, key="customer_id", keep=["purchase_id"]),
        "purchase_id",
        partitions,
    )
