"""Reshape, aggregate and validate the signals in a table of telemetry messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brookmill.functions.labels import first_matching_label
from brookmill.functions.names import field
from brookmill.functions.text import parse_strict_double
from brookmill.functions.times import utc_hour
from brookmill.jobs.telemetry.uploads import parse_deduplicated_samples, parse_signals
from brookmill.operators.joins import lookup_join
from brookmill.operators.reshape import sanitize_names
from brookmill.sources.topics import MESSAGE_ID_COLUMNS

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def breach() -> Column:
    """Label a sample ``low`` or ``high`` if outside the joined ``min_allowed``/``max_allowed`` limits, else null."""
    return first_matching_label(
        {
            "low": F.expr("value_number < min_allowed"),
            "high": F.expr("value_number > max_allowed"),
        }
    )


def to_long_format(messages: DataFrame) -> DataFrame:
    """Flatten messages to one row per sample."""
    return parse_deduplicated_samples(messages).drop("tenant_id")


def to_wide_format(
    messages: DataFrame, numbers: Sequence[str], texts: Sequence[str] = ()
) -> DataFrame:
    """Return one row per message with a column for the latest value of each selected signal."""

    def get_latest_value(signal_name: str) -> Column:
        samples = F.try_element_at("signals", F.lit(signal_name))
        sortable = F.transform(
            samples,
            lambda sample, i: F.struct(
                sample["time"], i, sample["value"].alias("value")
            ),
        )
        return F.array_max(sortable)["value"]

    signal_names = [*numbers, *texts]
    latest_values = parse_signals(messages, signal_names).withColumns(
        {name.lower(): get_latest_value(name) for name in signal_names}
    )
    # Deduplicate redeliveries after projection, since the selected values are much smaller than the payload.
    deduplicated = latest_values.drop("signals").distinct()
    return sanitize_names(
        deduplicated.withColumns(
            {name.lower(): parse_strict_double(field(name.lower())) for name in numbers}
        )
    )


def compute_hourly_statistics(messages: DataFrame) -> DataFrame:
    """Compute the count, min, max and mean of numeric samples per tenant, signal and hour."""
    return (
        parse_deduplicated_samples(messages, "value", "time")
        .dropna(subset=["value_number", "sample_time"])
        .groupBy(
            "tenant_id",
            "signal_name",
            utc_hour(F.col("sample_time")).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("sample_count"),
            F.count_distinct("vehicle_name").alias("vehicle_count"),
            F.min("value_number").alias("min_value"),
            F.max("value_number").alias("max_value"),
            F.avg("value_number").alias("mean_value"),
        )
    )


def approximate_quantiles(
    messages: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate quantiles of each numeric signal using mergeable sketches. Every estimate is an observed value."""
    estimates = F.percentile_approx(
        "value_number", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        parse_deduplicated_samples(messages, "value")
        .filter("value_number IS NOT NULL")
        .groupBy("signal_name")
        .agg(
            F.count("*").alias("sample_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def validate_against_catalog(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count samples and vehicles per signal and validation result: ``ok`` or the first catalog rule violated."""
    rules = catalog.selectExpr(
        "signal_name", "data_type AS listed_type", "min_allowed", "max_allowed"
    )
    invalid_value_condition = """
        value_text IS NULL
        OR (listed_type IN ('DOUBLE', 'INT32') AND value_number IS NULL)
        OR (listed_type = 'BOOLEAN' AND value_text NOT IN ('true', 'false'))"""
    validation_result = first_matching_label(
        {
            "unlisted": F.isnull("listed_type"),
            "wrong_type": F.expr("NOT (data_type <=> listed_type)"),
            "no_time": F.isnull("sample_time"),
            "bad_value": F.expr(invalid_value_condition),
            "out_of_range": breach().isNotNull(),
        },
        otherwise="ok",
    )
    samples = parse_deduplicated_samples(messages)
    return (
        lookup_join(
            samples, rules, ["signal_name"], "left", spread_by=MESSAGE_ID_COLUMNS
        )
        .groupBy("signal_name", validation_result.alias("verdict"))
        .agg(
            F.count("*").alias("sample_count"),
            F.count_distinct("vehicle_name").alias("vehicle_count"),
        )
    )
