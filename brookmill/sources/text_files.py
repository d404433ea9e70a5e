"""Readers for CSV, delimited and JSON Lines files."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from brookmill.functions.names import Schema, to_data_type
from brookmill.functions.text import is_blank, parse_strict_integer
from brookmill.operators.evolution import CORRUPT_RECORD, profile_fields
from brookmill.operators.payloads import parse_json
from brookmill.plans.stages import materialize


class InferredJson(NamedTuple):
    rows: DataFrame
    profile: DataFrame


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    *,
    header: bool = True,
    max_files: int = 1,
) -> DataFrame:
    """Stream CSV files from a directory, up to ``max_files`` per micro-batch.

    Blank lines are skipped, and the header is each file's first non-blank line. Empty and missing fields are null,
    extra fields are ignored, and quotes are escaped with a backslash.
    """
    lines_df = spark.readStream.option("maxFilesPerTrigger", max_files).text(path)
    records_df = _drop_headers(lines_df) if header else drop_blank_lines(lines_df)
    fields = F.from_csv(
        "value", to_data_type(schema).toDDL(), {"escape": "\\", "mode": "PERMISSIVE"}
    )
    return records_df.select(F.inline(F.array(fields)))


def stream_json_lines(
    spark: SparkSession, path: str, schema: Schema, *, max_files: int = 1
) -> DataFrame:
    """Stream JSON Lines files from a directory. A line that is not a JSON object produces a row of nulls."""
    lines_df = spark.readStream.option("maxFilesPerTrigger", max_files).text(path)
    return parse_json(drop_blank_lines(lines_df), "value", schema)


def read_json_lines(spark: SparkSession, path: str) -> InferredJson:
    """Read JSON Lines files, inferring the schema by profiling every line.

    Returns the parsed rows and the field profile used to infer their schema. Objects and arrays are
    read as variants.
    """
    lines_df = drop_blank_lines(spark.read.text(path))
    profile_df = materialize(profile_fields(lines_df, "value"), "json-profile")
    return InferredJson(
        parse_json(lines_df, "value", schema_from_profile(profile_df)), profile_df
    )


def schema_from_profile(profile_df: DataFrame) -> StructType:
    """Build a schema with one column per profiled field."""
    fields = sorted(profile_df.filter(F.col("field_name") != CORRUPT_RECORD).collect())
    types = {
        "bigint": LongType(),
        "double": DoubleType(),
        "boolean": BooleanType(),
        "string": StringType(),
    }
    return StructType(
        [
            StructField(row.field_name, types.get(row.field_type, VariantType()))
            for row in fields
        ]
    )


def read_delimited(
    spark: SparkSession, path: str, schema: Schema, separator: str = "\t"
) -> DataFrame:
    """Read delimited files with no header or quoting, and flag lines that do not match ``schema``.

    Empty, missing and unparseable fields are null. ``is_malformed`` is true if a line has the wrong number of
    fields, or a non-empty field that cannot be parsed.
    """
    fields = to_data_type(schema)
    lines_df = drop_blank_lines(spark.read.text(path))
    split_df = lines_df.select(F.split("value", rf"\Q{separator}\E").alias("parts"))
    is_malformed = F.array_size("parts") != len(fields)
    columns = []
    for position, field in enumerate(fields):
        text = F.expr(f"nullif(get(parts, {position}), '')")
        value = _parse_field(text, field.dataType)
        columns.append(value.alias(field.name))
        if not isinstance(field.dataType, StringType):
            is_malformed |= text.isNotNull() & value.isNull()
    return split_df.select(*columns, is_malformed.alias("is_malformed"))


def _parse_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return parse_strict_integer(text, data_type.simpleString())
    return text.try_cast(data_type)


def drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(~is_blank(F.col("value")))


def _drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and each file's first non-blank line. Spark's CSV reader only recognizes ASCII whitespace."""

    def drop_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_file = None
        for batch in batches:
            files = pa.concat_arrays(
                [pa.array([previous_file or ""], batch["file"].type), batch["file"]]
            )
            yield batch.filter(
                pc.equal(files[1:], files[:-1].fill_null("")).fill_null(True)
            ).select(["value"])
            previous_file = files[-1].as_py()

    # Only the first split of a file can contain its header.
    tagged_df = lines_df.selectExpr(
        "value", "if(_metadata.file_block_start = 0, _metadata.file_path, NULL) AS file"
    )
    return drop_blank_lines(tagged_df).mapInArrow(drop_first_lines, "value string")
