"""Read and write Avro container files with flat or nested schemas, using Spark's built-in data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The short name "avro" needs the spark-avro module, but this class is part of Spark itself.
_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro_files(df: DataFrame, path: str, avro_schema: str) -> None:
    """Write Avro files to a new directory, matching columns to schema fields by name."""
    df.write.format(_FORMAT).option("avroSchema", avro_schema).save(path)


def read_avro_files(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro files using their embedded schema."""
    return spark.read.format(_FORMAT).load(path)
