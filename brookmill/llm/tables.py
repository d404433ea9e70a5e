"""Schemas and loaders for the corpus tables used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brookmill.plans.sizes import repartition_if_few_files
from brookmill.sources.dataset import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, repartitioning if needed to parallelize expensive per-row work."""
    return repartition_if_few_files(
        spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
    )


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``vec_id``, ``label`` and ``embedding``, preserving the stored precision of the embeddings."""
    return repartition_if_few_files(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    ).select("vec_id", "label", "embedding")
