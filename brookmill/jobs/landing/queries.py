"""Entry points for text jobs that can read from a table instead of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brookmill.operators.words import count_words, most_frequent_words
from brookmill.sources.dataset import load_for_parsing


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent words in the ``documents`` table, splitting on spaces and line feeds."""
    return most_frequent_words(
        count_words(
            load_for_parsing(spark, data_dir, "documents"), "text", separators=" \n"
        )
    )
