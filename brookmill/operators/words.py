"""Word counts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.operators.ordered import OrderedGroups
from brookmill.operators.ranking import top_rows


def count_words(df: DataFrame, text_col: str, separators: str = " ") -> DataFrame:
    """Split text on each character in ``separators`` and count the tokens, returning ``word, word_count``.

    Tokens are not trimmed or case-folded, and empty tokens between consecutive separators are counted too.
    """
    # Normalize to one delimiter: the JVM splits on a single literal character without using the regex engine.
    delimiter = separators[0]
    normalized_text = F.col(text_col)
    for separator in separators[1:]:
        normalized_text = F.replace(normalized_text, F.lit(separator), F.lit(delimiter))
    words_df = df.select(
        F.explode(F.split(normalized_text, re.escape(delimiter))).alias("word")
    )
    return words_df.groupBy("word").agg(F.count("*").alias("word_count"))


def rank_words(counts_df: DataFrame) -> DataFrame:
    """Add ``word_rank`` to materialized word counts by descending frequency, breaking ties in code point order."""
    return OrderedGroups(counts_df, [], [-F.col("word_count"), "word"]).numbered(
        "word_rank"
    )


def most_frequent_words(counts_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` rows of :func:`rank_words` without a full sort."""
    ranked_df = top_rows(counts_df, [F.desc("word_count"), "word"], limit, "word_rank")
    return ranked_df.select("word_rank", "word", "word_count")
