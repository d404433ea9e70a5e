"""From raw documents to token ids for training: filter, deduplicate, redact, mix and encode.

Run it as ``spark-submit corpus_pipeline.py TABLES OUTPUT``. Each stage reads the previous stage's materialized output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brookmill.llm.jaccard import drop_near_duplicates
from brookmill.llm.mixing import mix, word_count
from brookmill.llm.piece_model import load_model, load_word_dictionary
from brookmill.llm.pieces import encode
from brookmill.llm.quality import quality_score, train_quality_model
from brookmill.llm.recipe import HELD_OUT, MIN_QUALITY_SCORE, MIX_OPTIONS
from brookmill.llm.secret_scan import scan_secrets, train_default_classifier
from brookmill.llm.tables import load_table
from brookmill.plans.sizes import repartition_if_few_files
from brookmill.plans.stages import Stage
from brookmill.session import get_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. Null text is scored as an empty string.

    The classifier is trained on the labels for ``docs``. If there are no labels, all documents are kept.
    """
    model = train_quality_model(
        docs, load_table(spark, sf_dir, "labels").filter(f"NOT {HELD_OUT}")
    )
    return docs.filter(quality_score(model, F.col("text")) >= MIN_QUALITY_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 over five-word shingles).

    Documents with no words are all kept, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for redacted text. No rows are dropped."""
    packed = docs.select("text", "source", F.struct("*").alias("document"))
    scanned = scan_secrets(
        packed, train_default_classifier(load_word_dictionary()), path_column="source"
    )
    redacted_doc = (
        F.col("document")
        .withField("text", F.col("redacted"))
        .withField("n_chars", F.length("redacted"))
    )
    document = F.when(F.size("secrets") > 0, redacted_doc).otherwise(F.col("document"))
    return scanned.select(F.inline(F.array(document)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mix, emitting each document 0, 1 or 2 times. Null is treated as a separate source."""
    return mix(docs, size=word_count(F.col("text")), **MIX_OPTIONS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text``, replacing it with ``token_ids`` and ``n_tokens``. Null text yields null ids and 0 tokens."""
    encoded = encode(docs, load_model()).drop("text")
    return encoded.withColumn(
        "n_tokens", F.coalesce(F.array_size("token_ids"), F.lit(0))
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``. Each stage is released once the next is materialized."""
    docs = load_table(spark, sf_dir, "documents")
    previous_stage = None
    for name, transform in STAGES:
        stage = Stage(transform(spark, docs, sf_dir), name)
        if previous_stage:
            previous_stage.release()
        docs = repartition_if_few_files(stage.rows)
        previous_stage = stage
    return previous_stage.rows


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run(get_session("corpus-pipeline"), options.tables).write.parquet(options.output)
