"""Corpus queries that run each operator with production parameters on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brookmill.llm.html_text import extract_main_text, train_weights
from brookmill.llm.jaccard import similar_groups
from brookmill.llm.licences import scan_licences
from brookmill.llm.mixing import plan_mix, word_count
from brookmill.llm.neighbours import nearest_neighbours
from brookmill.llm.piece_model import load_model, load_word_dictionary
from brookmill.llm.pieces import encode
from brookmill.llm.projections import CollisionSearch, near_duplicate_vectors
from brookmill.llm.quality import quality_score, train_quality_model
from brookmill.llm.recipe import HELD_OUT, MIN_QUALITY_SCORE, MIX_OPTIONS
from brookmill.llm.repeats import remove_repeats
from brookmill.llm.secret_scan import scan_secrets, train_default_classifier
from brookmill.llm.tables import load_embeddings, load_table
from brookmill.plans.stages import materialize


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and check that its token ids decode to the original text."""
    encoded = encode(
        load_table(spark, data_dir, "documents"), load_model(), verify=True
    )
    return encoded.selectExpr(
        "doc_id",
        "coalesce(array_size(token_ids), 0) AS n_tokens",
        "token_ids",
        "round_trip",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that is duplicated in the corpus and return per-document statistics."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents, length=200).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return similar_groups(
        load_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights cycling 3, 1, 2 and a budget of 150% of the corpus."""
    sizes = load_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    mix_plan = plan_mix(materialize(sizes, "sizes"), size=F.col("size"), **MIX_OPTIONS)
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected credentials and redacted text for each document."""
    classifier = train_default_classifier(load_word_dictionary())
    scanned = scan_secrets(
        load_table(spark, data_dir, "documents"), classifier, path_column="source"
    )
    return scanned.selectExpr(
        "doc_id", "n_candidates", "size(secrets) AS n_secrets", "secrets", "redacted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using weights trained on pages with article markup."""
    pages = load_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id",
        "url",
        extract_main_text(train_weights(pages), F.col("html")).alias("text"),
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a model trained on 80% of the labels."""
    documents = load_table(spark, data_dir, "documents")
    model = train_quality_model(
        documents, load_table(spark, data_dir, "labels").filter(f"NOT {HELD_OUT}")
    )
    score = quality_score(model, F.col("text"))
    scored = documents.select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the matching sentences."""
    scanned = scan_licences(load_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licences", "licence_category", "licence_sentences")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster vectors that share a label and have a cosine similarity of at least 0.98."""
    embeddings = load_embeddings(spark, data_dir)
    return near_duplicate_vectors(
        embeddings, label_column="label", search=CollisionSearch(threshold=0.98)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = load_embeddings(spark, data_dir)
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)
