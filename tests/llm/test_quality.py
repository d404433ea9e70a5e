"""Tests for the compression-based quality classifier on held-out data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brookmill.llm import queries
from brookmill.llm.quality import Calibration, quality_score, train_quality_model
from brookmill.llm.tables import load_table
from tests.llm.support import random_text, records, words
from tests.support import assert_rows, create_df, physical_plan, collect_sorted_rows

LABELLED_SCHEMA = "doc_id bigint, text string, quality int"


def test_calibration_recovers_known_probabilities():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    true_probs = 1 / (1 + np.exp(-1 - 2 * features[:, 0] * (1 + features[:, 1] / 3)))
    calibration = Calibration.fit(
        features, (rng.random(len(true_probs)) < true_probs).astype(int)
    )
    assert np.abs(calibration(features) - true_probs).mean() < 0.01


def test_held_out_accuracy_on_sample_data(spark, large_sample_dir):
    scored_df = queries.document_quality(spark, large_sample_dir)
    rows = records(
        scored_df.join(load_table(spark, large_sample_dir, "labels"), "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    for label, min_recall in ((1, 0.99), (0, 0.85)):
        held_out_rows = [
            row for row in rows if row["held_out"] and row["quality"] == label
        ]
        assert (
            np.mean([row["predicted"] == label for row in held_out_rows]) > min_recall
        )


def test_held_out_labels_do_not_leak_into_training(spark, small_sample_dir, tmp_path):
    labels = pq.read_table(f"{small_sample_dir}/labels.parquet")
    rows = labels.to_pylist()
    for row in rows:
        row["quality"] ^= zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    pq.write_table(
        pa.Table.from_pylist(rows[::-1], labels.schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small_sample_dir}/documents.parquet")
    expected = collect_sorted_rows(queries.document_quality(spark, small_sample_dir))
    assert_rows(queries.document_quality(spark, str(tmp_path)), expected)


def test_training_and_scoring_handle_edge_case_rows(spark):
    rng = random.Random(2)

    def make_text(is_good, num_words=80):
        return (
            random_text(rng, num_words)
            if is_good
            else "!! ".join(words(rng, num_words)).upper()
        )

    rows = [(i, make_text(i % 2), i % 2) for i in range(200)]
    rows += [
        rows[0],
        (None, "no id", 1),
        (200, None, 0),
        (201, "", 1),
        (202, "unlabelled", None),
        (203, "odd", 7),
    ]
    train_df = create_df(spark, rows, LABELLED_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS label", "3 AS lot"
    )
    model = train_quality_model(train_df, train_df)
    held_out_texts = [
        None,
        "",
        make_text(True),
        make_text(False),
        make_text(True, 100_000),
    ]
    scored_df = create_df(
        spark, enumerate(held_out_texts), "no int, text string"
    ).select("no", quality_score(model, F.col("text")))
    null_score, empty_score, good_score, bad_score, long_score = (
        score for _, score in collect_sorted_rows(scored_df)
    )
    assert (
        null_score == empty_score
        and bad_score < 0.1
        and good_score > 0.9
        and 0 <= long_score <= 1
    )
    assert (
        physical_plan(scored_df.toDF("no", "score").filter("score > 0.3")).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([1] * 30, 0.9, 1), ([0] * 30, 0, 0.1)]
)
def test_score_follows_class_prior_when_a_class_is_missing(spark, labels, low, high):
    train_df = create_df(
        spark,
        [
            (i, random_text(random.Random(i), 20), label)
            for i, label in enumerate(labels)
        ],
        LABELLED_SCHEMA,
    )
    assert (
        low
        <= train_quality_model(train_df, train_df).scores(pa.array(["any text"]))[0]
        <= high
    )
