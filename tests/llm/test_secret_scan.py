"""Tests for secret scanning. All credentials are synthetic and come from a seeded random generator."""

import random
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from brookmill.llm import queries
from brookmill.llm.arrays import CHUNK_SIZE
from brookmill.llm.forest import train_random_forest
from brookmill.llm.piece_model import load_word_dictionary
from brookmill.llm.secret_candidates import ANY_CANDIDATE, find_candidates
from brookmill.llm.secret_examples import generate_synthetic_findings
from brookmill.llm.secret_scan import (
    list_candidates,
    scan_secrets,
    train_default_classifier,
    train_classifier,
)
from tests.llm.support import random_text, records
from tests.support import (
    assert_rows,
    create_df,
    physical_plan,
    collect_sorted_rows,
    run_sql,
)

RNG = random.Random(3)


def random_string(length, alphabet=string.ascii_letters + string.digits):
    return "".join(RNG.choices(alphabet, k=length))


@pytest.fixture(scope="module")
def classifier():
    return train_default_classifier(load_word_dictionary())


def test_random_forest_learns_feature_interactions():
    features = np.random.default_rng(4).uniform(-1, 1, (1500, 4))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    forest = train_random_forest(features[:1000], labels[:1000], 16)
    assert ((forest.predict(features[1000:]) > 0.5) == labels[1000:]).mean() > 0.9


def test_accuracy_on_held_out_findings(classifier):
    findings, labels = zip(
        *generate_synthetic_findings(load_word_dictionary(), 1500, seed=1)
    )
    assert ((np.array(classifier.scores(findings)) >= 0.5) == labels).mean() > 0.97


def test_regex_prefilter_has_no_false_negatives():
    texts = [
        f"{f.before}{f.value}{f.after}"
        for f, _ in generate_synthetic_findings(load_word_dictionary(), 1500, seed=2)
    ]
    texts += ["q" * position + "7" + "q" * (23 - position) for position in range(24)]
    prefilter_matches = pc.match_substring_regex(
        pa.array(texts), ANY_CANDIDATE
    ).to_pylist()
    assert not [
        text
        for text, is_match in zip(texts, prefilter_matches)
        if find_candidates(text) and not is_match
    ]


def test_redacts_secrets_without_false_positives(spark, classifier):
    hex_digits = "0123456789abcdef"
    secrets = {
        'é 😀 token = "{}" and more': random_string(40, hex_digits),
        "set api_key={} there": random_string(32, hex_digits),
        "use {} now": "AKIA" + random_string(16, string.ascii_uppercase + "234567"),
        "{}": "ghp_" + random_string(36),
        "mysql://root:{}@host.invalid/db": random_string(14),
        "key:\n{}\nend": f"-----BEGIN EC PRIVATE KEY-----\n{random_string(64)}\n{random_string(30)}==\n-----END EC PRIVATE KEY-----",
        random_text(RNG, 50_000) + " password: {}": random_string(15) + "#",
    }
    non_secrets = [
        f"commit {random_string(40, hex_digits)}",
        f"sha256: {random_string(64, hex_digits)}",
        "api_key = your_api_key_here",
        "",
        None,
    ]
    non_secrets += [
        "password = os.environ.get(name)",
        "token: ${ACCESS_TOKEN}",
        "AKIA" + "X" * 16,
        random_text(RNG, 99),
    ]
    rows = [
        (template.format(value), template.format("[SECRET]"), [value])
        for template, value in secrets.items()
    ]
    rows += [(text, text, []) for text in non_secrets]
    df = create_df(spark, rows * 2, "text string, wanted string, values array<string>")
    df = df.selectExpr("*", "1 AS secrets", "string(NULL) AS path")
    scanned_df = scan_secrets(df, classifier, path_column="path")
    actual = records(scanned_df)
    assert [row["redacted"] for row in actual] == [
        row["wanted"] for row in actual
    ] and len(actual) == 2 * len(rows)
    assert all(
        [row["text"][span["start"] : span["stop"]] for span in row["secrets"]]
        == row["values"]
        for row in actual
    )
    assert physical_plan(scanned_df).count("ArrowEvalPython") == 1
    assert_rows(scan_secrets(df.limit(0), classifier), [])


def test_detects_secrets_in_every_chunk_of_large_batch(spark, classifier):
    rows = [
        ("and so on " * (CHUNK_SIZE // 25) + f"token = {random_string(30)}",)
        for _ in range(8)
    ]
    scanned_df = scan_secrets(
        create_df(spark, rows, "text string").coalesce(1), classifier
    )
    assert_rows(
        scanned_df.selectExpr("right(redacted, 19)"), [("on token = [SECRET]",)] * 8
    )


def test_custom_classifier_learns_to_ignore_fixture_paths(spark):
    def make_files_df(num_rows):
        rows = [
            (
                f"token = {random_string(30)}",
                ["deploy/.env", "tests/fixtures.py"][i % 2],
            )
            for i in range(num_rows)
        ]
        return create_df(spark, rows, "text string, file string")

    labelled_df = list_candidates(make_files_df(200), path_column="file").withColumn(
        "is_secret", F.col("path") == "deploy/.env"
    )
    scanned_df = scan_secrets(
        make_files_df(20), train_classifier(labelled_df, ["token"]), path_column="file"
    )
    assert_rows(
        scanned_df.select("file", F.size("secrets")).distinct(),
        [("deploy/.env", 1), ("tests/fixtures.py", 0)],
    )
    with pytest.raises(ValueError, match="both"):
        train_classifier(labelled_df.filter("is_secret"), [])


def test_document_secrets_query_on_sample_data(spark, sample_dir):
    reference_sql = "SELECT doc_id, text, regexp_matches(text, '(?i)token = \"\\w{20}|key=\\w{20}|AKIA\\w{16}') FROM documents"
    rows_by_id = {
        row["doc_id"]: row
        for row in records(queries.document_secrets(spark, sample_dir))
    }
    for doc_id, text, has_secret in collect_sorted_rows(
        run_sql(reference_sql, sample_dir)
    ):
        assert (
            has_secret
            == (rows_by_id[doc_id]["n_secrets"] > 0)
            == (rows_by_id[doc_id]["redacted"] != text)
        )
