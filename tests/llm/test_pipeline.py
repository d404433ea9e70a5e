"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from brookmill.llm.pieces import decode
from brookmill.llm.tables import SCHEMAS
from brookmill.plans.stages import materialize
from tests.llm.support import replace_random_words, random_text, records, words
from tests.support import arrow_table, create_df


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        pq.write_table(arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_tokenised_output_reflects_every_stage(spark, piece_model, tmp_path):
    rng = random.Random(1)
    clean_texts = [random_text(rng, 120) for _ in range(120)]
    # This credential is synthetic test data.
    text_with_secret = f'{clean_texts[7]} token = "{rng.randbytes(20).hex()}"'
    texts = [
        *clean_texts[:7],
        text_with_secret,
        *clean_texts[8:],
        clean_texts[0],
        replace_random_words(rng, clean_texts[1], 1),
    ]
    texts += ["!! ".join(words(rng, 120)).upper() for _ in range(60)]
    documents = [
        (i, text, "xx", "ab"[i % 2], len(text)) for i, text in enumerate(texts)
    ]
    data_dir = write_tables(
        tmp_path,
        documents=documents,
        labels=[(i, int(i < 122), 0) for i in range(0, 182, 2)],
    )
    rows = records(decode(corpus_pipeline.run(spark, data_dir), piece_model))
    copies = Counter(row["doc_id"] for row in rows)
    clean_texts[7] += ' token = "[SECRET]"'
    # Source a has three times the weight and hits the epoch cap, leaving about one epoch for source b.
    assert (
        all(copies[i] == 2 for i in range(0, 120, 2))
        and 59 <= copies.total() - 120 <= 61
        and copies[7]
    )
    assert all(
        row["text"] == clean_texts[row["doc_id"]] and row["n_chars"] == len(row["text"])
        for row in rows
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_stages_preserve_columns_on_edge_case_rows(spark, tmp_path, is_empty):
    texts = [None, "", " ", "same", "same", random_text(random.Random(2), 50_000)]
    rows = [(i, text, None, None, None) for i, text in enumerate(texts)] + [
        (None, "no id", "xx", None, 5)
    ]
    conflicting_columns = [
        "id",
        "score",
        "size",
        "copies",
        "component_id",
        "secrets",
        "redacted",
        "document",
        "lot",
        "row",
    ]
    df = create_df(spark, [] if is_empty else [*rows, rows[3]], SCHEMAS["documents"])
    df = input_df = df.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in conflicting_columns)
    )
    data_dir = write_tables(tmp_path, labels=[])
    counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = materialize(stage(spark, df, data_dir))
        counts.append(df.count())
    assert (
        counts[:3] == ([0, 0, 0] if is_empty else [8, 6, 6])
        and counts[2] <= counts[3] == counts[4] <= 2 * counts[2]
    )
    assert all(row[name] == name for row in records(df) for name in conflicting_columns)
