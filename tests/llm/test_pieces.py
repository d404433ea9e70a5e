"""Tests for batched tokenisation: parity with SentencePiece and encode/decode round trips."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from brookmill.llm import queries
from brookmill.llm.piece_model import default_model_path, load_model
from brookmill.llm.pieces import decode, decode_ids, encode, encode_texts
from tests.llm.support import random_text
from tests.support import (
    assert_rows,
    create_df,
    physical_plan,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(default_model_path()))


@pytest.fixture(scope="module")
def glued_pieces(library):
    """Return random concatenations of vocabulary pieces, whitespace and out-of-vocabulary characters."""
    rng = random.Random(9)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(library))
    ]
    edge_cases = [
        " ",
        "  ",
        " " * 17,
        "\n",
        "\r\n",
        "\t",
        "\0",
        "😀",
        "𠀋",
        "aaaaa",
        "=====",
        "<s>",
        "<0x41>",
    ]
    return [
        "".join(
            rng.choice(rng.choice([pieces, pieces, edge_cases])) for _ in range(i % 12)
        )
        for i in range(4000)
    ]


def test_token_ids_match_sentencepiece(piece_model, library, glued_pieces):
    ids = encode_texts(piece_model, pa.array(glued_pieces))
    assert ids.to_pylist() == library.encode(glued_pieces, num_threads=1)
    assert encode_texts(piece_model, pa.array(glued_pieces)[5:]).equals(ids[5:])
    assert decode_ids(piece_model, ids[5:]).to_pylist() == glued_pieces[5:]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text(st.characters(codec="utf-8", exclude_characters="▁")))
)
def test_encode_decode_round_trip(piece_model, texts):
    assert (
        decode_ids(
            piece_model, encode_texts(piece_model, pa.array(texts, pa.string()))
        ).to_pylist()
        == texts
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_with_normalisation_matches_sentencepiece(
    glued_pieces, tmp_path, byte_fallback
):
    proto = sentencepiece_model_pb2.ModelProto.FromString(
        default_model_path().read_bytes()
    )
    rng = random.Random(1)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        proto.trainer_spec.UNIGRAM,
        byte_fallback,
    )
    proto.normalizer_spec.remove_extra_whitespaces = True
    if not byte_fallback:
        del proto.pieces[3:259]
    for piece in proto.pieces:
        piece.score = -rng.uniform(1, 12)
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    actual = encode_texts(
        load_model(tmp_path / "unigram.model"), pa.array(glued_pieces)
    ).to_pylist()
    expected = SentencePieceProcessor(model_proto=proto.SerializeToString()).encode(
        glued_pieces, num_threads=1
    )
    # Ignore order: within a run of one character, permutations of the same pieces tie on score.
    assert list(map(sorted, actual)) == list(map(sorted, expected))
    assert sum(map(list.__eq__, actual, expected)) > 0.9 * len(expected)


def test_very_long_words_match_sentencepiece(piece_model, library):
    rng = random.Random(3)
    texts = [
        "b" + "a" * 200_000,
        " " * 9999,
        "".join(rng.choices("ACGT", k=20_000)),
        "thereisnoend" * 999,
    ]
    assert encode_texts(piece_model, pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_encode_handles_null_empty_duplicate_and_long_texts(
    spark, piece_model, library
):
    texts = [
        "",
        " ",
        "twice",
        "twice",
        "a▁b",
        "ab" * 600,
        random_text(random.Random(2), 100_000),
    ]
    df = create_df(
        spark,
        [(text, 1, 2) for text in [None, *texts]],
        "text string, token_ids int, c0 int",
    )
    encoded_df = encode(df, piece_model, verify=True)
    expected = [(text, library.encode(text), 2, "▁" not in text) for text in texts]
    assert_rows(encoded_df, [(None, None, 2, None), *expected])
    plan = physical_plan(encoded_df.filter("round_trip"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert_rows(decode(encode(df.limit(0), piece_model), piece_model), [])


def test_decode_handles_control_unknown_and_invalid_ids(spark, piece_model, library):
    valid_ids = [[], [1, 272, 2], [0, 272], [3 + ord(" "), 272], [3 + 0xC3, 272]]
    expected = [(ids, library.decode(ids)) for ids in valid_ids] + [
        (None, None),
        ([None, -1, 10**6], " ⁇ " * 3),
    ]
    assert_rows(
        decode(
            create_df(spark, expected, "token_ids array<int>, text string"), piece_model
        ),
        expected,
    )


def test_encoded_documents_query_on_sample_data(spark, small_sample_dir, library):
    rows = collect_sorted_rows(
        run_sql("SELECT doc_id, text FROM documents", small_sample_dir)
    )
    expected = [
        (doc_id, len(ids := library.encode(text)), ids, True) for doc_id, text in rows
    ]
    assert_rows(queries.encoded_documents(spark, small_sample_dir), expected)
