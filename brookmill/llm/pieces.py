"""SentencePiece encoding and decoding of a text column, without a shuffle."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from brookmill.functions.names import field
from brookmill.llm.arrays import (
    to_string_array,
    unflatten_bytes,
    flatten_bytes,
    lists,
    lengths_to_offsets,
    chunked_udf,
    spans,
    with_struct_fields,
)
from brookmill.llm.piece_lattice import INSIDE_PIECE, segment_words
from brookmill.llm.piece_model import NO_PIECE, SPACE_MARK, PieceModel


def encode(
    documents: DataFrame,
    model: PieceModel,
    text_column: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add ``token_ids``, matching the SentencePiece library's encoding of the full text without BOS or EOS tokens.

    With ``verify``, the ids are decoded in the same task and ``round_trip`` indicates whether they reproduce the text.
    They do unless the model normalises or lacks byte fallback, or the text contains the space marker U+2581.

    Null text produces nulls and empty text an empty list. Rows are encoded independently, so duplicates produce the
    same output. Existing columns with the output names are overwritten.
    """

    def encode_chunk(texts: pa.Array) -> pa.Array:
        fields = {"token_ids": encode_texts(model, texts)}
        if verify:
            fields["round_trip"] = pc.equal(
                decode_ids(model, fields["token_ids"]), texts
            )
        return pa.record_batch(fields).to_struct_array()

    result_type = "token_ids array<int>" + (", round_trip boolean" if verify else "")
    return with_struct_fields(
        documents, chunked_udf(encode_chunk, result_type)(field(text_column))
    )


def decode(
    df: DataFrame,
    model: PieceModel,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each list of token ids into ``text_column``, overwriting the column if it exists.

    A null list decodes to null. Control tokens are skipped, null and out-of-range ids are treated as unknown, and byte
    tokens that form invalid UTF-8 decode to U+FFFD.
    """
    decode_udf = chunked_udf(functools.partial(decode_ids, model), "string")
    return df.withColumn(text_column, decode_udf(field(ids_column)))


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Encode each text as token ids, segmenting each distinct word only once."""
    data, offsets = flatten_bytes(
        _normalize(model, to_string_array(texts).fill_null(""))
    )
    is_space = data == ord(" ")
    is_word_start = np.append(is_space, True)
    is_word_start[1:-1] &= ~is_space[:-1]
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = unflatten_bytes(data, word_offsets).dictionary_encode()
    encoded = _encode_words(model, words.dictionary).take(words.indices)
    text_offsets = encoded.offsets.take(np.searchsorted(word_offsets, offsets))
    return pa.ListArray.from_arrays(text_offsets, encoded.values, mask=texts.is_null())


def decode_ids(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids to text."""
    ids = id_lists.flatten().fill_null(model.unknown_id).to_numpy()
    ids = np.where((0 <= ids) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, piece_offsets = flatten_bytes(model.surfaces.take(ids))
    offsets = piece_offsets[
        lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ]
    if model.leading_space:
        starts = offsets[:-1][np.diff(offsets) > 0]
        first_ids = ids[np.searchsorted(piece_offsets, starts, "right") - 1]
        dummy_prefix_offsets = starts[
            (data[starts] == ord(" ")) & np.isin(first_ids, model.by_hash.ids)
        ]
        data = np.delete(data, dummy_prefix_offsets)
        offsets = offsets - np.searchsorted(dummy_prefix_offsets, offsets)
    return pc.if_else(
        id_lists.is_null(), None, to_string_array(unflatten_bytes(data, offsets))
    )


def _normalize(model: PieceModel, texts: pa.Array) -> pa.Array:
    if model.normalizer:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.normalizer)
        texts = pa.array(
            [processor.normalize(text) for text in texts.to_pylist()], pa.string()
        )
    elif model.leading_space:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    return pc.replace_substring(texts, SPACE_MARK, " ")


def _encode_words(model: PieceModel, words: pa.Array) -> pa.ListArray:
    """Encode each word as token ids. Unknown characters use byte fallback if enabled, else one unknown id per run."""
    data, offsets = flatten_bytes(words)
    character_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    word_bounds = np.searchsorted(character_offsets, offsets)
    piece_ids = segment_words(
        model,
        np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4"),
        word_bounds[:-1],
    )
    unknown = np.flatnonzero(piece_ids == NO_PIECE)
    token_counts = (piece_ids != INSIDE_PIECE).astype(np.int64)
    if model.byte_ids is None:
        token_counts[unknown] = np.isin(unknown, word_bounds) | (
            piece_ids[unknown - 1] != NO_PIECE
        )
        fallback_ids = model.unknown_id
    else:
        token_counts[unknown] = (
            character_offsets[unknown + 1] - character_offsets[unknown]
        )
        fallback_ids = model.byte_ids[
            data[spans(character_offsets[unknown], token_counts[unknown])]
        ]
    ids = np.repeat(piece_ids, token_counts)
    ids[ids == NO_PIECE] = fallback_ids
    return lists(ids, lengths_to_offsets(token_counts)[word_bounds])
