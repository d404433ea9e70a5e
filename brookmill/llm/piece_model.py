"""Array representation of a SentencePiece vocabulary for batched segmentation."""

from __future__ import annotations

import functools
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
HASH_FACTOR = 0x9E3779B97F4A7C15
NO_PIECE = -1

_DIRECTORY_BITS = 18
_TRAILING_BITS = np.uint64(64 - _DIRECTORY_BITS)
_Piece = sentencepiece_model_pb2.ModelProto.SentencePiece
_Trainer = sentencepiece_model_pb2.TrainerSpec


@dataclass(frozen=True)
class SortedKeyIndex:
    """A mapping from uniformly distributed 64-bit keys to piece ids, with vectorised lookup.

    ``directory`` stores the start offset of each key prefix, which resolves most lookups without a binary search.
    """

    keys: np.ndarray
    ids: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[int, int]) -> SortedKeyIndex:
        # Append the maximum key as a sentinel so that every search stays in bounds.
        keys, ids = zip(*sorted(entries.items()), (2**64 - 1, NO_PIECE))
        keys = np.array(keys, np.uint64)
        prefixes = np.arange(2**_DIRECTORY_BITS, dtype=np.uint64)
        return cls(
            keys,
            np.array(ids, np.int32),
            np.searchsorted(keys, prefixes << _TRAILING_BITS).astype(np.int32),
        )

    def probe(self, keys: np.ndarray) -> np.ndarray:
        positions = self.directory.take((keys >> _TRAILING_BITS).view(np.int64)).astype(
            np.int64
        )
        unresolved = np.flatnonzero(self.keys.take(positions) < keys)
        positions[unresolved] = np.searchsorted(self.keys, keys[unresolved])
        return np.where(
            self.keys.take(positions) == keys, self.ids.take(positions), NO_PIECE
        )


@dataclass(frozen=True)
class MergeHistory:
    """The sequence of BPE merges that builds each piece from its characters.

    For each piece and step, ``first`` and ``last`` are its outermost symbols and ``score`` is the score of the next
    merge, or negative infinity once fully merged. ``joined`` maps a pair of pieces to the merged piece.
    """

    first: np.ndarray
    last: np.ndarray
    score: np.ndarray
    joined: SortedKeyIndex


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables and settings for a unigram or BPE SentencePiece model.

    ``by_hash`` indexes the pieces available for segmentation, and ``inner_pairs`` the character bigrams within pieces.
    ``surfaces`` holds the decoded bytes of each id. ``scores`` and ``lengths`` have an extra entry at ``NO_PIECE``.
    ``merges`` is None for a unigram model, and ``byte_ids`` is None without byte fallback. ``normalizer`` holds the
    serialised model if it normalises text before segmentation.
    """

    by_hash: SortedKeyIndex
    scores: np.ndarray
    lengths: np.ndarray
    inner_pairs: SortedKeyIndex
    merges: MergeHistory | None
    byte_ids: np.ndarray | None
    unknown_id: int
    surfaces: pa.Array
    leading_space: bool
    normalizer: bytes | None


def default_model_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def load_model(path: str | os.PathLike | None = None) -> PieceModel:
    """Load a unigram or BPE model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
    model_bytes = Path(path or default_model_path()).read_bytes()
    proto = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    vocab = {
        p.piece.replace(SPACE_MARK, " "): i
        for i, p in enumerate(proto.pieces)
        if p.type == _Piece.NORMAL
    }
    if trainer.model_type not in (_Trainer.UNIGRAM, _Trainer.BPE):
        raise ValueError("only unigram and BPE models are supported")
    has_special = any(
        piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in proto.pieces
    )
    if has_special or any(" " in text.lstrip(" ") for text in vocab):
        raise ValueError(
            "user-defined pieces, unused pieces and pieces that span words are not supported"
        )
    scores = [piece.score for piece in proto.pieces]
    merges, reachable = (
        _replay_merges(vocab, scores)
        if trainer.model_type == _Trainer.BPE
        else (None, vocab)
    )
    byte_ids = {
        int(p.piece[1:-1], 16): i
        for i, p in enumerate(proto.pieces)
        if p.type == _Piece.BYTE
    }
    return PieceModel(
        by_hash=SortedKeyIndex.of({_hash(text): i for text, i in reachable.items()}),
        scores=np.array([*scores, -np.inf]),
        lengths=np.array([*(len(piece.piece) for piece in proto.pieces), 1]),
        inner_pairs=SortedKeyIndex.of(
            {_hash(a + b): i for text, i in vocab.items() for a, b in pairwise(text)}
        ),
        merges=merges,
        byte_ids=(
            np.array([byte_ids[byte] for byte in range(256)], np.int32)
            if trainer.byte_fallback
            else None
        ),
        unknown_id=next(
            i for i, piece in enumerate(proto.pieces) if piece.type == _Piece.UNKNOWN
        ),
        surfaces=pa.array(
            [_surface_bytes(piece, trainer.unk_surface) for piece in proto.pieces],
            pa.large_binary(),
        ),
        leading_space=normalizer.add_dummy_prefix,
        normalizer=(
            model_bytes
            if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
            else None
        ),
    )


def load_word_dictionary(path: str | os.PathLike | None = None) -> frozenset[str]:
    """Load a small dictionary from the model's word-initial pieces of three or more lowercase ASCII letters."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(
        Path(path or default_model_path()).read_bytes()
    )
    words = (
        piece.piece[1:] for piece in proto.pieces if piece.piece.startswith(SPACE_MARK)
    )
    return frozenset(
        word
        for word in words
        if len(word) >= 3 and word.isascii() and word.isalpha() and word.islower()
    )


def _hash(text: str) -> int:
    return functools.reduce(
        lambda acc, char: (acc + ord(char) + 1) * HASH_FACTOR % 2**64, text, 0
    )


def _surface_bytes(piece: _Piece, unk_text: str) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    return (
        {_Piece.UNKNOWN: unk_text, _Piece.CONTROL: ""}
        .get(piece.type, piece.piece.replace(SPACE_MARK, " "))
        .encode()
    )


def _replay_merges(
    vocab: Mapping[str, int], scores: Sequence[float]
) -> tuple[MergeHistory, dict[str, int]]:
    """Return the merge history of every piece and the subset of the vocabulary reachable through BPE merges."""
    if any(char not in vocab for text in vocab for char in text):
        raise ValueError("a BPE model needs a piece for each character of its pieces")
    shape = len(scores), max(map(len, vocab))
    first = np.zeros(shape, np.int32)
    last = np.zeros(shape, np.int32)
    score = np.full(shape, -np.inf, np.float32)
    reachable, pair_to_id = {}, {}
    for text, piece_id in vocab.items():
        splits = ((text[:pos], text[pos:]) for pos in range(1, len(text)))
        pair_to_id |= {
            vocab[a] << 32 | vocab[b]: piece_id
            for a, b in splits
            if a in vocab and b in vocab
        }
        symbols = list(text)
        for step in range(len(text)):
            first[piece_id, step], last[piece_id, step] = (
                vocab[symbols[0]],
                vocab[symbols[-1]],
            )
            candidates = [
                (-scores[vocab[a + b]], i)
                for i, (a, b) in enumerate(pairwise(symbols))
                if a + b in vocab
            ]
            if not candidates:
                break
            cost, pos = min(candidates)
            score[piece_id, step] = -cost
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        if len(symbols) == 1:
            reachable[text] = piece_id
    pair_index = SortedKeyIndex.of(
        {pair * HASH_FACTOR % 2**64: piece_id for pair, piece_id in pair_to_id.items()}
    )
    return MergeHistory(first, last, score, pair_index), reachable
