"""Vectorised Viterbi segmentation of words into subword pieces.

A unigram model selects the path with the highest total score, whereas BPE selects the path produced by greedy merging.
However, a piece sequence is the BPE result if and only if every adjacent pair, encoded in isolation, has no merge
across its boundary. The same search therefore handles both: for BPE, a transition between pieces that would merge
across their boundary scores negative infinity.
"""

from __future__ import annotations

import functools

import numpy as np

from brookmill.llm.arrays import lengths_to_offsets, spans, split_ranges_by_weight
from brookmill.llm.piece_model import HASH_FACTOR, NO_PIECE, PieceModel

# Marks a character that does not end a piece. Out-of-vocabulary characters are marked NO_PIECE instead.
INSIDE_PIECE = -2

_BLOCK_CHARACTERS = 2**17
_SCALAR_FALLBACK_WORDS = 4
_UNKNOWN_PENALTY = 10.0


def segment_words(
    model: PieceModel, code_points: np.ndarray, word_starts: np.ndarray
) -> np.ndarray:
    """Return the id of the piece ending at each code point, or ``NO_PIECE`` or ``INSIDE_PIECE``.

    Words are first split at character bigrams that occur in no piece, then sorted by length so that words of equal
    length share a block. In a block with mixed lengths, the shorter words simply finish earlier.
    """
    bigram_hashes = _extend_hashes(
        _extend_hashes(np.uint64(0), code_points[:-1]), code_points[1:]
    )
    is_start = np.append(True, model.inner_pairs.probe(bigram_hashes) == NO_PIECE)
    is_start[word_starts] = True
    starts = np.flatnonzero(is_start[: len(code_points)])
    lengths = np.diff(starts, append=len(code_points))
    order = np.argsort(-lengths, kind="stable")
    piece_ids = np.empty(len(code_points), np.int32)
    for start, stop in split_ranges_by_weight(lengths[order], _BLOCK_CHARACTERS):
        block = order[start:stop]
        positions = spans(starts[block], lengths[block])
        piece_ids[positions] = _viterbi(model, code_points[positions], lengths[block])
    return piece_ids


def _viterbi(
    model: PieceModel, code_points: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Segment a block of words sorted by descending ``lengths``, advancing every word by one character per step."""
    starts = lengths_to_offsets(lengths)[:-1]
    lattice = _build_lattice(model, code_points, starts, lengths)
    unknown_score = model.scores[:NO_PIECE].min() - _UNKNOWN_PENALTY
    path_scores = np.zeros(len(code_points))
    backpointers = np.full(len(code_points), NO_PIECE, np.int32)
    for step, n_words in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
    ):
        ends = starts[:n_words] + step
        if n_words <= _SCALAR_FALLBACK_WORDS and step >= lattice.shape[1]:
            positions = spans(ends, lengths[:n_words] - step)
            _advance_scalar(
                model, lattice, positions, unknown_score, path_scores, backpointers
            )
            break
        candidates = lattice[ends, : step + 1]
        prev_ends = ends[:, None] - np.arange(1, min(step, candidates.shape[1]) + 1)
        scores = model.scores[candidates]
        scores[candidates[:, 0] == NO_PIECE, 0] = unknown_score
        scores[:, : prev_ends.shape[1]] += path_scores[prev_ends]
        if model.merges:
            rows, cols = np.nonzero(candidates[:, : prev_ends.shape[1]] != NO_PIECE)
            would_merge = _merges_across_boundary(
                model, backpointers[prev_ends[rows, cols]], candidates[rows, cols]
            )
            scores[rows[would_merge], cols[would_merge]] = -np.inf
        # Break ties in favour of the longest piece.
        best = np.arange(n_words), scores.shape[1] - 1 - scores[:, ::-1].argmax(axis=1)
        path_scores[ends], backpointers[ends] = scores[best], candidates[best]
    piece_ids = np.full(len(code_points), INSIDE_PIECE, np.int32)
    ends = starts + lengths - 1
    while len(ends):
        piece_ids[ends] = backpointers[ends]
        ends = ends - model.lengths[backpointers[ends]]
        starts, ends = starts[ends >= starts], ends[ends >= starts]
    return piece_ids


def _advance_scalar(
    model: PieceModel,
    lattice: np.ndarray,
    positions: np.ndarray,
    unknown_score: float,
    path_scores: np.ndarray,
    backpointers: np.ndarray,
) -> None:
    """Run scalar Viterbi steps for the last few words, which may be so long that per-step NumPy calls take minutes."""
    scores, path_view, backpointer_view = (
        memoryview(values) for values in (model.scores, path_scores, backpointers)
    )

    @functools.lru_cache(2**16)
    def is_valid_transition(left: int, right: int) -> bool:
        return not (
            model.merges
            and _merges_across_boundary(model, np.array([left]), np.array([right]))[0]
        )

    for end in positions.tolist():
        best = (
            path_view[end - 1] + unknown_score
            if lattice[end, 0] == NO_PIECE
            else -np.inf
        ), NO_PIECE
        for size, piece_id in enumerate(lattice[end].tolist(), 1):
            if piece_id != NO_PIECE and is_valid_transition(
                backpointer_view[end - size], piece_id
            ):
                path_score = path_view[end - size] + scores[piece_id]
                best = (path_score, piece_id) if path_score >= best[0] else best
        path_view[end], backpointer_view[end] = best


def _build_lattice(
    model: PieceModel, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build a matrix of piece ids with one row per end position and one column per piece length."""
    lattice = np.full(
        (len(code_points), min(model.lengths.max(), lengths[0])), NO_PIECE, np.int32
    )
    ends = np.arange(len(code_points))
    word_stops = np.repeat(starts + lengths, lengths)
    hashes = np.zeros(len(code_points), np.uint64)
    for col in range(lattice.shape[1]):
        hashes = _extend_hashes(hashes, code_points[ends])
        lattice[ends, col] = model.by_hash.probe(hashes)
        has_next = ends + 1 < word_stops[ends]
        ends = ends[has_next] + 1
        hashes = hashes[has_next]
    return lattice


def _extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    return (hashes + code_points + np.uint64(1)) * np.uint64(HASH_FACTOR)


def _merges_across_boundary(
    model: PieceModel, left_ids: np.ndarray, right_ids: np.ndarray
) -> np.ndarray:
    """Replay the merge histories of each piece pair and return whether a cross-boundary merge ever takes priority."""
    merges = model.merges
    pairs, inverse = np.unique(
        left_ids.astype(np.int64) << 32 | right_ids, return_inverse=True
    )
    n_steps = merges.score.shape[1]
    left = (pairs >> 32) * n_steps
    right = (pairs & 0xFFFFFFFF) * n_steps
    pending = np.arange(len(pairs))
    merged = np.zeros(len(pairs), bool)
    while len(pending):
        boundary_pairs = merges.last.take(left).astype(
            np.int64
        ) << 32 | merges.first.take(right)
        boundary_score = model.scores[
            merges.joined.probe(boundary_pairs.view(np.uint64) * np.uint64(HASH_FACTOR))
        ]
        left_score = merges.score.take(left)
        right_score = merges.score.take(right)
        # Break ties in favour of the leftmost merge.
        crosses_boundary = (boundary_score > left_score) & (
            boundary_score >= right_score
        )
        merged[pending[crosses_boundary]] = True
        active = ~crosses_boundary & np.isfinite(np.maximum(left_score, right_score))
        left = (left + (left_score >= right_score))[active]
        right = (right + (left_score < right_score))[active]
        pending = pending[active]
    return merged[inverse]
