"""Word shingling and global shingle orderings for prefix filtering."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from brookmill.llm.arrays import lengths_to_offsets, mix64, spans, is_run_start

# A global sort key consists of a frequency level followed by this many tiebreak bits.
TIEBREAK_BITS = 57

# The low bits of a shingle's value encode the frequency of its words. The remaining bits are a hash.
_WORD_BITS = 7
_WORD_MASK = np.uint64(2**_WORD_BITS - 1)
_MAX_LEVEL = 63
_SIGNIFICANT_DEVIATIONS = 5
_WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class HashLists(NamedTuple):
    """A ragged array with one list of 64-bit values per text, stored as flat values and offsets."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def each(self) -> list[np.ndarray]:
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]

    def sort(self) -> HashLists:
        for values in self.each():
            values.sort()
        return self

    def keep(self, mask: np.ndarray) -> HashLists:
        return HashLists(self.values[mask], lengths_to_offsets(mask)[self.offsets])


def word_hashes(texts: pa.Array) -> HashLists:
    """Hash the words of each text in order, splitting on ASCII whitespace and lowercasing only A-Z."""
    tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = tokenized.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary())
    word_ids = words.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    is_word = pc.binary_length(vocabulary).to_numpy() > 0
    return HashLists(hashes[word_ids], tokenized.offsets.to_numpy()).keep(
        is_word[word_ids]
    )


def shingle_sets(
    words: HashLists, width: int, word_levels: np.ndarray | None = None
) -> HashLists:
    """Return the sorted, deduplicated hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    word_counts = words.sizes()
    padded_starts = words.offsets[:-1] + np.arange(len(word_counts)) * width
    padded = np.zeros(len(words.values) + (len(word_counts) + 1) * width, np.uint64)
    padded[spans(padded_starts, word_counts)] = words.values
    hashes = padded[:-width].copy()
    for position in range(1, width):
        hashes *= _WORD_FACTOR
        hashes += padded[position : position - width]
    hashes &= ~_WORD_MASK
    if word_levels is not None:
        cumulative_levels = lengths_to_offsets(
            word_levels[counter_indices(padded[:-1], len(word_levels))]
        ).view(np.uint64)
        hashes |= np.minimum(
            cumulative_levels[width:] - cumulative_levels[:-width], _WORD_MASK
        )
    n_shingles = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = HashLists(
        hashes[spans(padded_starts, n_shingles)], lengths_to_offsets(n_shingles)
    ).sort()
    is_first_occurrence = is_run_start(shingles.values)
    is_first_occurrence[shingles.offsets[:-1][n_shingles > 0]] = True
    return shingles.keep(is_first_occurrence)


def counter_indices(hashes: np.ndarray, n_counters: int) -> np.ndarray:
    """Map each word or shingle hash to a counter index. ``n_counters`` must be a power of two."""
    return (hashes >> np.uint64(65 - n_counters.bit_length())).view(np.int64)


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Return log2 of each count's excess over the median, or 0 if the excess is not statistically significant."""
    median = np.median(counts)
    excess = counts - median
    is_significant = excess > _SIGNIFICANT_DEVIATIONS * np.sqrt(median) + 1
    return np.minimum(np.log2(np.where(is_significant, excess, 1)), _MAX_LEVEL).astype(
        np.uint8
    )


def prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return prefix lengths such that sets meeting ``threshold`` share a prefix element under any global ordering."""
    return np.minimum(
        sizes,
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1,
    )


def extract_prefixes(
    sets: HashLists, lengths: np.ndarray, levels: np.ndarray, order: int
) -> HashLists:
    """Return the sort keys of each set's prefix under the global ordering with index ``order``.

    Every ordering sorts frequent shingles last and breaks ties with its own hash. Collision noise prevents the counters
    from distinguishing one occurrence of a shingle from a few, so ordering 0 also prefers shingles made of rare words.
    """
    tiebreakers = mix64(sets.values, order) >> np.uint64(64 - TIEBREAK_BITS)
    if order == 0:
        tiebreakers = (sets.values & _WORD_MASK) << np.uint64(
            TIEBREAK_BITS - _WORD_BITS
        ) | tiebreakers >> np.uint64(_WORD_BITS)
    sort_keys = (
        levels[counter_indices(sets.values, len(levels))].astype(np.uint64)
        << np.uint64(TIEBREAK_BITS)
        | tiebreakers
    )
    HashLists(sort_keys, sets.offsets).sort()
    return HashLists(
        sort_keys[spans(sets.offsets[:-1], lengths)], lengths_to_offsets(lengths)
    )
