"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags negative scores, based on how often tokens of the same kind appear in the content of
labelled pages. A linear scan then finds the contiguous span with the highest total score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brookmill.functions.names import field
from brookmill.llm.arrays import to_string_array, pieces, chunked_udf
from brookmill.llm.html_tokens import (
    HEADING_TAGS,
    INLINE_TAGS,
    PLAIN,
    TEXT,
    Token,
    tokenize,
)
from brookmill.llm.html_zones import find_content_landmark, assign_zones

# Penalty for a tag that never appears in content, relative to a score of 1 for a word that always does.
TAG_COST = 3.25

_MIN_WEIGHT = 0.001
_PRIOR_TOKENS = 20
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "p br blockquote pre ul ol li dl dt dd table thead tbody tr td th figure".split()
)
_NAMED_TAGS = _PROSE_TAGS | INLINE_TAGS | {TEXT, "div", "section"}
_WHITE_SPACE = re.compile(r"\s+")


class TokenKind(NamedTuple):
    """The features that determine a token's weight. There are fewer than a thousand combinations.

    ``zone`` is ``inside`` or ``outside`` the detected article, or ``unmarked``; see :func:`assign_zones`.
    ``linked`` is true for link text. Opening tags take it from the next text token, closing tags from the previous one.
    """

    zone: str
    name: str
    linked: bool


@dataclass(frozen=True)
class TokenWeights:
    """Token scoring model. ``counts`` maps each kind to its (content, total) counts of labelled words or tags."""

    counts: Mapping[TokenKind, tuple[int, int]]

    def of(self, kind: TokenKind) -> float:
        """Return the smoothed content probability for a word, or a penalty proportional to its complement for a tag."""
        content_count, total_count = self.counts.get(kind, (0, 0))
        prob = (content_count + _PRIOR_TOKENS * _prior_content_probability(kind)) / (
            total_count + _PRIOR_TOKENS
        )
        return (
            max(prob, _MIN_WEIGHT)
            if kind.name == TEXT
            else -TAG_COST * max(1 - prob, _MIN_WEIGHT)
        )


def train_weights(
    pages: DataFrame,
    html_column: str = "html",
    content_column: str | None = None,
    sample_size: int = 5000,
) -> TokenWeights:
    """Train token weights on about ``sample_size`` labelled pages, sampled by a hash of their HTML.

    ``content_column`` holds each page's ground-truth main text, one block per line; null means unlabelled. If it is
    omitted, labels are derived from pages that have a content landmark. Every token is also counted as ``unmarked``,
    which provides weights for pages without landmarks. Unseen kinds (e.g. with empty input) keep their prior weight.
    """
    ground_truth = field(content_column) if content_column else F.lit(None)
    labelled = pages.select(
        ground_truth.cast("string").alias("known"), field(html_column).alias("html")
    )
    labelled = labelled.dropna(subset=["known"]) if content_column else labelled
    sample = labelled.filter(
        F.pmod(F.xxhash64("html"), F.lit(max(labelled.count(), 1))) < sample_size
    )
    schema = "zone string, name string, linked boolean, content bigint, total bigint"
    counts = (
        sample.mapInArrow(_count_labels, schema)
        .groupBy(*TokenKind._fields)
        .sum("content", "total")
    )
    return TokenWeights({TokenKind(*row[:-2]): row[-2:] for row in counts.collect()})


def extract_main_text(weights: TokenWeights, page: Column) -> Column:
    """Extract the text blocks of each page's highest-scoring region, one per line in document order.

    HTML entities are decoded and whitespace is collapsed. Scripts, styles and elements marked as a menu, header,
    footer, sidebar, notice, advert, form or comment are dropped, even inside the region. Null pages and pages with no
    main text yield an empty string. Ties go to the first region. Pages are processed in full and independently, with
    no shuffle.
    """

    def extract_batch(pages: pa.Array) -> list[str]:
        return [
            extract_page(weights, markup or "")
            for markup in to_string_array(pages).to_pylist()
        ]

    return chunked_udf(extract_batch, "string")(page)


def extract_page(weights: TokenWeights, page: str) -> str:
    tokens = tokenize(page)
    sizes = _token_sizes(tokens)
    start, stop = find_max_subarray(
        [
            weights.of(kind) * size
            for kind, size in zip(_classify_tokens(tokens, sizes), sizes)
        ]
    )
    return "\n".join(text for text, _ in _iter_text_blocks(tokens, start, stop))


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the (start, stop) range of the first maximum-sum subarray, which is empty if no score is positive."""
    prefix_sums = np.cumsum([0.0, *scores])
    stop = int((prefix_sums - np.minimum.accumulate(prefix_sums)).argmax())
    return int(prefix_sums[: stop + 1].argmin()), stop


def _prior_content_probability(kind: TokenKind) -> float:
    if kind.zone != "unmarked":
        return float(kind.zone == "inside")
    if kind.linked:
        return 0.1
    return (
        0.9
        if kind.name == TEXT or kind.name in _PROSE_TAGS or kind.name in INLINE_TAGS
        else 0.2
    )


def _token_sizes(tokens: Sequence[Token]) -> list[int]:
    """Return the word count of each text token and 1 for each tag.

    Long words count as several, to handle languages written without spaces.
    """
    return [
        max(len(text.split()), len(text.strip()) // 12) if name == TEXT else 1
        for name, text, _ in tokens
    ]


def _classify_tokens(tokens: Sequence[Token], sizes: Sequence[int]) -> list[TokenKind]:
    link_flags = [
        element.in_link
        for (name, _, element), size in zip(tokens, sizes)
        if name == TEXT and size
    ]
    link_flags = [False, *link_flags, False]
    kinds = []
    texts_seen = 0
    for (name, _, element), size, zone in zip(
        tokens, sizes, assign_zones(tokens, sizes)
    ):
        texts_seen += name == TEXT and size > 0
        tag, is_opening_tag = name.removeprefix("/"), name[0] not in "/#"
        kind_name = (
            "furniture" if element.furniture else tag if tag in _NAMED_TAGS else "other"
        )
        kinds.append(
            TokenKind(zone, kind_name, link_flags[texts_seen + is_opening_tag])
        )
    return kinds


def _iter_text_blocks(
    tokens: Sequence[Token], start: int, stop: int
) -> Iterator[tuple[str, list[int]]]:
    """Yield the text and token indices of each non-empty block overlapping the range. Blocks are never truncated."""
    is_inline = [
        name == TEXT or name.removeprefix("/") in INLINE_TAGS for name, _, _ in tokens
    ]
    for is_block, group in groupby(range(len(tokens)), is_inline.__getitem__):
        indices = list(group)
        if is_block and start <= indices[-1] and indices[0] < stop:
            text = _WHITE_SPACE.sub(" ", "".join(tokens[i][1] for i in indices)).strip()
            if text:
                yield text, indices


def _count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts = Counter()
    total_counts = Counter()
    for chunk in pieces(batches):
        for ground_truth, page in zip(
            chunk["known"].to_pylist(), to_string_array(chunk["html"]).to_pylist()
        ):
            for kind, size, is_content in _label_tokens(page or "", ground_truth):
                for variant in {kind, kind._replace(zone="unmarked")}:
                    total_counts[variant] += size
                    content_counts[variant] += size * is_content
    if total_counts:
        yield pa.RecordBatch.from_pylist(
            [
                kind._asdict() | {"content": content_counts[kind], "total": count}
                for kind, count in total_counts.items()
            ]
        )


def _label_tokens(
    page: str, ground_truth: str | None
) -> list[tuple[TokenKind, int, bool]]:
    tokens = tokenize(page)
    sizes = _token_sizes(tokens)
    kinds = _classify_tokens(tokens, sizes)
    if ground_truth is None:
        labelled = [
            (kind, size, kind.zone == "inside") for kind, size in zip(kinds, sizes)
        ]
        return labelled if find_content_landmark(tokens, sizes) != PLAIN else []
    lines = set(ground_truth.splitlines())
    content_indices = [
        i
        for text, indices in _iter_text_blocks(tokens, 0, len(tokens))
        if text in lines
        for i in indices
    ]
    # The first block's opening tag and the last block's closing tag also count as content.
    region = (
        range(content_indices[0] - 1, content_indices[-1] + 2)
        if content_indices
        else range(0)
    )
    return [
        (kind, size, i in region) for i, (kind, size) in enumerate(zip(kinds, sizes))
    ]
