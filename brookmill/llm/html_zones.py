"""Locate a page's article from its landmarks and DOM structure. A token's weight depends on its zone."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import groupby

from brookmill.llm.html_tokens import ARTICLE, MAIN, PLAIN, TEXT, Element, Token

# Indices of consecutive text tokens whose blocks have the same tag path.
Run = list[int]


def assign_zones(tokens: Sequence[Token], sizes: Sequence[int]) -> list[str]:
    """Label each token as ``inside`` or ``outside`` the article, or ``unmarked`` if undetermined.

    ``sizes`` holds the word count of each text token. An ``<article>`` landmark is used as is; other pages are narrowed
    to the element enclosing their title and main paragraphs.
    """
    level = find_content_landmark(tokens, sizes)
    all_indices = range(len(tokens))
    article_range, lead_range = (
        level != ARTICLE and _find_article_ranges(tokens, sizes)
    ) or (all_indices, range(0))

    def get_zone(index: int) -> str:
        if tokens[index][2].landmark < level or index not in article_range:
            return "outside"
        return "inside" if level != PLAIN or index in lead_range else "unmarked"

    return list(map(get_zone, all_indices))


def find_content_landmark(tokens: Sequence[Token], sizes: Sequence[int]) -> int:
    """Return the most specific landmark containing the title or at least a third of the non-link words.

    This excludes teasers, which meet neither condition.
    """
    word_counts = Counter()
    for (name, _, element), size in zip(tokens, sizes):
        if name == TEXT and not element.in_link:
            word_counts[element.landmark] += size
    title_landmarks = {element.landmark for name, _, element in tokens if name == "h1"}
    for level, num_words in (
        (ARTICLE, word_counts[ARTICLE]),
        (MAIN, word_counts[ARTICLE] + word_counts[MAIN]),
    ):
        if num_words and (
            level in title_landmarks or 3 * num_words >= word_counts.total()
        ):
            return level
    return PLAIN


def _find_article_ranges(
    tokens: Sequence[Token], sizes: Sequence[int]
) -> tuple[range, range] | None:
    """Return the token ranges of the article and its lead, or None if no title precedes the main paragraphs.

    The article is the lowest common ancestor of the title and main paragraphs. The lead, which is treated as definite
    content, extends from the title to the end of the first run. It is empty if there are links between the two, as
    when the heading is a site name.
    """
    runs = _find_main_runs(tokens, sizes)
    preceding_tags = (
        {name: i for i, (name, _, _) in enumerate(tokens[: runs[0][0]])} if runs else {}
    )
    title_idx = preceding_tags.get("h1", preceding_tags.get("h2"))
    if title_idx is None or tokens[title_idx][2] in tokens[runs[0][0]][2].lineage():
        return None
    title_ancestors = set(tokens[title_idx][2].lineage())
    article = next(
        element
        for element in tokens[runs[-1][-1]][2].lineage()
        if element in title_ancestors
    )
    has_links_between = any(
        element.in_link for _, _, element in tokens[title_idx : runs[0][0]]
    )
    return _token_range(tokens, article), (
        range(0) if has_links_between else range(title_idx, runs[0][-1] + 1)
    )


def _find_main_runs(tokens: Sequence[Token], sizes: Sequence[int]) -> list[Run]:
    """Group runs of non-link text by tag and class path, and return the highest-scoring group.

    The score favours many words under few parent elements. This penalizes reader comments and teasers, which each have
    their own parent.
    """
    text_indices = (
        i for i, (name, _, _) in enumerate(tokens) if name == TEXT and sizes[i]
    )
    runs_by_style = defaultdict(list)
    for _, indices in groupby(text_indices, lambda i: tokens[i][2].nesting.shape):
        if run := [i for i in indices if not tokens[i][2].in_link]:
            runs_by_style[tokens[run[0]][2].nesting.style].append(run)

    def score_runs(runs: list[Run]) -> float:
        parents = {tokens[run[0]][2].nesting.holder for run in runs}
        return sum(sizes[i] for run in runs for i in run) / len(parents) ** 0.5

    return max(runs_by_style.values(), key=score_runs, default=[])


def _token_range(tokens: Sequence[Token], root: Element) -> range:
    subtree, indices = {root}, []
    for i, (_, _, element) in enumerate(tokens):
        if element in subtree or element.parent in subtree:
            subtree.add(element)
            indices.append(i)
    return range(indices[0], indices[-1] + 1) if indices else range(len(tokens))
