"""Regex detection of candidate credentials and feature extraction for the secret classifier."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Container, Iterator
from itertools import pairwise
from typing import NamedTuple

CONTEXT_CHARACTERS = 60

_SECRET_KEY_PATTERN = r"(?i:secret|token|passw(?:or)?d|passphrase|pwd|credential|api.?key|access.?key|private.?key|auth.?key)"
# Patterns by candidate kind, most specific first, based on the providers' published formats. Each has a single capture
# group for the secret value. The patterns behave identically in Python and RE2.
PATTERNS = {
    "private_key": (
        r"(-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----"
        r"(?:(?:[^-]|-[^-])*-----END [A-Z ]*-----|(?:\s+[A-Za-z0-9+/=]{16,})*))"
    ),
    "aws_access_key": r"\b((?:AKIA|ASIA)[A-Z0-9]{16})\b",
    "github_token": r"\b(gh[pousr]_[A-Za-z0-9]{30,}|github_pat_\w{22,})",
    "slack_token": r"\b(xox[abeprs]-[A-Za-z0-9-]{10,})",
    "google_api_key": r"\b(AIza[\w-]{35})",
    "service_key": r"\b([sr]k[-_][\w-]{20,})",
    "web_token": r"\b(eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})",
    "url_password": r"://[^\s:/@]+:([^\s/@]{3,})@",
    "authorization": r"\b(?i:bearer|basic) +([\w.~+/-]{16,}=*)",
    "assignment": _SECRET_KEY_PATTERN
    + r"""[\w-]{0,30}["']? *(?::=|=>|[:=]) *["']?([^\s"',;]{6,})""",
    "random_string": r"(?:^|[^\w+/-])([\w+/-]{24,}=*)",
}
# Prefilter for any text that may contain a candidate. Random strings must contain a digit, to exclude long words.
ANY_CANDIDATE = "|".join(
    [*list(PATTERNS.values())[:-1], r"\d[\w+/-]{11}|[\w+/-]{12}\d"]
)

# Keywords in a candidate's context or file path that indicate a credential, a benign identifier or an example.
SECRET_WORDS = "secret token password passwd passphrase pwd key apikey credential auth authorization bearer".split()
IDENTIFIER_WORDS = "sha md hash checksum digest commit revision id uuid etag integrity public fingerprint".split()
EXAMPLE_WORDS = "example examples sample dummy fake placeholder test tests fixtures docs readme".split()
SETTINGS_WORDS = (
    "env config conf settings credentials secrets properties yml yaml ini pem".split()
)
GENERATED_WORDS = "lock sum min map svg vendor dist".split()

_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()
}
_CHARACTER_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_CHARACTER_TO_CLASS = {
    character: class_id
    for class_id, members in enumerate(_CHARACTER_CLASSES)
    for character in members
}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DICTIONARY_WORD_LENGTHS = range(12, 3, -1)


class Candidate(NamedTuple):
    kind: str
    start: int
    stop: int


class Finding(NamedTuple):
    """A candidate with its same-line context and file path, for manual review or classification."""

    kind: str
    value: str
    before: str
    after: str
    path: str


def find_candidates(text: str) -> list[Candidate]:
    """Return all candidates sorted by start offset, resolving overlaps in favour of the most specific kind."""
    candidates = []
    matched_mask = bytearray(len(text))
    for kind, pattern in _COMPILED_PATTERNS.items():
        for match in pattern.finditer(text):
            start, stop = match.span(1)
            if matched_mask.find(1, start, stop) < 0 and (
                kind != "random_string" or re.search(r"\d", match[1])
            ):
                matched_mask[start:stop] = b"\1" * (stop - start)
                candidates.append(Candidate(kind, start, stop))
    return sorted(candidates, key=lambda candidate: candidate.start)


def build_finding(text: str, candidate: Candidate, path: str | None) -> Finding:
    kind, start, stop = candidate
    before = text[max(0, start - CONTEXT_CHARACTERS) : start].rpartition("\n")[2]
    after = text[stop : stop + CONTEXT_CHARACTERS].partition("\n")[0]
    return Finding(kind, text[start:stop], before, after, path or "")


def extract_features(finding: Finding, dictionary: Container[str]) -> list[float]:
    """Compute features from kind, length, character statistics, dictionary coverage, context keywords and path."""
    value = finding.value
    length = max(len(finding.value), 1)
    counts = Counter(value)
    char_classes = [
        _CHARACTER_TO_CLASS.get(character, len(_CHARACTER_CLASSES))
        for character in value
    ]
    code_point_deltas = [ord(second) - ord(first) for first, second in pairwise(value)]
    entropy = -sum(
        count / length * math.log2(count / length) for count in counts.values()
    )
    matched_words = list(_find_dictionary_words(value.lower(), dictionary))
    words_before, words_after, path_words = (
        _split_words(part) for part in (finding.before, finding.after, finding.path)
    )
    return [
        *(
            finding.kind == kind
            for kind in ("private_key", "url_password", "assignment", "random_string")
        ),
        length,
        entropy,
        max(counts.values(), default=0) / length,
        *(
            char_classes.count(class_id) / length
            for class_id in range(len(_CHARACTER_CLASSES) + 1)
        ),
        counts.keys() <= set(string.hexdigits),
        not counts.keys().isdisjoint("()[]{}<>"),
        sum(first != second for first, second in pairwise(char_classes)) / length,
        code_point_deltas.count(0) / length,
        code_point_deltas.count(1) / length,
        sum(map(len, matched_words)) / length,
        max(map(len, matched_words), default=0),
        any(word in value.lower() for word in EXAMPLE_WORDS),
        *(
            _keyword_proximity(words_before[::-1], keywords)
            for keywords in (SECRET_WORDS, IDENTIFIER_WORDS, EXAMPLE_WORDS)
        ),
        _keyword_proximity(words_after, EXAMPLE_WORDS),
        *(
            _keyword_proximity(path_words, keywords) > 0
            for keywords in (EXAMPLE_WORDS, SETTINGS_WORDS, GENERATED_WORDS)
        ),
    ]


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _keyword_proximity(words: list[str], keywords: Container[str]) -> float:
    """Return the reciprocal rank (1, 1/2, ...) of the first keyword in ``words``, or 0 if there is none."""
    return next(
        (1 / rank for rank, word in enumerate(words, 1) if word in keywords), 0.0
    )


def _find_dictionary_words(text: str, dictionary: Container[str]) -> Iterator[str]:
    """Yield dictionary words by greedy left-to-right longest match, and an empty string per unmatched character."""
    position = 0
    while position < len(text):
        substrings = (
            text[position : position + length] for length in _DICTIONARY_WORD_LENGTHS
        )
        word = next(
            (substring for substring in substrings if substring in dictionary), ""
        )
        yield word
        position += len(word) or 1
