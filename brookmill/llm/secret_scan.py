"""Credential detection and redaction: regexes find candidates, and a random forest filters out false positives."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.functions.names import field
from brookmill.llm.arrays import to_string_array, chunked_udf, with_struct_fields
from brookmill.llm.forest import RandomForest, train_random_forest
from brookmill.llm.secret_candidates import (
    ANY_CANDIDATE,
    Finding,
    extract_features,
    find_candidates,
    build_finding,
)
from brookmill.llm.secret_examples import generate_synthetic_findings

_FINDING_SCHEMA = (
    "struct<kind: string, value: string, before: string, after: string, path: string>"
)
_SCAN_SCHEMA = "n_candidates int, secrets array<struct<kind: string, start: int, stop: int, score: double>>, redacted string"


@dataclass(frozen=True)
class SecretClassifier:
    forest: RandomForest
    dictionary: frozenset[str]

    @classmethod
    def fit(
        cls, examples: Iterable[tuple[Finding, bool]], dictionary: Collection[str]
    ) -> SecretClassifier:
        examples, dictionary = list(examples), frozenset(dictionary)
        labels = np.array([is_secret for _, is_secret in examples], int)
        if len(set(labels)) < 2:
            raise ValueError("training needs both real secrets and false positives")
        features = np.array(
            [extract_features(finding, dictionary) for finding, _ in examples], float
        )
        return cls(train_random_forest(features, labels), dictionary)

    def scores(self, findings: Sequence[Finding]) -> list[float]:
        """Return the predicted probability that each finding is a real secret."""
        features = np.array(
            [extract_features(finding, self.dictionary) for finding in findings], float
        )
        return self.forest.predict(features).tolist() if findings else []


def train_default_classifier(dictionary: Collection[str]) -> SecretClassifier:
    """Train a classifier on the output of :func:`brookmill.llm.secret_examples.generate_synthetic_findings`."""
    return SecretClassifier.fit(generate_synthetic_findings(dictionary), dictionary)


def train_classifier(
    findings: DataFrame,
    dictionary: Collection[str],
    label_column: str = "is_secret",
    max_findings: int = 20_000,
) -> SecretClassifier:
    """Train a classifier on :func:`list_candidates` rows with a boolean label, ignoring null labels.

    Samples at most ``max_findings`` distinct rows by hash. ``dictionary`` must contain lowercase words.
    """
    columns = [F.coalesce(name, F.lit("")).alias(name) for name in Finding._fields]
    labelled = (
        findings.select(*columns, field(label_column).cast("boolean").alias("label"))
        .dropna()
        .distinct()
    )
    sample = (
        labelled.orderBy(F.xxhash64(*labelled.columns)).limit(max_findings).collect()
    )
    return SecretClassifier.fit(
        ((Finding(*row[:-1]), row.label) for row in sample), dictionary
    )


def list_candidates(
    documents: DataFrame, text_column: str = "text", path_column: str | None = None
) -> DataFrame:
    """Return ``kind, value, before, after, path`` per candidate for labelling. Rows contain secrets in plaintext."""

    def extract_findings(paths: pa.Array, texts: pa.Array) -> list[list[dict]]:
        return [
            (
                [
                    build_finding(text, candidate, path)._asdict()
                    for candidate in find_candidates(text)
                ]
                if text
                else []
            )
            for text, path in zip(_prefilter_texts(texts), paths.to_pylist())
        ]

    path = field(path_column) if path_column else F.lit("")
    return documents.select(
        chunked_udf(extract_findings, f"array<{_FINDING_SCHEMA}>")(
            path, field(text_column)
        ).alias("found")
    ).select(F.inline("found"))


def scan_secrets(
    documents: DataFrame,
    classifier: SecretClassifier,
    text_column: str = "text",
    path_column: str | None = None,
    threshold: float = 0.5,
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Add ``n_candidates``, the ``secrets`` that score at least ``threshold``, and the ``redacted`` text.

    Each secret is a ``kind, start, stop, score`` struct with zero-based code point offsets; its value is omitted.
    Texts are scanned in full and rows are processed independently, with no shuffle. Null and empty texts have no
    candidates and are unchanged, and a null path is treated as unknown. Existing columns with the output names are
    overwritten.
    """

    def scan_text(text: str, path: str | None) -> dict:
        candidates = find_candidates(text)
        scores = classifier.scores(
            [build_finding(text, candidate, path) for candidate in candidates]
        )
        secrets = [
            candidate._asdict() | {"score": score}
            for candidate, score in zip(candidates, scores)
            if score >= threshold
        ]
        retained_spans = zip(
            [0, *(secret["stop"] for secret in secrets)],
            [*(secret["start"] for secret in secrets), None],
        )
        redacted = (
            replacement.join(text[start:stop] for start, stop in retained_spans)
            if secrets
            else None
        )
        return {
            "n_candidates": len(candidates),
            "secrets": secrets,
            "redacted": redacted,
        }

    def scan_batch(paths: pa.Array, texts: pa.Array) -> list[dict]:
        empty_result = {"n_candidates": 0, "secrets": [], "redacted": None}
        return [
            scan_text(text, path) if text else empty_result
            for text, path in zip(_prefilter_texts(texts), paths.to_pylist())
        ]

    text = field(text_column)
    path = field(path_column) if path_column else F.lit("")
    # The Python UDF only returns modified texts; other rows fall back to the input column.
    return with_struct_fields(
        documents,
        chunked_udf(scan_batch, _SCAN_SCHEMA)(path, text),
        fallbacks={"redacted": text},
    )


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts that match a linear-time RE2 prefilter, with None in place of the rest."""
    # Arrow 23 corrupts sliced string arrays when if_else mixes them with nulls, so apply it to row indices instead.
    matching_indices = pc.if_else(
        pc.match_substring_regex(texts, ANY_CANDIDATE), np.arange(len(texts)), None
    )
    return to_string_array(texts.take(matching_indices)).to_pylist()
