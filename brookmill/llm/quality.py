"""Text quality scoring based on which of two zstandard dictionaries compresses a text better.

One dictionary is trained on text labelled good and the other on text labelled bad. The difference between a text's two
compressed sizes, divided by their sum, is calibrated into the probability of a good label. The meaning of that
difference depends on text length and overall compressibility, so the logistic calibration includes both as features.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brookmill.functions.names import field
from brookmill.llm.arrays import chunked_udf
from brookmill.plans.stages import temporary_stages

COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 110 * 2**10

_SEGMENT_BYTES = 200
_MATCH_BYTES = 8
# With fewer texts there is too little to train on, so the raw text is used as the dictionary.
_MIN_TRAINING_TEXTS = 16
# Approximate overhead of a compressed frame. Added to lengths to bound the compression ratios of very short texts.
_FRAME_BYTES = 16
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 40


@dataclass(frozen=True)
class Calibration:
    """Logistic regression on degree-2 polynomial features, with inputs clipped to the training range ``bounds``."""

    bounds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit by L2-penalised maximum likelihood using Newton's method with step halving. With no rows, predict 0.5."""
        observed = features if len(features) else np.zeros((1, features.shape[1]))
        mean = _polynomial_terms(observed).mean(axis=0)
        std = np.maximum(_polynomial_terms(observed).std(axis=0), 1e-4)
        mean[0], std[0] = 0, 1
        design, weights = (_polynomial_terms(features) - mean) / std, np.zeros(
            len(mean)
        )

        def loss(coefs: np.ndarray) -> float:
            return (
                np.logaddexp(0, (1 - 2 * labels) * (design @ coefs)).sum()
                + _RIDGE_PENALTY / 2 * coefs @ coefs
            )

        for _ in range(_NEWTON_STEPS):
            probs = _logistic(design @ weights)
            hessian = design.T * (
                probs * (1 - probs)
            ) @ design + _RIDGE_PENALTY * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, design.T @ (probs - labels) + _RIDGE_PENALTY * weights
            )
            weights = min(
                (weights - step / 2**halvings for halvings in range(8)), key=loss
            )
        weights = weights / std
        weights[0] -= weights @ mean
        return cls(np.array([observed.min(axis=0), observed.max(axis=0)]), weights)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return _logistic(
            (_polynomial_terms(np.clip(features, *self.bounds)) * self.weights).sum(
                axis=1
            )
        )


@dataclass(frozen=True)
class QualityModel:
    good_dictionary: bytes
    bad_dictionary: bytes
    calibration: Calibration

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(
            _compression_features((self.good_dictionary, self.bad_dictionary), texts)
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_labels: int = 16_000,
    max_training_bytes: int = 6 * 2**20,
) -> QualityModel:
    """Train a quality model on documents labelled 1 (good) or 0 (bad), ignoring null and other labels.

    At most ``max_labels`` labels are sampled by id hash. Half of the distinct texts train the dictionaries, up to
    ``max_training_bytes`` of whole texts per class, and the other half is held out for calibration. With no labels
    every text scores 0.5, and with only one class all scores are biased towards that class.
    """
    label_df = labels.select(
        field(id_column).alias("id"), field(label_column).cast("int").alias("label")
    )
    sampled_labels = (
        label_df.filter("label IN (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_labels)
    )
    texts = documents.select(
        field(id_column).alias("id"),
        F.coalesce(field(text_column), F.lit("")).alias("text"),
    )
    with temporary_stages() as store:
        sample = texts.join(F.broadcast(sampled_labels), "id").selectExpr(
            "label", "text", "xxhash64(text) AS lot"
        )
        sample = store(sample, "labelled")
        dictionaries = _train_dictionaries(
            sample.filter("lot % 2 = 0"), max_training_bytes
        )
        features_udf = chunked_udf(
            lambda chunk: _compression_features(dictionaries, chunk).tolist(),
            "array<double>",
        )
        holdout = sorted(
            sample.filter("lot % 2 != 0")
            .select(features_udf(F.col("text")), "label")
            .collect()
        )
    features = np.array([row[0] for row in holdout]).reshape(-1, 3)
    targets = np.array([row[1] for row in holdout])
    return QualityModel(*dictionaries, Calibration.fit(features, targets))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Return the probability that the full text is good. Scores are deterministic, and null is scored as empty text."""
    return chunked_udf(model.scores, "double")(text)


def _train_dictionaries(sample: DataFrame, max_bytes: int) -> tuple[bytes, bytes]:
    sizes = (
        sample.selectExpr("label", "lot", "octet_length(text) AS size")
        .filter(F.col("size") <= max_bytes)
        .distinct()
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("label").orderBy("lot"))
    in_budget = sizes.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= max_bytes
    )
    rows = sample.join(
        F.broadcast(in_budget), ["label", "lot"], "left_semi"
    ).selectExpr("lot", "label", "binary(text)")
    rows = sorted(rows.distinct().collect())
    return tuple(
        _train_dictionary(
            [bytes(text) for _, label, text in rows if label == target and text]
        )
        for target in (1, 0)
    )


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    content = b"".join(texts)
    if len(content) <= DICTIONARY_BYTES or len(texts) < _MIN_TRAINING_TEXTS:
        return content[-DICTIONARY_BYTES:]
    options = {
        "k": _SEGMENT_BYTES,
        "d": _MATCH_BYTES,
        "level": COMPRESSION_LEVEL,
        "split_point": 1.0,
    }
    return zstandard.train_dictionary(DICTIONARY_BYTES, texts, **options).as_bytes()


def _compression_features(dictionaries: Sequence[bytes], texts: pa.Array) -> np.ndarray:
    """Compute each text's normalised compressed-size difference, compression ratio and inverse square-root length."""
    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    make_compressor = functools.partial(
        zstandard.ZstdCompressor,
        COMPRESSION_LEVEL,
        write_content_size=False,
        write_dict_id=False,
    )
    compressors = [
        make_compressor(zstandard.ZstdCompressionDict(dictionary))
        for dictionary in dictionaries
    ]
    good, bad = (
        np.array([len(compressor.compress(content)) for content in contents])
        for compressor in compressors
    )
    lengths = np.array([len(content) for content in contents]) + _FRAME_BYTES
    return np.column_stack(
        [(bad - good) / (bad + good), np.minimum(good, bad) / lengths, lengths**-0.5]
    )


def _polynomial_terms(features: np.ndarray) -> np.ndarray:
    factors = np.column_stack([np.ones(len(features)), features])
    i, j = np.triu_indices(factors.shape[1])
    return factors[:, i] * factors[:, j]


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
