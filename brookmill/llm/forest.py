"""A binary random forest classifier, trained on a bounded sample, with vectorized prediction."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Both child pointers of a leaf refer to the leaf itself, so all rows can take the same number of traversal steps.
_NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("below", "i4"),
        ("above", "i4"),
        ("share", "f8"),
    ]
)


@dataclass(frozen=True)
class RandomForest:
    nodes: np.ndarray
    roots: np.ndarray
    depth: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's class 1 probability: the positive rate of its leaf, averaged over all trees."""
        node_ids = np.tile(self.roots, (len(features), 1))
        rows = np.arange(len(features))[:, None]
        for _ in range(self.depth):
            node = self.nodes[node_ids]
            node_ids = np.where(
                features[rows, node["feature"]] <= node["threshold"],
                node["below"],
                node["above"],
            )
        return self.nodes["share"][node_ids].mean(axis=1)


def train_random_forest(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 48,
    max_depth: int = 14,
    seed: int = 0,
) -> RandomForest:
    """Train each tree on a bootstrap sample, choosing splits by Gini impurity over a random subset of features."""
    rng, nodes = np.random.default_rng(seed), []

    def build_tree(rows: np.ndarray, remaining_depth: int) -> int:
        node_id = len(nodes)
        positive_rate = labels[rows].mean()
        nodes.append((0, 0.0, node_id, node_id, positive_rate))
        nonconstant_features = np.flatnonzero(np.ptp(features[rows], axis=0))
        if remaining_depth and 0 < positive_rate < 1 and len(nonconstant_features):
            candidates = rng.permutation(nonconstant_features)[
                : math.isqrt(features.shape[1]) + 1
            ]
            _, threshold, feature = min(
                (*_find_best_split(features[rows, i], labels[rows]), i)
                for i in candidates
            )
            is_left = features[rows, feature] <= threshold
            nodes[node_id] = (
                feature,
                threshold,
                build_tree(rows[is_left], remaining_depth - 1),
                build_tree(rows[~is_left], remaining_depth - 1),
                positive_rate,
            )
        return node_id

    roots = [
        build_tree(rng.integers(len(labels), size=len(labels)), max_depth)
        for _ in range(num_trees)
    ]
    return RandomForest(np.array(nodes, _NODE_DTYPE), np.array(roots), max_depth)


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the minimum weighted Gini impurity and the threshold that achieves it."""
    order = np.argsort(values)
    values = values[order]
    positives = np.cumsum(labels[order])
    splits = np.flatnonzero(values[1:] > values[:-1])
    child_counts = (positives[splits], splits + 1), (
        positives[-1] - positives[splits],
        len(values) - splits - 1,
    )
    impurities = sum(
        num_positive * (1 - num_positive / size) for num_positive, size in child_counts
    )
    lower, upper = values[splits[impurities.argmin()] :][:2]
    return impurities.min(), min((lower + upper) / 2, np.nextafter(upper, lower))
