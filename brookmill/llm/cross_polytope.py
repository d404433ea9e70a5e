"""Cross-polytope LSH (Andoni et al., 2015): randomly rotate a unit vector and hash it to the nearest signed axis."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from brookmill.llm.arrays import spans
from brookmill.llm.vectors import normalize_rows

_ROTATION_STEPS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n).

    The column length must be a power of two.
    """
    size, stride = len(columns), 1
    result = np.ascontiguousarray(columns * size**-0.5)
    while stride < size:
        pairs = result.reshape(size // (2 * stride), 2, -1)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        stride *= 2
    return result


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH family with ``2 ** bits`` buckets per table, for vectors about ``radius`` away from ``centre``."""

    centre: np.ndarray
    radius: float
    bits: int
    seed: int = 0

    def to_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Map rows to unit column vectors by inverse stereographic projection, zero-padded to a power of two.

        Unlike L2 normalization, this separates vectors with the same direction but different magnitudes, so angles
        reflect Euclidean distances. Angles between vectors at ``radius`` are preserved.
        """
        centred = np.clip((vectors - self.centre) / self.radius, -1e100, 1e100)
        projected = normalize_rows(
            np.column_stack([2 * centred, np.square(centred).sum(axis=1) - 1])
        )
        columns = np.zeros(
            (1 << len(self.centre).bit_length(), len(vectors)), np.float32
        )
        columns[: projected.shape[1]] = projected.T
        return columns

    def buckets(self, unit_vectors: np.ndarray, table_id: int) -> np.ndarray:
        """Return the bucket ID of each column of ``unit_vectors`` in the given hash table."""
        buckets = np.zeros(unit_vectors.shape[1], np.int64)
        for scores in self._nearness_to_axes(unit_vectors, table_id):
            buckets = buckets * scores.shape[1] + scores.argmax(axis=1)
        return buckets

    def probes(
        self, unit_vectors: np.ndarray, table_id: int, num_probes: int
    ) -> np.ndarray:
        """Return the ``num_probes`` buckets most likely to hold each column's neighbours, its own bucket first.

        The cost of an axis is the squared gap between its inner product and that of the nearest axis. The cost of a
        bucket is the sum of its axis costs across rotations.
        """
        buckets = np.zeros((unit_vectors.shape[1], 1), np.int64)
        costs = np.zeros((unit_vectors.shape[1], 1), np.float32)
        for scores in self._nearness_to_axes(unit_vectors, table_id):
            axes = np.argsort(-scores, axis=1, kind="stable")
            axis_costs = np.square(
                scores.max(axis=1, keepdims=True)
                - np.take_along_axis(scores, axes, axis=1)
            )
            # Prune candidates: for the i-th bucket and j-th axis, at least i * j pairs have an equal or lower cost.
            axis_counts = np.minimum(
                num_probes // np.arange(1, costs.shape[1] + 1), axis_costs.shape[1]
            )
            bucket_idx = np.repeat(np.arange(len(axis_counts)), axis_counts)
            axis_idx = spans(np.zeros_like(axis_counts), axis_counts)
            costs = costs[:, bucket_idx] + axis_costs[:, axis_idx]
            buckets = buckets[:, bucket_idx] * axes.shape[1] + axes[:, axis_idx]
            best_idx = np.argsort(costs, axis=1, kind="stable")[:, :num_probes]
            costs = np.take_along_axis(costs, best_idx, axis=1)
            buckets = np.take_along_axis(buckets, best_idx, axis=1)
        return buckets

    def _nearness_to_axes(
        self, unit_vectors: np.ndarray, table_id: int
    ) -> list[np.ndarray]:
        """Return each vector's inner product with every signed axis, per rotation.

        The last rotation may use fewer axes.
        """
        rng = np.random.default_rng([self.seed, table_id])
        bits_per_rotation = len(unit_vectors).bit_length()
        result = []
        for bits_used in range(0, self.bits, bits_per_rotation):
            rotated = unit_vectors
            for signs in rng.choice(
                np.float32([-1, 1]), (_ROTATION_STEPS, len(unit_vectors), 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            axes = rotated[: 2 ** (min(self.bits - bits_used, bits_per_rotation) - 1)]
            result.append(np.concatenate([axes, -axes]).T)
        return result
