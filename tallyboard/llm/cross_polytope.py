"""Cross-polytope LSH (Andoni et al., 2015): randomly rotate a vector and hash it to the nearest signed axis."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

# Maximum rotated coordinates per hash, which makes its behavior independent of the input dimension.
DEFAULT_AXES = 64
_MIN_AXES = 8
# Target about one false-positive collision per vector in this many tables. A collision costs far more than a table.
_SPARSITY = 32
_CALIBRATION_PAIRS, _CALIBRATION_TABLES = 1000, 8
_MAX_VALUES_PER_CHUNK = 2**18


def apply_hadamard_transform(values: np.ndarray) -> None:
    """Apply the unnormalized fast Walsh-Hadamard transform in place along the first axis."""
    stride = 1
    while stride < len(values):
        halves = values.reshape(len(values) // (2 * stride), 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
        stride *= 2


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding overflow. Rows must be non-zero."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multi-probe cross-polytope LSH with ``tables`` independent hash tables.

    Each hash code combines ``hashes`` vertices of a cross-polytope with ``axes`` axes. In each table, a vector is
    indexed under its ``probes`` best codes: its own code and the nearest alternatives.
    """

    tables: int
    hashes: int
    axes: int
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls, num_rows: int, threshold: float, recall: float, probes: int, seed: int
    ) -> CrossPolytopeHash:
        """Choose a code length that separates ``num_rows`` unrelated vectors and enough tables to reach ``recall``.

        The per-table collision rate is estimated from simulated pairs with cosine similarity exactly ``threshold``.
        It depends only on the angle, so it holds for any dataset, and more similar pairs have higher recall.
        """
        bits = math.log2(_SPARSITY * probes**2 * max(num_rows, 1))
        hashes = math.ceil(bits / math.log2(2 * DEFAULT_AXES))
        axes = max(math.ceil(2 ** (bits / hashes) / 2), _MIN_AXES, probes)
        hasher = cls(_CALIBRATION_TABLES, hashes, axes, probes, seed)

        left, orthogonal = map(
            unit_rows,
            np.random.default_rng(seed).normal(
                size=(2, _CALIBRATION_PAIRS, DEFAULT_AXES)
            ),
        )
        orthogonal = unit_rows(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        collision_rate = (
            (hasher.codes(left)[..., None] == hasher.codes(right)[..., None, :])
            .any(axis=(2, 3))
            .mean()
        )
        tables = math.log1p(-recall) / math.log1p(-np.clip(collision_rate, 1e-3, 0.99))
        return replace(hasher, tables=math.ceil(tables))

    def _rotated(self, vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
        """Approximate a random rotation in O(d log d) with three rounds of sign flips and Hadamard transforms."""
        values = np.zeros((*signs.shape[1:], len(vectors)), np.float32)
        values[: vectors.shape[1]] = unit_rows(vectors).T[:, None, :]
        for round_signs in signs:
            values *= round_signs[..., None]
            apply_hadamard_transform(values)
        slices = values.T.reshape(len(vectors), -1, DEFAULT_AXES)[
            :, : self.tables * self.hashes, : self.axes
        ]
        return slices.reshape(len(vectors), self.tables, self.hashes, self.axes)

    def _best_codes(self, rotated: np.ndarray) -> np.ndarray:
        top_axes = np.argsort(-np.abs(rotated), axis=-1)[..., : self.probes]
        top_values = np.take_along_axis(rotated, top_axes, axis=-1)
        vertices = 2 * top_axes + (top_values < 0)
        probe_costs = (np.abs(top_values[..., :1]) - np.abs(top_values)) ** 2

        shape = (*rotated.shape[:2], -1)
        codes = np.arange(self.tables)[:, None]
        costs = np.zeros(1, np.float32)
        for hash_idx in range(self.hashes):
            codes = (
                codes[..., None] * 2 * self.axes + vertices[:, :, hash_idx, None, :]
            ).reshape(shape)
            costs = (costs[..., None] + probe_costs[:, :, hash_idx, None, :]).reshape(
                shape
            )
            best = np.argsort(costs, axis=-1)[..., : self.probes]
            codes = np.take_along_axis(codes, best, axis=-1)
            costs = np.take_along_axis(costs, best, axis=-1)
        return codes

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return integer hash codes of shape (vectors, tables, probes). Codes never collide across tables."""
        padded_dim = max(DEFAULT_AXES, 1 << (vectors.shape[1] - 1).bit_length())
        num_rotations = math.ceil(self.tables * self.hashes * DEFAULT_AXES / padded_dim)
        signs = np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (3, padded_dim, num_rotations)
        )
        chunk_size = max(1, _MAX_VALUES_PER_CHUNK // (padded_dim * num_rotations))
        chunks = (
            vectors[start : start + chunk_size]
            for start in range(0, len(vectors), chunk_size)
        )
        return np.concatenate(
            [self._best_codes(self._rotated(chunk, signs)) for chunk in chunks]
        )
