"""Tree-structured conditional random field (CRF) with binary node labels.

Each edge has a potential for each of the four (parent, child) label pairs, log-linear in the child's features.
Sum-product inference is exact on trees and is vectorized here over each level of the whole forest.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 20


class Forest:
    """A set of trees defined by each node's ``parent`` and ``depth``. A root is its own parent."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray):
        self.parent = parent
        self.roots, *self.levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )

    def gather(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` over each node's subtree, including the node itself."""
        values = values.copy()
        for level in reversed(self.levels):
            combine.at(values, self.parent[level], values[level])
        return values

    def inherit(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value on the path from the root to each node."""
        values = values.copy()
        for level in self.levels:
            values[level] = np.maximum(values[level], values[self.parent[level]])
        return values


def edge_potentials(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute log potentials, indexed by (parent label, node label, node)."""
    return (
        (weights.astype(features.dtype) @ features.T)
        .astype(np.float64)
        .reshape(2, 2, -1)
    )


def sum_product(forest: Forest, potentials: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the edge marginals, indexed like ``potentials``, and the log partition function.

    Each root is conditioned on a virtual parent with label 1.
    """
    incoming_messages = np.zeros(potentials.shape[1:])
    upward_messages = np.zeros(potentials.shape[1:])
    for level in (*reversed(forest.levels), forest.roots):
        scores = potentials[:, :, level] + incoming_messages[:, level]
        upward_messages[:, level] = np.logaddexp(scores[:, 0], scores[:, 1])
        if level is not forest.roots:
            for label in (0, 1):
                np.add.at(
                    incoming_messages[label],
                    forest.parent[level],
                    upward_messages[label, level],
                )

    # The downward message to a child is the parent's belief divided by that child's upward message.
    marginals = np.exp(potentials + incoming_messages - upward_messages[:, None])
    marginals[0, :, forest.roots] = 0
    for level in forest.levels:
        marginals[:, :, level] *= marginals[:, :, forest.parent[level]].sum(axis=0)[
            :, None
        ]
    return marginals, upward_messages[1, forest.roots].sum()


def _minimize(objective: Callable, x: np.ndarray, max_iter: int) -> np.ndarray:
    """Minimize a strictly convex ``objective`` returning (loss, gradient), using L-BFGS with backtracking."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(x)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = direction * scale
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )

        while (trial := objective(x + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
            if np.abs(direction).max() < 1e-7:
                return x
        grad_diff = trial[1] - gradient
        if direction @ grad_diff < 1e-9:
            return x
        history.append((direction, grad_diff))
        x, (loss, gradient), scale = (
            x + direction,
            trial,
            direction @ grad_diff / (grad_diff @ grad_diff),
        )
    return x


def fit_weights(
    forest: Forest,
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    max_iter: int,
) -> np.ndarray:
    """Fit weights by minimizing the negative log-likelihood plus ``penalty`` / 2 times their squared L2 norm."""
    parent_labels = labels[forest.parent].astype(int)
    parent_labels[forest.roots] = 1
    observed = np.zeros((2, 2, len(labels)))
    observed[parent_labels, labels.astype(int), np.arange(len(labels))] = 1

    def objective(flat_weights: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = edge_potentials(features, flat_weights.reshape(4, -1))
        expected, log_partition = sum_product(forest, potentials)
        gradient = (expected - observed).reshape(4, -1).astype(
            features.dtype
        ) @ features
        loss = (
            log_partition
            - (observed * potentials).sum()
            + penalty / 2 * flat_weights @ flat_weights
        )
        return loss, gradient.ravel() + penalty * flat_weights

    return _minimize(objective, np.zeros(4 * features.shape[1]), max_iter).reshape(
        4, -1
    )
