"""Learned partitioning of a vector space (Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions", 2020).

The nearest-neighbour graph of a sample is split into balanced partitions that cut as few edges as possible. A small
classifier is then trained to predict the partitions of each point's neighbours, which generalises the partitioning from
the sample to the whole space.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_MAX_IMBALANCE = 0.05
_REFINEMENT_ITERATIONS = 12
_TRAINING_STEPS = 400
_BATCH_SIZE = 512
_LEARNING_RATE = 0.05


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. A query's norm does not affect how rows rank by inner product with it."""
    eps = np.finfo(np.float64).tiny
    scaled = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True, initial=0), eps
    )
    return (
        scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), eps)
    ).astype(np.float32)


def _bisect_recursively(points: np.ndarray, num_parts: int) -> np.ndarray:
    """Build an initial balanced partitioning by recursively splitting along the first principal component."""
    labels = np.zeros(len(points), np.int64)
    if num_parts > 1:
        centred = points - points.mean(axis=0)
        axis = centred[np.abs(centred).sum(axis=1).argmax()]
        for _ in range(8):
            axis = centred.T @ (centred @ axis)
            axis /= max(np.linalg.norm(axis), 1e-30)
        left, right = np.split(
            np.argsort(centred @ axis, kind="stable"),
            [len(points) * (num_parts // 2) // num_parts],
        )
        labels[left] = _bisect_recursively(points[left], num_parts // 2)
        labels[right] = num_parts // 2 + _bisect_recursively(
            points[right], num_parts - num_parts // 2
        )
    return labels


def _assign_within_capacity(votes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each node to its top-voted partition with spare capacity. If oversubscribed, the highest votes win."""
    labels = np.full(len(votes), -1)
    remaining = np.full(votes.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        preferred = np.where(remaining > 0, votes[unassigned], -1).argmax(axis=1)
        order = np.lexsort((-votes[unassigned, preferred], preferred))
        unassigned = unassigned[order]
        preferred = preferred[order]
        accepted = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < remaining[preferred]
        )
        labels[unassigned[accepted]] = preferred[accepted]
        remaining -= np.bincount(preferred[accepted], minlength=len(remaining))
    return labels


def _count_neighbours_per_part(
    edges: np.ndarray, labels: np.ndarray, num_parts: int
) -> np.ndarray:
    """Count each node's neighbours per partition, treating edges as undirected and including the node itself."""
    counts = np.zeros((len(labels), num_parts), np.float32)
    counts[np.arange(len(labels)), labels] = 1
    for src, dst in (edges.T, edges.T[::-1]):
        np.add.at(counts, (src, labels[dst]), 1)
    return counts


def partition_graph(
    points: np.ndarray, edges: np.ndarray, num_parts: int
) -> np.ndarray:
    """Assign each point to a partition using balanced label propagation.

    No partition exceeds the average size by more than 5%, rounded up.
    """
    labels = _bisect_recursively(points, num_parts)
    votes = 0
    capacity = math.ceil((1 + _MAX_IMBALANCE) * len(points) / num_parts)
    for _ in range(_REFINEMENT_ITERATIONS):
        # Decay earlier votes instead of resetting them, so that neighbours do not oscillate between partitions.
        votes = votes / 2 + _count_neighbours_per_part(edges, labels, num_parts)
        labels = _assign_within_capacity(votes, capacity)
    return labels


class Router(NamedTuple):
    """A softmax classifier that predicts, from a vector's direction, which cells contain its neighbours."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, edges: np.ndarray, num_cells: int) -> Router:
        """Partition the graph given by `edges` (row index pairs into `vectors`) and train the classifier with Adam."""
        if num_cells == 1:
            return cls(
                np.zeros((vectors.shape[1], 1), np.float32), np.zeros(1, np.float32)
            )
        points = l2_normalize(vectors)
        targets = _count_neighbours_per_part(
            edges, partition_graph(points, edges, num_cells), num_cells
        )
        # Squaring sharpens the targets, favouring cells with several neighbours over the many with only one.
        targets **= 2
        targets /= targets.sum(axis=1, keepdims=True)
        mean = points.mean(axis=0)
        std = max(float((points - mean).std()), 1e-6)
        inputs = np.hstack(
            [(points - mean) / std, np.ones((len(points), 1), np.float32)]
        )

        weights, first_moment, second_moment = np.zeros(
            (3, inputs.shape[1], num_cells), np.float32
        )
        rng = np.random.default_rng(0)
        for step in range(1, _TRAINING_STEPS + 1):
            batch = rng.integers(len(inputs), size=_BATCH_SIZE)
            logits = inputs[batch] @ weights
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            gradient = inputs[batch].T @ (
                exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            step_size = (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return cls(weights[:-1] / std, weights[-1] - mean @ weights[:-1] / std)

    @property
    def dimension(self) -> int:
        return self.weights.shape[0]

    @property
    def cells(self) -> int:
        return self.weights.shape[1]

    def route(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top `num_probes` cells for each vector, in descending order of probability."""
        logits = l2_normalize(vectors) @ self.weights + self.bias
        ranked_cells = (
            logits.argmax(axis=1)[:, None]
            if num_probes == 1
            else np.argsort(-logits, axis=1, kind="stable")
        )
        return ranked_cells[:, :num_probes].astype(np.int32)
