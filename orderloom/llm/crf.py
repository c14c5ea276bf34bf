"""A conditional random field (CRF) with inference by loopy belief propagation (sum-product).

Documents are batched into one graph with no edges between them, so each inference step takes only
a few array operations. See Sutton and McCallum, "Collective segmentation and labeling of
distant entities in information extraction", 2004.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from orderloom.llm.features import SparseMatrix

# The iteration count is fixed so that a document's labels never depend on the rest of its batch.
NUM_SWEEPS = 8
FORBIDDEN_LOG_POTENTIAL = -1e6


class Graph(NamedTuple):
    """Node `features`, a mask of `allowed` labels, and (source, target) `edges` per edge type."""

    features: SparseMatrix
    allowed: np.ndarray
    edges: tuple[np.ndarray, ...]


@dataclass(frozen=True)
class ConditionalRandomField:
    """Log potentials: `unary[feature, label]` and `pairwise[edge type, source label, target label]`."""

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's label probabilities and the expected label-pair counts per edge type."""
        scores = np.column_stack(
            [graph.features.times(weights) for weights in self.unary.T]
        )
        beliefs = scores = np.where(graph.allowed, scores, FORBIDDEN_LOG_POTENTIAL)
        potentials = np.exp(self.pairwise)
        # Incoming log messages at the source and target nodes, for each edge type.
        messages = [np.zeros((2, len(edges), scores.shape[1])) for edges in graph.edges]
        for _ in range(NUM_SWEEPS):
            new_beliefs = scores.copy()
            for edges, potential, incoming in zip(graph.edges, potentials, messages):
                source, target = _softmax(beliefs[edges.T] - incoming)
                incoming[:] = np.log(
                    [_matmul(target, potential.T), _matmul(source, potential)]
                )
                flat_indices = edges.T[:, :, None] * scores.shape[1] + np.arange(
                    scores.shape[1]
                )
                np.add.at(
                    new_beliefs.reshape(-1), flat_indices.ravel(), incoming.ravel()
                )
            beliefs = new_beliefs

        pair_counts = []
        for edges, potential, incoming in zip(graph.edges, potentials, messages):
            source, target = _softmax(beliefs[edges.T] - incoming)
            normalizer = (_matmul(source, potential) * target).sum(
                axis=1, keepdims=True
            )
            pair_counts.append(potential * _matmul(source.T, target / normalizer))
        return _softmax(beliefs), np.array(pair_counts)

    def fitted(
        self, graph: Graph, label_mask: np.ndarray, precision: float, steps: int
    ) -> ConditionalRandomField:
        """Fit a new CRF to partial labels by gradient ascent, with a Gaussian prior at these weights.

        `label_mask` marks the labels that each node may have. The gradient is the difference between
        the expected feature counts with and without that constraint.
        """
        features = graph.features
        num_features = len(self.unary)
        feature_counts = features.transposed_times(
            np.ones(features.height), num_features
        )[:, None]
        edge_counts = np.array([len(edges) for edges in graph.edges])[:, None, None]
        model = self
        for _ in range(steps):
            clamped_marginals = model.marginals(
                graph._replace(allowed=graph.allowed & label_mask)
            )
            node_residuals, pairwise_grad = (
                a - b for a, b in zip(clamped_marginals, model.marginals(graph))
            )
            unary_grad = np.column_stack(
                [features.transposed_times(r, num_features) for r in node_residuals.T]
            )
            unary_grad = unary_grad - precision * (model.unary - self.unary)
            pairwise_grad = pairwise_grad - precision * (model.pairwise - self.pairwise)
            model = ConditionalRandomField(
                model.unary + unary_grad / (precision + feature_counts / 4),
                model.pairwise + pairwise_grad / (precision + edge_counts / 4),
            )
        return model


def _matmul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Avoid `@`: it spawns threads for these narrow matrices, which is slow under CPU contention.
    return np.einsum("ij,jk->ik", a, b)


def _softmax(log_values: np.ndarray) -> np.ndarray:
    values = np.exp(log_values - log_values.max(axis=-1, keepdims=True))
    return values / values.sum(axis=-1, keepdims=True)
