"""A conditional random field (CRF) on a graph with cycles, vectorized across documents."""

from dataclasses import dataclass, replace

import numpy as np

_MAX_SWEEPS, _SETTLED, _DAMPING = 50, 1e-3, 0.1


@dataclass(frozen=True)
class Graph:
    """A graph with node features and typed edges.

    ``features`` and ``values`` have a row per feature slot and a column per node. ``allowed`` has a
    row per label. ``edges`` has three rows: first node, second node and edge type.
    """

    features: np.ndarray
    values: np.ndarray
    allowed: np.ndarray
    edges: np.ndarray


@dataclass(frozen=True)
class Potentials:
    """Log-potentials: ``unary[label, feature]`` and ``pairwise[label, label, edge type]``."""

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Compute the ``[label, node]`` and ``[label, label, edge]`` marginals.

        Uses loopy belief propagation (sum-product). An edge is updated only while the belief at one
        of its endpoints has not converged, so each document's result is independent of the other
        documents in the graph.
        """
        beliefs = np.where(graph.allowed, 0.0, -np.inf)
        for features, values in zip(graph.features, graph.values, strict=True):
            beliefs += self.unary.take(features, axis=1) * values
        endpoints = graph.edges[:2]
        edge_types = graph.edges[2]
        # ``messages[0]`` goes to an edge's first node, ``messages[1]`` to its second.
        messages = np.zeros((2, len(beliefs), len(edge_types)))
        factors = np.exp(self.pairwise)

        def compute_cavity_beliefs(edges: np.ndarray) -> list[np.ndarray]:
            return [
                _softmax(beliefs[:, endpoints[i, edges]] - messages[i][:, edges])
                for i in (0, 1)
            ]

        all_edges = active_edges = np.arange(len(edge_types))
        for sweep in range(_MAX_SWEEPS):
            first, second = compute_cavity_beliefs(active_edges)
            factor = factors[:, :, edge_types[active_edges]]
            new_messages = np.einsum("abe,be->ae", factor, second), np.einsum(
                "abe,ae->be", factor, first
            )
            has_changed = np.zeros(beliefs.shape[1], bool)
            for nodes, message, new_message in zip(
                endpoints[:, active_edges], messages, new_messages, strict=True
            ):
                delta = (np.log(new_message) - message[:, active_edges]) * (
                    1 - _DAMPING if sweep > 1 else 1
                )
                message[:, active_edges] += delta
                for belief, label_delta in zip(beliefs, delta, strict=True):
                    np.add.at(belief, nodes, label_delta)
                has_changed[nodes[np.abs(delta).max(axis=0) > _SETTLED]] = True
            active_edges = np.flatnonzero(has_changed[endpoints].any(axis=0))
            if not len(active_edges):
                break

        first, second = compute_cavity_beliefs(all_edges)
        edge_beliefs = factors[:, :, edge_types] * first[:, None] * second[None]
        return _softmax(beliefs), edge_beliefs / edge_beliefs.sum(axis=(0, 1))

    def fitted(
        self,
        graph: Graph,
        label_mask: np.ndarray,
        steps: int = 20,
        prior_strength: float = 1.0,
    ) -> "Potentials":
        """Maximize the likelihood of ``label_mask[label, node]``, with ``self`` as the prior.

        A node with multiple candidate labels is partially observed. The gradient is the difference
        between the expected counts with and without the label constraints; each step scales it by
        the inverse variance of the counts.
        """
        n_features = self.unary.shape[1]
        labelled_graph = replace(graph, allowed=graph.allowed & label_mask)
        edge_type_one_hot = np.eye(self.pairwise.shape[2])[graph.edges[2]]

        def sum_by_feature(node_values: np.ndarray) -> np.ndarray:
            weighted = ((graph.values * row).ravel() for row in node_values)
            return np.array(
                [np.bincount(graph.features.ravel(), w, n_features) for w in weighted]
            )

        def update_weights(
            weights: np.ndarray,
            prior: np.ndarray,
            gradient: np.ndarray,
            variance: np.ndarray,
        ):
            step = (gradient - prior_strength * (weights - prior)) / (
                variance + prior_strength
            )
            return weights + np.clip(step / len(graph.features), -0.5, 0.5)

        model = self
        for _ in range(steps):
            node_probs, edge_probs = model.marginals(graph)
            clamped_node_probs, clamped_edge_probs = model.marginals(labelled_graph)
            unary_stats = sum_by_feature(
                clamped_node_probs - node_probs
            ), sum_by_feature(node_probs * (1 - node_probs))
            pairwise_stats = (clamped_edge_probs - edge_probs) @ edge_type_one_hot, (
                edge_probs * (1 - edge_probs)
            ) @ edge_type_one_hot
            model = Potentials(
                update_weights(model.unary, self.unary, *unary_stats),
                update_weights(model.pairwise, self.pairwise, *pairwise_stats),
            )
        return model


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)
