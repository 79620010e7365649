"""Learn space partitions from the nearest-neighbour graph of a bounded sample.

The graph is split into balanced partitions with a small edge cut, and a softmax classifier
generalises them to the whole vector space (Dong et al., "Learning Space Partitions for Nearest
Neighbor Search", 2020).
"""

from dataclasses import dataclass

import numpy as np

_DIFFUSION_STEPS = 30
_REFINEMENT_STEPS = 30
# Maximum relative deviation of a partition's size from the mean.
_MAX_IMBALANCE = 0.1
_TRAINING_STEPS = 60


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps a vector's direction to a partition."""

    weights: np.ndarray

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(
            -_build_features(vectors) @ self.weights, axis=1, kind="stable"
        )

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return (_build_features(vectors) @ self.weights).argmax(axis=1)


def partition_graph(edges: np.ndarray, n_nodes: int, n_partitions: int) -> np.ndarray:
    """Partition the nodes by recursive spectral bisection, then balanced label propagation."""
    rng = np.random.default_rng(0)
    edges = np.concatenate([edges, edges[::-1]], axis=1)
    assignments = _bisect(edges, n_nodes, n_partitions, rng)
    slack = max(_MAX_IMBALANCE * n_nodes / n_partitions, 1)
    for _ in range(_REFINEMENT_STEPS):
        neighbour_counts = _count_neighbours(edges, assignments, n_partitions)
        best_partitions = neighbour_counts.argmax(axis=1)
        gains = (
            neighbour_counts.max(axis=1)
            - neighbour_counts[np.arange(n_nodes), assignments]
        )
        # Move a random subset; updating all nodes at once would make neighbours oscillate.
        candidates = np.flatnonzero((gains > 0) & (rng.random(n_nodes) < 0.5))
        imbalance = (
            np.bincount(assignments, minlength=n_partitions) - n_nodes / n_partitions
        )
        for node in candidates[np.argsort(-gains[candidates], kind="stable")].tolist():
            source = assignments[node]
            target = best_partitions[node]
            if imbalance[target] + 1 <= slack and imbalance[source] - 1 >= -slack:
                imbalance[source] -= 1
                imbalance[target] += 1
                assignments[node] = target
    return assignments


def train_router(
    vectors: np.ndarray, edges: np.ndarray, assignments: np.ndarray, n_partitions: int
) -> Router:
    """Fit the router to the partitions of each node and its neighbours, using Nesterov momentum."""
    labels = (
        _count_neighbours(edges, assignments, n_partitions)
        + np.eye(n_partitions)[assignments]
    )
    labels /= labels.sum(axis=1, keepdims=True)
    features = _build_features(vectors)
    # Whitening lets one step size work in every direction, whatever the input distribution.
    moments = features.T @ features
    preconditioner = np.linalg.inv(
        moments + np.eye(len(moments)) * np.trace(moments) * 1e-4
    )
    weights = lookahead = np.zeros((features.shape[1], n_partitions))
    for step in range(_TRAINING_STEPS):
        logits = features @ lookahead
        probabilities = np.exp(logits - logits.max(axis=1, keepdims=True))
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        new_weights = lookahead - 2 * preconditioner @ (
            features.T @ (probabilities - labels)
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return Router(weights)


def _build_features(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    return np.column_stack([unit_vectors, np.ones(len(vectors))])


def _count_neighbours(
    edges: np.ndarray, assignments: np.ndarray, n_partitions: int
) -> np.ndarray:
    flat_indices = edges[0] * n_partitions + assignments[edges[1]]
    return np.bincount(flat_indices, minlength=len(assignments) * n_partitions).reshape(
        -1, n_partitions
    )


def _bisect(
    edges: np.ndarray, n_nodes: int, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Bisect recursively by diffusing random noise, which mixes slowest across the sparsest cut."""
    assignments = np.zeros(n_nodes, np.int64)
    if n_partitions == 1:
        return assignments
    signal = rng.normal(size=n_nodes)
    degrees = np.bincount(edges[0], minlength=n_nodes)
    for _ in range(_DIFFUSION_STEPS):
        signal = (signal + np.bincount(edges[0], signal[edges[1]], n_nodes)) / (
            degrees + 1
        )
        signal -= signal.mean()
    n_lower = n_partitions // 2
    is_lower = np.argsort(np.argsort(signal)) < n_nodes * n_lower // n_partitions
    for mask, offset, count in (
        (is_lower, 0, n_lower),
        (~is_lower, n_lower, n_partitions - n_lower),
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
        assignments[mask] = offset + _bisect(
            subgraph_edges, int(mask.sum()), count, rng
        )
    return assignments
