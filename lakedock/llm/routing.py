"""Learned vector space partitioning (Dong, Indyk, Razenshteyn and Wagner, 2020), trained on a sample in NumPy.

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A small neural network
is then trained to predict the partitions of a vector and its neighbours, extending the partitioning to the whole space.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, replace

import numpy as np

_N_GRAPH_NEIGHBOURS = 10
_SMOOTHING_STEPS, _SWAPPING_STEPS = 40, 12
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 500
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_MAX_DISTANCES_PER_BATCH = 2**22

# Clipping bound that keeps extreme outliers from overflowing float32.
_MAX_STANDARDIZED_VALUE = 1e4


def find_nearest_rows(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each query's ``k`` nearest points, in arbitrary order."""
    half_sq_norms = (points**2).sum(axis=1) / 2
    batch_size = max(1, _MAX_DISTANCES_PER_BATCH // len(points))
    blocks = (
        half_sq_norms - queries[start : start + batch_size] @ points.T
        for start in range(0, len(queries), batch_size)
    )
    return np.concatenate(
        [np.argpartition(block, k - 1)[:, :k].copy() for block in blocks]
    )


def _split_at_median(values: np.ndarray, partition_ids: np.ndarray) -> np.ndarray:
    """Return 1 for nodes whose value is in the upper half of their partition, and -1 for the rest."""
    sizes = np.bincount(partition_ids)
    rank = np.empty(len(partition_ids), np.int64)
    rank[np.lexsort([values, partition_ids])] = np.arange(len(partition_ids))
    return np.where(rank >= (np.cumsum(sizes) - sizes // 2)[partition_ids], 1.0, -1.0)


def _bisect(
    src: np.ndarray,
    dst: np.ndarray,
    partition_ids: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Bisect all partitions at once while cutting few of their internal edges.

    Repeatedly averaging random values over neighbours approximates each partition's Fiedler vector, whose median
    gives the initial cut. Balanced swaps then move nodes towards their neighbours, damped by a random inertia term.
    """
    n_nodes = len(partition_ids)
    sizes = np.bincount(partition_ids)
    degree = np.bincount(src, minlength=n_nodes) + 1
    values = rng.standard_normal(n_nodes)
    for _ in range(_SMOOTHING_STEPS):
        values = values / 2 + (values + np.bincount(src, values[dst], n_nodes)) / degree
        values -= (np.bincount(partition_ids, values) / sizes)[partition_ids]
    side = _split_at_median(values, partition_ids)
    for _ in range(_SWAPPING_STEPS):
        side = _split_at_median(
            np.bincount(src, side[dst], n_nodes) + side * rng.exponential(size=n_nodes),
            partition_ids,
        )
    return 2 * partition_ids + (side > 0)


def partition_graph(
    neighbours: np.ndarray, depth: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node of a neighbour graph a partition from 0 to ``2**depth - 1``. Sizes differ by at most one."""
    node_ids = np.repeat(np.arange(len(neighbours)), neighbours.shape[1])
    src = np.concatenate([node_ids, neighbours.ravel()])
    dst = np.concatenate([neighbours.ravel(), node_ids])
    partition_ids = np.zeros(len(neighbours), np.int64)
    for _ in range(depth):
        is_internal = (partition_ids[src] == partition_ids[dst]) & (src != dst)
        src, dst = src[is_internal], dst[is_internal]
        partition_ids = _bisect(src, dst, partition_ids, rng)
    return partition_ids


def _train_classifier(
    points: np.ndarray, labels: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Fit a one-hidden-layer softmax network to each point's distribution of ``labels`` with Adam; return its weights."""
    shapes = (points.shape[1], _HIDDEN_UNITS), (_HIDDEN_UNITS, n_partitions)
    w_hidden, w_output = (
        rng.standard_normal(shape, np.float32) / shape[0] ** 0.5 for shape in shapes
    )
    weights = [
        w_hidden,
        np.zeros(_HIDDEN_UNITS, np.float32),
        w_output,
        np.zeros(n_partitions, np.float32),
    ]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(points), size=_BATCH_ROWS)
        hidden = np.maximum(points[batch] @ w_hidden + weights[1], 0)
        logits = hidden @ w_output + weights[3]
        error = np.exp(np.maximum(logits - logits.max(axis=1, keepdims=True), -30))
        error /= error.sum(axis=1, keepdims=True)
        np.add.at(
            error,
            (np.arange(_BATCH_ROWS)[:, None], labels[batch]),
            np.float32(-1 / labels.shape[1]),
        )
        hidden_error = error @ w_output.T * (hidden > 0)
        gradients = (
            points[batch].T @ hidden_error,
            hidden_error.sum(axis=0),
            hidden.T @ error,
            error.sum(axis=0),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (_TRAINING_STEPS + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


@dataclass(frozen=True)
class Router:
    """Ranks partitions for vectors of a fixed dimension.

    ``n_probes`` is the number of partitions a query must search. ``held_out_recall`` is the fraction of true
    neighbours found with that many probes, measured on vectors held out from training.
    """

    centre: np.ndarray
    scale: float
    weights: tuple[np.ndarray, ...] = ()
    n_probes: int = 1
    held_out_recall: float = 1.0

    @property
    def n_partitions(self) -> int:
        return len(self.weights[3]) if self.weights else 1

    def standardized(self, vectors: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.clip(
                (vectors - self.centre) / self.scale,
                -_MAX_STANDARDIZED_VALUE,
                _MAX_STANDARDIZED_VALUE,
            ).astype("f4")

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        if not self.weights:
            return np.zeros((len(vectors), 1), np.float32)
        w_hidden, b_hidden, w_output, b_output = self.weights
        return (
            np.maximum(self.standardized(vectors) @ w_hidden + b_hidden, 0) @ w_output
            + b_output
        )

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(-self.logits(vectors), kind="stable")

    def to_bytes(self) -> bytes:
        """Serialize the router to a NumPy archive, which contains only arrays and no executable code."""
        archive = io.BytesIO()
        np.savez(
            archive,
            self.centre,
            self.scale,
            self.n_probes,
            self.held_out_recall,
            *self.weights,
        )
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> Router:
        centre, scale, n_probes, recall, *weights = np.load(
            io.BytesIO(archive)
        ).values()
        return cls(centre, float(scale), tuple(weights), int(n_probes), float(recall))


def fit_router(
    sample: np.ndarray, n_partitions: int | None, k: int, target_recall: float
) -> Router:
    """Train a router on an already shuffled ``sample``, holding out a tenth to tune the number of probes.

    ``n_partitions`` is rounded down to a power of two and defaults to about the square root of the sample size.
    """
    centre = np.median(sample, axis=0) if len(sample) else np.zeros(sample.shape[1])
    deviations = np.abs(sample - centre)[sample != centre]
    router = Router(
        centre, float(np.quantile(deviations, 0.8)) if len(deviations) else 1.0
    )
    held_out, training = np.split(sample, [len(sample) // 10])
    max_partitions = min(
        n_partitions or int(len(sample) ** 0.5), len(training) // _N_GRAPH_NEIGHBOURS
    )
    if max_partitions < 2:
        return router

    rng = np.random.default_rng(0)
    points = router.standardized(training)
    depth = max_partitions.bit_length() - 1
    neighbours = find_nearest_rows(points, points, _N_GRAPH_NEIGHBOURS + 1)
    partition_ids = partition_graph(neighbours, depth, rng)
    router = replace(
        router,
        weights=tuple(
            _train_classifier(points, partition_ids[neighbours], 2**depth, rng)
        ),
    )

    true_neighbours = find_nearest_rows(
        router.standardized(held_out), points, min(k, len(points))
    )
    neighbour_partitions = router.logits(training).argmax(axis=1)[true_neighbours]
    probes_needed = (
        np.take_along_axis(
            np.argsort(router.ranked(held_out)), neighbour_partitions, axis=1
        )
        + 1
    )
    n_probes = int(np.quantile(probes_needed, target_recall, method="higher"))
    return replace(
        router,
        n_probes=n_probes,
        held_out_recall=float(np.mean(probes_needed <= n_probes)),
    )
