"""A small convolutional classifier over byte windows, implemented in NumPy.

The network consists of a byte embedding, convolution filters of several widths, global max pooling with ReLU,
and a softmax output layer. All filters share one weight matrix, with the weights beyond each filter's width
masked to zero, so the convolution is a single matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Symbol used to pad a window past the end of its text.
PADDING = 256

# Number of windows per convolution batch, chosen to keep the intermediate arrays in the CPU cache.
_WINDOWS_PER_MATMUL = 32


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture and training hyperparameters."""

    window: int = 128
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    steps: int = 600
    batch: int = 64
    learning_rate: float = 0.02


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return ``width`` symbols of ``data`` for each start offset, padded from the corresponding end offset onward."""
    symbols = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts].astype(np.int16)
    symbols[np.arange(width) >= (ends - starts)[:, None]] = PADDING
    return symbols


class ByteNetwork:
    """A byte-level CNN classifier. Inputs have ``input_width`` symbols, so filters can start near a window's end."""

    def __init__(
        self, n_classes: int, design: NetworkConfig, rng: np.random.Generator
    ) -> None:
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.design = design
        self.reach = max(design.widths)
        self.input_width = design.window + self.reach - 1
        fan_in = np.repeat(design.widths, design.filters_per_width) * design.embedding
        self._used = np.arange(self.reach * design.embedding)[:, None] < fan_in
        self.weights = {
            "embedding": init_weights(0.5, PADDING + 1, design.embedding),
            "filters": init_weights(0.2, *self._used.shape) * self._used,
            "filter_bias": np.zeros(len(fan_in), np.float32),
            "output": init_weights(0.05, len(fan_in), n_classes),
            "output_bias": np.zeros(n_classes, np.float32),
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        pooled = np.empty((len(windows), len(self.weights["filter_bias"])), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_MATMUL):
            batch = slice(start, start + _WINDOWS_PER_MATMUL)
            self._convolved(windows[batch])[1].max(axis=1, out=pooled[batch])
        return self._classified(pooled)[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss. Max pooling backpropagates only to each filter's argmax."""
        weights = self.weights
        rows = np.arange(len(windows))[:, None]
        patches, feature_maps = self._convolved(windows)
        max_indices = feature_maps.argmax(axis=1)
        features, d_logits = self._classified(
            feature_maps[rows, max_indices, np.arange(max_indices.shape[1])]
        )
        d_logits[rows[:, 0], labels] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ weights["output"].T) * (features > 0)

        symbols = windows[
            rows[:, :, None], max_indices[:, :, None] + np.arange(self.reach)
        ].ravel()
        d_patches = (d_pooled[:, :, None] * weights["filters"].T).reshape(
            len(symbols), -1
        )
        return {
            "embedding": np.stack(
                [
                    np.bincount(symbols, d_channel, PADDING + 1)
                    for d_channel in d_patches.T
                ],
                axis=1,
            ),
            "filters": np.einsum("wfi,wf->if", patches[rows, max_indices], d_pooled)
            * self._used,
            "filter_bias": d_pooled.sum(axis=0),
            "output": features.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _convolved(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dim = self.design.embedding
        filters = self.weights["filters"]
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        patches = np.ascontiguousarray(
            sliding_window_view(embedded, self.reach * dim, axis=1)[:, ::dim]
        )
        return patches, (patches.reshape(-1, len(filters)) @ filters).reshape(
            *patches.shape[:2], -1
        )

    def _classified(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        return features, _softmax(
            features @ self.weights["output"] + self.weights["output_bias"]
        )


def train(
    texts: Sequence[bytes],
    labels: Sequence[int],
    n_classes: int,
    design: NetworkConfig,
    seed: int,
) -> ByteNetwork:
    """Train a network with Adam on random windows of ``texts``, truncating some to mimic a text's final window."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork(n_classes, design, rng)
    data = np.frombuffer(b"".join(texts), np.uint8)
    labels = np.asarray(labels)
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    first_moment = {
        name: np.zeros_like(weight) for name, weight in network.weights.items()
    }
    second_moment = {
        name: np.zeros_like(weight) for name, weight in network.weights.items()
    }

    for step in range(1, design.steps + 1):
        indices = rng.integers(len(texts), size=design.batch)
        lengths = np.minimum(
            rng.integers(design.window // 16, 2 * design.window, design.batch),
            sizes[indices],
        )
        starts = (
            ends[indices] - sizes[indices] + rng.integers(sizes[indices] - lengths + 1)
        )
        windows = extract_windows(data, starts, starts + lengths, network.input_width)
        step_size = (
            design.learning_rate
            * (1 - (step - 1) / design.steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(windows, labels[indices]).items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
            network.weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return network
