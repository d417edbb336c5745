"""A small CNN classifier for byte windows: embedding, convolutions of several widths, max pooling and softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PADDING = 256
KERNEL_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_DIM = 8

_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_ADAM_BETAS = 0.9, 0.999


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN and its weights. Input windows are rows of byte values, padded with PADDING."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, n_classes: int, rng: np.random.Generator) -> ByteNetwork:
        """Create a network with randomly initialised weights."""

        def init_weights(n_rows: int, n_columns: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (n_rows, n_columns)).astype(np.float32)

        filters = [
            init_weights(
                width * EMBEDDING_DIM,
                FILTERS_PER_WIDTH,
                (width * EMBEDDING_DIM) ** -0.5,
            )
            for width in KERNEL_WIDTHS
        ]
        output = init_weights(len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH, n_classes, 0.05)
        return cls(
            init_weights(PADDING + 1, EMBEDDING_DIM, 0.3),
            filters,
            output,
            np.zeros(n_classes, np.float32),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        """All trainable parameters."""
        return [self.embedding, *self.filters, self.output, self.bias]

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the log probability of each class, with one row per window."""
        _, patches = self._patches(windows)
        return self._classify(
            np.hstack(
                [_convolve(patches, kernel).max(axis=0) for kernel in self.filters]
            )
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as `weights`."""
        ngrams, patches = self._patches(windows)
        feature_maps = [_convolve(patches, kernel) for kernel in self.filters]
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        rows = np.arange(len(windows))
        logits_grad = np.exp(self._classify(pooled))
        logits_grad[rows, labels] -= 1
        logits_grad /= len(windows)

        embedding_grad = np.zeros_like(self.embedding)
        filter_grads = []
        for kernel, feature_map, pooled_grad in zip(
            self.filters,
            feature_maps,
            np.hsplit(logits_grad @ self.output.T, len(KERNEL_WIDTHS)),
        ):
            # Max pooling backpropagates only through the argmax position.
            max_index = feature_map.argmax(axis=0), rows[:, None]
            filter_grads.append(
                np.einsum(
                    "wfk,wf->kf", patches[max_index][..., : len(kernel)], pooled_grad
                )
            )
            byte_ids = ngrams[max_index][..., : len(kernel) // EMBEDDING_DIM]
            np.add.at(
                embedding_grad,
                byte_ids.ravel(),
                (pooled_grad[..., None] * kernel.T).reshape(-1, EMBEDDING_DIM),
            )
        return [
            embedding_grad,
            *filter_grads,
            pooled.T @ logits_grad,
            logits_grad.sum(axis=0),
        ]

    def _patches(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the widest kernel's byte n-grams and their concatenated embeddings, indexed by (position, window)."""
        padded = np.pad(
            windows.T, ((0, max(KERNEL_WIDTHS) - 1), (0, 0)), constant_values=PADDING
        )
        ngrams = sliding_window_view(
            np.ascontiguousarray(padded), max(KERNEL_WIDTHS), axis=0
        )
        return ngrams, self.embedding.take(ngrams, axis=0).reshape(
            *ngrams.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.bias
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _convolve(patches: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    return (patches.reshape(-1, patches.shape[2])[:, : len(kernel)] @ kernel).reshape(
        *patches.shape[:2], -1
    )


def train_network(
    windows: np.ndarray, labels: np.ndarray, *, steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam. About half of each batch is randomly truncated, so the model also learns short texts."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(int(labels.max()) + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network.weights] for _ in range(2)
    )
    window_length = windows.shape[1]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=_BATCH_SIZE)
        keep_mask = np.arange(window_length) < rng.integers(
            max(KERNEL_WIDTHS), 2 * window_length, size=(_BATCH_SIZE, 1)
        )
        gradients = network.gradients(
            np.where(keep_mask, windows[batch_indices], PADDING), labels[batch_indices]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * (1 - _ADAM_BETAS[1] ** step) ** 0.5
            / (1 - _ADAM_BETAS[0] ** step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network.weights, gradients, first_moments, second_moments
        ):
            first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
            second_moment += (1 - _ADAM_BETAS[1]) * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
