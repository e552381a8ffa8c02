"""A small byte-level CNN classifier (based on Kim, 2014): filters of several widths, max pooling and a softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
EMBEDDING_SIZE = 6
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 12

_BATCH = 64
_LEARNING_RATE = 0.02
_SHORTEST_CROP = 4

# Small enough for the convolution's arrays to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 16


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one window per byte range. Short ranges are padded by repetition, which barely affects max pooling."""
    padded = np.concatenate([data, np.zeros(WINDOW_BYTES, np.uint8)])
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts]
    short_rows = np.flatnonzero(lengths < WINDOW_BYTES)
    windows[short_rows, lengths[short_rows]] = ord(" ")
    windows[short_rows] = windows[
        short_rows[:, None], np.arange(WINDOW_BYTES) % (lengths[short_rows, None] + 1)
    ]
    return windows


@dataclass(frozen=True)
class ByteCNN:
    """A byte-level CNN. Filters are stored as columns of one matrix, zero-padded to the maximum filter width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def train(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> ByteCNN:
        """Train with Adam on random crops of non-empty texts. Many crops are short so the model handles short texts."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(labels.max() + 1, rng)
        parameters = list(vars(model).values())
        first_moments, second_moments = (
            [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH)
            text_lengths = offsets[batch_indices + 1] - offsets[batch_indices]
            target_lengths = np.exp(
                rng.uniform(np.log(_SHORTEST_CROP), np.log(4 * WINDOW_BYTES), _BATCH)
            ).astype(int)
            lengths = np.minimum(np.minimum(target_lengths, WINDOW_BYTES), text_lengths)
            windows = extract_windows(
                data,
                offsets[batch_indices] + rng.integers(text_lengths - lengths + 1),
                lengths,
            )

            learning_rate = (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradients = model.gradients(windows, labels[batch_indices])
            for parameter, gradient, m, v in zip(
                parameters, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                parameter -= learning_rate * m / (np.sqrt(v) + 1e-8)
        return model

    @classmethod
    def untrained(cls, n_classes: int, rng: np.random.Generator) -> ByteCNN:
        mask = _filter_mask()
        parameters = (
            rng.normal(size=(256, EMBEDDING_SIZE)) * 0.5,
            rng.normal(size=mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
            np.zeros(mask.shape[1]),
            rng.normal(size=(mask.shape[1], n_classes)) * 0.05,
            np.zeros(n_classes),
        )
        return cls(*(parameter.astype(np.float32) for parameter in parameters))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            pooled[batch] = self._convolve(windows[batch]).max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter.

        Max pooling backpropagates only through the position of each filter's maximum activation.
        """
        activations = self._convolve(windows)
        features, logit_grad = self._classify(activations.max(axis=0))
        logit_grad[np.arange(len(labels)), labels] -= 1
        logit_grad /= len(labels)
        feature_grad = logit_grad @ self.output.T * (features > 0)

        peak_positions = activations.argmax(axis=0)[:, :, None] + np.arange(
            max(FILTER_WIDTHS)
        )
        peak_bytes = windows[np.arange(len(windows))[:, None, None], peak_positions]
        peak_inputs = self.embedding[peak_bytes].reshape(*feature_grad.shape, -1)
        filter_grad = (
            np.einsum("nft,nf->tf", peak_inputs, feature_grad) * _filter_mask()
        )
        input_grad = (feature_grad[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        embedding_grad = np.stack(
            [np.bincount(peak_bytes.ravel(), column, 256) for column in input_grad.T],
            axis=1,
        )
        return [
            embedding_grad,
            filter_grad,
            feature_grad.sum(axis=0),
            features.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by position, window and filter."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        inputs = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ].swapaxes(0, 1)
        return (inputs.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *inputs.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _filter_mask() -> np.ndarray:
    """Return a boolean mask of the filter matrix entries that lie within each filter's width."""
    byte_positions = np.arange(max(FILTER_WIDTHS) * EMBEDDING_SIZE) // EMBEDDING_SIZE
    return byte_positions[:, None] < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
