"""A CNN classifier for byte windows: embedding, convolution, max pooling and softmax."""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# This byte never occurs in valid UTF-8.
PADDING = 0xFF

_WINDOWS_IN_CACHE = 32


class ByteNetwork:
    """A CNN over byte embeddings, with multiple kernel widths and global max pooling."""

    def __init__(
        self,
        num_classes: int,
        rng: np.random.Generator,
        widths: tuple[int, ...] = (2, 3, 5),
        filters: int = 24,
        depth: int = 12,
    ) -> None:
        def init_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.embedding = init_normal(1, 256, depth)
        self.kernels = [
            init_normal((width * depth) ** -0.5, width, depth, filters)
            for width in widths
        ]
        self.filter_bias = np.zeros(len(widths) * filters, np.float32)
        self.output = init_normal(0.01, len(widths) * filters, num_classes)
        self.output_bias = np.zeros(num_classes, np.float32)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each row of a byte matrix."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), _WINDOWS_IN_CACHE):
            rows = slice(start, start + _WINDOWS_IN_CACHE)
            feature_maps = self._convolve(self._grams(windows[rows]))
            pooled[rows] = np.hstack([fmap.max(axis=0) for fmap in feature_maps])
        return self._classify(pooled)[1]

    def fit(
        self,
        get_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        steps: int,
        lr: float = 0.01,
    ) -> None:
        """Minimise cross-entropy with Adam on ``(windows, labels)`` batches from ``get_batch``."""
        first_moments = [np.zeros_like(weights) for weights in self.weights]
        second_moments = [np.zeros_like(weights) for weights in self.weights]
        for step in range(1, steps + 1):
            step_size = (
                lr
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            grads = self.gradients(*get_batch())
            for weights, grad, m, v in zip(
                self.weights, grads, first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                weights -= step_size * m / (np.sqrt(v) + 1e-8)

    @property
    def weights(self) -> list[np.ndarray]:
        """All trainable parameters."""
        return [
            self.embedding,
            *self.kernels,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy for each array in :attr:`weights`."""
        ngrams = self._grams(windows)
        rows = np.arange(len(windows))
        feature_maps = self._convolve(ngrams)
        features, d_logits = self._classify(
            np.hstack([fmap.max(axis=0) for fmap in feature_maps])
        )
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.output.T) * (features > 0)

        d_embedding = np.zeros_like(self.embedding)
        d_kernels = []
        d_pooled_splits = np.hsplit(d_pooled, len(self.kernels))
        for kernel, fmap, d_pooled_split in zip(
            self.kernels, feature_maps, d_pooled_splits
        ):
            width, _, filters = kernel.shape
            # Max pooling propagates a filter's gradient only to the bytes at its argmax position.
            max_ngrams = ngrams[fmap.argmax(axis=0), rows[:, None], :width]
            byte_grads = np.zeros((width, 256, filters), np.float32)
            indices = (np.arange(width), max_ngrams, np.arange(filters)[:, None])
            np.add.at(byte_grads, indices, d_pooled_split[:, :, None])
            d_kernels.append(self.embedding.T @ byte_grads)
            d_embedding += (byte_grads @ kernel.transpose(0, 2, 1)).sum(axis=0)
        return [
            d_embedding,
            *d_kernels,
            d_pooled.sum(0),
            features.T @ d_logits,
            d_logits.sum(0),
        ]

    def _grams(self, windows: np.ndarray) -> np.ndarray:
        """Return byte n-grams for the widest kernel, with shape (positions, windows, width)."""
        max_width = max(map(len, self.kernels))
        padded = np.pad(
            windows.T, ((0, max_width - 1), (0, 0)), constant_values=PADDING
        )
        return sliding_window_view(padded, max_width, axis=0)

    def _convolve(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per kernel width, with shape (positions, windows, filters)."""
        seq_len, batch_size, _ = ngrams.shape
        inputs = self.embedding.take(ngrams, axis=0).reshape(seq_len * batch_size, -1)
        flat_kernels = (kernel.reshape(-1, kernel.shape[-1]) for kernel in self.kernels)
        return [
            (inputs[:, : len(k)] @ k).reshape(seq_len, batch_size, -1)
            for k in flat_kernels
        ]

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
