"""A small byte-level convolutional network: forward pass, gradients and training loop.

Each text is split into overlapping chunks. Every chunk passes through a byte embedding, a
convolution, max pooling and a hidden layer. The hidden activations are then mean- and max-pooled
across chunks to predict one probability per text.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starledger.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

CHUNK_BYTES = 256
_CHUNK_STRIDE = 240
_PADDING = 256

_EMBEDDING_SIZE = 8
_FILTER_BYTES = 6
_N_FILTERS = 32
_HIDDEN_SIZE = 32

_CHUNKS_PER_MATMUL = 16
_BATCH_TEXTS = 48
_BATCH_CHUNKS_PER_TEXT = 3
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1


def split_into_chunks(texts: Ragged) -> Ragged:
    """Split each text into overlapping rows of token IDs, aligning the last with the text's end.

    A text shorter than a chunk, including an empty one, produces one padded chunk.
    """
    last_starts = np.maximum(texts.lengths - CHUNK_BYTES, 0)
    counts = 1 - (-last_starts // _CHUNK_STRIDE)
    starts = np.minimum(
        concat_ranges(0, counts) * _CHUNK_STRIDE, np.repeat(last_starts, counts)
    )
    padded = np.concatenate([texts.values, np.zeros(CHUNK_BYTES, np.uint8)])
    windows = sliding_window_view(padded, CHUNK_BYTES)
    token_ids = windows[np.repeat(texts.offsets[:-1], counts) + starts].astype(np.int16)
    token_ids[np.arange(CHUNK_BYTES) >= np.repeat(texts.lengths, counts)[:, None]] = (
        _PADDING
    )
    return Ragged(token_ids, lengths_to_offsets(counts))


class ByteNetwork(NamedTuple):
    """Network weights by layer. The last row of ``hidden`` and of ``output`` is the bias."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize with random weights and a zero output layer, so every text scores 0.5."""

        def init_weights(n_rows: int, n_cols: int, fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (n_rows, n_cols)).astype(np.float32)

        window_size = _FILTER_BYTES * _EMBEDDING_SIZE
        return cls(
            init_weights(_PADDING + 1, _EMBEDDING_SIZE, _EMBEDDING_SIZE),
            init_weights(_N_FILTERS, window_size, window_size),
            init_weights(_N_FILTERS + 2, _HIDDEN_SIZE, _N_FILTERS),
            np.zeros(2 * _HIDDEN_SIZE + 1, np.float32),
        )

    def probabilities(self, chunks: Ragged) -> np.ndarray:
        """Predict the probability of label 1 for each text from ``split_into_chunks`` output."""
        pooled, _ = self._convolve(chunks.values)
        return self._combine(chunks, pooled)[-1]

    def gradients(self, chunks: Ragged, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
        pooled, max_indices = self._convolve(chunks.values)
        inputs, activations, text_features, probabilities = self._combine(
            chunks, pooled
        )
        text_indices = chunks.owners

        d_logits = ((probabilities - labels) / len(labels)).astype(activations.dtype)
        d_mean, d_max = np.hsplit(np.outer(d_logits, self.output[:-1])[text_indices], 2)
        is_max = activations == text_features[text_indices, _HIDDEN_SIZE:-1]
        n_ties = np.add.reduceat(is_max, chunks.offsets[:-1], dtype=activations.dtype)[
            text_indices
        ]
        d_preactivations = (
            d_mean / chunks.lengths[text_indices, None] + d_max * is_max / n_ties
        ) * (activations > 0)
        d_pooled = (d_preactivations @ self.hidden[:_N_FILTERS].T).astype(
            activations.dtype
        )

        window_indices = max_indices[:, :, None] + np.arange(_FILTER_BYTES)
        token_ids = chunks.values[
            np.arange(len(max_indices))[:, None, None], window_indices
        ]
        windows = self.embedding.take(token_ids, axis=0).reshape(*max_indices.shape, -1)
        d_windows = (d_pooled[:, :, None] * self.filters).reshape(-1, _EMBEDDING_SIZE)
        d_embedding = [
            np.bincount(token_ids.ravel(), column, _PADDING + 1)
            for column in d_windows.T
        ]
        return ByteNetwork(
            np.transpose(d_embedding),
            np.einsum("cf,cfw->fw", d_pooled, windows),
            inputs.T @ d_preactivations,
            text_features.T @ d_logits,
        )

    def _convolve(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convolve and max-pool, returning the maximum and its index per chunk and filter."""
        pooled, max_indices = [], []
        for start in range(0, len(token_ids), _CHUNKS_PER_MATMUL):
            batch = token_ids[start : start + _CHUNKS_PER_MATMUL]
            embedded = self.embedding.take(batch, axis=0).reshape(len(batch), -1)
            windows = sliding_window_view(embedded, self.filters.shape[1], axis=1)
            windows = (
                windows[:, ::_EMBEDDING_SIZE].copy().reshape(-1, self.filters.shape[1])
            )
            feature_maps = (self.filters @ windows.T).reshape(
                _N_FILTERS, len(batch), -1
            )
            argmax = feature_maps.argmax(axis=2, keepdims=True)
            pooled.append(np.take_along_axis(feature_maps, argmax, axis=2)[:, :, 0].T)
            max_indices.append(argmax[:, :, 0].T)
        return np.vstack(pooled), np.vstack(max_indices)

    def _combine(self, chunks: Ragged, pooled: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the dense layers, returning inputs, activations, text features and probabilities.

        Short chunks have lower maxima regardless of content, so chunk length is an input feature.
        """
        chunk_lengths = np.count_nonzero(chunks.values != _PADDING, axis=1)
        length_feature = np.log((CHUNK_BYTES + 1) / (chunk_lengths + 1))
        inputs = np.column_stack([pooled, length_feature, np.ones(len(pooled))]).astype(
            pooled.dtype
        )
        activations = np.maximum(inputs @ self.hidden, 0)
        means = (
            np.add.reduceat(activations, chunks.offsets[:-1], dtype=float)
            / chunks.lengths[:, None]
        )
        maxima = np.maximum.reduceat(activations, chunks.offsets[:-1])
        text_features = np.column_stack([means, maxima, np.ones(len(means))])
        return (
            inputs,
            activations,
            text_features,
            (1 + np.tanh(text_features @ self.output / 2)) / 2,
        )


def train(chunks: Ragged, labels: np.ndarray, steps: int, seed: int) -> ByteNetwork:
    """Train with AdamW and linear learning rate decay on random mini-batches of text chunks."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    moments = [
        (np.zeros(weights.shape), np.zeros(weights.shape)) for weights in network
    ]
    for step in range(1, steps + 1 if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=_BATCH_TEXTS)
        counts = np.minimum(chunks.lengths[batch_indices], _BATCH_CHUNKS_PER_TEXT)
        text_indices = np.repeat(batch_indices, counts)
        chunk_indices = rng.integers(
            chunks.offsets[text_indices], chunks.offsets[text_indices + 1]
        )
        batch = Ragged(chunks.values[chunk_indices], lengths_to_offsets(counts))
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        gradients = network.gradients(batch, labels[batch_indices])
        for weights, gradient, (exp_avg, exp_avg_sq) in zip(
            network, gradients, moments, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network
