"""A byte-level convolutional neural network for text classification.

The text is split into chunks that overlap enough for the filters to cover every byte n-gram.
Each filter is max-pooled per chunk, the pooled values pass through a hidden layer, and the hidden
activations are averaged over all chunks to compute the probability. Averaging prevents a single
outlier passage from dominating the score of a long document.

Narrow filters cannot detect repetition, and on small training sets they only memorise which words
were repeated. Bytes that repeat a recent byte sequence are therefore replaced with a dedicated
repeat symbol.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillwright.llm.learning import Adam

CHUNK_BYTES = 128
FILTER_BYTES = 4
_EDGE, _ECHO, _SYMBOLS = 256, 257, 258
_REPEAT_BYTES = 6
_REPEAT_DISTANCE = 32
_CHUNKS_PER_BATCH = 32
_TEXTS_PER_CLASS_AND_STEP = 16
_CHUNKS_PER_TEXT_AND_STEP = 3


class ByteNetwork(NamedTuple):
    """Network weights. ``filters[i, byte]`` holds each filter's weight for a byte at offset ``i``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        good: Sequence[bytes],
        bad: Sequence[bytes],
        filters: int = 32,
        steps: int = 1000,
        seed: int = 0,
    ) -> "ByteNetwork":
        """Train with stochastic gradient descent, sampling random texts and chunks at each step.

        Batches are class-balanced, so the decision threshold is 0.5 regardless of class sizes.
        If either class is empty, the model always predicts the smoothed fraction of good texts.
        """
        rng = np.random.default_rng(seed)
        network = cls(
            rng.normal(0, 0.1, (FILTER_BYTES, _SYMBOLS, filters)).astype(np.float32),
            rng.normal(0, filters**-0.5, (filters, filters)).astype(np.float32),
            *(np.zeros(size, np.float32) for size in (filters, filters, 1)),
        )
        if not good or not bad:
            network.output_bias[0] = np.log((len(good) + 1) / (len(bad) + 1))
            return network

        optimiser = Adam(network, 0.02, steps)
        labels = np.repeat(np.float32([1, 0]), _TEXTS_PER_CLASS_AND_STEP)
        texts_by_class = [
            list(map(_encode_symbols, good)),
            list(map(_encode_symbols, bad)),
        ]
        for _ in range(steps):
            chunks = [
                _sample_chunks(texts[text_idx], rng)
                for texts in texts_by_class
                for text_idx in rng.integers(len(texts), size=_TEXTS_PER_CLASS_AND_STEP)
            ]
            optimiser.step(network.gradients(np.stack(chunks), labels))
        return network

    def score(self, text: bytes) -> float:
        """Return the probability that the text is good, batching chunks to bound activation memory."""
        symbols = _encode_symbols(text)
        stride = CHUNK_BYTES - FILTER_BYTES + 1
        last_start = len(symbols) - CHUNK_BYTES
        starts = np.minimum(np.arange(0, last_start + stride, stride), last_start)
        activation_sum = np.zeros(len(self.output))
        for batch_start in range(0, len(starts), _CHUNKS_PER_BATCH):
            chunks = _slice_chunks(
                symbols, starts[batch_start : batch_start + _CHUNKS_PER_BATCH]
            )
            activation_sum += self._evidence(self._convolve(chunks).max(0)).sum(0)
        return float(self._probability(activation_sum / len(starts)))

    def gradients(self, texts: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Return gradients of the mean log loss for symbols of shape (text, chunk, position)."""
        batch_size, n_chunks, _ = texts.shape
        chunks = texts.reshape(batch_size * n_chunks, -1)
        feature_maps = self._convolve(chunks)
        max_positions = feature_maps.argmax(0)
        pooled = np.take_along_axis(feature_maps, max_positions[None], 0)[0]
        activations = self._evidence(pooled)
        mean_activations = activations.reshape(batch_size, n_chunks, -1).mean(1)

        grad_output = (self._probability(mean_activations) - labels) / batch_size
        grad_hidden = np.outer(grad_output.repeat(n_chunks) / n_chunks, self.output) * (
            activations > 0
        )
        grad_pooled = grad_hidden @ self.hidden.T
        grad_filters = np.zeros_like(self.filters)
        for offset, grad_table in enumerate(grad_filters):
            input_symbols = np.take_along_axis(chunks, max_positions + offset, 1)
            np.add.at(
                grad_table, (input_symbols, np.arange(grad_table.shape[1])), grad_pooled
            )
        return ByteNetwork(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(0),
            grad_output @ mean_activations,
            grad_output.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return (position, chunk, filter) feature maps. One-hot convolution is a sum of lookups."""
        by_position = chunks.T
        n_positions = chunks.shape[1] - FILTER_BYTES + 1
        feature_maps = self.filters[0].take(by_position[:n_positions], 0)
        for offset in range(1, FILTER_BYTES):
            feature_maps += self.filters[offset].take(
                by_position[offset : offset + n_positions], 0
            )
        return feature_maps

    def _evidence(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def _probability(self, activations: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(0, -(activations @ self.output + self.output_bias[0]))
        )


def _encode_symbols(text: bytes) -> np.ndarray:
    """Encode bytes with repeat and boundary symbols, padding with the latter to at least one chunk."""
    symbols = np.full(max(len(text) + 2, CHUNK_BYTES), _EDGE, np.uint16)
    body = symbols[1 : len(text) + 1]
    body[:] = np.frombuffer(text, np.uint8)
    ngram_hashes = body.copy()
    for _ in range(_REPEAT_BYTES - 1):
        ngram_hashes[1:] = ngram_hashes[:-1] * np.uint16(40_503) + body[1:]
    is_repeat = np.zeros(len(body), bool)
    for distance in range(1, _REPEAT_DISTANCE + 1):
        is_repeat[distance:] |= ngram_hashes[distance:] == ngram_hashes[:-distance]
    body[is_repeat] = _ECHO
    return symbols


def _slice_chunks(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return symbols[starts[:, None] + np.arange(CHUNK_BYTES)]


def _sample_chunks(symbols: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    starts = rng.integers(
        len(symbols) - CHUNK_BYTES + 1, size=_CHUNKS_PER_TEXT_AND_STEP
    )
    return _slice_chunks(symbols, starts)
