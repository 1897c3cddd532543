"""A small byte-level convolutional text classifier implemented in NumPy.

Each text is split into overlapping chunks, which are convolved and max-pooled per filter. A hidden layer maps the
pooled features to logits, which are averaged over all chunks to give the text's probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from feedtally.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    lengths_to_local_indices,
)

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
KERNEL_SIZE = 5
NUM_FILTERS = 32
HIDDEN_UNITS = 32

# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
PADDING = b"\xff"

# Number of chunks convolved at a time, small enough to keep their feature maps in the CPU cache.
CHUNKS_PER_BLOCK = 32

# Each training step samples BATCH_TEXTS texts per label and BATCH_CHUNKS chunks from anywhere in each text.
BATCH_TEXTS = 16
BATCH_CHUNKS = 4
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.05


class TextChunks:
    """Overlapping chunks of texts. The last chunk is aligned to the end of its text, so only short texts are padded."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        padded = [text.ljust(CHUNK_BYTES, PADDING) for text in texts]
        lengths = np.array([len(text) for text in padded], np.int64)
        self.data = np.frombuffer(b"".join(padded), np.uint8)
        self.counts = 1 + (lengths - CHUNK_BYTES + CHUNK_STRIDE - 1) // CHUNK_STRIDE
        self.firsts = lengths_to_offsets(self.counts)[:-1]
        text_indices = lengths_to_parent_indices(self.counts)
        local_offsets = np.minimum(
            lengths_to_local_indices(self.counts) * CHUNK_STRIDE,
            lengths[text_indices] - CHUNK_BYTES,
        )
        self.starts = lengths_to_offsets(lengths)[text_indices] + local_offsets

    def take(self, chunk_indices: np.ndarray | slice) -> np.ndarray:
        """Return the bytes of the selected chunks, one chunk per column."""
        return self.data[
            np.arange(CHUNK_BYTES)[:, None] + self.starts[chunk_indices]
        ].astype(np.intp)


class ByteConvNet(NamedTuple):
    """Network weights. ``filters[k, b]`` is the contribution of byte ``b`` at kernel offset ``k`` to each filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation. Identical texts get identical scores."""
        chunks = TextChunks(texts)
        blocks = (
            slice(start, start + CHUNKS_PER_BLOCK)
            for start in range(0, len(chunks.starts), CHUNKS_PER_BLOCK)
        )
        logits = [
            self._activations(self._responses(chunks.take(block)).max(axis=0))
            @ self.output
            for block in blocks
        ]
        mean_logits = (
            np.add.reduceat(np.concatenate(logits), chunks.firsts) / chunks.counts
        )
        return _sigmoid(mean_logits + self.output_bias).round(12)

    def gradients(self, chunk_bytes: np.ndarray, labels: np.ndarray) -> ByteConvNet:
        """Compute gradients of the mean cross-entropy. Each text must have the same number of consecutive chunks."""
        feature_maps = self._responses(chunk_bytes)
        pooled = feature_maps.max(axis=0)
        activations = self._activations(pooled)
        logits = (activations @ self.output).reshape(len(labels), -1)
        errors = _sigmoid(logits.mean(axis=1) + self.output_bias) - labels
        grad_logits = np.repeat(errors, logits.shape[1]) / logits.size
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = (grad_hidden @ self.hidden.T).astype(self.filters.dtype)

        max_positions = (feature_maps == pooled).argmax(axis=0)
        chunk_indices = np.arange(logits.size)[:, None]
        grad_filters = np.zeros_like(self.filters)
        for offset, grad_table in enumerate(grad_filters):
            np.add.at(
                grad_table,
                (
                    chunk_bytes[max_positions + offset, chunk_indices],
                    np.arange(NUM_FILTERS),
                ),
                grad_pooled,
            )
        grad_output = activations.T @ grad_logits
        grad_bias = grad_logits.sum(keepdims=True)
        return ByteConvNet(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_output,
            grad_bias,
        )

    def _responses(self, chunk_bytes: np.ndarray) -> np.ndarray:
        """Return feature maps shaped (position, chunk, filter). Convolving one-hot bytes reduces to summing filter rows."""
        n_positions = CHUNK_BYTES - KERNEL_SIZE + 1
        feature_maps = self.filters[0].take(chunk_bytes[:n_positions], axis=0)
        for offset in range(1, KERNEL_SIZE):
            feature_maps += self.filters[offset].take(
                chunk_bytes[offset : offset + n_positions], axis=0
            )
        return feature_maps

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def train(
    texts: Sequence[bytes], labels: Sequence[int], prior: float, steps: int, seed: int
) -> ByteConvNet:
    """Train a network with Adam on class-balanced batches, then correct the output bias for the class prior.

    ``prior`` is the fraction of all labelled rows with label 1. If either class is missing, it is predicted for every text.
    """
    rng = np.random.default_rng(seed)
    net = ByteConvNet(
        filters=rng.normal(0, 0.05, (KERNEL_SIZE, 256, NUM_FILTERS)).astype(np.float32),
        hidden=rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_UNITS)),
        hidden_bias=np.full(HIDDEN_UNITS, 0.1),
        output=np.zeros(HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )
    class_indices = [np.flatnonzero(np.equal(labels, label)) for label in (0, 1)]
    if all(map(len, class_indices)):
        chunks = TextChunks(texts)
        batch_labels = np.repeat([0, 1], BATCH_TEXTS)
        moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in net]
        for step in range(1, steps + 1):
            text_indices = np.concatenate(
                [rng.choice(indices, BATCH_TEXTS) for indices in class_indices]
            ).repeat(BATCH_CHUNKS)
            batch = chunks.take(
                chunks.firsts[text_indices] + rng.integers(chunks.counts[text_indices])
            )
            learning_rate = LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
            for weights, gradient, (exp_avg, exp_avg_sq) in zip(
                net, net.gradients(batch, batch_labels), moments, strict=True
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
                update = (
                    exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
                )
                weights -= learning_rate * (update + WEIGHT_DECAY * weights)
    return net._replace(output_bias=net.output_bias + np.log(prior / (1 - prior)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
