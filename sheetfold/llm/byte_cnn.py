"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. Every chunk passes through a convolution, max pooling
and a hidden layer, and the hidden activations are averaged over chunks to predict one probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from sheetfold.llm.blocks import lengths_to_offsets

CHUNK_BYTES = 192
CHUNK_OVERLAP = 16
FILTER_WIDTH = 4
N_FILTERS = 48
N_HIDDEN = 32
# Pads short texts to a full chunk. This byte never occurs in valid UTF-8.
PADDING = b"\xff"
# Chunks per convolution batch, small enough to keep the activations in the CPU cache.
_CHUNK_BATCH_SIZE = 8
# Initial output bias. An untrained network predicts this logit for every text, so it accepts all.
_PRIOR_LOGIT = 2.0
_TRAIN_BATCH_SIZE = 32
_LEARNING_RATE = 0.005
_FILTER_INIT_SCALE = 0.12


class ByteCnn(NamedTuple):
    """The network weights, or the gradient of a loss with respect to them."""

    filters: np.ndarray
    """Convolution weights, indexed by window offset, byte value and filter."""
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Predict the probability of label 1 for each text, without truncation."""
        chunked_texts = [cover(text) for text in texts.cast(pa.binary()).to_pylist()]
        batches = _batch_chunks(np.concatenate(chunked_texts))
        pooled = np.concatenate(
            [self._convolve(chunks).max(axis=0) for chunks in batches]
        )
        *_, probabilities = self._combine(
            pooled, np.array([len(chunks) for chunks in chunked_texts])
        )
        return pa.array(probabilities)

    def gradient(
        self, chunked_texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> ByteCnn:
        """Compute the gradient of the mean cross-entropy loss over a batch of chunked texts."""
        chunks = np.concatenate(chunked_texts)
        n_chunks = np.array([len(c) for c in chunked_texts])
        max_positions = np.concatenate(
            [self._convolve(batch).argmax(axis=0) for batch in _batch_chunks(chunks)]
        )
        # With max pooling only each filter's argmax window contributes: one weight per offset.
        offsets = np.arange(FILTER_WIDTH)[:, None, None]
        window_bytes = chunks[np.arange(len(chunks))[:, None], max_positions + offsets]
        weight_indices = (offsets, window_bytes, np.arange(N_FILTERS))
        pooled = self.filters[weight_indices].sum(axis=0)
        activations, means, probabilities = self._combine(pooled, n_chunks)

        grad_logits = (probabilities - labels) / len(labels)
        grad_activations = (
            np.repeat(grad_logits / n_chunks, n_chunks)[:, None] * self.output
        )
        grad_preactivations = grad_activations * (1 - activations**2)
        grad_filters = np.zeros(self.filters.shape)
        np.add.at(grad_filters, weight_indices, grad_preactivations @ self.hidden.T)
        return ByteCnn(
            filters=grad_filters,
            hidden=pooled.T @ grad_preactivations,
            hidden_bias=grad_preactivations.sum(axis=0),
            output=means.T @ grad_logits,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return activations indexed by position, chunk and filter.

        Input bytes are one-hot, so the products reduce to table lookups.
        """
        columns = chunks.T
        n_positions = CHUNK_BYTES - FILTER_WIDTH + 1
        activations = self.filters[0].take(columns[:n_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            activations += self.filters[offset].take(
                columns[offset : offset + n_positions], axis=0
            )
        return activations

    def _combine(
        self, pooled: np.ndarray, n_chunks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return per-chunk hidden activations, their per-text means and per-text probabilities."""
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        means = (
            np.add.reduceat(activations, lengths_to_offsets(n_chunks)[:-1])
            / n_chunks[:, None]
        )
        return (
            activations,
            means,
            1 / (1 + np.exp(-(means @ self.output + self.output_bias))),
        )


def cover(text: bytes) -> np.ndarray:
    """Split a text into one or more overlapping chunks (rows) that cover every filter window."""
    data = np.frombuffer(text.ljust(CHUNK_BYTES, PADDING), np.uint8)
    last_start = len(data) - CHUNK_BYTES
    starts = np.append(
        np.arange(0, last_start, CHUNK_BYTES - CHUNK_OVERLAP), last_start
    )
    return sliding_window_view(data, CHUNK_BYTES)[starts]


def train(
    chunked_texts: Sequence[np.ndarray], labels: np.ndarray, n_steps: int, seed: int
) -> ByteCnn:
    """Train a network with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero.

    To reduce class imbalance, each class is sampled in proportion to the square root of its count.
    """
    rng = np.random.default_rng(seed)
    # A negative mean puts the initial max-pooled activations near zero, where tanh is steepest.
    filters = rng.normal(
        -_FILTER_INIT_SCALE, _FILTER_INIT_SCALE, (FILTER_WIDTH, 256, N_FILTERS)
    )
    network = ByteCnn(
        filters=filters.astype(np.float32),
        hidden=rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
        hidden_bias=np.zeros(N_HIDDEN),
        output=np.zeros(N_HIDDEN),
        output_bias=np.full(1, _PRIOR_LOGIT),
    )
    if not chunked_texts:
        return network

    sample_weights = np.bincount(labels)[labels] ** -0.5
    batches = rng.choice(
        len(chunked_texts),
        (n_steps, _TRAIN_BATCH_SIZE),
        p=sample_weights / sample_weights.sum(),
    )
    moments = [
        (np.zeros(weights.shape), np.zeros(weights.shape)) for weights in network
    ]
    for step, batch_indices in enumerate(batches, 1):
        gradients = network.gradient(
            [chunked_texts[i] for i in batch_indices], labels[batch_indices]
        )
        lr = _LEARNING_RATE * (1 - (step - 1) / n_steps)
        for weights, grad, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return network


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    return [
        chunks[i : i + _CHUNK_BATCH_SIZE]
        for i in range(0, len(chunks), _CHUNK_BATCH_SIZE)
    ]
