"""A small byte-level convolutional network for text classification, in NumPy.

Each text is split into overlapping chunks, so that every window of ``WIDTH`` bytes lies within a
chunk. Each filter is convolved with a chunk and max-pooled. A hidden layer encodes the chunk from
the pooled activations, and mean and max pooling over all chunks feed a single output probability.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sheetmill.llm.arrays import lengths_to_offsets, concat_ranges

CHUNK, STRIDE = 128, 120
WIDTH, N_FILTERS, N_HIDDEN = 4, 16, 16
CHUNKS_PER_STEP = 64
# This byte never occurs in UTF-8. Its very low activation masks padded windows out of max pooling.
_PADDING, _PADDING_RESPONSE = b"\xff", -1000


def split_into_chunks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks and the chunk count per text. A text's last chunk is aligned to its end."""
    padded = [text.ljust(CHUNK, _PADDING) for text in texts]
    lengths = np.array([len(text) for text in padded])
    n_chunks = 1 - (CHUNK - lengths) // STRIDE
    offsets = lengths_to_offsets(lengths)
    starts = np.repeat(offsets[:-1], n_chunks) + STRIDE * concat_ranges(
        0 * n_chunks, n_chunks
    )
    starts = np.minimum(starts, np.repeat(offsets[1:] - CHUNK, n_chunks))
    return (
        sliding_window_view(np.frombuffer(b"".join(padded), np.uint8), CHUNK)[starts],
        n_chunks,
    )


class ByteCnn(NamedTuple):
    """Network weights. ``filters`` is indexed by window offset, byte value and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> Self:
        """Initialize a network that predicts 0.5 for every text."""
        params = (
            rng.normal(0, 0.1, (WIDTH, 256, N_FILTERS)),
            rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
            np.zeros(N_HIDDEN),
            np.zeros(2 * N_HIDDEN),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def predict(self, texts: Sequence[bytes]) -> np.ndarray:
        chunks, n_chunks = split_into_chunks(texts)
        pooled = np.concatenate(
            [activations.max(axis=0) for activations in self._convolve(chunks)]
        )
        return self._combine(pooled, n_chunks)[-1]

    def gradient(self, texts: Sequence[bytes], labels: np.ndarray) -> Self:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        chunks, n_chunks = split_into_chunks(texts)
        pooled_batches = [
            (batch.max(axis=0), batch.argmax(axis=0))
            for batch in self._convolve(chunks)
        ]
        pooled, max_positions = map(np.concatenate, zip(*pooled_batches))
        states, embeddings, probs = self._combine(pooled, n_chunks)

        d_logits = (probs - labels) / len(texts)
        text_idx = np.repeat(np.arange(len(texts)), n_chunks)
        is_max = states == embeddings[text_idx, N_HIDDEN:]
        n_maxima = np.add.reduceat(is_max, lengths_to_offsets(n_chunks)[:-1], dtype=int)
        d_states = d_logits[text_idx, None] * (
            self.output[:N_HIDDEN] / n_chunks[text_idx, None]
            + self.output[N_HIDDEN:] * is_max / n_maxima[text_idx]
        )
        d_hidden = d_states * (1 - states**2)
        d_pooled = (d_hidden @ self.hidden.T).ravel()
        d_filters = np.empty(self.filters.shape)
        for offset in range(WIDTH):
            input_bytes = np.take_along_axis(
                chunks, max_positions + offset, axis=1
            ).astype(int)
            weight_idx = (input_bytes * N_FILTERS + np.arange(N_FILTERS)).ravel()
            d_filters[offset] = np.bincount(
                weight_idx, d_pooled, 256 * N_FILTERS
            ).reshape(256, -1)
        return type(self)(
            d_filters,
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ embeddings,
            d_logits.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield activations of shape (position, chunk, filter) in batches that fit in CPU cache."""
        n_positions = CHUNK - WIDTH + 1
        filters = self.filters.copy()
        filters[:, ord(_PADDING)] = _PADDING_RESPONSE
        for start in range(0, len(chunks), CHUNKS_PER_STEP):
            columns = chunks[start : start + CHUNKS_PER_STEP].T.astype(
                np.intp, order="C"
            )
            activations = filters[0].take(columns[:n_positions], axis=0)
            for offset in range(1, WIDTH):
                activations += filters[offset].take(
                    columns[offset : offset + n_positions], axis=0
                )
            yield activations

    def _combine(
        self, pooled: np.ndarray, n_chunks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return chunk hidden states, mean- and max-pooled text embeddings, and probabilities."""
        states = np.tanh(pooled.astype(float) @ self.hidden + self.hidden_bias)
        starts = lengths_to_offsets(n_chunks)[:-1]
        means = np.add.reduceat(states, starts) / n_chunks[:, None]
        embeddings = np.hstack([means, np.maximum.reduceat(states, starts)])
        return (
            states,
            embeddings,
            0.5 + 0.5 * np.tanh((embeddings @ self.output + self.output_bias) / 2),
        )


def fit(
    negatives: Sequence[bytes],
    positives: Sequence[bytes],
    n_steps: int,
    batch_size: int,
    seed: int,
) -> ByteCnn:
    """Train with Adam on class-balanced mini-batches."""
    rng = np.random.default_rng(seed)
    network = ByteCnn.untrained(rng)
    if not negatives or not positives:
        return network
    n_per_class = batch_size // 2
    labels = np.repeat([0, 1], n_per_class)
    moments = [np.zeros((2, *param.shape)) for param in network]
    for step in range(1, n_steps + 1):
        batch = [
            texts[i]
            for texts in (negatives, positives)
            for i in rng.choice(len(texts), n_per_class)
        ]
        learning_rate = 0.02 * min(1, 2 * (1 - step / (n_steps + 1)))
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            network, network.gradient(batch, labels), moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
    return network
