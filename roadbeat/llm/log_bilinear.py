"""A log-bilinear network (Mnih and Hinton, 2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the context symbols are projected linearly to a predicted embedding. A symbol's logit is the dot
product of its output embedding and the predicted embedding, plus its bias.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from roadbeat.llm.arrays import GOLDEN_GAMMA

TOKENS_PER_STEP = 2048
# Number of tokens that share one set of noise samples, so their logits can be computed as a matrix product.
TOKENS_PER_DRAW = 64
NOISE_SAMPLES = 16
TOKENS_PER_PRODUCT = 128
TOKENS_PER_LOOKUP = 16_384
CACHE_BITS = 22


class Network(NamedTuple):
    """Model parameters. The same structure also holds gradients and accumulated squared gradients."""

    inputs: np.ndarray
    mixing: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    @classmethod
    def initial(
        cls, n_inputs: int, unigram: np.ndarray, context: int, dimensions: int
    ) -> Network:
        """Initialize a network that predicts the ``unigram`` distribution for every context."""
        rng = np.random.default_rng(0)
        return cls(
            rng.normal(0, 0.1, (n_inputs, dimensions)).astype(np.float32),
            np.tile(np.eye(dimensions, dtype=np.float32) / context, (context, 1)),
            np.zeros((len(unigram), dimensions), np.float32),
            np.log(unigram).astype(np.float32),
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def with_values(self, flat_params: np.ndarray) -> Network:
        """Build a new network of the same shape from a flat parameter vector."""
        chunks = np.split(
            flat_params.astype(np.float32),
            np.cumsum([param.size for param in self])[:-1],
        )
        return Network(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, self))
        )

    def predictions(self, contexts: np.ndarray) -> np.ndarray:
        return (
            self.inputs.take(contexts, axis=0).reshape(len(contexts), len(self.mixing))
            @ self.mixing
        )

    def log_normalizers(self, predictions: np.ndarray) -> np.ndarray:
        """Compute the log-sum-exp of all output logits for each predicted embedding."""
        weights = np.vstack([self.outputs.T, self.biases])
        predictions = np.pad(predictions, ((0, 0), (0, 1)), constant_values=1)
        max_norm = np.linalg.norm(self.outputs, axis=1).max()
        logit_bounds = np.linalg.norm(predictions, axis=1) * max_norm + abs(
            self.biases.max()
        )
        ones = np.ones(weights.shape[1], np.float32)
        log_sums = np.zeros(len(predictions), np.float32)
        for start in range(0, len(predictions), TOKENS_PER_PRODUCT):
            rows = slice(start, start + TOKENS_PER_PRODUCT)
            logits = predictions[rows] @ weights
            # Subtract the maximum logit only when exp() could overflow or underflow.
            if logit_bounds[rows].max() > 70:
                log_sums[rows] = logits.max(axis=1)
                logits -= log_sums[rows, None]
            log_sums[rows] += np.log(np.exp(logits, out=logits) @ ones)
        return log_sums

    def gradient(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise: np.ndarray,
        unigram: np.ndarray,
    ) -> Network:
        """Compute the gradient of the noise-contrastive log-likelihood, with noise sampled from ``unigram``.

        The targets are split into equal-sized groups, and ``noise`` has one row of symbols per group.
        """
        n_groups, dim = len(noise), self.outputs.shape[1]
        offsets = self.biases - np.log(noise.shape[1] * unigram).astype(np.float32)
        context_emb = self.inputs.take(contexts, axis=0).reshape(len(targets), -1)
        predicted = context_emb @ self.mixing
        grouped = predicted.reshape(n_groups, -1, dim)
        target_emb = self.outputs.take(targets, axis=0)
        noise_emb = self.outputs.take(noise, axis=0)
        d_target = _sigmoid(
            -np.einsum("td,td->t", predicted, target_emb) - offsets[targets]
        )
        d_noise = -_sigmoid(
            grouped @ noise_emb.transpose(0, 2, 1) + offsets[noise][:, None, :]
        )

        d_predicted = d_target[:, None] * target_emb + (d_noise @ noise_emb).reshape(
            -1, dim
        )
        symbols = np.concatenate([targets, noise.ravel()])
        d_outputs = np.vstack(
            [
                d_target[:, None] * predicted,
                (d_noise.transpose(0, 2, 1) @ grouped).reshape(-1, dim),
            ]
        )
        return Network(
            _scatter_add(
                contexts.ravel(),
                (d_predicted @ self.mixing.T).reshape(-1, dim),
                len(self.inputs),
            ),
            context_emb.T @ d_predicted,
            _scatter_add(symbols, d_outputs, len(self.outputs)),
            np.bincount(
                symbols,
                np.concatenate([d_target, d_noise.sum(axis=1).ravel()]),
                len(self.biases),
            ),
        )


class Scorer:
    """Computes normalized log-probabilities. Normalizers are expensive, so they are cached for recent contexts."""

    def __init__(self, network: Network) -> None:
        self._network = network
        self._keys = np.zeros(1 << CACHE_BITS, np.uint64)
        self._normalizers = np.zeros(1 << CACHE_BITS, np.float32)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each target's probability, normalized over all output symbols."""
        chunks = (
            slice(start, start + TOKENS_PER_LOOKUP)
            for start in range(0, len(targets), TOKENS_PER_LOOKUP)
        )
        return np.concatenate(
            [self._score(contexts[chunk], targets[chunk]) for chunk in chunks]
        )

    def _score(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        network = self._network
        keys = np.ones(len(targets), np.uint64)
        for symbols in contexts.T:
            keys = keys * np.uint64(len(network.inputs) | 1) + symbols.astype(np.uint64)
        slots = (keys * GOLDEN_GAMMA >> np.uint64(64 - CACHE_BITS)).view(np.int64)
        predictions = network.predictions(contexts)
        normalizers = self._normalizers[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        normalizers[misses] = network.log_normalizers(predictions[misses])
        self._keys[slots[misses]], self._normalizers[slots[misses]] = (
            keys[misses],
            normalizers[misses],
        )
        logits = (
            np.einsum("td,td->t", predictions, network.outputs.take(targets, axis=0))
            + network.biases[targets]
        )
        return np.minimum(logits - normalizers, 0)


class Trainer:
    """Trains a copy of a network with AdaGrad."""

    def __init__(
        self, network: Network, unigram: np.ndarray, lr: float, seed: int
    ) -> None:
        self.network = network.with_values(network.flat())
        self._squares = network.with_values(np.ones_like(network.flat()))
        self._unigram = unigram
        self._random = np.random.default_rng(seed)
        # Use lower learning rates for the mixing matrix, which every token updates, and for the biases, which are
        # already initialized to the unigram log-probabilities.
        self._rates = (lr, lr / 10, lr, lr / 10)

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Run one training pass over all the given tokens in random order."""
        order = self._random.permutation(len(targets))
        order = np.resize(order, len(order) + -len(order) % TOKENS_PER_DRAW)
        for start in range(0, len(order), TOKENS_PER_STEP):
            batch = order[start : start + TOKENS_PER_STEP]
            noise = self._noise(len(batch) // TOKENS_PER_DRAW * NOISE_SAMPLES).reshape(
                -1, NOISE_SAMPLES
            )
            gradient = self.network.gradient(
                contexts.take(batch, axis=0), targets[batch], noise, self._unigram
            )
            for param, sum_squares, grad, lr in zip(
                self.network, self._squares, gradient, self._rates
            ):
                sum_squares += grad * grad
                param += lr * grad / np.sqrt(sum_squares)

    def _noise(self, n_samples: int) -> np.ndarray:
        """Sample symbols from the unigram distribution. Systematic sampling keeps counts near their expected values."""
        quantiles = (
            self._random.permutation(n_samples) + self._random.random()
        ) / n_samples
        return self._unigram.cumsum()[:-1].searchsorted(quantiles)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(
    row_indices: np.ndarray, vectors: np.ndarray, n_rows: int
) -> np.ndarray:
    """Sum ``vectors`` by row index into a matrix with ``n_rows`` rows."""
    sums = np.zeros((n_rows, vectors.shape[1]), vectors.dtype)
    flat_indices = row_indices.astype(np.intp)[:, None] * vectors.shape[1] + np.arange(
        vectors.shape[1]
    )
    np.add.at(sums.ravel(), flat_indices.ravel(), vectors.ravel())
    return sums
