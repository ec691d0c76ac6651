"""The neural network used by `pseudo_likelihood` to predict a masked symbol from the tokens on both sides of it.

A symbol is predicted bit by bit with a hierarchical softmax (Morin and Bengio, 2005). Each bit is conditioned on the
context window, and its prior is the bit's frequency given the preceding bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Clipping logits keeps every exponential well within the float32 range.
_MAX_LOGIT = 25
_MOMENTUM, _VARIANCE_MEMORY = 0.9, 0.99


class SymbolBitPaths(NamedTuple):
    """For each symbol and bit: the bit's value as -1 or 1, and the prior log-odds of that value."""

    signs: np.ndarray
    log_odds: np.ndarray


class WindowNetwork(NamedTuple):
    """The network architecture: concatenated embeddings, one ReLU layer, and a logistic unit for each bit.

    Symbols with the same leading `input_bits` bits share an embedding. The weights are one flat array, so that
    independently trained replicas are easy to average.
    """

    bits: int = 16
    input_bits: int = 14
    reach: int = 2
    embedding: int = 8
    hidden: int = 24

    @property
    def symbols(self) -> int:
        return 2**self.bits

    def inputs_of(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's embedding index. Index 0 is reserved for padding beyond either end of a text."""
        return 1 + (symbols >> self.bits - self.input_bits)

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        dense_shapes = (
            (2 * self.reach * self.embedding, self.hidden),
            (1, self.hidden),
            (self.hidden, self.bits),
        )
        return [(1 + 2**self.input_bits, self.embedding), *dense_shapes]

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        offsets = np.cumsum([math.prod(shape) for shape in self._shapes])
        return [
            layer.reshape(shape)
            for layer, shape in zip(np.split(weights, offsets), self._shapes)
        ]

    def paths(self, symbol_counts: np.ndarray) -> SymbolBitPaths:
        signs, log_odds = np.empty((2, self.bits, self.symbols), np.float32)
        for depth in range(self.bits):
            log_counts = np.log(
                symbol_counts.reshape(2**depth, 2, -1).sum(axis=2, keepdims=True)
            )
            signs[depth].reshape(2**depth, 2, -1)[:] = [[-1], [1]]
            log_odds[depth].reshape(2**depth, 2, -1)[:] = (
                log_counts - log_counts[:, ::-1]
            )
        return SymbolBitPaths(signs.T.copy(), log_odds.T.copy())

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return initial weights that predict each symbol's prior regardless of context."""
        weights = (
            np.random.default_rng(seed)
            .normal(0, 0.2, sum(map(math.prod, self._shapes)))
            .astype(np.float32)
        )
        self.layers(weights)[-1][:] = 0
        return weights

    def _forward(
        self,
        weights: np.ndarray,
        paths: SymbolBitPaths,
        contexts: np.ndarray,
        targets: np.ndarray,
    ) -> tuple:
        """Return the inputs, the hidden activations, and each target bit's sign and the odds against it."""
        embeddings, hidden_weights, hidden_bias, output_weights = self.layers(weights)
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = inputs @ hidden_weights + hidden_bias
        hidden *= hidden > 0
        signs = paths.signs.take(targets, axis=0)
        logits = (hidden @ output_weights) * signs + paths.log_odds.take(
            targets, axis=0
        )
        return inputs, hidden, signs, np.exp(-logits.clip(-_MAX_LOGIT, _MAX_LOGIT))

    def log_probabilities(
        self,
        weights: np.ndarray,
        paths: SymbolBitPaths,
        contexts: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        odds_against = self._forward(weights, paths, contexts, targets)[-1]
        return np.log(1 + odds_against) @ np.full(self.bits, -1, weights.dtype)

    def gradient(
        self,
        weights: np.ndarray,
        paths: SymbolBitPaths,
        contexts: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the targets' mean negative log-likelihood."""
        embeddings, hidden_weights, _, output_weights = self.layers(weights)
        inputs, hidden, signs, odds_against = self._forward(
            weights, paths, contexts, targets
        )
        output_grads = signs * odds_against / (-1 - odds_against)
        hidden_grads = (output_grads @ output_weights.T) * (hidden > 0)
        weights_by_dim = (
            hidden_weights.reshape(-1, self.embedding, self.hidden)
            .swapaxes(0, 1)
            .reshape(-1, self.hidden)
        )
        input_grads = (weights_by_dim @ hidden_grads.T).reshape(self.embedding, -1)
        embedding_ids = contexts.T.ravel()

        gradient = np.empty_like(weights)
        layer_grads = self.layers(gradient)
        layer_grads[0][:] = np.array(
            [
                np.bincount(embedding_ids, dim_grads, len(embeddings))
                for dim_grads in input_grads
            ],
            weights.dtype,
        ).T
        layer_grads[1][:], layer_grads[2][:] = inputs.T @ hidden_grads, np.einsum(
            "ij->j", hidden_grads
        )
        layer_grads[3][:] = hidden.T @ output_grads
        return np.divide(gradient, len(targets), out=gradient)

    def train(
        self,
        weights: np.ndarray,
        paths: SymbolBitPaths,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rate: float,
    ) -> tuple[np.ndarray, int]:
        """Run one Adam step per batch of (contexts, targets). Return the new weights and the number of windows seen."""
        weights, first_moment, second_moment, num_windows = (
            weights.copy(),
            np.zeros_like(weights),
            np.zeros_like(weights),
            0,
        )
        for step, (contexts, targets) in enumerate(batches, 1):
            # The epsilon keeps the moving averages of unused embeddings from decaying into slow subnormal numbers.
            gradient = self.gradient(weights, paths, contexts, targets) + 1e-15
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _VARIANCE_MEMORY) * (
                gradient * gradient - second_moment
            )
            step_size = (
                learning_rate
                * math.sqrt(1 - _VARIANCE_MEMORY**step)
                / (1 - _MOMENTUM**step)
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            num_windows += len(targets)
        return weights, num_windows
