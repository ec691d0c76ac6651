"""Binary quantization of unit vectors for unbiased inner product estimates with confidence bounds (Gao and Long, 2024).

Each vector is zero-padded, randomly rotated and quantized to its sign bits. Dividing the code by the
correction factor (its inner product with the vector) gives the vector plus an isotropic error orthogonal
to it. Each vector gets two codes from independent rotations, so the inner product of one vector's first
code and another's second code is also unbiased.
"""

from __future__ import annotations

import math

import numpy as np

_MIN_BITS = 256


class Quantizer:
    """Binary quantizer with two independent random rotations for vectors of a fixed dimension."""

    def __init__(self, dimensions: int, seed: int):
        self.bits = max(_MIN_BITS, math.ceil(dimensions / 8) * 8)
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((2, self.bits, dimensions))
        )
        self.rotations = (
            q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]
        ).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return both bit-packed codes and both correction factors for each vector."""
        rotated = np.stack(
            [
                unit_vectors.astype(np.float32) @ rotation.T
                for rotation in self.rotations
            ],
            axis=1,
        )
        codes = np.packbits(rotated.reshape(len(unit_vectors), -1) > 0, axis=1)
        return codes, np.abs(rotated).sum(axis=2) / np.float32(math.sqrt(self.bits))

    def _restored(
        self, codes: np.ndarray, factors: np.ndarray, rotation_idx: int
    ) -> np.ndarray:
        signs = (
            np.unpackbits(codes, axis=1).reshape(len(codes), 2, -1)[:, rotation_idx]
            * np.float32(2)
            - 1
        )
        return (
            signs
            @ self.rotations[rotation_idx]
            / (factors[:, rotation_idx, None] * np.float32(math.sqrt(self.bits)))
        )

    def estimate(
        self,
        codes: np.ndarray,
        factors: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate cosine similarities between rows `left` and `right`, with upper bounds on their standard errors."""
        estimates = (
            self._restored(codes[left], factors[left], 0)
            @ self._restored(codes[right], factors[right], 1).T
        )
        variances = (np.outer(factors[left, 0] ** -2, factors[right, 1] ** -2) - 1) / (
            self.bits - 1
        )
        return estimates, np.sqrt(variances.clip(0))
