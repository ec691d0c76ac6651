"""A locality-sensitive hashing (LSH) index for unit vectors that works even when they all point in a similar direction.

Vectors are hashed by their offsets from the centroid, whose directions are spread out even if the vectors are not.
Each band key combines a few hash digits, each identifying the random direction with the largest projection of the
offset (Andoni et al., 2015). The shorter an offset, the wider its angle to a neighbour's offset can be, so the number
of bands per vector depends on its radius. Core vectors, which are too close to the centroid for angles to be
informative, all share one extra bucket. This bounds the probability of missing a pair regardless of its location.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_MIN_BUCKETS = 64
_MAX_DIRECTIONS = 512
_ANGLES = np.linspace(0, math.pi / 2, 25)
_TRIALS = 8000
# A unit vector is at most 2 from any mean of unit vectors, so this radius puts every vector in the core.
_ALL_IN_CORE = 3


def _signed_argmax(projections: np.ndarray) -> np.ndarray:
    """Encode the column index and sign of each row's largest-magnitude entry as one integer."""
    columns = np.abs(projections).argmax(axis=1)
    return 2 * columns + (projections[np.arange(len(projections)), columns] > 0)


def _estimate_collision_rates(num_directions: int, seed: int) -> np.ndarray:
    """Estimate the per-digit collision rate at each of `_ANGLES`. Gaussian projections make it independent of dimension."""
    parallel, orthogonal = np.random.default_rng(seed).standard_normal(
        (2, _TRIALS, num_directions), np.float32
    )
    base_hashes = _signed_argmax(parallel)
    rates = [
        np.mean(
            _signed_argmax(math.cos(angle) * parallel + math.sin(angle) * orthogonal)
            == base_hashes
        )
        for angle in _ANGLES
    ]
    return np.clip(rates, 0.5 / num_directions, 1 - 1 / _TRIALS)


class DirectionIndex(NamedTuple):
    """An LSH index that misses at most `miss_rate` of the pairs `distance` apart. Assumes all radii are at least `least_radius`."""

    distance: float
    miss_rate: float
    least_radius: float
    core_radius: float
    digits: int
    directions: int
    agreement: np.ndarray
    seed: int

    @classmethod
    def planned(
        cls,
        radii: np.ndarray,
        counts: np.ndarray,
        min_radius: float,
        cosine_threshold: float,
        miss_rate: float,
        bucket_rows: int,
        seed: int,
    ) -> DirectionIndex:
        """Plan an index from a histogram of `radii`, with about `bucket_rows` per bucket and the core that minimizes candidate pairs."""
        num_buckets = max(_MIN_BUCKETS, counts.sum() / bucket_rows)
        num_digits = math.ceil(math.log(num_buckets, 2 * _MAX_DIRECTIONS))
        num_directions = math.ceil(num_buckets ** (1 / num_digits) / 2)
        distance = math.sqrt(2 - 2 * cosine_threshold)
        index = cls(
            distance,
            miss_rate,
            min_radius,
            0,
            num_digits,
            num_directions,
            _estimate_collision_rates(num_directions, seed),
            seed,
        )

        def estimate_pair_count(candidate: DirectionIndex) -> float:
            core_count = counts[candidate.in_core(radii)].sum(dtype=np.float64)
            return core_count**2 + counts @ candidate.bands(radii) * (
                counts.sum() / num_buckets
            )

        candidates = [
            index._replace(core_radius=float(radius))
            for radius in [min_radius, *radii, _ALL_IN_CORE]
        ]
        return min(
            (
                candidate
                for candidate in candidates
                if np.isfinite(candidate.bands(np.zeros(1))).all()
            ),
            key=estimate_pair_count,
        )

    @property
    def key_type(self) -> np.dtype:
        return np.min_scalar_type((2 * self.directions) ** self.digits - 1)

    def in_core(self, radii: np.ndarray) -> np.ndarray:
        return radii < self.core_radius

    def bands(self, radii: np.ndarray) -> np.ndarray:
        """Return the band count each vector needs to cover the widest angle to a neighbour of equal or smaller radius.

        No finite count suffices beyond a right angle, so `planned` puts every radius that allows such an angle in the core.
        """
        clamped_radii = np.maximum(
            radii, max(self.core_radius, np.finfo(np.float32).eps)
        )
        neighbour_radii = np.sqrt(
            (clamped_radii**2 - self.distance**2).clip(0)
        ).clip(max(self.least_radius, 1e-9), clamped_radii)
        max_angles = np.arccos(
            (
                (clamped_radii**2 + neighbour_radii**2 - self.distance**2)
                / (2 * clamped_radii * neighbour_radii)
            ).clip(-1, 1)
        )
        collision_rates = np.exp(
            self.digits * np.interp(max_angles, _ANGLES, np.log(self.agreement))
        )
        return np.where(
            max_angles <= _ANGLES[-1],
            np.ceil(math.log(self.miss_rate) / np.log1p(-collision_rates)),
            np.inf,
        )

    def keys(self, offsets: np.ndarray, radii: np.ndarray) -> list[bytes]:
        """Return each vector's band keys, packed as bytes."""
        band_counts = self.bands(radii).astype(np.int64)
        offsets = offsets.astype(np.float32)
        keys = np.zeros((len(offsets), band_counts.max()), self.key_type)
        for band in range(keys.shape[1]):
            rows = np.flatnonzero(band_counts > band)
            key = 0
            shape = (self.digits, offsets.shape[1], self.directions)
            for directions in np.random.default_rng(
                [self.seed, 1, band]
            ).standard_normal(shape, np.float32):
                key = key * 2 * self.directions + _signed_argmax(
                    offsets[rows] @ directions
                )
            keys[rows, band] = key
        return [
            row_keys[:count].tobytes() for row_keys, count in zip(keys, band_counts)
        ]
