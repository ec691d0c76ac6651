"""Compute the leading eigenpairs of a covariance matrix by contour integration (FEAST; Polizzi, 2009).

Integrating the resolvent around an interval projects onto the eigenvectors inside it. A quadrature of that integral,
which takes a few complex shifted solves, filters a random subspace, and Rayleigh-Ritz extracts the eigenpairs from it.
Sylvester's law of inertia gives the eigenvalue count of each interval, so missing eigenpairs are always detected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_QUADRATURE_NODES = 8
# The filter response is small beyond this fraction of the interval width on either side, so subspaces cover this margin.
_MARGIN = 0.25
_MAX_EIGENVALUES_PER_SUBSPACE = 16
_SUBSPACE_OVERSAMPLING = 2
_MAX_ITERATIONS = 8
# Both values are relative to the matrix norm.
_MIN_INTERVAL_WIDTH = 1e-9
_RESIDUAL_TOLERANCE = 1e-14


class InertiaCounter:
    """Counts a symmetric matrix's eigenvalues above any shift, using the pivots of its shifted tridiagonal form."""

    def __init__(self, matrix: np.ndarray):
        work = np.array(matrix, np.float64)
        self.couplings = np.zeros(len(work))
        for idx in range(1, len(work)):
            reflector = work[idx:, idx - 1].copy()
            submatrix = work[idx:, idx:]
            self.couplings[idx] = reflector @ reflector
            if self.couplings[idx] > 0:
                reflector[0] += np.copysign(np.sqrt(self.couplings[idx]), reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = 2 * np.outer(
                    reflector, product - (reflector @ product) * reflector
                )
                submatrix -= update + update.T
        self.diagonal = work.diagonal()

    def above(self, shifts: np.ndarray | list[float]) -> np.ndarray:
        shifts = np.asarray(shifts)
        pivots = np.ones(len(shifts))
        positive_counts = np.zeros(len(shifts), np.int64)
        for diagonal_entry, off_diagonal_sq in zip(self.diagonal, self.couplings):
            pivots = diagonal_entry - shifts - off_diagonal_sq / pivots
            pivots[pivots == 0] = -np.finfo(np.float64).eps ** 2
            positive_counts += pivots > 0
        return positive_counts

    def between(self, low: float, high: float, margin: float = 0) -> int:
        padding = margin * (high - low)
        return int(np.subtract(*self.above([low - padding, high + padding])))


def _slice_spectrum(
    inertia: InertiaCounter, low: float, high: float
) -> Iterator[tuple[float, float]]:
    """Yield intervals in descending order, each needing only a small subspace unless it contains one tight cluster."""
    num_eigenvalues = inertia.between(low, high)
    if not num_eigenvalues:
        return
    if (
        inertia.between(low, high, _MARGIN) <= _MAX_EIGENVALUES_PER_SUBSPACE
        or high - low < _MIN_INTERVAL_WIDTH
    ):
        yield low, high
        return
    # With more bins than eigenvalues, at least one is empty, and splitting at its midpoint avoids every eigenvalue.
    bin_edges = np.linspace(
        0.75 * low + 0.25 * high, 0.25 * low + 0.75 * high, num_eigenvalues + 2
    )
    gap_midpoints = (bin_edges[:-1] + bin_edges[1:])[
        np.diff(inertia.above(bin_edges)) == 0
    ] / 2
    split_point = gap_midpoints[len(gap_midpoints) // 2]
    yield from _slice_spectrum(inertia, split_point, high)
    yield from _slice_spectrum(inertia, low, split_point)


def apply_contour_filter(
    matrix: np.ndarray, basis: np.ndarray, low: float, high: float
) -> np.ndarray:
    """Approximate the projection of `basis` onto an interval's eigenvectors by Gauss quadrature on a circular contour.

    By conjugate symmetry, only the upper half of the circle needs to be solved.
    """
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_NODES)
    offsets = (high - low) / 2 * np.exp(0.5j * np.pi * (1 + nodes))
    identity = np.eye(len(matrix))
    solutions = (
        np.linalg.solve(((low + high) / 2 + offset) * identity - matrix, basis)
        for offset in offsets
    )
    return sum(
        weight / 2 * (offset * solution).real
        for weight, offset, solution in zip(weights, offsets, solutions)
    )


def _find_eigenpairs_in_interval(
    matrix: np.ndarray,
    inertia: InertiaCounter,
    low: float,
    high: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Run filtered subspace iteration until the number of converged Ritz pairs in the interval matches its inertia count."""
    expected_count = inertia.between(low, high)
    subspace_size = inertia.between(low, high, _MARGIN) + _SUBSPACE_OVERSAMPLING
    tolerance = _RESIDUAL_TOLERANCE * np.sqrt(len(matrix))
    while True:
        vectors = rng.normal(size=(len(matrix), min(subspace_size, len(matrix))))
        for _ in range(_MAX_ITERATIONS):
            basis = np.linalg.qr(apply_contour_filter(matrix, vectors, low, high)).Q
            values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
            vectors = basis @ rotation
            converged = (
                np.linalg.norm(matrix @ vectors - vectors * values, axis=0) <= tolerance
            )
            indices = np.flatnonzero(
                converged & (values > low - tolerance) & (values <= high)
            )[::-1][:expected_count]
            if len(indices) == expected_count:
                return values[indices], vectors[:, indices]
        if subspace_size >= len(matrix):
            raise ArithmeticError(
                f"Only {len(indices)} of the {expected_count} eigenvalues in an interval converged"
            )
        subspace_size *= 2


def compute_leading_eigenpairs(
    matrix: np.ndarray, count: int, floor: float, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `count` eigenvalues above `floor` in descending order, and their unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary orthonormal eigenspace basis.
    """
    values = np.zeros(0)
    vectors = np.zeros((len(matrix), 0))
    norm = np.linalg.norm(matrix)
    if norm <= floor:
        return values, vectors
    scaled = matrix / norm
    rng = np.random.default_rng(seed)
    inertia = InertiaCounter(scaled)
    for low, high in _slice_spectrum(inertia, floor / norm, 1 + _MARGIN):
        interval_values, interval_vectors = _find_eigenpairs_in_interval(
            scaled, inertia, low, high, rng
        )
        values = np.append(values, interval_values)[:count]
        vectors = np.hstack([vectors, interval_vectors])[:, :count]
        if len(values) == count:
            break
    dominant_entries = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    return values * norm, vectors * np.sign(dominant_entries)
