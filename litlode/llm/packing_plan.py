"""Compute a bin packing plan from a chunk length histogram using linear grouping (de la Vega and Lueker, 1981).

Large lengths are sorted into groups of equal cardinality and rounded up to each group's maximum. With few
distinct sizes, the best mix of sequence configurations is a small linear program (Gilmore and Gomory, 1961).
Actual lengths then replace the rounded ones, and the remaining chunks are packed by best-fit decreasing.

Sequences with the same layout are processed as a single run, so the cost depends only on the capacity and not
on the number of chunks.
"""

from __future__ import annotations

import bisect
import collections
import logging
from typing import NamedTuple

import numpy as np

_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 30
_TOLERANCE = 1e-9

log = logging.getLogger(__name__)


class Placement(NamedTuple):
    """Assignment of `pieces` equal-length chunks, starting at `first_rank`, to consecutive sequences.

    Each sequence holds `per_sequence` contiguous chunks starting at `offset`.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    first: int
    sequences: int
    used: int


def build_linear_groups(
    counts: dict[int, int], num_groups: int
) -> dict[int, collections.Counter]:
    """Map each rounded size to its chunk counts by length, longest first. Groups that round to one size are merged."""
    total, assigned = sum(counts.values()), 0
    cardinality = -(-total // num_groups)
    groups = collections.defaultdict(collections.Counter)
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            if assigned % cardinality == 0:
                group = groups[length]
            num_chunks = min(remaining, cardinality - assigned % cardinality)
            group[length] += num_chunks
            remaining = remaining - num_chunks
            assigned = assigned + num_chunks
    return dict(groups)


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the count of each size in the optimal configuration."""
    best = np.zeros(2 * capacity + 1)
    last_item = np.zeros(capacity + 1, np.int64)
    min_size = sizes.min()
    best[capacity + 1 :] = -np.inf
    for low in range(min_size, capacity + 1, min_size):
        capacities = np.arange(low, min(low + min_size, capacity + 1))
        candidate_values = best[capacities[:, None] - sizes] + values.clip(0)
        last_item[capacities] = candidate_values.argmax(axis=1)
        best[capacities] = candidate_values[capacities - low, last_item[capacities]]
    configuration = np.zeros(len(sizes))
    remaining = capacity
    while remaining >= min_size:
        configuration[last_item[remaining]] += values[last_item[remaining]] > 0
        remaining -= sizes[last_item[remaining]]
    return configuration


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (one per row) and fractional counts that meet the demands in the fewest sequences.

    Uses the simplex method with knapsack-based column generation. Every iteration is feasible, so if the pivot
    limit is reached, all demands are still met and a warning reports an upper bound on the optimality gap.
    """
    basis = np.diag(capacity // sizes).astype(np.float64)
    inverse = np.diag(1 / np.diag(basis))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        duals = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, duals, capacity)
        if duals @ entering <= 1 + _OPTIMALITY_GAP:
            break
        direction = inverse @ entering
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            ((inverse @ demands)[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        pivot = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot)
        basis[leaving], inverse[leaving] = entering, pivot
    else:
        log.warning(
            "packing: the pivots ran out at most %.2f%% above the optimum",
            100 * (duals @ entering - 1),
        )
    return basis.astype(np.int64), (inverse @ demands).clip(0)


class _Packer:
    """Assigns chunks to runs of sequences and keeps open runs sorted by remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.placed = collections.Counter()
        self.placements = []
        self.open: list[tuple[int, _SequenceRun]] = []

    def new_run(self, num_sequences: int) -> _SequenceRun:
        self.sequences += num_sequences
        return _SequenceRun(self.sequences - num_sequences, num_sequences, 0)

    def put(
        self, run: _SequenceRun, length: int, num_sequences: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Add chunks to the first `num_sequences` of a run, and return the updated and unchanged parts of the run."""
        num_chunks = num_sequences * per_sequence
        self.placements.append(
            Placement(
                length,
                self.placed[length],
                num_chunks,
                run.first,
                per_sequence,
                run.used,
            )
        )
        self.placed[length] += num_chunks
        updated_run = _SequenceRun(
            run.first, num_sequences, run.used + per_sequence * length
        )
        return updated_run, _SequenceRun(
            run.first + num_sequences, run.sequences - num_sequences, run.used
        )

    def release(self, *runs: _SequenceRun) -> None:
        for run in runs:
            if run.sequences and run.used < self.capacity:
                bisect.insort(self.open, (self.capacity - run.used, run))

    def substitute(
        self, runs: list[_SequenceRun], group: collections.Counter
    ) -> list[_SequenceRun]:
        """Assign each sequence one chunk from `group`, at its actual length, until the group is exhausted."""
        result = []
        for run in runs:
            while run.sequences and group:
                length, remaining = next(iter(group.items()))
                updated_run, run = self.put(
                    run, length, min(remaining, run.sequences), 1
                )
                group -= collections.Counter({length: updated_run.sequences})
                result.append(updated_run)
            result += [run] if run.sequences else []
        return result

    def best_fit(self, length: int, remaining: int) -> None:
        """Pack `remaining` chunks by best fit, opening new sequences only when no open one has enough capacity."""
        while remaining:
            idx = bisect.bisect_left(self.open, (length,))
            run = (
                self.open.pop(idx)[1]
                if idx < len(self.open)
                else self.new_run(-(-remaining // (self.capacity // length)))
            )
            per_sequence = min(remaining, (self.capacity - run.used) // length)
            num_sequences = min(run.sequences, remaining // per_sequence)
            self.release(*self.put(run, length, num_sequences, per_sequence))
            remaining -= num_sequences * per_sequence


def plan_packing(
    counts: dict[int, int], capacity: int, num_groups: int, small_fraction: float
) -> list[Placement]:
    """Plan placements for `counts[length]` chunks per length. Lengths up to `small_fraction * capacity` skip the LP."""
    packer = _Packer(capacity)
    large_counts = {
        length: count
        for length, count in counts.items()
        if small_fraction * capacity < length < capacity
    }
    if groups := build_linear_groups(large_counts, num_groups):
        sizes = np.array(list(groups))
        demands = np.array([group.total() for group in groups.values()])
        for configuration, multiplicity in zip(
            *solve_configuration_lp(sizes, demands, capacity)
        ):
            slots = [groups[size] for size in np.repeat(sizes, configuration)]
            runs = [
                packer.new_run(min(int(multiplicity + _TOLERANCE), slots[0].total()))
            ]
            for group in slots:
                runs = packer.substitute(runs, group)
            packer.release(*runs)
    for length in sorted(counts, reverse=True):
        packer.best_fit(length, counts[length] - packer.placed[length])
    return packer.placements
