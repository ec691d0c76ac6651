"""An exact Hamming self-join of 64-bit fingerprints using the general pigeonhole principle (Qin et al., 2018).

The bits are divided into partitions, and each partition gets a threshold of at least -1. If the sum of
(threshold + 1) over all partitions equals distance + 1, then any fingerprint within that distance is within the
threshold in at least one partition. Thresholds are allocated per fingerprint to avoid the partitions in which
it has many candidates. The partitioning and thresholds affect only the cost, never the result.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count_if, expr

from litlode.functions.arrays import get_segment_positions, get_segment_offsets
from litlode.llm.batches import slice_batches, tree_sum
from litlode.llm.groups import reduce_to_star_edges
from litlode.operators.joins import materialize_lookup_table
from litlode.session import estimate_partitions_for_rows

BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 50
_HISTOGRAM_BITS = 13
_ENTRY_BYTES_PER_FINGERPRINT = 1024
_BATCH_ROWS = 1 << 20
_ALLOCATION_BYTES = 1 << 17


def _to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _hamming_ball_size(width: int, radius: int) -> int:
    """Return the number of `width`-bit values within Hamming distance `radius` of a given value."""
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


def choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the number of bit partitions with the lowest cost, assuming uniformly distributed fingerprints."""

    def estimate_cost(num_parts: int) -> float:
        num_probes = sum(
            _hamming_ball_size(
                BITS // num_parts, (distance + 1 + part) // num_parts - 1
            )
            for part in range(num_parts)
        )
        return (
            num_parts + num_probes
        ) * _PROBE_COST + num_probes * num_fingerprints / 2 ** (BITS / num_parts)

    return min(range(1, min(distance + 1, BITS) + 1), key=estimate_cost)


def group_bits(correlation: np.ndarray, num_parts: int) -> list[list[int]]:
    """Group correlated bits into the same partition, which keeps the other partitions selective."""
    affinity = np.abs(correlation) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for part in range(num_parts):
        group = []
        for _ in range((BITS + part) // num_parts):
            group.append(
                unassigned.pop(
                    int(
                        affinity[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each row's lowest-cost valid thresholds by dynamic programming over `costs[row, partition, threshold + 1]`."""
    num_rows, num_parts, num_budgets = costs.shape
    min_costs, allocations = costs[:, 0], np.zeros(costs.shape, np.int64)
    allocations[:, 0] = np.arange(num_budgets)
    for part in range(1, num_parts):
        options = [
            min_costs[:, budget::-1] + costs[:, part, : budget + 1]
            for budget in range(num_budgets)
        ]
        allocations[:, part] = np.column_stack(
            [option.argmin(axis=1) for option in options]
        )
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    remaining_budget = np.full(num_rows, num_budgets - 1)
    selected = np.zeros((num_rows, num_parts), np.int64)
    for part in reversed(range(num_parts)):
        selected[:, part] = allocations[np.arange(num_rows), part, remaining_budget]
        remaining_budget -= selected[:, part]
    return selected - 1


def _split_into_segments(group: list[int]) -> list[np.ndarray]:
    """Split a partition's bits into segments narrow enough for an exact histogram."""
    return np.array_split(group, math.ceil(len(group) / _HISTOGRAM_BITS))


def _get_segment_values(bits: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))


def _compute_distance_distribution(
    frequencies: np.ndarray, distance: int
) -> np.ndarray:
    """For each value, sum the relative frequencies of the values at each exact Hamming distance up to `distance`."""
    table = np.zeros((len(frequencies), distance + 1))
    table[:, 0] = frequencies
    for bit in range(_HISTOGRAM_BITS):
        table[:, 1:] += table[np.arange(len(frequencies)) ^ (1 << bit), :-1]
    return table.astype(np.float32)


class BitPartition(NamedTuple):
    """A partition's bit positions, with one `_compute_distance_distribution` table per segment."""

    bits: list[int]
    tables: list[np.ndarray]

    def costs(self, bits: np.ndarray, num_fingerprints: int) -> np.ndarray:
        """Estimate probe plus candidate cost per fingerprint and threshold (from -1), assuming independent segments."""
        pmf, *other_pmfs = (
            table[_get_segment_values(bits, segment)]
            for segment, table in zip(_split_into_segments(self.bits), self.tables)
        )
        radii = range(pmf.shape[1])
        for other_pmf in other_pmfs:
            pmf = np.column_stack(
                [
                    (pmf[:, : radius + 1] * other_pmf[:, radius::-1]).sum(axis=1)
                    for radius in radii
                ]
            )
        probe_counts = np.array(
            [_hamming_ball_size(len(self.bits), radius) for radius in radii], np.float64
        )
        return np.pad(
            num_fingerprints * pmf.cumsum(axis=1) + _PROBE_COST * probe_counts,
            ((0, 0), (1, 0)),
        )

    def flips(self, bit_counts: range) -> np.ndarray:
        """Return every mask over the partition's bits whose number of set bits is in `bit_counts`."""
        subsets = (
            subset
            for count in bit_counts
            for subset in itertools.combinations(self.bits, count)
        )
        return np.array(
            [sum(1 << bit for bit in subset) for subset in subsets], np.uint64
        ).view(np.int64)


def plan_partitions(
    fingerprints: DataFrame, num_fingerprints: int, distance: int, num_parts: int
) -> list[BitPartition]:
    """Plan the bit partitions in two passes over all fingerprints: bit correlations, then segment histograms."""

    def iter_bit_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            _to_bit_matrix(batch[0].to_numpy())
            for batch in slice_batches(batches, _ALLOCATION_BYTES)
        )

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        return (bits.T @ bits for bits in map(np.float32, iter_bit_matrices(batches)))

    cooccurrence = tree_sum(fingerprints, BITS * BITS, compute_gram_matrices).reshape(
        BITS, BITS
    ) / max(num_fingerprints, 1)
    covariance = cooccurrence - np.outer(np.diag(cooccurrence), np.diag(cooccurrence))
    stddev = np.sqrt(np.diag(covariance).clip(1e-12))
    groups = group_bits(covariance / np.outer(stddev, stddev), num_parts)
    segments = [segment for group in groups for segment in _split_into_segments(group)]

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        for bits in iter_bit_matrices(batches):
            yield [
                np.bincount(
                    _get_segment_values(bits, segment), minlength=1 << _HISTOGRAM_BITS
                )
                for segment in segments
            ]

    counts = tree_sum(
        fingerprints, len(segments) << _HISTOGRAM_BITS, compute_histograms
    ).reshape(len(segments), -1)
    tables = (
        _compute_distance_distribution(frequencies, distance)
        for frequencies in counts / max(num_fingerprints, 1)
    )
    return [
        BitPartition(group, [next(tables) for _ in _split_into_segments(group)])
        for group in groups
    ]


def _build_index_entries(
    fingerprints: DataFrame, partitions: list[BitPartition], num_fingerprints: int
) -> DataFrame:
    """For each fingerprint and bit partition, emit entries for its own key and every key within its threshold."""

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _ALLOCATION_BYTES):
            values = batch[0].to_numpy()
            bits = _to_bit_matrix(values)
            thresholds = allocate_thresholds(
                np.stack(
                    [part.costs(bits, num_fingerprints) for part in partitions], axis=1
                )
            )
            for part_index, part in enumerate(partitions):
                (mask,) = part.flips(range(len(part.bits), len(part.bits) + 1))
                for threshold in np.unique(thresholds[:, part_index]):
                    selected = values[thresholds[:, part_index] == threshold]
                    flip_masks = part.flips(range(max(threshold, 0) + 1))
                    for chunk in np.array_split(
                        selected,
                        math.ceil(len(selected) * len(flip_masks) / _BATCH_ROWS),
                    ):
                        repeated = np.repeat(chunk, len(flip_masks))
                        tiled_masks = np.tile(flip_masks, len(chunk))
                        key_columns = {
                            "part": np.full(len(repeated), part_index),
                            "key": repeated & mask ^ tiled_masks,
                        }
                        role_columns = {
                            "is_member": tiled_masks == 0,
                            "is_probe": np.full(len(repeated), threshold >= 0),
                        }
                        yield pa.record_batch(
                            key_columns | {"fingerprint": repeated} | role_columns
                        )

    return fingerprints.mapInArrow(
        generate_entries,
        "part bigint, key bigint, fingerprint bigint, is_member boolean, is_probe boolean",
    )


def _group_into_cells(entries: DataFrame, cell_rows: int, num_tasks: int) -> DataFrame:
    """Collect (probes, members) per key, salting skewed keys into a grid of cells with about `cell_rows` of each."""
    block_counts = [
        ceil(count_if(f"is_{role}") / cell_rows).alias(f"{role}_blocks")
        for role in ("probe", "member")
    ]
    skewed_keys = (
        entries.groupBy("part", "key")
        .agg(*block_counts)
        .filter("greatest(probe_blocks, member_blocks) > 1")
    )
    with_block_counts = entries.join(
        materialize_lookup_table(skewed_keys), ["part", "key"], "left"
    )
    # Replicate each probe across one grid row and each member down one column, so each pair shares exactly one cell.
    cell_assignments = expr("""inline(CASE
        WHEN probe_blocks IS NULL THEN array(struct(0L AS cell, is_probe AS probes, is_member AS belongs))
        WHEN probe_blocks * member_blocks > 0 THEN concat(
            IF(is_probe, transform(sequence(0, member_blocks - 1), block -> struct(
                pmod(xxhash64(fingerprint), probe_blocks) * member_blocks + block AS cell,
                true AS probes, false AS belongs)), array()),
            IF(is_member, transform(sequence(0, probe_blocks - 1), block -> struct(
                block * member_blocks + pmod(xxhash64(fingerprint), member_blocks) AS cell,
                false AS probes, true AS belongs)), array()))
        END)""")
    salted = with_block_counts.select("part", "key", "fingerprint", cell_assignments)
    repartitioned = salted.repartition(num_tasks, "part", "key", "cell")
    cells = repartitioned.groupBy("part", "key", "cell").agg(
        expr("collect_list(IF(probes, fingerprint, NULL)) AS probes"),
        expr("collect_list(IF(belongs, fingerprint, NULL)) AS members"),
    )
    return cells.filter("array_min(probes) < array_max(members)").select(
        "probes", "members"
    )


def _verify_candidates(
    cells: pa.RecordBatch, distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with the members of its cell, and reduce the matching pairs to star edges."""
    probes, members = (
        cells[name].flatten().to_numpy() for name in ("probes", "members")
    )
    probe_counts, member_counts = (
        cells[name].value_lengths().to_numpy() for name in ("probes", "members")
    )
    member_offsets = np.repeat(get_segment_offsets(member_counts), probe_counts)
    candidate_counts = np.repeat(member_counts, probe_counts)
    splits = np.flatnonzero(np.diff(np.cumsum(candidate_counts) // _BATCH_ROWS)) + 1
    for probe_chunk, starts, counts in zip(
        np.split(probes, splits),
        np.split(member_offsets, splits),
        np.split(candidate_counts, splits),
    ):
        left = np.repeat(probe_chunk, counts)
        right = members[np.repeat(starts, counts) + get_segment_positions(counts)]
        is_match = (np.bitwise_count((left ^ right).view(np.uint64)) <= distance) & (
            left < right
        )
        yield pa.record_batch(
            list(reduce_to_star_edges(left[is_match], right[is_match])),
            names=["src", "dst"],
        )


def find_spanning_edges(
    fingerprints: DataFrame,
    distance: int,
    partitions: int | None = None,
    cell_rows: int = 1024,
) -> DataFrame:
    """Return edges (src, dst) with the same connected components as the graph of all pairs within Hamming `distance`.

    `fingerprints` must be a single materialized column of distinct, non-null bigints. `partitions` is the number
    of bit partitions, and defaults to the lowest-cost choice for the fingerprint count.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"distance must lie between 0 and {BITS - 1}, not {distance}")
    num_fingerprints = fingerprints.count()
    plan = plan_partitions(
        fingerprints,
        num_fingerprints,
        distance,
        partitions or choose_partition_count(num_fingerprints, distance),
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from _verify_candidates(batch, distance)

    num_tasks = estimate_partitions_for_rows(
        fingerprints.sparkSession, num_fingerprints, _ENTRY_BYTES_PER_FINGERPRINT
    )
    cells = _group_into_cells(
        _build_index_entries(fingerprints, plan, num_fingerprints), cell_rows, num_tasks
    )
    return cells.mapInArrow(verify_batches, "src bigint, dst bigint").filter(
        "src != dst"
    )
