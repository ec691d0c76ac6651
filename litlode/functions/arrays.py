"""Executor-side helpers for converting and processing Arrow and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per row, for tables where each row holds an entire block of work."""
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _split_batch(batch: pa.RecordBatch, limit_bytes: int) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > limit_bytes:
        yield from _split_batch(batch.slice(0, len(batch) // 2), limit_bytes)
        yield from _split_batch(batch.slice(len(batch) // 2), limit_bytes)
    elif len(batch):
        yield batch


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], limit_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split large batches and merge small ones, up to `limit_bytes` each. A single row is never split."""

    def concat_batches(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        return (
            pa.Table.from_batches(parts).combine_chunks().to_batches() if parts else []
        )

    buffer, buffer_bytes = [], 0
    for part in (
        part for batch in batches for part in _split_batch(batch, limit_bytes)
    ):
        if buffer_bytes + part.nbytes > limit_bytes:
            yield from concat_batches(buffer)
            buffer, buffer_bytes = [], 0
        buffer.append(part)
        buffer_bytes += part.nbytes
    yield from concat_batches(buffer)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length numeric lists to the rows of a float64 matrix."""
    return np.asarray(pc.list_flatten(lists), dtype=np.float64).reshape(len(lists), -1)


def to_normalized_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert lists with `to_matrix` and L2-normalize each row."""
    matrix = to_matrix(lists)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def get_segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each segment's start offset, given the lengths of concatenated segments."""
    return np.cumsum(lengths) - lengths


def get_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment id, given the lengths of concatenated segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def get_segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(lengths.sum()) - np.repeat(get_segment_offsets(lengths), lengths)


def pop_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `k` scores, ignoring -inf.

    Ties go to the lowest column index. Selected entries of `scores` are set to -inf in place.
    """
    row_indices = np.arange(len(scores))
    rows = []
    columns = []
    for _ in range(k):
        best_columns = scores.argmax(axis=1)
        is_valid = scores[row_indices, best_columns] > -np.inf
        scores[row_indices, best_columns] = -np.inf
        rows.append(row_indices[is_valid])
        columns.append(best_columns[is_valid])
    return np.concatenate(rows), np.concatenate(columns)
