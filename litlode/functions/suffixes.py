"""Group text positions within one task's batch, by word or by prefix doubling (Manber and Myers, 1993)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from litlode.functions.arrays import (
    get_segment_ids,
    get_segment_positions,
    get_segment_offsets,
)


class SortedSuffixes(NamedTuple):
    """Sorted suffixes as text indices and code point offsets, grouped into runs that share a prefix in `heads`."""

    heads: pa.StringArray
    run_bounds: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray


def sort_suffixes(texts: pa.StringArray, depth: int) -> SortedSuffixes:
    """Sort the suffixes of non-empty texts by their first `depth` code points. Suffixes never cross text boundaries.

    Each iteration ranks a suffix by its current rank and that of a later suffix, doubling the compared prefix length.
    """
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[0]
    text_ids = get_segment_ids(lengths)
    offsets = get_segment_positions(lengths)
    suffix_lengths = lengths[text_ids] - offsets
    ranks = np.frombuffer(joined.as_py().encode("utf-32-le"), "<u4").astype(np.int64)
    prefix_length = 1
    while prefix_length < depth:
        shift = min(prefix_length, depth - prefix_length)
        next_ranks = np.where(suffix_lengths > shift, np.roll(ranks, -shift) + 1, 0)
        ranks = np.unique(ranks << 32 | next_ranks, return_inverse=True)[1]
        prefix_length = prefix_length + shift
    order = np.argsort(ranks, kind="stable")
    run_starts = np.flatnonzero(np.diff(ranks[order], prepend=-1))

    data = np.frombuffer(joined.as_buffer(), np.uint8)
    first_idx = order[run_starts]
    byte_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    sizes = (
        byte_offsets[first_idx + np.minimum(suffix_lengths[first_idx], depth)]
        - byte_offsets[first_idx]
    )
    prefix_bytes = data[
        np.repeat(byte_offsets[first_idx], sizes) + get_segment_positions(sizes)
    ]
    prefix_bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
    prefixes = pa.StringArray.from_buffers(
        len(first_idx), pa.py_buffer(prefix_bounds), pa.py_buffer(prefix_bytes)
    )
    return SortedSuffixes(
        prefixes, np.append(run_starts, len(order)), text_ids[order], offsets[order]
    )


def group_words(texts: pa.StringArray) -> SortedSuffixes:
    """Split texts on spaces and group occurrences into one run per distinct word, including its adjacent spaces."""
    split = pc.split_pattern(texts, " ")
    counts = pc.list_value_length(split).to_numpy().astype(np.int64)
    words = split.flatten().dictionary_encode()
    codes = words.indices.to_numpy().astype(np.int64)
    text_ids = get_segment_ids(counts)
    positions = get_segment_positions(counts)
    has_space_before = positions > 0
    has_space_after = positions < counts[text_ids] - 1
    starts = get_segment_offsets(
        pc.utf8_length(words.dictionary).to_numpy().astype(np.int64)[codes] + 1
    )
    offsets = starts - starts[get_segment_offsets(counts)][text_ids] - has_space_before

    group_keys = 4 * codes + 2 * has_space_before + has_space_after
    order = np.argsort(group_keys, kind="stable")
    run_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
    first_idx = order[run_starts]
    before, after = (
        pc.if_else(has_space[first_idx], " ", "")
        for has_space in (has_space_before, has_space_after)
    )
    prefixes = pc.binary_join_element_wise(
        before, words.dictionary.take(codes[first_idx]).cast(pa.string()), after, ""
    )
    return SortedSuffixes(
        prefixes, np.append(run_starts, len(order)), text_ids[order], offsets[order]
    )
