"""Tokenize a batch of texts inside a task without creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_BLANK, _LETTER, _MARK = 0, 1, 2
_BYTE_CLASS_TABLE = bytes(
    (
        _LETTER
        if byte >= 0x80 or chr(byte).isalnum()
        else _BLANK if byte <= 0x20 else _MARK
    )
    for byte in range(256)
)


class Words(NamedTuple):
    """The words of a batch of texts, in order."""

    values: pa.BinaryArray
    per_text: np.ndarray
    starts: np.ndarray
    """The byte offset of each word in the concatenated texts."""


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array without nulls, and its offsets from 0 to the total length."""
    _, offset_buffer, data_buffer = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array, marks: bool = False, ideographs: bool = False
) -> Words:
    """Split texts into runs of letters and digits. With `marks`, each ASCII punctuation mark is also a word.

    Non-ASCII characters count as letters, except the spaces, quotes, dashes and symbols in U+0080 to
    U+00BF and U+2000 to U+203F, which count as whitespace. With `ideographs`, each character from U+0800 on is a word,
    which suits scripts written without spaces.
    """
    data, text_offsets = to_bytes_and_offsets(texts)
    byte_classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASS_TABLE), np.uint8)
    byte_classes[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = _BLANK
    lead_offsets = np.flatnonzero(data == 0xE2)
    byte_classes[lead_offsets[data[lead_offsets + 1] == 0x80, None] + np.arange(3)] = (
        _BLANK
    )

    is_letter = byte_classes == _LETTER
    in_word = byte_classes != _BLANK if marks else is_letter
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_letter[1:], is_letter[:-1], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    if ideographs:
        lead_offsets = np.flatnonzero(data >= 0xE0)
        continues_word[lead_offsets] = continues_word[
            lead_offsets + 3 + (data[lead_offsets] >= 0xF0)
        ] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    lengths = np.flatnonzero(in_word > continues_word[1:]) + 1 - starts
    word_offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    values = pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data[in_word])],
    )
    return Words(values, np.diff(np.searchsorted(starts, text_offsets)), starts)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return each word's unsigned XXH64 hash. Each distinct word is hashed only once."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))[
        encoded.indices.to_numpy()
    ]


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum `values` over consecutive segments of the given lengths. Empty segments sum to 0."""
    sums = np.zeros(len(lengths))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[non_empty], dtype=np.float64
    )
    return sums
