"""Detect license text in documents without a shuffle.

Matching ignores case, punctuation and line breaks. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects
fingerprints from the normalized text, and an inverted index of template fingerprints maps them to votes for a
template at a position. Candidates with enough votes are verified by a banded word-level alignment around that
position. Related licenses differ in only a few words, so those words must match exactly.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from litlode.functions.arrays import get_segment_positions, get_segment_offsets
from litlode.llm.batches import sanitize_text, with_arrow_columns
from litlode.llm.license_templates import Template, load_default_templates
from litlode.llm.words import to_bytes_and_offsets, split_words
from litlode.session import BROADCAST_BYTES
from litlode.storage.scratch import materialize

# Any common substring of `_GRAM + _WINDOW - 1` letters yields a shared fingerprint.
_GRAM, _WINDOW = 8, 3
_GOLDEN_RATIO_HASH = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20
# Templates up to this length must match exactly, because every word is significant (e.g. "version 2").
_ESSENTIAL_WORDS = 8
_BAND_SHARE, _LEAST_BAND = 0.1, 3
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_FIELD_BITS = 20
_INDEX_BYTES_PER_CHARACTER = 24

_MATCH_FIELDS = "license string, coverage double, identity double, matched_words int, start bigint, end bigint"
_MATCHES_TYPE = f"array<struct<{_MATCH_FIELDS}>>"
_CANDIDATES_TYPE = f"array<struct<{_MATCH_FIELDS}, score bigint, template bigint>>"


def winnow(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every k-gram in the concatenated words, and the positions of the sliding-window minima."""
    data, _ = to_bytes_and_offsets(words)
    grams = np.ndarray(max(0, len(data) - _GRAM + 1), "<u8", data, strides=(1,))
    hashes = grams * _GOLDEN_RATIO_HASH
    num_windows = max(0, len(hashes) - _WINDOW + 1)
    min_hashes = hashes[:num_windows].copy()
    selected = np.zeros(len(hashes), bool)
    for shift in range(1, _WINDOW):
        np.minimum(min_hashes, hashes[shift : shift + num_windows], out=min_hashes)
    for shift in range(_WINDOW):
        selected[shift : shift + num_windows] |= (
            hashes[shift : shift + num_windows] == min_hashes
        )
    return hashes, np.flatnonzero(selected)


class Alignment(NamedTuple):
    score: int
    matched: int
    first: int
    last: int


def align_in_band(template: np.ndarray, words: np.ndarray) -> Alignment:
    """Return the best banded local alignment of `template` against `words`.

    Template word i can align with positions i through `i + len(words) - len(template)`. The score, match count
    and start position are packed into one integer per cell, so no traceback is needed.
    """
    band = len(words) - len(template) + 1
    score_unit = 1 << 2 * _FIELD_BITS
    columns = np.arange(band)
    previous = np.zeros(band, np.int64)
    gap_penalties = _GAP * score_unit * columns
    best = 0
    last = 0
    for row, word in enumerate(template):
        deltas = np.where(
            words[row : row + band] == word,
            _MATCH * score_unit + (1 << _FIELD_BITS),
            _MISMATCH * score_unit,
        )
        current = np.where(previous < score_unit, row + columns, previous) + deltas
        np.maximum(current[:-1], previous[1:] + _GAP * score_unit, out=current[:-1])
        previous = np.maximum.accumulate(current - gap_penalties) + gap_penalties
        if previous[column := int(previous.argmax())] > best:
            best, last = int(previous[column]), row + column
    score, remainder = divmod(best, score_unit)
    return Alignment(score, *divmod(remainder, 1 << _FIELD_BITS), last)


def _join_words(words: pa.Array) -> bytes:
    return b" ".join([b"", *words.to_pylist(), b""])


def _get_identifying_phrases(template: Template, words: int) -> list[bytes]:
    phrases = [template.text] if words <= _ESSENTIAL_WORDS else template.naming
    return [
        _join_words(split_words(pc.ascii_lower([phrase])).values) for phrase in phrases
    ]


class _TemplateIndex:
    """Tokenized templates and a sorted inverted index from fingerprint to template and word offset."""

    def __init__(
        self, indexed_templates: Sequence[tuple[int, Template]], min_coverage: float
    ):
        self.numbers, templates = zip(*indexed_templates)
        self.names = [template.license for template in templates]
        words = split_words(
            pc.ascii_lower(
                pa.array([template.text for template in templates], pa.string())
            )
        )
        self.naming = list(map(_get_identifying_phrases, templates, words.per_text))
        encoded = words.values.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.words = np.split(encoded.indices.to_numpy(), np.cumsum(words.per_text))
        self.needed = np.maximum(
            np.ceil(min_coverage * words.per_text),
            np.minimum(words.per_text, _ESSENTIAL_WORDS),
        )
        # Insertions and deletions partly cancel, so drift in a long text grows only as the square root of its length.
        drift = np.minimum(_BAND_SHARE * words.per_text, 2 * np.sqrt(words.per_text))
        self.bands = np.maximum(_LEAST_BAND, np.ceil(drift)).astype(np.int64)

        postings, min_votes = [], []
        for idx, (start, length) in enumerate(
            zip(get_segment_offsets(words.per_text), words.per_text)
        ):
            tokens = words.values.slice(start, length)
            hashes, positions = winnow(tokens)
            if not len(positions):
                raise ValueError(
                    f"A template needs {_GRAM + _WINDOW - 1} letters or digits: {templates[idx]}"
                )
            # Index only a template's least frequent fingerprints, since repeated ones would vote for many positions.
            _, inverse, counts = np.unique(
                hashes[positions], return_inverse=True, return_counts=True
            )
            positions = positions[counts[inverse] == counts.min()]
            postings.append(
                (
                    hashes[positions],
                    np.full(len(positions), idx),
                    _offsets_to_word_indices(tokens, positions),
                )
            )
            # A fingerprint spans up to three words and matches only if all of them are unchanged.
            min_votes.append(
                math.ceil(len(positions) * (self.needed[idx] / length) ** 3 / 2)
            )
        hashes, template_indices, offsets = map(np.concatenate, zip(*postings))
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.owners = template_indices[order]
        self.offsets = offsets[order]
        self.votes = np.array(min_votes)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[_get_filter_slots(hashes)] = True

    def candidates(
        self, words: pa.Array, text_ends: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (text, template, word) indices with enough votes for a match starting up to two bands after `word`."""
        hashes, positions = winnow(words)
        positions = positions[self.filter[_get_filter_slots(hashes[positions])]]
        low, high = (
            np.searchsorted(self.hashes, hashes[positions], side)
            for side in ("left", "right")
        )
        postings = np.repeat(low, high - low) + get_segment_positions(high - low)
        word_indices = _offsets_to_word_indices(words, np.repeat(positions, high - low))
        templates = self.owners[postings]
        texts = np.searchsorted(text_ends, word_indices, "right")
        bands = self.bands[templates]
        starts = (word_indices - self.offsets[postings]) // bands * bands
        hits = {
            "text": np.tile(texts, 2),
            "template": np.tile(templates, 2),
            "word": np.append(starts, starts - bands),
        }
        votes = (
            pa.table(hits)
            .group_by(list(hits), use_threads=False)
            .aggregate([([], "count_all")])
        )
        accepted = votes.filter(
            votes["count_all"].to_numpy() >= self.votes[votes["template"].to_numpy()]
        )
        return zip(*accepted.select(list(hits)).to_pydict().values())

    def alignments(
        self, words: pa.Array, template: int, start: int
    ) -> Iterator[Alignment]:
        """Yield one text's alignments near a candidate that have enough matched words and all identifying phrases."""
        band = self.bands[template]
        template_words = self.words[template]
        low = start - band
        high = start + 3 * band + len(template_words)
        word_ids = (
            pc.index_in(words[max(low, 0) : high], self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        region = np.pad(
            word_ids, (max(0, -low), max(0, high - len(words))), constant_values=-1
        )
        while (best := align_in_band(template_words, region)).matched >= self.needed[
            template
        ]:
            region[best.first : best.last + 1] = -1
            match = best._replace(first=low + best.first, last=low + best.last)
            if all(
                phrase in _join_words(words[match.first : match.last + 1])
                for phrase in self.naming[template]
            ):
                yield match

    def options(self, texts: pa.Array, previous_matches: pa.Array) -> list[list[dict]]:
        """Return each text's `previous_matches` followed by its matches against this index. Matches may overlap."""
        words, (data, bounds) = split_words(
            pc.ascii_lower(texts)
        ), to_bytes_and_offsets(texts)
        text_starts = get_segment_offsets(words.per_text)
        alignments_by_text = {}
        for text, template, word in self.candidates(
            words.values, text_starts + words.per_text
        ):
            text_words = words.values.slice(text_starts[text], words.per_text[text])
            for alignment in self.alignments(
                text_words, template, word - text_starts[text]
            ):
                alignments_by_text.setdefault(text, set()).add((alignment, template))

        matches = previous_matches.to_pylist()
        for text, text_alignments in alignments_by_text.items():
            char_offsets = bounds[text] + np.flatnonzero(
                data[bounds[text] : bounds[text + 1]] >> 6 != 0b10
            )
            for alignment, template in text_alignments:
                first = text_starts[text] + alignment.first
                last = text_starts[text] + alignment.last
                span = words.starts[first], words.starts[last] + len(
                    words.values[last].as_py()
                )
                match = {
                    "license": self.names[template],
                    "coverage": alignment.matched / len(self.words[template]),
                    "identity": alignment.matched / (last + 1 - first),
                    "matched_words": alignment.matched,
                    "score": alignment.score,
                    "template": self.numbers[template],
                }
                matches[text].append(
                    match
                    | dict(zip(("start", "end"), np.searchsorted(char_offsets, span)))
                )
        return matches


def _offsets_to_word_indices(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(to_bytes_and_offsets(words)[1], offsets, "right") - 1


def _get_filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _remove_overlaps(options: list[dict]) -> list[dict]:
    """Greedily select the highest-scoring non-overlapping matches and return them sorted by start offset."""
    selected = []
    for match in sorted(
        options, key=lambda m: (-m["score"], -m["coverage"], m["template"], m["start"])
    ):
        idx = bisect.bisect_left(selected, match["end"], key=lambda m: m["start"])
        if idx == 0 or selected[idx - 1]["end"] <= match["start"]:
            selected.insert(idx, match)
    return selected


def _scan(
    docs: DataFrame,
    text: str,
    index: _TemplateIndex,
    result_type: str,
    postprocess: Callable[[list[dict]], list],
) -> DataFrame:
    def scan_batch(texts: pa.Array, previous_matches: pa.Array) -> list[list]:
        return [list(map(postprocess, index.options(texts, previous_matches)))]

    return with_arrow_columns(
        docs,
        [sanitize_text(text), col("licenses")],
        f"licenses {result_type}",
        lambda: scan_batch,
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add a `licenses` column with every license match in the full text, sorted by position.

    Each match is a struct (license, coverage, identity, matched_words, start, end). `coverage` is the fraction of
    the template's words that matched, and `identity` is the fraction of the span's words that matched. `start` and
    `end` are zero-based code point offsets, with `end` exclusive.

    A match must reach `min_coverage` and contain at least eight matched words. Shorter templates and identifying
    phrases must match word for word. When matches overlap, the highest alignment score is kept, with ties broken
    by coverage and then by template order.

    Texts without a match, including null or empty ones, get an empty list. Duplicate rows are scanned independently,
    and an existing `licenses` column is replaced. Templates that exceed the broadcast size limit are sharded and
    scanned in multiple passes, with the same result.
    """
    templates = list(load_default_templates() if templates is None else templates)
    if not templates or not 0 < min_coverage <= 1:
        raise ValueError("Give at least one template, and a min_coverage in (0, 1]")
    chars_per_shard = max(
        1, BROADCAST_BYTES.of(docs.sparkSession) // _INDEX_BYTES_PER_CHARACTER
    )
    shard_ids = (
        np.cumsum([len(template.text) for template in templates]) // chars_per_shard
    )
    *shards, last_shard = (
        list(group)
        for _, group in itertools.groupby(
            enumerate(templates), lambda x: shard_ids[x[0]]
        )
    )
    scanned_df = docs.withColumn("licenses", array().cast(_CANDIDATES_TYPE))
    for shard in shards:
        scanned_df = materialize(
            _scan(
                scanned_df,
                text,
                _TemplateIndex(shard, min_coverage),
                _CANDIDATES_TYPE,
                list,
            )
        )
    return _scan(
        scanned_df,
        text,
        _TemplateIndex(last_shard, min_coverage),
        _MATCHES_TYPE,
        _remove_overlaps,
    )
