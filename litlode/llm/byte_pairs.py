"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if no merge would cross the boundary between any two
adjacent tokens. Every prefix of a text therefore has exactly one valid last token, which can be derived from those of
shorter prefixes, and the encoding is recovered by backtracking. The last-token table stays valid for unchanged
text, so appends and edits are exact without re-encoding the whole text.

Token IDs are packed as described in `token_ids`. Empty text yields no IDs, and duplicate rows are encoded identically.
"""

from __future__ import annotations

import base64
import functools
import itertools
import math
import re
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    substr,
    when,
)

from litlode.llm.batches import BoundedCache, sanitize_text, with_arrow_columns
from litlode.llm.token_ids import ID_BYTES, ID_TYPE, pack_ids
from litlode.llm.words import to_bytes_and_offsets

# Matches contractions and runs of letters, digits, symbols or whitespace. Each match (piece) is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PAIR_CACHE_SIZE = 1 << 17


class BytePairVocabulary(NamedTuple):
    """A BPE vocabulary. Tokens are stored as one Latin-1 character per byte, and a token's ID is its merge rank."""

    ranks: dict[str, int]
    halves: dict[int, tuple[int, int]]
    """Maps each merged token to the pair of tokens it is merged from."""
    pattern: str
    stand_ins: dict[int, str]

    @classmethod
    def of(
        cls, byte_ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> BytePairVocabulary:
        ranks = {token.decode("latin-1"): rank for token, rank in byte_ranks.items()}
        if any(chr(byte) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        merge_pairs = {}
        for token, rank in ranks.items():
            if len(parts := _merge_to_two(token, ranks)) == 2:
                if any(len(part) > 1 and ranks[part] > rank for part in parts):
                    raise ValueError(
                        f"Token {rank} ranks before a token that it is merged from"
                    )
                merge_pairs[rank] = (ranks[parts[0]], ranks[parts[1]])
        return cls(ranks, merge_pairs, pattern, _build_unicode_placeholders())

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairVocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            return cls.of(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, rank_file)
                },
                pattern,
            )


def _build_unicode_placeholders() -> dict[int, str]:
    """Map letters and digits newer than tiktoken's Unicode version to "?", since rank files assume tiktoken's splits."""
    alphanumeric = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_chars = "".join(
        regex.findall(alphanumeric + "+", "".join(map(chr, range(0x110000))))
    )
    probe = tiktoken.Encoding(
        "probe", pat_str=alphanumeric, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return dict.fromkeys(
        map(
            ord,
            set(regex_chars) - set(probe.decode(probe.encode_ordinary(regex_chars))),
        ),
        "?",
    )


def _merge_to_two(token: str, ranks: dict[str, int]) -> list[str]:
    """Merge a token's bytes, lowest rank first, until two parts are left or no merge applies."""
    parts = list(token)
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, math.inf)
            for left, right in itertools.pairwise(parts)
        ]
        if (min_rank := min(pair_ranks)) == math.inf:
            break
        idx = pair_ranks.index(min_rank)
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return parts


def _common_prefix_length(first: Sequence, second: Sequence) -> int:
    """Return the length of the longest common prefix of two sequences."""
    return next(
        (idx for idx, (a, b) in enumerate(zip(first, second)) if a != b),
        min(len(first), len(second)),
    )


def _to_latin1_string(text: str) -> str:
    return text.encode().decode("latin-1")


class _PrefixTableEncoder:
    """Builds and reads prefix tables, which store the last token of the prefix ending at each byte of a text."""

    def __init__(self, vocabulary: BytePairVocabulary):
        self.ranks = vocabulary.ranks
        self.halves = vocabulary.halves
        self.spellings = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.pattern = regex.compile(vocabulary.pattern)
        self.stand_ins = vocabulary.stand_ins
        self.late_characters = re.compile(
            f"[{chr(min(self.stand_ins, default=0x10FFFF))}-\U0010ffff]"
        )
        self.suffixes = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            if len(token) == 1 or rank in self.halves:
                self.suffixes.add_word(token, (rank, len(token)))
        self.suffixes.make_automaton()
        self.stay_apart = functools.lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def split(self, text: str) -> list[str]:
        if not self.late_characters.search(text):
            return self.pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self.pattern.finditer(text.translate(self.stand_ins))
        ]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether no merge across the two tokens' boundary takes priority, by undoing their merges in reverse."""
        ranks = self.ranks
        merge_pairs = self.halves
        tokens_by_rank = self.spellings
        rank_limit = math.inf
        while (
            ranks.get(tokens_by_rank[left] + tokens_by_rank[right], rank_limit)
            >= rank_limit
        ):
            if left in merge_pairs and (left > right or right not in merge_pairs):
                rank_limit, left = left, merge_pairs[left][1]
            elif right in merge_pairs:
                # When ranks tie, the leftmost pair merges first.
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def extend(self, piece: str, last_tokens: list[int]) -> list[int]:
        """Complete the prefix table of `piece` in place, resuming from the entries already in `last_tokens`."""
        position = len(last_tokens)
        is_valid_pair = self.stay_apart
        for end, (token, length) in self.suffixes.iter(
            piece, max(0, position - self.longest)
        ):
            if end == position and (
                length > end or is_valid_pair(last_tokens[end - length], token)
            ):
                last_tokens.append(token)
                position += 1
        # A piece found in the vocabulary is encoded as that token even if no merge sequence produces it.
        last_tokens[-1] = self.ranks.get(piece, last_tokens[-1])
        return last_tokens

    def revise(self, old_text: str, old_table: list[int], text: str) -> list[int]:
        """Return the prefix table of `text`, recomputing only from the first changed byte through the last changed piece."""
        old_pieces, new_pieces = (
            list(map(_to_latin1_string, self.split(version)))
            for version in (old_text, text)
        )
        head = _common_prefix_length(old_pieces, new_pieces)
        tail = _common_prefix_length(old_pieces[head:][::-1], new_pieces[head:][::-1])
        table = old_table[: sum(map(len, old_pieces[:head]))]
        unchanged_bytes = (
            _common_prefix_length(old_pieces[head][:-1], new_pieces[head])
            if head < min(len(old_pieces), len(new_pieces))
            else 0
        )
        reused_tokens = old_table[len(table) : len(table) + unchanged_bytes]
        for piece in new_pieces[head : len(new_pieces) - tail]:
            table += self.extend(piece, reused_tokens)
            reused_tokens = []
        return table + old_table[sum(map(len, old_pieces[: len(old_pieces) - tail])) :]

    def ids(self, table: list[int]) -> bytes:
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self.spellings[ids[-1]])
        return pack_ids(ids[::-1])


def encode(
    docs_df: DataFrame, vocabulary: BytePairVocabulary, text: str = "text"
) -> DataFrame:
    """Add or replace an `ids` column with the token IDs of each full text. Null and empty texts yield no IDs.

    Runs in time linear in the text length, regardless of piece length.
    """

    def make_batch_encoder():
        encoder = _PrefixTableEncoder(vocabulary)
        encode_piece = BoundedCache(
            lambda piece: encoder.ids(encoder.extend(_to_latin1_string(piece), []))
        ).__getitem__
        return lambda texts: [
            [
                b"".join(map(encode_piece, encoder.split(value)))
                for value in texts.to_pylist()
            ]
        ]

    return with_arrow_columns(
        docs_df, [sanitize_text(text)], "ids binary", make_batch_encoder
    )


def _reencode(
    docs_df: DataFrame,
    vocabulary: BytePairVocabulary,
    old_col: Column,
    table_col: Column,
    new_col: Column,
    text: str,
) -> DataFrame:
    def make_batch_encoder():
        encoder = _PrefixTableEncoder(vocabulary)

        def reencode_row(
            old_text: str, packed_table: bytes | None, new_text: str
        ) -> tuple[str, bytes, bytes]:
            old_table = np.frombuffer(packed_table or b"", ID_TYPE).tolist()
            new_table = encoder.revise(
                old_text if old_table else "", old_table, new_text
            )
            return new_text, encoder.ids(new_table), pack_ids(new_table)

        return lambda *columns: list(
            zip(*map(reencode_row, *(column.to_pylist() for column in columns)))
        )

    return with_arrow_columns(
        docs_df,
        [old_col, table_col, new_col],
        f"`{text}` string, ids binary, last_tokens binary",
        make_batch_encoder,
    )


def encode_editable(
    docs_df: DataFrame, vocabulary: BytePairVocabulary, text: str = "text"
) -> DataFrame:
    """Like `encode`, but also add `last_tokens` (one ID per byte) so `edit` and `append` can re-encode incrementally."""
    return _reencode(docs_df, vocabulary, lit(""), lit(b""), sanitize_text(text), text)


def edit(
    encoded_df: DataFrame,
    vocabulary: BytePairVocabulary,
    start: Column,
    end: Column,
    replacement: Column,
    text: str = "text",
) -> DataFrame:
    """Replace the zero-based code point range [`start`, `end`) and update `ids` and `last_tokens`.

    Positions are clamped to the text bounds. A null `start` defaults to the end of the text, a null `end` to `start`,
    and a null replacement to an empty string. Rows without `last_tokens` are encoded from scratch.
    """
    old_text = sanitize_text(text)
    start = greatest(lit(0), least(start, F.length(old_text))).cast("int")
    end = least(greatest(start, end), F.length(old_text)).cast("int")
    new_text = concat_ws(
        "", F.left(old_text, start), replacement, substr(old_text, end + 1)
    )
    return _reencode(
        encoded_df,
        vocabulary,
        old_text,
        col("last_tokens"),
        make_valid_utf8(new_text),
        text,
    )


def append(
    encoded_df: DataFrame,
    vocabulary: BytePairVocabulary,
    suffix: Column,
    text: str = "text",
) -> DataFrame:
    """Append `suffix` to each text; see `edit`."""
    end = F.length(sanitize_text(text))
    return edit(encoded_df, vocabulary, end, end, suffix, text)


def decode(
    encoded_df: DataFrame, vocabulary: BytePairVocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Decode token IDs into a binary `decoded` column, which is null if the IDs are null, truncated or include an unknown ID."""
    tokens_by_rank = {
        rank: token.encode("latin-1") for token, rank in vocabulary.ranks.items()
    }
    unknown_id = max(tokens_by_rank) + 1
    token_lookup = pa.array(
        [tokens_by_rank.get(rank) for rank in range(unknown_id + 1)], pa.binary()
    )

    def decode_batch(packed_ids: pa.Array) -> list[pa.Array]:
        data, offsets = to_bytes_and_offsets(
            packed_ids.fill_null(pack_ids([unknown_id]))
        )
        tokens = token_lookup.take(np.minimum(data.view(ID_TYPE), unknown_id))
        return [
            pc.binary_join(
                pa.LargeListArray.from_arrays(offsets // ID_BYTES, tokens), b""
            )
        ]

    aligned_ids = when(octet_length(ids_col) % ID_BYTES == 0, col(ids_col))
    return with_arrow_columns(
        encoded_df, [aligned_ids], "decoded binary", lambda: decode_batch
    )
