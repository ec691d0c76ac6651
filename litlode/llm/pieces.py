"""Tokenize documents with a `tokenizers` file and chunk those that exceed the training sequence length."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from litlode.llm.batches import slice_batches, sanitize_text
from litlode.llm.token_ids import ID_BYTES, ID_TYPE, pack_ids

# End of the Latin, Greek and Cyrillic Unicode blocks, whose letters normalize independently and never combine.
_ALPHABETS_END = 0x0530
# Punctuation that cannot start a contraction or a special token, so it never merges with the preceding letters.
_CLOSING_MARKS = '!"#$%&()*+,-./:;=>?@^_`{|}~'
_TOKENIZER_SLICE_BYTES = 8 << 20
_KNOWN_WORD_BYTES = 16 << 20


def _build_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter to its normalized, pre-tokenized form. Return {} unless the tokenizer encodes word by word."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not tokenizer.pre_tokenizer or not all(
        re.fullmatch(r"[<\[]\S+", content) for content in added_tokens
    ):
        return {}
    if pre_tokenize(" a b \t\n\v\f\rc, d. ") != ["a", "b", "c", ",", "d", "."]:
        return {}
    probe_tokens = {
        code: pre_tokenize(f"a{chr(code)}a")
        for code in range(_ALPHABETS_END)
        if chr(code).isalpha()
    }
    return {
        code: tokens[0][1:-1]
        for code, tokens in probe_tokens.items()
        if len(tokens) == 1
    }


class _WordEncodingCache:
    """A size-bounded cache of token ids by word. It keeps the first words seen, which include the common ones."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenize = tokenizer.model.tokenize
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())

    def _ask(self, words: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for tokens in map(self.tokenize, words.to_numpy(zero_copy_only=False)):
            for token in tokens:
                ids.append(token.id)
            offsets.append(len(ids))
        buffers = map(
            pa.py_buffer,
            (np.array(offsets, np.int32) * ID_BYTES, np.array(ids, ID_TYPE)),
        )
        return pa.Array.from_buffers(pa.binary(), len(words), [None, *buffers])

    def encode(self, words: pa.Array) -> pa.Array:
        # Dictionary indices are assigned in first-seen order, so cached words keep theirs and new words come after.
        num_cached = len(self.words)
        dict_encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self.ids, self._ask(dict_encoded.dictionary[num_cached:])]
        )
        if dict_encoded.dictionary.nbytes + ids.nbytes <= _KNOWN_WORD_BYTES:
            self.words, self.ids = dict_encoded.dictionary, ids
        return ids.take(dict_encoded.indices[num_cached:])


def make_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts as packed token ids, given a tokenizer's JSON definition.

    If the tokenizer treats whitespace only as a word separator, each distinct word is encoded once, and alphabetic
    words are passed directly to the tokenizer's model. This produces the same ids about ten times faster.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    char_map = _build_char_map(tokenizer)
    cache = _WordEncodingCache(tokenizer)
    alphabet = "".join(map(chr, char_map))
    char_table = [char_map.get(code, " ") for code in range(_ALPHABETS_END)]

    def encode(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([pack_ids(encoding.ids) for encoding in encodings], pa.binary())

    def encode_alphabetic(words: pa.Array) -> pa.Array:
        stems = pc.ascii_rtrim(words, _CLOSING_MARKS).dictionary_encode()
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(stems.dictionary)], stems.dictionary), " "
        )
        stem_ids = cache.encode(
            pc.split_pattern(joined[0].as_py().translate(char_table), " ").values
        )
        punctuation = pc.utf8_ltrim(words, alphabet).dictionary_encode()
        punctuation_ids = encode(punctuation.dictionary).take(punctuation.indices)
        return pc.binary_join_element_wise(
            stem_ids.take(stems.indices), punctuation_ids, b""
        )

    def encode_by_word(texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        is_alphabetic = np.asarray(
            pc.match_substring_regex(words, f"^[{alphabet}]+[{_CLOSING_MARKS}]*$")
        )
        ids = pa.concat_arrays(
            [
                encode(words.filter(~is_alphabetic)),
                encode_alphabetic(words.filter(is_alphabetic)),
            ]
        )
        ordered_ids = ids.take(
            is_alphabetic.argsort(kind="stable").argsort(kind="stable")
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                word_lists.offsets, ordered_ids.take(dict_encoded.indices)
            ),
            b"",
        )

    return encode_by_word if char_map else encode


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and append `eos_id`, returning (doc_id, piece, start, length, ids) without a shuffle.

    Only documents longer than `max_length` tokens are split, into full chunks and a remainder. `start` is the chunk's
    token offset in its document. Empty text yields one chunk with only `eos_id`; duplicate rows and null ids are kept.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = pack_ids([eos_id])

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_text_encoder(tokenizer_json.value)
        for batch in slice_batches(batches, _TOKENIZER_SLICE_BYTES):
            encoded = (ids + eos_bytes for ids in encode(batch["text"]).to_pylist())
            chunks = [
                (
                    row_index,
                    start,
                    ids[start * ID_BYTES : (start + max_length) * ID_BYTES],
                )
                for row_index, ids in enumerate(encoded)
                for start in range(0, len(ids) // ID_BYTES, max_length)
            ]
            row_indices, starts, ids = map(pa.array, zip(*chunks))
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "ids": ids,
            }
            yield from slice_batches([pa.record_batch(columns)])
            pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text(text).alias("text"))
    return texts.mapInArrow(
        chunk_documents, "doc_id bigint, start bigint, ids binary"
    ).selectExpr(
        "doc_id",
        f"int(start div {max_length}) AS piece",
        "start",
        f"octet_length(ids) div {ID_BYTES} AS length",
        "ids",
    )
