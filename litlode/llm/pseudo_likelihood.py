"""Score documents by masked pseudo-likelihood: the sum of token log-probabilities given left and right context.

Tokens are words and punctuation marks. Each is hashed to one of 65,536 symbols, which a window network predicts.
The few words that collide on a symbol split its probability in proportion to their counts, which are stored for
every word in the corpus. Some probability mass is reserved for unseen words, which are scored byte by byte.

Counting and training cover every token of every document. Spark partitions the documents across replicas, which
train from the same weights and are then averaged. The numbers of replicas and rounds scale with corpus size.
"""

from __future__ import annotations

import functools
import itertools
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    length,
    lit,
    log,
    pmod,
    sha2,
    substring,
    try_divide,
    unhex,
    xxhash64,
)

from litlode.functions.arrays import get_segment_ids
from litlode.llm.batches import (
    slice_batches,
    tree_sum,
    sanitize_text,
    with_arrow_columns,
)
from litlode.llm.window_network import SymbolBitPaths, WindowNetwork
from litlode.llm.words import Words, to_bytes_and_offsets, segment_sums, split_words
from litlode.operators.joins import materialize_lookup_table
from litlode.storage.scratch import materialize

# Average replicas each time the text seen grows by this factor, so most often early on, when they could diverge.
_ROUND_GROWTH = 4
_SHARES = 1 << 40
_BATCH_SIZE_TOKENS = 4096
_COUNT_SLICE_BYTES = 8 << 20
_WORD_BOUNDARY = 256
_GOLDEN_RATIO_HASH = np.uint64(0x9E3779B97F4A7C15)
_LEXICON_ENTRY_BYTES = 16
_RARE_WORD_COUNTS_SCHEMA = (
    "text_key binary, word binary, times bigint, log_unseen double"
)


def _get_capitalisation_flags(words: pa.Array) -> np.ndarray:
    data, offsets = to_bytes_and_offsets(words)
    first_bytes = data[offsets[:-1]]
    return ((first_bytes >= ord("A")) & (first_bytes <= ord("Z"))).astype(np.int64)


def _get_byte_bigram_indices(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flat bigram table indices for each byte and for each word end, along with the word lengths."""
    data, offsets = to_bytes_and_offsets(words)
    previous = np.roll(data, 1).astype(np.int64)
    previous[offsets[:-1]] = _WORD_BOUNDARY + _get_capitalisation_flags(words)
    last_bytes = data[offsets[1:] - 1].astype(np.int64)
    return (
        previous * (_WORD_BOUNDARY + 1) + data,
        last_bytes * (_WORD_BOUNDARY + 1) + _WORD_BOUNDARY,
        np.diff(offsets),
    )


def hash_words_to_symbols(words: pa.Array, num_symbols: int) -> np.ndarray:
    """Hash each word's first and last eight bytes to a symbol. The high bit is set if the word is capitalised."""
    data, offsets = to_bytes_and_offsets(words)
    byte_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = np.diff(offsets).clip(max=8)
    hashes = np.zeros(len(words), np.uint64)
    excess_bits = (64 - 8 * lengths).astype(np.uint64)
    for starts in (offsets[:-1], offsets[1:] - lengths):
        hashes = (
            hashes ^ hashes >> 32 ^ byte_windows[starts] << excess_bits >> excess_bits
        ) * _GOLDEN_RATIO_HASH
    return (hashes >> 66 - num_symbols.bit_length()).view(
        np.int64
    ) + _get_capitalisation_flags(words) * (num_symbols // 2)


class Lexicon(NamedTuple):
    """Counts of the most frequent words, held in memory by each task to avoid a join. Does not affect scores."""

    words: pa.BinaryArray
    uses: np.ndarray

    def log_uses(self, words: pa.Array) -> np.ndarray:
        """Return each word's log count, or NaN if it is not in the lexicon."""
        return np.log(np.append(self.uses, np.nan))[
            pc.index_in(words, self.words).fill_null(-1).to_numpy()
        ]


class CorpusTotals(NamedTuple):
    """Per-symbol counts, each including the pseudocount `unseen`, and a byte bigram model for unseen words."""

    symbol_uses: np.ndarray
    unseen: float
    log_spelling: np.ndarray

    @classmethod
    def of(cls, word_counts: DataFrame, num_symbols: int) -> CorpusTotals:
        """Aggregate (word, uses) rows, estimating the unseen word count from the number of singletons (Good, 1953)."""
        num_bigrams = (_WORD_BOUNDARY + 2) * (_WORD_BOUNDARY + 1)

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for batch in batches:
                words = batch["word"]
                counts = batch["uses"].to_numpy()
                bigram_counts = np.bincount(
                    np.concatenate(_get_byte_bigram_indices(words)[:2]),
                    minlength=num_bigrams,
                )
                yield np.hstack(
                    [
                        np.sum(counts == 1),
                        np.bincount(
                            hash_words_to_symbols(words, num_symbols),
                            counts,
                            num_symbols,
                        ),
                        bigram_counts,
                    ]
                )

        (num_singletons,), symbol_counts, bigram_counts = np.split(
            tree_sum(word_counts, 1 + num_symbols + num_bigrams, compute_partial_sums),
            [1, 1 + num_symbols],
        )
        unseen = (num_singletons + 0.5) / num_symbols
        smoothed = bigram_counts.reshape(-1, _WORD_BOUNDARY + 1) + 0.01
        return cls(
            symbol_counts + unseen,
            unseen,
            np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).ravel(),
        )

    def log_uses_if_unseen(self, words: pa.Array) -> np.ndarray:
        """Return log pseudocounts for out-of-vocabulary words, without double-counting the symbol probability."""
        byte_indices, end_indices, lengths = _get_byte_bigram_indices(words)
        log_probs = (
            segment_sums(self.log_spelling[byte_indices], lengths)
            + self.log_spelling[end_indices]
        )
        return math.log(self.unseen) + np.minimum(
            log_probs + math.log(len(self.symbol_uses)), 0
        )


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model.

    `rare_counts` holds (word, uses) for every word outside the lexicon. It is omitted from the copies sent to tasks.
    """

    lexicon: Lexicon
    totals: CorpusTotals
    network: WindowNetwork
    weights: np.ndarray
    rare_counts: DataFrame | None = None

    @functools.cached_property
    def paths(self) -> SymbolBitPaths:
        return self.network.paths(self.totals.symbol_uses)

    def windows(self, words: Words) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (positions, contexts, symbols) batches, strided across all texts, that cover every token once."""
        radius = self.network.reach
        symbols = hash_words_to_symbols(words.values, self.network.symbols)
        centres = np.arange(len(symbols)) + radius * (
            1 + get_segment_ids(words.per_text)
        )
        padded = np.zeros(len(symbols) + radius * (1 + len(words.per_text)), np.int64)
        padded[centres] = self.network.inputs_of(symbols)
        context_offsets = np.delete(np.arange(-radius, radius + 1), radius)[:, None]
        num_batches = math.ceil(len(symbols) / _BATCH_SIZE_TOKENS)
        for positions in (
            slice(start, None, num_batches) for start in range(num_batches)
        ):
            yield positions, padded[context_offsets + centres[positions]].T, symbols[
                positions
            ]

    def single_use_log_probabilities(self, words: Words) -> np.ndarray:
        """Return token log-probabilities assuming a word count of 1. Callers must add each word's log count."""
        result = np.empty(len(words.values))
        for positions, contexts, symbols in self.windows(words):
            symbol_log_probs = self.network.log_probabilities(
                self.weights, self.paths, contexts, symbols
            )
            result[positions] = symbol_log_probs - np.log(
                self.totals.symbol_uses[symbols]
            )
        return result

    def token_log_probabilities(self, words: Words) -> np.ndarray:
        """Return token log-probabilities for inspecting a few texts. Runs a Spark job to fetch rare word counts."""
        log_counts = self.lexicon.log_uses(words.values)
        if len(rare_words := words.values.filter(np.isnan(log_counts))):
            lookup_keys = self.rare_counts.sparkSession.createDataFrame(
                pa.table({"word": rare_words.unique()})
            )
            matches = self.rare_counts.join(
                broadcast(lookup_keys), "word", "semi"
            ).toArrow()
            rare_log_counts = pc.ln(
                matches["uses"].take(pc.index_in(rare_words, matches["word"]))
            )
            log_counts[np.isnan(log_counts)] = pc.coalesce(
                rare_log_counts, pa.array(self.totals.log_uses_if_unseen(rare_words))
            )
        return self.single_use_log_probabilities(words) + log_counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _COUNT_SLICE_BYTES):
        word_counts = split_words(batch["text"], marks=True).values.value_counts()
        yield pa.record_batch(word_counts.flatten(), names=["word", "uses"])


def _split_counts(
    word_counts: DataFrame, lexicon_bytes: int
) -> tuple[Lexicon, DataFrame]:
    """Split word counts into the lexicon and the remaining rare words. Words with equal counts are never split up."""
    sizes = (
        word_counts.groupBy("uses")
        .agg(F.sum(length("word") + _LEXICON_ENTRY_BYTES))
        .collect()
    )
    counts, size_bytes = (
        np.array(sorted(sizes, reverse=True), np.int64).reshape(-1, 2).T
    )
    is_frequent = col("uses") > int(
        counts[np.cumsum(size_bytes) > lexicon_bytes].max(initial=0)
    )
    frequent = word_counts.filter(is_frequent).toArrow()
    return Lexicon(
        frequent["word"].combine_chunks(), frequent["uses"].to_numpy()
    ), word_counts.filter(~is_frequent)


def _count_rare_words(
    model: MaskedModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the words outside the lexicon, emitting one row per (text, word) pair."""
    for batch in slice_batches(batches):
        words = split_words(batch["text"], marks=True)
        is_rare = np.isnan(model.lexicon.log_uses(words.values))
        rare_words = words.values.filter(is_rare).dictionary_encode()
        if num_distinct := len(rare_words.dictionary):
            row_indices = get_segment_ids(words.per_text)[is_rare].astype(np.int64)
            pairs, counts = np.unique(
                row_indices * num_distinct + rare_words.indices.to_numpy(),
                return_counts=True,
            )
            text_ids, word_ids = np.divmod(pairs, num_distinct)
            log_unseen = model.totals.log_uses_if_unseen(rare_words.dictionary)[
                word_ids
            ]
            columns = [
                batch["text_key"].take(text_ids),
                rare_words.dictionary.take(word_ids),
                counts,
                log_unseen,
            ]
            yield pa.record_batch(
                columns, names=["text_key", "word", "times", "log_unseen"]
            )


def _train_and_average_replicas(
    texts: DataFrame, model: MaskedModel, learning_rate: float
) -> MaskedModel:
    """Train one replica per partition and average the replicas, weighted by token count.

    Only weight deltas are sent, so embeddings that a replica did not update cost almost nothing.
    """

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        tokenized = (split_words(batch["text"], marks=True) for batch in batches)
        minibatches = (
            minibatch[1:] for words in tokenized for minibatch in model.windows(words)
        )
        weights, num_tokens = model.network.train(
            model.weights, model.paths, minibatches, learning_rate
        )
        yield np.append((weights - model.weights) * num_tokens, num_tokens)

    total = tree_sum(texts, len(model.weights) + 1, train_replica)
    return replace(
        model, weights=np.float32(model.weights + total[:-1] / max(total[-1], 1))
    )


def fit_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    lexicon_bytes: int = 3 << 20,
    epochs: int = 1,
    learning_rate: float = 0.02,
    replica_tokens: int = 2_000_000,
    seed: int = 42,
    text: str = "text",
) -> MaskedModel:
    """Count words and train on all of `docs` (doc_id, text). Duplicate rows count; empty input gives a valid model.

    Word counts are stored in a session-scoped table. Tasks hold `lexicon_bytes` of the most frequent words in memory,
    which saves work without affecting scores. Each replica trains on about `replica_tokens` tokens.
    """
    texts = docs.select(
        xxhash64("doc_id", text).alias("draw"), sanitize_text(text).alias("text")
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word binary, uses bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    totals, (lexicon, rare_counts) = CorpusTotals.of(
        counts, network.symbols
    ), _split_counts(counts, lexicon_bytes)
    model = MaskedModel(lexicon, totals, network, network.initial_weights(seed))

    total_tokens = totals.symbol_uses.sum()
    num_rounds = 1 + max(
        2, math.ceil(math.log(total_tokens / replica_tokens, _ROUND_GROWTH))
    )
    round_bounds = [
        0,
        *(_ROUND_GROWTH**-remaining for remaining in reversed(range(num_rounds))),
    ]
    hash_fraction = pmod("draw", lit(_SHARES)) / _SHARES
    for epoch, (low, high) in itertools.product(
        range(epochs), itertools.pairwise(round_bounds)
    ):
        num_replicas = max(1, math.ceil(total_tokens * (high - low) / replica_tokens))
        round_texts = (
            texts.filter((hash_fraction >= low) & (hash_fraction < high))
            .repartition(num_replicas, "draw")
            .sortWithinPartitions("draw")
        )
        model = _train_and_average_replicas(
            round_texts,
            model,
            learning_rate * (1 - (epoch + (low + high) / 2) / epochs),
        )
    return replace(model, rare_counts=rare_counts)


def score_likelihood(
    docs: DataFrame, model: MaskedModel, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, `log_likelihood` (natural log, summed over all tokens) and `perplexity` (lower is more fluent).

    Null text or text without tokens gets a log-likelihood of 0 and a null perplexity. Duplicate rows are each scored,
    and existing columns with these names are replaced. `docs` is read twice: eagerly to look up its rare words, and
    again for the result. A run of letters without whitespace or punctuation is one token, regardless of length.
    """
    task_model = replace(model, rare_counts=None)
    join_key, n_rare_col, mean_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("key", "n_rare", "mean")
    )

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, marks=True)
        log_counts = task_model.lexicon.log_uses(words.values)
        terms = task_model.single_use_log_probabilities(words) + np.nan_to_num(
            log_counts
        ), np.isnan(log_counts)
        return [
            words.per_text,
            *(segment_sums(values, words.per_text) for values in terms),
        ]

    text_key = unhex(substring(sha2(sanitize_text(text), 256), 1, 32))
    texts = docs.select(text_key.alias("text_key"), sanitize_text(text).alias("text"))
    rare_words = texts.mapInArrow(
        functools.partial(_count_rare_words, task_model), _RARE_WORD_COUNTS_SCHEMA
    )
    # Force a sort-merge join: the Parquet size understates the table's real size, so Spark might broadcast it.
    with_counts = rare_words.join(model.rare_counts.hint("merge"), "word", "left")
    # Duplicate texts share a key. Use the mean over rare tokens because, unlike the sum, duplicates don't change it.
    mean_log_count = F.sum(col("times") * coalesce(log("uses"), "log_unseen")) / F.sum(
        "times"
    )
    means = materialize_lookup_table(
        with_counts.groupBy(col("text_key").alias(join_key)).agg(
            mean_log_count.alias(mean_col)
        )
    )

    schema = f"n_tokens bigint, log_likelihood double, {n_rare_col} double"
    partial_scores = with_arrow_columns(
        docs.withColumn(join_key, text_key),
        [sanitize_text(text)],
        schema,
        lambda: score_batch,
    )
    log_likelihood = expr(
        f"log_likelihood + if({n_rare_col} > 0, {n_rare_col} * {mean_col}, 0)"
    )
    scored = (
        partial_scores.join(means, join_key, "left")
        .withColumn("log_likelihood", log_likelihood)
        .drop(join_key, n_rare_col, mean_col)
    )
    return scored.withColumn(
        "perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
    )
