"""Skip-gram with negative sampling for large corpora, using mini-batch matrix products (after Ji et al., 2016).

Spark partitions the lines across identically initialised model replicas, then averages each word's vector over the
replicas that saw it. Every word is trained against its context window; frequent words are not subsampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from litlode.functions.arrays import to_list_array
from litlode.session import limit_arrow_batch_size

_NEGATIVE_SAMPLES_PER_PAIR = 5
# A step covers this many tiles of consecutive words. The words of a tile share their negative samples.
_STEP_TILES, _TILE_WORDS = 64, 16
# Beyond this many per step, a word's updates are averaged. They all use the same stale vectors, so a sum overshoots.
_MAX_SUMMED_UPDATES = 16
_FINAL_LEARNING_RATE_RATIO = 1e-4
_VECTOR_BATCH_SIZE = 5_000


@dataclass(frozen=True)
class SkipGram:
    """Hyperparameters for one training epoch. More `replicas` finish sooner, but each trains on less text.

    By default there are eight replicas, or up to one per core if each still gets `spark.litlode.replicaWords` words.
    """

    dimensions: int = 100
    window: int = 5
    min_count: int = 5
    step_size: float = 0.025
    seed: int = 42
    replicas: int | None = None


def _positive_pair_probability(scores: np.ndarray) -> np.ndarray:
    """Return the probability that each scored pair is positive rather than noise. A score of zero is chance level."""
    return 0.5 + 0.5 * np.tanh(
        0.5 * (scores - float(np.log(_NEGATIVE_SAMPLES_PER_PAIR)))
    )


def gradients(
    rows: np.ndarray, before: np.ndarray, after: np.ndarray, window: int
) -> np.ndarray:
    """Compute the gradient of a text span's log-likelihood with respect to its word and context vectors.

    `rows[position, role]` holds those vectors, and `before` and `after` give each position's context size on either
    side. The first and last `window` positions are context only, and the rest must fill whole tiles. A tile's negative
    samples are taken at even intervals from the whole span.
    """
    inner = slice(window, -window)
    dimensions = rows.shape[-1]
    tiled_shape = (-1, _TILE_WORDS, dimensions)
    strided_shape = (_TILE_WORDS, -1, dimensions)
    words = rows[inner, 0].reshape(tiled_shape)
    negatives = rows[inner, 1].reshape(strided_shape).swapaxes(0, 1)
    contexts = sliding_window_view(rows[:, 1], _TILE_WORDS + 2 * window, axis=0)[
        ::_TILE_WORDS
    ].mT

    offsets = np.arange(-window, _TILE_WORDS + window) - np.arange(_TILE_WORDS)[:, None]
    before, after = (
        window_sizes[inner].reshape(-1, _TILE_WORDS, 1)
        for window_sizes in (before, after)
    )
    positive_errors = (1 - _positive_pair_probability(words @ contexts.mT)) * (
        (offsets >= -before) & (offsets <= after) & (offsets != 0)
    )
    negative_errors = _positive_pair_probability(words @ negatives.mT) * (
        (before + after) * (-_NEGATIVE_SAMPLES_PER_PAIR / _TILE_WORDS)
    ).astype(rows.dtype)

    grads = np.zeros((len(rows) + _TILE_WORDS, 2, dimensions), rows.dtype)
    np.add(
        positive_errors @ contexts,
        negative_errors @ negatives,
        out=grads[: len(rows)][inner, 0].reshape(tiled_shape),
    )
    np.matmul(
        negative_errors.mT,
        words,
        out=grads[: len(rows)][inner, 1].reshape(strided_shape).swapaxes(0, 1),
    )
    context_grads = positive_errors.mT @ words
    # The contexts of neighbouring tiles overlap, so accumulate their gradients one tile width at a time.
    for start in range(0, context_grads.shape[1], _TILE_WORDS):
        chunk = context_grads[:, start : start + _TILE_WORDS]
        grads[start : start + before.size, 1].reshape(tiled_shape)[
            :, : chunk.shape[1]
        ] += chunk
    return grads[: len(rows)]


class _Replica:
    """One task's model copy: `vectors[word, role]`, its expected token count (`share`) and per-word counts (`uses`)."""

    def __init__(
        self,
        vocab_size: int,
        settings: SkipGram,
        words_per_replica: float,
        replica_id: int,
    ):
        seed = settings.seed % 2**64
        self.settings = settings
        self.share = words_per_replica
        self.draw = np.random.default_rng([seed, 1 + replica_id])
        self.uses = np.zeros(vocab_size, np.int64)
        self.vectors = np.random.default_rng(seed).random(
            (vocab_size, 2, settings.dimensions), np.float32
        )
        self.vectors -= 0.5
        self.vectors *= np.float32([[1 / settings.dimensions], [0]])

    def learn(self, words: np.ndarray, line_ids: np.ndarray) -> None:
        """Train for one pass over the word IDs in `words`. `line_ids` gives each word's line and must be sorted."""
        window = self.settings.window
        words_seen = self.uses.sum()
        positions = np.arange(len(words))
        window_sizes = self.draw.integers(1, window, len(words), endpoint=True)
        before = np.minimum(
            window_sizes, positions - np.searchsorted(line_ids, line_ids)
        )
        after = np.minimum(
            window_sizes, np.searchsorted(line_ids, line_ids, "right") - 1 - positions
        )
        pad_width = window, window + -len(words) % _TILE_WORDS
        padded = np.pad(words, pad_width, "wrap")
        before = np.pad(before, pad_width)
        after = np.pad(after, pad_width)
        for start in range(0, len(words), _STEP_TILES * _TILE_WORDS):
            span = slice(start, start + _STEP_TILES * _TILE_WORDS + 2 * window)
            learning_rate = self.settings.step_size * max(
                1 - (words_seen + start) / self.share, _FINAL_LEARNING_RATE_RATIO
            )
            self._add(
                padded[span],
                gradients(
                    self.vectors[padded[span]], before[span], after[span], window
                ),
                learning_rate,
            )
        self.uses += np.bincount(words, minlength=len(self.uses))

    def _add(
        self, words: np.ndarray, updates: np.ndarray, learning_rate: float
    ) -> None:
        _, inverse, counts = np.unique(words, return_inverse=True, return_counts=True)
        updates *= (learning_rate * np.minimum(1, _MAX_SUMMED_UPDATES / counts)).astype(
            np.float32
        )[inverse, None, None]
        # Scatter-add is fast only in one dimension, and twice as fast with float pairs viewed as complex64.
        flat_indexes = words[:, None] * self.settings.dimensions + np.arange(
            self.settings.dimensions
        )
        np.add.at(
            self.vectors.ravel().view(np.complex64),
            flat_indexes.ravel(),
            updates.ravel().view(np.complex64),
        )


def fit_in_batches(
    corpus: DataFrame, vocab_df: DataFrame, settings: SkipGram, replicas: int
) -> DataFrame:
    """Train one epoch on the corpus's `words`; return (word, vector) for materialised `vocab_df` (word, occurrences)."""
    spark = corpus.sparkSession
    words_per_replica = vocab_df.agg(F.sum("occurrences")).first()[0] / replicas
    vocabulary = spark.sparkContext.broadcast(
        vocab_df.select("word").toArrow()["word"].combine_chunks().sort()
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = _Replica(
            len(vocabulary.value),
            settings,
            words_per_replica,
            TaskContext.get().partitionId(),
        )
        for batch in batches:
            word_ids = pc.index_in(batch[0].flatten(), vocabulary.value)
            line_ids = pc.list_parent_indices(batch[0])
            if word_ids.null_count < len(word_ids):
                replica.learn(
                    np.asarray(word_ids.drop_null(), np.intp),
                    line_ids.filter(word_ids.is_valid()).to_numpy(),
                )
        seen_ids = np.flatnonzero(replica.uses)
        for batch_ids in (
            seen_ids[start : start + _VECTOR_BATCH_SIZE]
            for start in range(0, len(seen_ids), _VECTOR_BATCH_SIZE)
        ):
            vectors = to_list_array(replica.vectors[batch_ids, 0])
            yield pa.record_batch(
                {
                    "word": vocabulary.value.take(batch_ids),
                    "uses": replica.uses[batch_ids],
                    "vector": vectors,
                }
            )

    limit_arrow_batch_size(spark)
    partitioned = corpus.select("words").repartition(replicas)
    replica_vectors = partitioned.mapInArrow(
        train_partition, "word string, uses bigint, vector array<float>"
    )
    weighted_mean = Summarizer.mean(
        array_to_vector(col("vector")), col("uses").cast("double")
    )
    return replica_vectors.groupBy("word").agg(
        vector_to_array(weighted_mean, "float32").alias("vector")
    )
