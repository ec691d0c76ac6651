"""Word vectors from the SVD of a positive pointwise mutual information matrix (Levy, Goldberg and Dagan, 2015).

The corpus is read only for counting, with no training epochs. Words, counts and vectors stay in DataFrames, so no
single process holds the model. Unlike skip-gram training, this scales to a vocabulary of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    zip_with,
)

from litlode.functions.arrays import (
    rebatch_by_size,
    get_segment_ids,
    iter_single_row_batches,
)
from litlode.models.low_rank import TiledMatrix, randomized_svd
from litlode.operators.joins import broadcast_if_small, fits_broadcast
from litlode.operators.neighbours import is_valid_vector, unit_vector
from litlode.operators.ordering import number_rows
from litlode.operators.sums import sum_arrays
from litlode.session import limit_arrow_batch_size, estimate_partitions
from litlode.storage.scratch import materialize

_COUNTED_BYTES = 4 << 20
# A task flushes its counts once it has buffered this many distinct pairs.
_HELD_PAIRS = 1 << 21
_PACKED_COUNTS_SCHEMA = "bucket int, pairs binary, counts binary"


@dataclass(frozen=True)
class CountVectorSettings:
    """Count vector hyperparameters. `context_smoothing` is an exponent on context totals to downweight rare contexts."""

    dimensions: int = 100
    window: int = 5
    min_count: int = 5
    context_smoothing: float = 0.75
    power_steps: int = 2
    seed: int = 42


def _merge_pair_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted (pairs, counts) arrays, summing the counts of duplicate pairs."""
    pairs, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(pairs, kind="stable")
    group_starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
    return pairs[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _count_window_pairs(
    lines: pa.ListArray, word_to_index: pd.Series, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word index pairs within `window`, encoded as `lower << 32 | higher`, and their counts."""
    words = lines.flatten().dictionary_encode(null_encoding="encode")
    code_to_index = word_to_index.reindex(
        pd.Index(words.dictionary.to_pylist(), dtype=object), fill_value=-1
    ).to_numpy()
    indexes = code_to_index[words.indices.to_numpy()]
    line_ids = get_segment_ids(pc.list_value_length(lines).fill_null(0).to_numpy())
    pair_keys = [indexes[:0]]
    for offset in range(1, window + 1):
        lower = np.minimum(indexes[:-offset], indexes[offset:])
        higher = np.maximum(indexes[:-offset], indexes[offset:])
        pair_keys.append(
            (lower << 32 | higher)[
                (lower >= 0) & (line_ids[:-offset] == line_ids[offset:])
            ]
        )
    return np.unique(np.concatenate(pair_keys), return_counts=True)


def _count_pairs_by_broadcast(
    corpus: DataFrame, indexes: DataFrame, window: int
) -> DataFrame:
    """Compute (row, column, count) with a broadcast vocabulary, shuffling packed batches instead of a row per pair."""
    broadcast_vocab = corpus.sparkSession.sparkContext.broadcast(
        indexes.toArrow().combine_chunks()
    )
    n_buckets = estimate_partitions(corpus)

    def pack_by_bucket(
        pairs: np.ndarray, counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        bucket_ids = (pd.util.hash_array(pairs) % np.uint64(n_buckets)).astype(
            np.min_scalar_type(n_buckets)
        )
        for positions in np.split(
            np.argsort(bucket_ids, kind="stable"), np.cumsum(np.bincount(bucket_ids))
        ):
            if len(positions):
                packed = {
                    "pairs": [pairs[positions].tobytes()],
                    "counts": [counts[positions].tobytes()],
                }
                yield pa.record_batch(
                    {"bucket": bucket_ids[positions[:1]].astype(np.int32), **packed}
                )

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        words = pd.Index(broadcast_vocab.value["word"].to_pylist(), dtype=object)
        word_to_index = pd.Series(
            broadcast_vocab.value["index"].to_numpy(), words, np.int64
        )
        buffer = []
        for lines in rebatch_by_size(batches, _COUNTED_BYTES):
            buffer = [
                _merge_pair_counts(
                    [
                        *buffer,
                        _count_window_pairs(lines["words"], word_to_index, window),
                    ]
                )
            ]
            if len(buffer[0][0]) >= _HELD_PAIRS:
                yield from pack_by_bucket(*buffer.pop())
        if buffer:
            yield from pack_by_bucket(*buffer.pop())

    def merge_bucket_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for packed_row in iter_single_row_batches(batches):
            buffer.append(
                tuple(
                    np.frombuffer(packed_row[name][0].as_py(), np.int64)
                    for name in ("pairs", "counts")
                )
            )
            if sum(len(pairs) for pairs, _ in buffer) >= 2 * len(buffer[0][0]):
                buffer = [_merge_pair_counts(buffer)]
        pairs, counts = _merge_pair_counts(buffer)
        yield pa.record_batch(
            {"row": pairs >> 32, "column": pairs & 0xFFFFFFFF, "count": counts}
        )

    limit_arrow_batch_size(corpus.sparkSession)
    partitioned_counts = (
        corpus.select("words")
        .mapInArrow(count_partition_pairs, _PACKED_COUNTS_SCHEMA)
        .repartitionById(n_buckets, "bucket")
    )
    return partitioned_counts.groupBy("bucket").applyInArrow(
        merge_bucket_counts, "row bigint, column bigint, count bigint"
    )


def _count_pairs_by_join(
    corpus: DataFrame, indexes: DataFrame, window: int
) -> DataFrame:
    """Compute (row, column, count) with sort-merge joins, which support a vocabulary of any size."""
    tokens = corpus.select("words", posexplode("words").alias("at", "word"))
    pairs = tokens.select(
        "word", explode(F.slice("words", col("at") + 2, window)).alias("later")
    )
    counts = pairs.groupBy(
        least("word", "later").alias("low"), greatest("word", "later").alias("high")
    ).count()
    indexes = indexes.hint("merge")
    return counts.join(indexes.toDF("low", "row"), "low").join(
        indexes.toDF("high", "column"), "high"
    )


def count_cooccurrences(corpus: DataFrame, vocab: DataFrame, window: int) -> DataFrame:
    """Return co-occurrence counts (row, column, together) for words 1 to `window` positions apart in a line.

    `vocab` (word, index) must be materialized. The matrix is symmetric, so each pair is counted in one order only and
    pre-aggregated before the shuffle. Out-of-vocabulary words form no pairs but still occupy their positions.
    """
    indexes = vocab.select("word", "index")
    pair_counts = (
        _count_pairs_by_broadcast if fits_broadcast(indexes) else _count_pairs_by_join
    )(corpus, indexes, window)
    symmetric_pairs_sql = "array_distinct(array(struct(row, column), struct(column AS row, row AS column)))"
    return pair_counts.selectExpr(
        f"inline({symmetric_pairs_sql})",
        "IF(row = column, 2 * count, count) AS together",
    )


def positive_pmi(
    counts: DataFrame, totals: DataFrame, context_smoothing: float
) -> DataFrame:
    """Return (row, column, value) for pairs with positive PMI, given materialized marginal `totals` (index, pairs)."""
    context_weight = F.pow("pairs", context_smoothing)
    total_weight = totals.agg(F.sum(context_weight)).first()[0] or 1.0
    marginals = broadcast_if_small(
        totals.select("index", "pairs", (context_weight / total_weight).alias("share"))
    )
    rows = marginals.selectExpr("index AS row", "pairs")
    columns = marginals.selectExpr("index AS column", "share")
    with_marginals = counts.join(rows, "row").join(columns, "column")
    return with_marginals.selectExpr(
        "row", "column", "ln(together / pairs / share) AS value"
    ).where("value > 0")


def _normalize_and_centre(vectors: DataFrame, dimensions: int) -> DataFrame:
    normalized = materialize(
        vectors.where(is_valid_vector(dimensions)).withColumn("vector", unit_vector())
    )
    mean = sum_arrays(normalized, "vector", dimensions) / max(1, normalized.count())
    return normalized.withColumn(
        "vector", zip_with("vector", lit(mean), lambda x, m: (x - m).cast("float"))
    )


def fit_count_vectors(
    corpus: DataFrame, settings: CountVectorSettings = CountVectorSettings()
) -> DataFrame:
    """Return (word, occurrences, pairs, contexts, vector) for each word occurring at least `min_count` times.

    `corpus` must be materialized. `pairs` counts a word's context words on both sides, and `contexts` counts the
    distinct ones. Each vector is the word's row in the truncated SVD, L2-normalized and then mean-centred, since the
    mean only reflects that all rows are positive. Words with no informative context get a zero vector, and vectors
    are zero-padded if the rank is below `dimensions`.
    """
    word_counts = (
        corpus.select(explode("words").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("occurrences"))
    )
    frequent_words = word_counts.where(col("occurrences") >= settings.min_count)
    vocab = materialize(
        number_rows(frequent_words, "index", [desc("occurrences"), "word"])
    )
    counts = materialize(count_cooccurrences(corpus, vocab, settings.window))
    by_word = counts.groupBy(col("row").alias("index"))
    totals = materialize(
        by_word.agg(F.sum("together").alias("pairs"), count("*").alias("contexts"))
    )

    ppmi = positive_pmi(counts, totals, settings.context_smoothing)
    matrix = TiledMatrix.of(ppmi, vocab.count())
    left_factor, singular_values = randomized_svd(
        matrix,
        settings.dimensions,
        power_steps=settings.power_steps,
        seed=settings.seed,
    )
    projection = np.pad(
        left_factor.mix * singular_values,
        [(0, 0), (0, settings.dimensions - len(singular_values))],
    )
    vectors = _normalize_and_centre(
        matrix.rows_of(left_factor._replace(mix=projection)), settings.dimensions
    )

    zeros = array_repeat(lit(0).cast("float"), settings.dimensions)
    word_vectors = (
        vocab.join(totals, "index", "left")
        .fillna(0)
        .join(vectors.hint("merge"), "index", "left")
    )
    return word_vectors.select(
        "word",
        "occurrences",
        "pairs",
        "contexts",
        coalesce("vector", zeros).alias("vector"),
    )
