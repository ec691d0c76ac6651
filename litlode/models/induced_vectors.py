"""Induce vectors for out-of-vocabulary terms from the contexts of their mentions (Khodak et al., 2018).

A word's vector is approximately a linear transform of the mean vector of its context words. The transform is fitted
on the model's vocabulary, then applied to any term with a mention, including rare, capitalised and multi-word terms.
The word model is not retrained and can come from any algorithm.

All context means come from one multiplication of a tiled co-occurrence matrix by the vectors. Vectors are never
joined to word pairs, and only the regression's small aggregates are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, desc, log1p

from litlode.functions.arrays import to_list_array, to_matrix
from litlode.models.count_vectors import count_cooccurrences
from litlode.models.low_rank import TiledMatrix
from litlode.operators.joins import broadcast_if_small, materialize_lookup_table
from litlode.operators.matching import build_phrase_lookup, match_phrases_in_tokens
from litlode.operators.neighbours import DIMENSIONS, is_valid_vector, unit_vector
from litlode.operators.ordering import number_rows
from litlode.operators.sums import sum_arrays
from litlode.storage.scratch import materialize


@dataclass(frozen=True)
class InductionSettings:
    """Vector induction hyperparameters.

    A context word with relative frequency `common_share` gets half weight, which downweights tokens like "the" and ",".
    One in `test_one_in` vocabulary words is held out of the regression. `ridge` is scaled by the mean of the Gram
    matrix diagonal.
    """

    dimensions: int = DIMENSIONS
    window: int = 5
    common_share: float = 1e-3
    ridge: float = 1e-3
    test_one_in: int = 10


class InductionResult(NamedTuple):
    """Induced `terms` (term, mentions, vector), and each `held_out` word's original-to-induced `cosine` similarity."""

    terms: DataFrame
    held_out: DataFrame


def count_term_cooccurrences(
    corpus: DataFrame, terms: DataFrame, window: int
) -> DataFrame:
    """Return counts (term, word, together) of words within `window` positions of a term mention in the same line.

    Matching is case-insensitive and mentions may overlap. The row with a null `word` holds the term's mention count.
    """
    phrases = build_phrase_lookup(
        terms.selectExpr("'' AS kind", "term", "0 AS term_ord")
    )
    tokens = corpus.selectExpr(
        "words AS tokens", "posexplode(words) AS (tok_idx, token)"
    )
    left_context = (
        f"slice(tokens, greatest(tok_idx - {window}, 0) + 1, least(tok_idx, {window}))"
    )
    right_context = f"slice(tokens, tok_idx + n_tokens + 1, {window})"
    context_words = match_phrases_in_tokens(tokens, phrases).selectExpr(
        "term", f"explode({left_context} || {right_context} || array(NULL)) AS word"
    )
    return context_words.groupBy("term", "word").agg(count("*").alias("together"))


def _normalize_context_counts(counts: DataFrame, common_share: float) -> DataFrame:
    """Convert materialized counts to (row, column, value), damping frequent columns and scaling rows to sum to 1."""
    half_weight_count = common_share * (counts.agg(F.sum("together")).first()[0] or 1)
    damping = counts.groupBy("column").agg(
        (1 + F.sum("together") / half_weight_count).alias("damping")
    )
    weighted = counts.join(materialize_lookup_table(damping), "column").selectExpr(
        "row", "column", "together / damping AS weight"
    )
    totals = materialize_lookup_table(
        weighted.groupBy("row").agg(F.sum("weight").alias("total"))
    )
    return weighted.join(totals, "row").selectExpr(
        "row", "column", "weight / total AS value"
    )


def _fit_induction_matrix(
    examples: DataFrame, context_dim: int, settings: InductionSettings
) -> np.ndarray:
    """Fit a linear map from `context` (of length `context_dim`) to `vector` by weighted ridge regression."""
    shape = context_dim, context_dim + settings.dimensions

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in filter(len, batches):
            contexts = to_matrix(batch["context"])
            total += (contexts.T * batch["weight"].to_numpy()) @ np.hstack(
                [contexts, to_matrix(batch["vector"])]
            )
        yield pa.record_batch({"sums": to_list_array(total.reshape(1, -1))})

    if not context_dim:
        return np.zeros((0, settings.dimensions))
    sums = sum_arrays(
        examples.mapInArrow(sum_cross_products, "sums array<double>"),
        "sums",
        math.prod(shape),
    )
    gram, rhs = np.hsplit(sums.reshape(shape), [context_dim])
    return np.linalg.lstsq(
        gram + settings.ridge * np.trace(gram) / context_dim * np.eye(context_dim), rhs
    )[0]


def induce_vectors(
    corpus: DataFrame,
    model: DataFrame,
    terms: DataFrame,
    settings: InductionSettings = InductionSettings(),
) -> InductionResult:
    """Induce a vector in the embedding space of `model` (word, occurrences, vector) for each lower-case `term`.

    `corpus` must be materialized. Terms are deduplicated, and omitted if none of their context words has a valid vector.
    """
    valid_words = model.filter(is_valid_vector(settings.dimensions)).select(
        "word", "occurrences", unit_vector().alias("vector")
    )
    vocab = materialize(
        number_rows(valid_words, "index", [desc("occurrences"), "word"])
    )
    term_cooccurrences = materialize(
        count_term_cooccurrences(corpus, terms, settings.window)
    )
    vocab_size = vocab.count()
    mention_counts = term_cooccurrences.filter("word IS NULL").selectExpr(
        "term", "together AS mentions"
    )
    targets = materialize(
        number_rows(
            mention_counts, "index", [desc("mentions"), "term"], start=vocab_size
        )
    )

    rows = broadcast_if_small(targets.selectExpr("term", "index AS row"))
    columns = broadcast_if_small(vocab.selectExpr("word", "index AS column"))
    term_entries = (
        term_cooccurrences.join(rows, "term")
        .join(columns, "word")
        .select("row", "column", "together")
    )
    counts = materialize(
        count_cooccurrences(corpus, vocab, settings.window).unionByName(term_entries)
    )
    matrix = TiledMatrix.of(
        _normalize_context_counts(counts, settings.common_share),
        vocab_size + targets.count(),
    )
    context_means, scales, rotation = matrix.times(
        matrix.factor_of(vocab, settings.dimensions)
    )

    contexts = matrix.rows_of(context_means._replace(mix=rotation)).withColumnRenamed(
        "vector", "context"
    )
    is_test = crc32(col("word").cast("binary")) % settings.test_one_in == 0
    train_examples = (
        vocab.filter(~is_test)
        .withColumn("weight", log1p("occurrences"))
        .join(contexts.hint("merge"), "index")
    )
    projected = context_means._replace(
        mix=rotation @ _fit_induction_matrix(train_examples, len(scales), settings)
    )
    induced = materialize(
        matrix.rows_of(projected).filter(is_valid_vector(settings.dimensions))
    ).hint("merge")

    test_examples = vocab.filter(is_test).join(
        induced.select("index", unit_vector().alias("induced")), "index"
    )
    cosine_sql = "aggregate(zip_with(vector, induced, (x, y) -> x * y), 0D, (sum, x) -> sum + x) AS cosine"
    return InductionResult(
        targets.join(induced, "index").drop("index"),
        test_examples.selectExpr("word", "occurrences", cosine_sql),
    )
