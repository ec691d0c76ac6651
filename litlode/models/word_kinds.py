"""Predict a word's kind from its vector, using ridge regression trained on words in the thesaurus.

Ridge regression needs only sums over the examples, so it trains in a single pass. It also has a closed-form
leave-one-out solution, which gives each example a true held-out prediction.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set, lit, lower

from litlode.functions.arrays import to_normalized_matrix
from litlode.operators.joins import materialize_lookup_table
from litlode.operators.neighbours import DIMENSIONS
from litlode.operators.vocabulary import KINDS, descriptor_kind

CLASSES = (*KINDS, "other")


def known_kinds(descriptors: DataFrame) -> DataFrame:
    """Return (word, known_kind) for each lowercased name whose records all have the same kind, including 'other'."""
    labelled = descriptors.filter("name IS NOT NULL").withColumn(
        "kind", coalesce(descriptor_kind(), lit("other"))
    )
    kinds_by_word = labelled.groupBy(lower("name").alias("word")).agg(
        collect_set("kind").alias("kinds")
    )
    return kinds_by_word.filter("size(kinds) = 1").selectExpr(
        "word", "kinds[0] AS known_kind"
    )


def _features_and_targets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    features = np.hstack(
        [to_normalized_matrix(batch["vector"]), np.ones((len(batch), 1))]
    )
    return features, (
        np.asarray(batch["known_kind"])[:, None] == np.array(CLASSES, dtype=object)
    ).astype(float)


def _normal_equations(
    examples: DataFrame, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute X'X and X'Y over all examples. Their size is independent of the number of examples."""

    def compute_partial_sums(batches):
        for batch in batches:
            features, targets = _features_and_targets(batch)
            sums = (features.T @ np.hstack([features, targets])).ravel()
            yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    totals = (
        examples.mapInArrow(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    matrix = np.zeros((dimensions + 1, dimensions + 1 + len(CLASSES)))
    matrix.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return matrix[:, : dimensions + 1], matrix[:, dimensions + 1 :]


def classify_words(
    words: DataFrame,
    labels: DataFrame,
    penalty: float = 1.0,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return (word, known_kind, predicted_kind, confidence) per valid word, using leave-one-out for training words."""
    labelled = words.join(materialize_lookup_table(labels), "word", "left")
    gram, moments = _normal_equations(
        labelled.filter("known_kind IS NOT NULL"), dimensions
    )

    def predict(batches):
        # Invert via eigendecomposition, since OpenBLAS's threaded LU factorization can deadlock after a fork.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
        for batch in batches:
            features, targets = _features_and_targets(batch)
            projected = features @ inverse
            leverage = (projected * features).sum(axis=1, keepdims=True) * targets.sum(
                axis=1, keepdims=True
            )
            scores = (projected @ moments - leverage * targets) / (1 - leverage)
            clipped_scores = scores.clip(min=1e-9)
            yield pa.record_batch(
                {
                    "word": batch["word"],
                    "known_kind": batch["known_kind"],
                    "predicted_kind": pa.array(CLASSES).take(scores.argmax(axis=1)),
                    "confidence": clipped_scores.max(axis=1)
                    / clipped_scores.sum(axis=1),
                }
            )

    return labelled.mapInArrow(
        predict,
        "word string, known_kind string, predicted_kind string, confidence double",
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the number of labelled examples and their prediction accuracy."""
    return predictions.selectExpr(
        "count(known_kind) AS examples",
        "avg(int(predicted_kind = known_kind)) AS accuracy",
    )
