"""A quality classifier: regularised quadratic discriminant analysis of document features (Friedman, 1989).

Low-quality text varies far more than high-quality text, so each class has its own covariance matrix. The score
compares the two Gaussian log-densities, using Cholesky factors precomputed during fitting.
"""

from __future__ import annotations

import collections
import math
import operator
import string
import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from litlode.llm.batches import tree_sum, sanitize_text, with_arrow_columns
from litlode.llm.labelled import sample_training_examples

_PROSE_MARKS = ".,;:?'\"()-"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _PROSE_MARKS)
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in charset for byte in range(256)]
        for charset in (string.ascii_uppercase, string.digits, _SYMBOLS)
    ],
    dtype=np.float64,
)
_NUM_FEATURES = 11
_SMOOTHING_WORDS = 10
_SHORT_WORD_BYTES = 3
_VARIANCE_FLOOR = 1e-4


def _extract_text_features(text: bytes) -> np.ndarray:
    """Return the logs of two sizes and the arcsine square roots of nine ratios, which are all roughly normal.

    Ratios are smoothed as if the text had a few extra words, so one unusual word cannot make a short text an outlier.
    """
    words = text.split()
    if not words:
        return np.zeros(_NUM_FEATURES)
    lines = text.splitlines()
    frequencies = collections.Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    byte_counts = [
        *_BYTE_CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256),
        sum(map(len, lines)) - sum(map(len, set(lines))),
    ]
    word_counts = [
        len(words) - len(frequencies),
        max(frequencies.values()) - 1,
        sum(map(operator.eq, words, words[1:])),
        np.count_nonzero(lengths <= _SHORT_WORD_BYTES),
        min(len(words), text.count(b".")),
    ]
    ratios = np.append(
        np.divide(byte_counts, len(text)), np.divide(word_counts, len(words))
    )
    damping = len(words) / (len(words) + _SMOOTHING_WORDS)
    return np.append(
        np.log1p([len(words), lengths.mean()]), np.arcsin(np.sqrt(damping * ratios))
    )


def extract_document_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per document, computed over its full text. Text without words gets all zeros."""
    return np.array(
        [_extract_text_features(text) for text in texts.cast(pa.binary()).to_pylist()]
    )


class Gaussian(NamedTuple):
    """Parameters of one class: mean, inverse Cholesky factor of the covariance, and log prior minus log volume."""

    mean: np.ndarray
    whitening: np.ndarray
    constant: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), math.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        return (
            self.constant
            - np.square((features - self.mean) @ self.whitening.T).sum(axis=1) / 2
        )


class QualityModel(NamedTuple):
    poor: Gaussian
    good: Gaussian

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = extract_document_features(texts)
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.where(features.any(axis=1), np.exp(-np.logaddexp(0, -log_odds)), 0.0)


def _compute_class_moments(
    slices: Iterator[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Yield each class's Gram matrix of (1, features), which holds the count, sums and sums of products."""
    for batch in slices:
        features = np.column_stack(
            [np.ones(len(batch)), extract_document_features(batch["text"])]
        )
        has_words, labels = features[:, 1:].any(axis=1), batch["label"].to_numpy()
        yield [
            samples.T @ samples
            for samples in (features[has_words & (labels == label)] for label in (0, 1))
        ]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    examples_per_class: int = 25_000,
    pooling: float = 0.7,
    shrinkage: float = 0.3,
    text: str = "text",
) -> QualityModel:
    """Fit on at most `examples_per_class` documents (doc_id, text) per class in `labels` (doc_id, `label`).

    Each class covariance is shrunk towards the pooled covariance by `pooling`, then towards its own diagonal by
    `shrinkage`. If either class has no examples containing words, warn and return a model that predicts the base rate.
    """
    examples = sample_training_examples(docs, labels, label, examples_per_class, text)
    priors = (1 - examples.base_rate, examples.base_rate)
    dim = _NUM_FEATURES + 1
    moments = tree_sum(examples.rows, 2 * dim * dim, _compute_class_moments).reshape(
        2, dim, dim
    )
    counts = moments[:, :1, :1]
    if not counts.all():
        warnings.warn(
            f"No examples of both values of '{label}'; every text gets the base rate",
            stacklevel=2,
        )
        return QualityModel(
            *(
                Gaussian.of(np.zeros(_NUM_FEATURES), np.eye(_NUM_FEATURES), prior)
                for prior in priors
            )
        )

    means = moments[:, 0, 1:] / counts[:, 0]
    covariances = moments[:, 1:, 1:] / counts - means[:, :, None] * means[:, None, :]
    covariances += pooling * (
        (counts * covariances).sum(axis=0) / counts.sum() - covariances
    )
    identity = np.eye(_NUM_FEATURES)
    covariances += (
        shrinkage * (covariances * identity - covariances) + _VARIANCE_FLOOR * identity
    )
    return QualityModel(*map(Gaussian.of, means, covariances, priors))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add or replace the `score` column with the probability that the full text is of good quality.

    Null, empty and blank texts score 0. Scores depend only on the text, so duplicate rows get the same score and
    ids may be null.
    """
    return with_arrow_columns(
        docs,
        [sanitize_text(text)],
        f"`{score}` double",
        lambda: lambda texts: [model.scores(texts)],
    )
