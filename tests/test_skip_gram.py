"""Tests for the batched skip-gram trainer used for large corpora."""

import numpy as np
import pytest

from litlode import session
from litlode.models import skip_gram
from litlode.models.embeddings import SkipGram, fit_embeddings


@pytest.fixture
def every_corpus_is_large(spark, monkeypatch):
    monkeypatch.setattr(
        "pyspark.ml.feature.Word2Vec.fit",
        lambda *_: pytest.fail("trained pair by pair"),
    )
    spark.conf.set(session.PAIRWISE_WORDS.key, 0)
    yield
    spark.conf.unset(session.PAIRWISE_WORDS.key)


@pytest.mark.parametrize(("tiles", "window"), [(1, 1), (3, 5), (4, 20)])
def test_batched_gradients_equal_sum_of_pairwise_gradients(tiles, window):
    rng = np.random.default_rng(0)
    num_positions = 16 * tiles
    vectors = rng.normal(size=(num_positions + 2 * window, 2, 7))
    left_span, right_span = rng.integers(0, window + 1, (2, len(vectors)))
    expected = np.zeros_like(vectors)
    for i in range(window, window + num_positions):
        positives = [
            (j, 1, 1) for j in range(i - left_span[i], i + right_span[i] + 1) if j != i
        ]
        negatives = range(window + (i - window) // 16, window + num_positions, tiles)
        for j, label, weight in positives + [
            (j, 0, 5 * len(positives) / len(negatives)) for j in negatives
        ]:
            error = weight * (
                label - 1 / (1 + 5 * np.exp(-vectors[i, 0] @ vectors[j, 1]))
            )
            expected[i, 0] += error * vectors[j, 1]
            expected[j, 1] += error * vectors[i, 0]
    assert np.allclose(
        skip_gram.gradients(vectors, left_span, right_span, window), expected
    )


def test_each_word_is_trained_once_and_windows_do_not_cross_lines(monkeypatch):
    line_ids = np.repeat(np.arange(5), [1, 2, 3000, 1, 37])
    spans = []

    def record_spans(vectors, left, right, window):
        spans.append(np.stack([left, right])[:, window:-window])
        return np.zeros_like(vectors)

    monkeypatch.setattr(skip_gram, "gradients", record_spans)
    skip_gram._Replica(9, SkipGram(), len(line_ids), 0).learn(
        np.arange(len(line_ids)) % 9, line_ids
    )
    left, right = np.hstack(spans)
    paired = np.flatnonzero(left + right)
    assert list(paired) == [
        i for i, line_id in enumerate(line_ids) if line_id not in (0, 3)
    ]
    assert (
        list(line_ids[paired - left[paired]])
        == list(line_ids[paired + right[paired]])
        == list(line_ids[paired])
    )
    assert set(left) == set(right) == set(range(6))


def test_batched_training_on_large_corpus_clusters_vectors_by_topic(
    spark, every_corpus_is_large
):
    words_expr = "transform(sequence(1, 20), at -> concat(id % 8, '-', pmod(hash(id, at), 30))) AS words"
    model = fit_embeddings(
        spark.range(100_000).selectExpr(words_expr), SkipGram(dimensions=15)
    ).collect()
    vectors = np.array([row.vector for row in model])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = (vectors @ vectors.T).argsort(axis=1)[:, -2]
    assert len(model) == 240 and all(
        row.word[0] == model[i].word[0] for row, i in zip(model, nearest)
    )


def test_frequent_words_get_bounded_vectors_for_edge_case_lines(
    spark, every_corpus_is_large
):
    lines = [
        None,
        [],
        ["rare"],
        ["same"] * 50_000,
        *[["alone"]] * 5,
        *[["", "two words"]] * 6,
    ]
    model = fit_embeddings(
        spark.createDataFrame([(line,) for line in lines], "words array<string>")
    )
    rows = model.collect()
    assert model.dtypes == [
        ("word", "string"),
        ("occurrences", "bigint"),
        ("vector", "array<float>"),
    ]
    assert sorted(row[:2] for row in rows) == [
        ("", 6),
        ("alone", 5),
        ("same", 50_000),
        ("two words", 6),
    ]
    assert all(
        len(row.vector) == 100 and 0 < np.linalg.norm(row.vector) < 10 for row in rows
    )
