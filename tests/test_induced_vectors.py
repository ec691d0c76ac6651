"""Tests for context-based vector induction, against a dense NumPy reference and on the sample articles."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from litlode.models.embeddings import MODEL_SCHEMA
from litlode.models.induced_vectors import InductionSettings, induce_vectors
from litlode.plans import words
from litlode.plans.inputs import Inputs
from litlode.storage.workspace import Workspace
from tests.compare import rows_of
from tests.test_count_vectors import make_corpus

SETTINGS = InductionSettings(dimensions=4, window=2, common_share=0.05, test_one_in=4)


def make_terms(spark, terms):
    return spark.createDataFrame([(term,) for term in terms], "term string")


def neighbours(lines, phrase, normalize):
    """Return the phrase's mention count and the word counts within its context windows."""
    mentions, context_counts = 0, Counter()
    for line in lines:
        for start in range(len(line)):
            end = start + len(phrase)
            if list(map(normalize, line[start:end])) == phrase:
                mentions += 1
                context_counts.update(
                    line[max(start - SETTINGS.window, 0) : start]
                    + line[end : end + SETTINGS.window]
                )
    return mentions, context_counts


def test_induced_vectors_match_dense_ridge_regression(spark, nothing_is_small):
    rng = random.Random(0)
    vocab = [f"w{i}" for i in range(30)]
    lines = [
        rng.choices([*vocab, "zero"], range(31, 0, -1), k=rng.randrange(12))
        for _ in range(300)
    ]
    lines += [
        ["w1", "Heart", "failure", "w2", "odd", "w3"],
        ["GOUT", "w4"],
        ["w5", "gout"],
    ]
    lines += [["lonely", "zero"], ["w0"] * 9]
    vectors = np.random.default_rng(0).normal(size=(30, 4)).astype(np.float32)
    word_counts = Counter(word for line in lines for word in line)
    model = [
        (word, word_counts[word], vector)
        for word, vector in zip(vocab, vectors.tolist())
    ] + [("zero", 9, [0.0] * 4)]
    expected_terms = ["heart failure", "gout", "w0 w0", "w7"]
    terms = make_terms(spark, [*expected_terms, "gout", "lonely", "absent", "", None])
    corpus = make_corpus(spark, [*lines, None])
    result = induce_vectors(
        corpus, spark.createDataFrame(model, MODEL_SCHEMA), terms, SETTINGS
    )

    contexts = [neighbours(lines, [word], str) for word in vocab]
    contexts += [neighbours(lines, term.split(), str.lower) for term in expected_terms]
    counts = np.array(
        [[context_counts[word] for word in vocab] for _, context_counts in contexts]
    )
    weights = counts / (1 + counts.sum(axis=0) / counts.sum() / SETTINGS.common_share)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    means = weights / weights.sum(axis=1, keepdims=True) @ unit_vectors
    is_test = np.array(
        [zlib.crc32(word.encode()) % SETTINGS.test_one_in == 0 for word in vocab]
    )
    weighted = means[:30].T * np.log1p([word_counts[word] for word in vocab]) * ~is_test
    gram = weighted @ means[:30]
    expected = means @ np.linalg.solve(
        gram + SETTINGS.ridge * np.trace(gram) / 4 * np.eye(4), weighted @ unit_vectors
    )

    rows = {
        term: (mentions, vector) for term, mentions, vector in rows_of(result.terms)
    }
    assert sorted(rows) == sorted(expected_terms)
    assert [rows[term][0] for term in expected_terms] == [
        mentions for mentions, _ in contexts[30:]
    ]
    assert np.array([rows[term][1] for term in expected_terms]) == pytest.approx(
        expected[30:], abs=1e-4
    )
    cosines = (expected[:30] * unit_vectors).sum(axis=1) / np.linalg.norm(
        expected[:30], axis=1
    )
    held_out = {vocab[i]: cosines[i] for i in np.flatnonzero(is_test)}
    assert held_out and {
        row.word: row.cosine for row in result.held_out.collect()
    } == pytest.approx(held_out, abs=1e-3)


@pytest.mark.parametrize(
    "lines, model", [([], []), ([["gout"], ["a"]], [("a", 5, [1.0] * 4)])]
)
def test_induces_no_vectors_without_context_words(spark, lines, model):
    model = spark.createDataFrame(model, MODEL_SCHEMA)
    result = induce_vectors(
        make_corpus(spark, lines), model, make_terms(spark, ["gout"]), SETTINGS
    )
    assert result.terms.isEmpty() and result.held_out.isEmpty()


def test_terms_missing_from_model_get_vocabulary_terms_as_synonyms(
    spark, sample, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    nearest = (
        words.induce_term_synonyms(spark, sample.data_dir, workspace.folder)
        .filter("rank = 1")
        .collect()
    )
    model_words = {row.word for row in workspace.read("word_model").collect()}
    terms = {row.term for row in Inputs(spark, sample.data_dir).vocabulary().collect()}
    assert {row.term for row in nearest} <= terms - model_words
    assert any(" " in row.term for row in nearest) and any(
        row.mentions == 1 for row in nearest
    )
    assert np.mean([row.synonym in terms for row in nearest]) >= 3 * len(
        terms & model_words
    ) / len(model_words)
    assert workspace.read("induction_accuracy").first().mean_cosine >= 0.7
