"""Test count-based word vectors and the underlying tiled SVD against dense NumPy reference results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from litlode.models.count_vectors import (
    CountVectorSettings,
    fit_count_vectors,
    count_cooccurrences,
)
from litlode.models.low_rank import TiledMatrix, randomized_svd
from litlode.plans import words
from litlode.plans.stages import MiningRun
from litlode.storage.workspace import Workspace
from tests import quality
from tests.compare import assert_same_rows, rows_of


def make_corpus(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "words array<string>")


def test_tiled_svd_finds_leading_singular_vectors(spark, nothing_is_small):
    rng = np.random.default_rng(0)
    dense = (
        rng.normal(size=(61, 61))
        * (rng.random((61, 61)) < 0.3)
        * 0.8 ** rng.permutation(61)
    )
    dense[2::5] = 0
    rows, columns = np.nonzero(dense)
    entries_df = spark.createDataFrame(
        pa.table({"row": rows, "column": columns, "value": dense[rows, columns]})
    )
    matrix = TiledMatrix.of(entries_df, 61)
    assert (
        matrix.blocks == 5
        and matrix.tiles.selectExpr("max(length(entries)) / 12").first()[0]
        < len(rows) / 10
    )

    left_vectors, singular_values = randomized_svd(matrix, rank=4, oversampling=10)
    actual_vectors = np.zeros((61, 4))
    for index, vector in matrix.rows_of(left_vectors).collect():
        actual_vectors[index] = vector
    expected_vectors, expected_values, _ = np.linalg.svd(dense)
    assert singular_values == pytest.approx(expected_values[:4], rel=1e-5)
    assert np.abs(actual_vectors.T @ expected_vectors[:, :4]) == pytest.approx(
        np.eye(4), abs=1e-4
    )


def test_cooccurrence_counts_are_exact_without_exploding_pairs(spark, monkeypatch):
    monkeypatch.setattr("litlode.models.count_vectors._COUNTED_BYTES", 200)
    monkeypatch.setattr("litlode.models.count_vectors._HELD_PAIRS", 14)
    rng = random.Random(0)
    vocab = ["a", "A", "é", "", "."]
    lines = [
        rng.choices([*vocab, f"rare{i}"], k=rng.randrange(12)) for i in range(200)
    ] + [["unknown"] * 40]
    vocab_df = spark.createDataFrame(
        list(enumerate(vocab)), "index bigint, word string"
    )
    counts_df = count_cooccurrences(
        make_corpus(spark, [*lines, None, [None, "a"]]), vocab_df, window=5
    )

    _, cooccurrences = quality.context_counts(lines)
    assert_same_rows(
        counts_df,
        [(*i, cooccurrences[vocab[i[0]], vocab[i[1]]]) for i in np.ndindex(5, 5)],
    )
    assert "posexplode" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_small_vocabulary_vectors_preserve_ppmi_inner_products(spark, nothing_is_small):
    rng = random.Random(0)
    topics = [["a", "A", "b", "."], ["c", "d", "é", ".", ""], ["e", "f", "a"]]
    lines = [
        rng.choices([*topics[i % 3], f"rare{i}"], k=rng.randrange(9))
        for i in range(150)
    ]
    lines += [["alone"]] * 5 + [["b"] * 300]
    rows = rows_of(
        fit_count_vectors(
            make_corpus(spark, [*lines, None]),
            CountVectorSettings(dimensions=30, power_steps=0),
        )
    )

    counts, cooccurrences = quality.context_counts(lines)
    matrix = np.array(
        [[cooccurrences[row[0], column[0]] for column in rows] for row in rows]
    )
    totals = zip(rows, matrix.sum(axis=1), np.count_nonzero(matrix, axis=1))
    assert [row[:4] for row in rows] == [
        (row[0], counts[row[0]], *sums) for row, *sums in totals
    ]
    assert len(rows) == len(counts) and ("alone", 5, 0, 0, [0.0] * 30) in rows

    has_context = matrix.any(axis=1)
    matrix = matrix[has_context][:, has_context]
    vectors = np.array([row[4] for row in rows])[has_context]
    context_weights = matrix.sum(axis=0) ** 0.75
    ppmi = np.log(
        np.maximum(
            1,
            matrix
            / matrix.sum(axis=1, keepdims=True)
            / context_weights
            * context_weights.sum(),
        )
    )
    unit_vectors = ppmi / np.linalg.norm(ppmi, axis=1, keepdims=True)
    centred = unit_vectors - unit_vectors.mean(axis=0)
    assert vectors @ vectors.T == pytest.approx(centred @ centred.T, abs=1e-4)


@pytest.mark.parametrize(
    "lines, expected", [([], []), ([["a"]] * 5, [("a", 5, 0, 0, [0.0] * 100)])]
)
def test_handles_corpus_without_cooccurrences(spark, lines, expected):
    assert_same_rows(fit_count_vectors(make_corpus(spark, lines)), expected)


def test_saved_vectors_cluster_terms_and_are_reusable_in_mining_run(
    spark, large_sample, odd, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    rows = rows_of(
        words.factorize_word_contexts(spark, large_sample.data_dir, workspace.folder)
    )
    similarity_gap, term_neighbour_rate = quality.factorize_word_contexts(
        rows, large_sample
    )
    assert similarity_gap >= 0.1 and term_neighbour_rate >= 0.45

    saved_model = workspace.latest("word_model")
    assert words.factorize_word_contexts(
        spark, large_sample.data_dir, workspace.folder
    ).count() == len(rows)
    assert workspace.latest("word_model") == saved_model
    table_paths = (
        f"{odd.data_dir}/{name}.parquet"
        for name in ("article_files", "descriptor_records")
    )
    assert MiningRun(
        Workspace(spark), *table_paths, word_model=saved_model
    ).finish().count() >= len(odd.find_triples)
