import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from litlode.llm import jobs
from litlode.llm.contour_eigen import (
    InertiaCounter,
    apply_contour_filter,
    compute_leading_eigenpairs,
)
from litlode.llm.whitening import fit_whitening, identity_error, whiten, with_deviation
from tests.files import sample_folder
from tests.llm.rows import get_executed_plan

SPECTRA = {
    "even": np.linspace(2, 1, 80),
    "steep": np.logspace(6, -3, 60),
    "tie at the cut": [9, 8, 7, 6, 5, 4, 3, 2, 2, 2, 2, 1, 0.5],
    "one cluster": np.ones(40),
    "nearly equal": 1 + 1e-10 * np.arange(50)[::-1],
    "low rank": [5, 3, 1, *np.zeros(40)],
    "one dimension": [3],
}
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1.0, 2.0],
]


def make_matrix_with_spectrum(eigenvalues):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    return eigenvectors * eigenvalues @ eigenvectors.T, eigenvectors


def vectors(spark, rows):
    df = spark.createDataFrame(
        list(enumerate(rows)), "vec_id bigint, embedding array<double>"
    )
    return df.selectExpr(
        "*",
        *(f"'unrelated' AS {name}" for name in ("whitened", "vector", "size", "count")),
    )


def test_inertia_counts_eigenvalues_above_shift():
    assert InertiaCounter(make_matrix_with_spectrum([5, 3, 3, 1, 0])[0]).above(
        [-1, 0.5, 2, 4, 6]
    ).tolist() == [5, 4, 3, 1, 0]
    assert InertiaCounter(np.diag([2.0, 1.0, 3.0])).above([1, 2, 3]).tolist() == [
        2,
        1,
        0,
    ]


def test_contour_filter_approximates_spectral_projector():
    matrix, eigenvectors = make_matrix_with_spectrum([9, 5.2, 4.9, 1, 0.5])
    assert apply_contour_filter(matrix, np.eye(5), 4, 6) == pytest.approx(
        eigenvectors[:, 1:3] @ eigenvectors[:, 1:3].T, abs=1e-4
    )


@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_finds_all_leading_eigenpairs(spectrum):
    for matrix in (
        make_matrix_with_spectrum(spectrum)[0],
        np.diag(np.float64(spectrum)),
    ):
        eigenvalues, eigenvectors = compute_leading_eigenpairs(matrix, 8, floor=1e-9)
        assert eigenvalues == pytest.approx(
            [value for value in spectrum[:8] if value], rel=1e-12
        )
        assert matrix @ eigenvectors == pytest.approx(
            eigenvectors * eigenvalues, abs=1e-12 * spectrum[0]
        )
        assert eigenvectors.T @ eigenvectors == pytest.approx(
            np.eye(len(eigenvalues)), abs=1e-4
        )


def test_invalid_vectors_return_null_and_are_excluded_from_fit(spark):
    points = (np.random.default_rng(1).normal(size=(30, 3)) * [1, 5, 20] + 1e6).tolist()
    points += points[:3]
    df = vectors(spark, points + INVALID_VECTORS)
    model = fit_whitening(df)
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(np.array(points).T, bias=True))[::-1]
    )
    whitened_df = whiten(df, model)
    rows = [row.whitened for row in whitened_df.collect()]
    assert rows[33:] == [None] * len(INVALID_VECTORS) and rows[30] == pytest.approx(
        rows[0]
    )
    assert identity_error(whitened_df) < 1e-9 and "Exchange" not in get_executed_plan(
        whitened_df
    )
    assert identity_error(
        whiten(df, model._replace(variances=model.variances / 4))
    ) == pytest.approx(3)


@pytest.mark.parametrize(
    "rows, components",
    [
        ([], 0),
        (INVALID_VECTORS[:5], 0),
        ([[0.1, 0.7]] * 3, 0),
        ([[0.0, 0.0], [1.0, 2.0], [2.0, 4.0]], 1),
    ],
)
def test_zero_variance_components_are_dropped(spark, tmp_path, rows, components):
    df = vectors(spark, rows)
    assert len(fit_whitening(df).variances) == components
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, str(tmp_path)).count() == components * len(
        rows
    )


def test_deviation_is_exact_or_null_on_overflow(spark):
    def compute_deviations(*values):
        df = spark.createDataFrame([([value],) for value in values], "x array<bigint>")
        return [row.deviation for row in with_deviation(df, "x").collect()]

    assert compute_deviations(2**62, 2**62 + 1, 2**62 + 3) == [16, 1, 25]
    assert compute_deviations(-(2**40), 0, 2**40) == [None, 0, None]


def test_wide_deviation_is_exact_beyond_64_bits(spark):
    def compute_wide_deviations(points):
        df = spark.createDataFrame([(point,) for point in points], "x array<bigint>")
        return [row.wide_deviation for row in with_deviation(df, "x").collect()]

    points = [[-(2**60), 7], [1, 8], [2**60 + 5, 11]]
    sums = list(map(sum, zip(*points)))
    assert compute_wide_deviations(points) == [
        sum((3 * x - total) ** 2 for x, total in zip(point, sums)) for point in points
    ]
    assert compute_wide_deviations([[-(2**62)], [0], [2**62]]) == [None, 0, None]


def test_job_matches_dense_eigensolver(spark, tmp_path):
    valid = pq.read_table(f"{sample_folder()}/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    invalid = [None, [math.nan] * 64, [None] * 64, [3e38] * 64]
    columns = {
        "vec_id": range(len(valid) + len(invalid)),
        "embedding": pa.array(valid + invalid, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    result = (
        jobs.whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toPandas()
    )

    points = np.floor(1024 * np.array(valid)).astype(np.int64) + 100_000
    covariance = np.cov(points.T, bias=True)
    eigenvalues, eigenvectors = (
        part[..., :-9:-1] for part in np.linalg.eigh(covariance)
    )
    expected = (points - points.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    whitened = result.whitened.to_numpy().reshape(-1, 8)
    assert whitened == pytest.approx(
        expected * np.sign(whitened[0] * expected[0]), abs=1e-9
    )
    assert (
        result.deviation[::8].tolist()
        == ((len(points) * points - points.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    assert result.explained[:8].tolist() == pytest.approx(
        eigenvalues / np.trace(covariance)
    )
    assert result.component[:8].tolist() == list(range(1, 9)) and set(result.n) == {
        len(points)
    }
    assert result.identity_error.nunique() == 1 and result.identity_error[0] < 1e-10
