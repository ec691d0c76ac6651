"""PCA whitening: project embeddings onto their principal components and scale them to unit variance.

Spark aggregates the mean and then the centred outer products over all rows. No vector is shuffled or collected. The
eigenpairs come from `contour_eigen`, whose cost depends only on the number of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    floor,
    forall,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
)

from litlode.functions.arrays import to_list_array, to_matrix
from litlode.llm.batches import tree_sum, with_arrow_columns
from litlode.llm.contour_eigen import compute_leading_eigenpairs

# A variance below this fraction of the total, or a standard deviation below this fraction of the mean's norm, is
# treated as rounding noise.
_VARIANCE_TOLERANCE = 1e-12
_WIDE_INTEGER = "decimal(38, 0)"


class Moments(NamedTuple):
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


class Whitening(NamedTuple):
    """A fitted whitening model. The columns of `axes` are the principal components, by descending `variances`."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def is_finite_vector(vector: str) -> Column:
    """Return whether a vector is non-empty and contains only finite numbers."""
    is_finite = forall(
        vector, lambda element: F.abs(element.cast("double")) < float("inf")
    )
    return coalesce((size(vector) > 0) & is_finite, lit(False))


def vector_moments(df: DataFrame, vector: str = "embedding") -> Moments:
    """Compute moments over finite vectors of the most common dimension (the larger on a tie), including duplicates."""
    vectors = df.filter(is_finite_vector(vector)).select(
        col(vector).cast("array<double>").alias("vector")
    )
    dim_counts = vectors.groupBy(size("vector").alias("size")).count()
    count, dim = dim_counts.agg(F.max(struct("count", "size"))).first()[0] or (0, 0)
    if not count:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (to_matrix(batch["vector"]).sum(axis=0) for batch in batches)

    def sum_outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            centred.T @ centred
            for centred in (to_matrix(batch["vector"]) - mean for batch in batches)
        )

    valid_vectors = vectors.filter(size("vector") == dim)
    mean = tree_sum(valid_vectors, dim, sum_vectors) / count
    return Moments(
        count,
        mean,
        tree_sum(valid_vectors, dim * dim, sum_outer_products).reshape(dim, dim)
        / count,
    )


def fit_whitening(
    df: DataFrame, components: int = 8, vector: str = "embedding"
) -> Whitening:
    """Fit the leading `components` principal components of the vectors that `vector_moments` selects.

    A zero-variance direction cannot be whitened, so rank-deficient data may yield fewer components, and none if the
    table is empty or all its vectors are equal. Components of equal variance form an arbitrary orthonormal basis of
    their eigenspace.
    """
    moments = vector_moments(df, vector)
    min_variance = max(
        _VARIANCE_TOLERANCE * np.trace(moments.covariance),
        _VARIANCE_TOLERANCE**2 * (moments.mean @ moments.mean),
    )
    return Whitening(
        moments,
        *compute_leading_eigenpairs(moments.covariance, components, min_variance),
    )


def whiten(df: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Add or replace `whitened`, an array column with one coordinate per component. Requires no shuffle.

    The result is null if the vector is null, has a null or non-finite element, or does not match the model's dimension.
    """
    mean = model.moments.mean
    projection = model.axes / np.sqrt(model.variances)

    def project(vectors: pa.Array) -> list[pa.Array]:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        if not is_valid.any():
            return [[None] * len(vectors)]
        projected = to_list_array((to_matrix(vectors.drop_null()) - mean) @ projection)
        return [projected.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))]

    valid_vector = when(
        is_finite_vector(vector) & (size(vector) == len(mean)),
        col(vector).cast("array<double>"),
    )
    return with_arrow_columns(
        df, [valid_vector], "whitened array<double>", lambda: project
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of `whitened` and the identity, or 0 if empty."""
    covariance = vector_moments(whitened, "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def to_fixed_point(vector: str, scale: int, offset: int) -> Column:
    """Quantize each element to `floor(scale * element) + offset`, or null if it is non-finite or overflows 64 bits."""

    def quantize(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, try_add(floor(scaled), lit(offset)))

    return transform(vector, quantize)


def with_deviation(df: DataFrame, vector: str) -> DataFrame:
    """Add `deviation`: a vector's squared distance from the mean times the squared row count, as an exact integer.

    The vectors must be equal-length integer arrays without nulls. `deviation` is null on 64-bit overflow, which is
    common beyond a few million rows. `wide_deviation` holds the same value with up to 38 digits, and is null beyond that.
    """
    elements = df.select(posexplode(vector).alias("at", "entry"))
    totals = (
        elements.groupBy("at")
        .agg(F.count("*").alias("rows"), expr("sum(1BD * entry) AS total"))
        .collect()
    )
    count = totals[0].rows if totals else 1
    # Compute n * x - S as n * (x - S div n) - S mod n, so intermediate values stay small whenever the result does.
    divmods = [divmod(int(row.total), count) for row in sorted(totals)]
    quotients, remainders = (
        lit([pair[index] for pair in divmods]).cast("array<bigint>") for index in (0, 1)
    )

    def square_difference(element: Column, index: Column) -> Column:
        difference = try_subtract(
            try_multiply(try_subtract(element, quotients[index]), lit(count)),
            remainders[index],
        )
        return try_multiply(difference, difference)

    def sum_squares(data_type: str) -> Column:
        squares = transform(col(vector).cast(f"array<{data_type}>"), square_difference)
        return aggregate(squares, lit(0).cast(data_type), try_add)

    # Decimal arithmetic is slow, so fall back to it only on 64-bit overflow.
    wide_deviation = coalesce(
        col("deviation").cast(_WIDE_INTEGER), sum_squares(_WIDE_INTEGER)
    )
    return df.withColumn("deviation", sum_squares("bigint")).withColumn(
        "wide_deviation", wide_deviation
    )
