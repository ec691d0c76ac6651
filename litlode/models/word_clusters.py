"""Cluster word vectors into topics for curators and into cells for approximate nearest neighbour search."""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    rint,
    sort_array,
    struct,
    transform,
)

from litlode.functions.arrays import to_normalized_matrix
from litlode.operators.approximate import search_deduplicated
from litlode.operators.joins import broadcast_if_small
from litlode.operators.neighbours import search_cells, unit_vector
from litlode.operators.ordering import top_k_per_group
from litlode.storage.scratch import checkpoint

_INITIAL_PROBES = 4
_WORD_BATCH_SIZE = 256


def _fit_k_means(points: DataFrame, **options) -> KMeansModel:
    # The default block solver fails when there are fewer distinct initial centroids than clusters.
    return KMeans(predictionCol="cluster", solver="row", **options).fit(points)


def k_means(
    df: DataFrame,
    num_clusters: int,
    seed: int,
    training_filter: Column | str = "true",
    **options,
) -> DataFrame:
    """Add a `cluster` column by clustering the numeric array `point`. `options` are passed to Spark ML's `KMeans`.

    The model is fitted on rows matching `training_filter`, then applied to all rows.
    """
    points = checkpoint(df.withColumn("features", array_to_vector("point")))
    if num_clusters < 2 or points.isEmpty():
        return points.select(*df.columns, lit(0).alias("cluster"))
    model = _fit_k_means(
        points.filter(training_filter), k=num_clusters, seed=seed, maxIter=10, **options
    )
    return model.transform(points).drop("features")


def cluster_words(
    words: DataFrame, num_clusters: int = 50, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on valid word vectors after L2 normalization.

    Returns assignments (word, cluster, distance) and centroids (cluster, words, mean).
    `distance` is the squared distance to the cluster's centroid.
    """
    assignments = checkpoint(
        k_means(words.select("word", unit_vector().alias("point")), num_clusters, seed)
    )
    by_dimension = assignments.select(
        "cluster", posexplode("point").alias("axis", "value")
    ).groupBy("cluster", "axis")
    means = checkpoint(
        by_dimension.agg(count("*").alias("words"), avg("value").alias("value"))
        .groupBy("cluster", "words")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("mean"))
    )
    distance_expr = "aggregate(zip_with(point, mean, (x, m) -> (x - m) * (x - m)), 0D, (sum, square) -> sum + square)"
    with_means = assignments.join(broadcast_if_small(means), "cluster")
    return (
        with_means.selectExpr("word", "cluster", f"{distance_expr} AS distance"),
        means,
    )


def fit_cell_centroids(words: DataFrame, num_words: int, seed: int) -> np.ndarray:
    """Fit about sqrt(num_words) cell centroids on all words. The result is 25 MB for a billion 100-dimensional words."""
    points = checkpoint(words.select(array_to_vector(unit_vector()).alias("features")))
    model = _fit_k_means(
        points, k=max(2, math.isqrt(num_words)), seed=seed, initMode="random", maxIter=5
    )
    return np.array(model.clusterCenters())


def _nearest_cells(means: np.ndarray, words: pa.RecordBatch) -> np.ndarray:
    distances = (
        np.square(means).sum(axis=1)
        - 2 * to_normalized_matrix(words["vector"]) @ means.T
    )
    return distances.argsort(axis=1)[:, :_INITIAL_PROBES]


def _select_cells_to_probe(
    means: np.ndarray, cell_words: float, misses: float, words: pa.RecordBatch
) -> list[np.ndarray]:
    """Select additional cells to probe so that each word's expected number of missed neighbours is at most `misses`.

    A missed neighbour lies in an unprobed cell and has a cosine similarity above the word's threshold, `bar`.
    Assumes a cell's vectors are normally distributed around its centroid. Since they are unit vectors, a smaller
    centroid norm implies a higher variance.
    """
    std_devs = np.sqrt((1 - np.square(means).sum(axis=1)).clip(1e-6) / means.shape[1])
    z_scores = (
        words["bar"].to_numpy()[:, None]
        - to_normalized_matrix(words["vector"]) @ means.T
    ) / std_devs
    expected_hits = cell_words * np.exp(-np.square(z_scores.clip(0)) / 2)
    np.put_along_axis(
        expected_hits,
        words["visited"].flatten().to_numpy().reshape(len(words), -1),
        0,
        axis=1,
    )
    order = expected_hits.argsort(axis=1)
    probe_masks = np.take_along_axis(expected_hits, order, axis=1).cumsum(axis=1) > min(
        misses, 0.5
    )
    return [cells[mask] for cells, mask in zip(order, probe_masks)]


def with_cells(words: DataFrame, select_cells) -> DataFrame:
    """Add a `cells` array column by applying `select_cells` to each batch of words, and checkpoint the result."""

    def assign_cells(batches):
        for batch in batches:
            for chunk in (
                batch.slice(offset, _WORD_BATCH_SIZE)
                for offset in range(0, len(batch), _WORD_BATCH_SIZE)
            ):
                yield chunk.append_column(
                    "cells", pa.array(list(select_cells(chunk)), pa.list_(pa.int64()))
                )

    return checkpoint(
        words.mapInArrow(assign_cells, f"{words.schema.toDDL()}, cells array<bigint>")
    )


def _search_inverted_file(
    k: int, recall: float, seed: int, items: DataFrame
) -> DataFrame:
    words = items.toDF("word", "vector")
    num_words = items.count()
    if not num_words:
        return items.selectExpr(
            "item", "1 AS rank", "item AS neighbour", "1D AS similarity"
        )
    means = fit_cell_centroids(words, num_words, seed)
    assignments = with_cells(words, functools.partial(_nearest_cells, means))
    inverted_index = assignments.selectExpr("word", "vector", "cells[0] AS cell")

    def probe_cells(queries: DataFrame) -> DataFrame:
        return search_cells(
            queries.select("word", "vector", explode("cells").alias("cell")),
            inverted_index,
            k,
        )

    def select_top_k(pairs: DataFrame) -> DataFrame:
        return top_k_per_group(pairs, k, [desc("cosine"), "neighbour"], ["word"])

    initial_top_k = checkpoint(select_top_k(probe_cells(assignments)))
    thresholds = initial_top_k.filter(col("rank") == k).selectExpr(
        "word", "cosine AS bar"
    )
    with_thresholds = (
        assignments.withColumnRenamed("cells", "visited")
        .join(thresholds, "word", "left")
        .fillna({"bar": -1.0})
    )
    extra_probes = with_cells(
        with_thresholds,
        functools.partial(
            _select_cells_to_probe, means, num_words / len(means), k * (1 - recall)
        ),
    )
    return select_top_k(
        initial_top_k.drop("rank").union(probe_cells(extra_probes))
    ).withColumnsRenamed({"word": "item", "cosine": "similarity"})


def nearest_words_approx(
    words: DataFrame, k: int = 3, recall: float = 0.95, seed: int = 42
) -> DataFrame:
    """Find `k` approximate nearest neighbours of each valid word using an inverted file (IVF) index.

    Returns (word, rank, neighbour, cosine). Each word's nearest cells are probed first. More cells are probed
    only if the initial similarities are so low that the expected recall is below `recall`.
    """
    # Unit vectors that are equal after this quantization have a cosine similarity within 1e-6 of 1.
    quantized_vector = transform(
        unit_vector(), lambda value: rint(value * 1e4).cast("int")
    )
    search_fn = functools.partial(_search_inverted_file, k, recall, seed)
    neighbours = search_deduplicated(
        words.toDF("item", "vector"), quantized_vector, k, search_fn
    )
    return neighbours.toDF("word", "rank", "neighbour", "cosine")
