"""Exact nearest-neighbour search over word vectors, pruning tiles that provably contain no neighbour.

Words are clustered into cells around centroids, and each cell is split into rings (tiles) by angle to its centroid. By
the triangle inequality, the gap between a query's and a ring's angles to the centroid is a lower bound on the query's
angle to any word in that ring. A query first searches its own cell, and the k-th angle found there prunes farther tiles.

The pruning rate depends on the model: most tiles are skipped when the vectors are tightly clustered, and almost none
when neighbours are barely closer than unrelated words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from litlode.functions.arrays import to_normalized_matrix
from litlode.models.word_clusters import fit_cell_centroids, with_cells
from litlode.operators.joins import materialize_lookup_table
from litlode.operators.neighbours import top_k_neighbours, search_cells
from litlode.storage.scratch import checkpoint

_NUM_RINGS = 16
_WORD_BATCH_SIZE = 256
# In radians. Allows for rounding error in angles near 0, and for cosines that tie with the k-th at nine decimals.
_BOUND_TOLERANCE = 1e-4


class BoundedSearchResult(NamedTuple):
    """The ranked `neighbours` and a row of `effort` metrics: total `pairs`, pairs `compared` and `skipped_share`."""

    neighbours: DataFrame
    effort: DataFrame


def _angles_to_centroids(centres: np.ndarray, words: pa.RecordBatch) -> np.ndarray:
    return np.arccos((to_normalized_matrix(words["vector"]) @ centres.T).clip(-1, 1))


def _assign_tiles(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each word's tile id as `cell`, and its `angle` to the nearest centroid."""
    for batch in batches:
        for words in (
            batch.slice(offset, _WORD_BATCH_SIZE)
            for offset in range(0, len(batch), _WORD_BATCH_SIZE)
        ):
            angles = _angles_to_centroids(centres, words)
            rings = (
                (angles.min(axis=1) * 2 / np.pi * _NUM_RINGS)
                .astype(np.int64)
                .clip(max=_NUM_RINGS - 1)
            )
            tiles = pa.array(angles.argmin(axis=1) * _NUM_RINGS + rings)
            yield words.append_column("cell", tiles).append_column(
                "angle", pa.array(angles.min(axis=1))
            )


def _select_candidate_tiles(
    centres: np.ndarray, tiles: pa.Table, queries: pa.RecordBatch
) -> list[np.ndarray]:
    """Return the tiles of each query's own cell or, given a cosine threshold `bar`, the other tiles that could meet it."""
    tile_ids, min_angles, max_angles = (
        tiles[name].to_numpy() for name in ("cell", "inner", "outer")
    )
    in_query_cell = tile_ids // _NUM_RINGS == queries["home"].to_numpy()[:, None]
    if "bar" not in queries.column_names:
        return [tile_ids[mask] for mask in in_query_cell]
    angles = _angles_to_centroids(centres, queries)[:, tile_ids // _NUM_RINGS]
    search_radius = (
        np.arccos(queries["bar"].to_numpy().clip(-1, 1))[:, None] + _BOUND_TOLERANCE
    )
    return [
        tile_ids[mask]
        for mask in ~in_query_cell
        & (np.maximum(angles - max_angles, min_angles - angles) <= search_radius)
    ]


def _fit_centroids(words: DataFrame, num_words: int, seed: int) -> np.ndarray:
    """Fit unit centroids. Any directions give exact results, so the first word is added in case cell means are zero."""
    means = np.vstack(
        [fit_cell_centroids(words, num_words, seed), words.first().vector]
    )
    norms = np.linalg.norm(means, axis=1)
    return means[norms > 0] / norms[norms > 0, None]


def bounded_nearest_words(
    queries: DataFrame, words: DataFrame, k: int, seed: int = 42
) -> BoundedSearchResult:
    """Return the same rows as `nearest_words` with `near_ties`, along with pruning metrics.

    Each task holds the centroids and their ring bounds, whose number is about the square root of the word count.
    """
    words = checkpoint(words.select("word", "vector"))
    num_words = words.count()
    query_keys = [name for name in queries.columns if name != "vector"]
    if num_words:
        centres = _fit_centroids(words, num_words, seed)
    else:
        centres, queries = np.zeros((0, 0)), queries.limit(0)

    def with_tile(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            functools.partial(_assign_tiles, centres),
            f"{df.schema.toDDL()}, cell bigint, angle double",
        )

    indexed_words = checkpoint(with_tile(words))
    tile_aggs = (
        F.min("angle").alias("inner"),
        F.max("angle").alias("outer"),
        count("*").alias("words"),
    )
    tiles = checkpoint(indexed_words.groupBy("cell").agg(*tile_aggs))
    select_tiles = functools.partial(_select_candidate_tiles, centres, tiles.toArrow())

    def build_probes(query_df: DataFrame) -> DataFrame:
        return with_cells(query_df, select_tiles).select(
            *queries.columns, explode("cells").alias("cell")
        )

    assigned_queries = checkpoint(
        with_tile(queries).selectExpr(
            *queries.columns, f"cell div {_NUM_RINGS} AS home"
        )
    )
    initial_probes = build_probes(assigned_queries)
    initial_top_k = checkpoint(
        top_k_neighbours(
            search_cells(initial_probes, indexed_words.drop("angle"), k),
            k,
            query_keys,
            near_ties=True,
        )
    )
    thresholds = initial_top_k.filter(col("rank") == k).selectExpr(
        *query_keys, "cosine AS bar"
    )
    remaining_probes = build_probes(
        assigned_queries.join(thresholds, query_keys, "left").fillna({"bar": -1.0})
    )
    pairs = initial_top_k.drop("rank").union(
        search_cells(remaining_probes, indexed_words.drop("angle"), k)
    )

    comparison_count = (
        initial_probes.union(remaining_probes)
        .join(materialize_lookup_table(tiles), "cell")
        .selectExpr("coalesce(sum(words), 0) AS compared")
    )
    metrics = comparison_count.selectExpr(
        f"{num_words * assigned_queries.count()}L AS pairs", "compared"
    )
    skipped_share = expr("1 - try_divide(compared, pairs)")
    return BoundedSearchResult(
        top_k_neighbours(pairs, k, query_keys, near_ties=True),
        metrics.withColumn("skipped_share", skipped_share),
    )
