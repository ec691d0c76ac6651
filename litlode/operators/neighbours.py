"""Exact nearest-neighbour search by cosine similarity. Tasks multiply blocks of word vectors and emit a local top k."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count_if, expr, lit, rint

from litlode.functions.arrays import pop_top_k, to_normalized_matrix
from litlode.functions.columns import prevent_inlining
from litlode.operators.joins import fits_broadcast, materialize_lookup_table
from litlode.operators.ordering import top_k_per_group
from litlode.session import SEARCH_TILE_ROWS, get_shuffle_partitions

DIMENSIONS = 100

# Tasks round cosines to nine decimal places, so ties between parallel vectors break the same way on every machine.
_TIE_SCALE = 1e9
_MATRIX_CELLS = 1 << 20


def is_valid_vector(dimensions: int = DIMENSIONS) -> Column:
    """Return whether `vector` has exactly `dimensions` elements, all finite and not all zero."""
    return expr(
        f"size(vector) = {dimensions} AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    )


def filter_valid_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    return vectors.filter(is_valid_vector(dimensions)).select("word", "vector")


def unit_vector() -> Column:
    """L2-normalize a valid `vector`, in double precision."""
    return expr(
        "aggregate(vector, 0D, (sum, x) -> sum + double(x) * x, sum -> transform(vector, x -> x / sqrt(sum)))"
    )


def _top_k_cosine_pairs(queries: pa.Table, words: pa.Table, k: int) -> pa.Table:
    words = words.sort_by("word")
    word_matrix = to_normalized_matrix(words["vector"])
    query_matrix = to_normalized_matrix(queries["vector"])
    self_indices = np.asarray(
        pc.index_in(queries["word"], words["word"].combine_chunks()).fill_null(-1)
    )
    block_size = max(64, _MATRIX_CELLS // len(words))
    results = []
    for offset in range(0, len(queries), block_size):
        scores = (
            query_matrix[offset : offset + block_size] * _TIE_SCALE
        ) @ word_matrix.T
        np.rint(scores, out=scores)
        block_self_indices = self_indices[offset : offset + block_size]
        scores[block_self_indices >= 0, block_self_indices[block_self_indices >= 0]] = (
            -np.inf
        )
        rows, columns = pop_top_k(scores, k)
        results.append(
            (
                offset + rows,
                columns,
                np.einsum(
                    "ij,ij->i", query_matrix[offset + rows], word_matrix[columns]
                ),
            )
        )
    rows, columns, cosines = map(np.concatenate, zip(*results))
    pairs = (
        queries.drop_columns("vector")
        .take(rows)
        .append_column("neighbour", words["word"].take(columns))
    )
    return pairs.append_column("cosine", pa.array(cosines))


def _pair_schema(queries: DataFrame) -> str:
    query_fields = [
        f"{field.name} {field.dataType.simpleString()}"
        for field in queries.schema
        if field.name != "vector"
    ]
    return ", ".join([*query_fields, "neighbour string", "cosine double"])


def search_cells(queries: DataFrame, words: DataFrame, k: int) -> DataFrame:
    """Return unranked candidate pairs that include each query's `k` nearest words in its `cell`, excluding itself.

    A cell with more than `spark.litlode.searchTileRows` rows on either side is split into tiles that cover
    every pair, so no task has to hold a large cell in memory. Both inputs should be materialized.
    """
    spark = queries.sparkSession
    query_columns = [name for name in queries.columns if name != "cell"]
    sides = queries.select("cell", lit("query").alias("side")).union(
        words.select("cell", lit("word"))
    )
    tile_counts = [
        ceil(count_if(col("side") == side) / SEARCH_TILE_ROWS.of(spark)).alias(
            f"{side}_tiles"
        )
        for side in ("query", "word")
    ]
    grid = materialize_lookup_table(
        sides.groupBy("cell")
        .agg(*tile_counts)
        .filter("query_tiles > 0 AND word_tiles > 0")
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        tile_key = ["cell", "query_tile", "word_tile"]
        tiled = df.join(grid, "cell").selectExpr(
            *df.columns,
            f"pmod(xxhash64(word), {side}_tiles) AS {side}_tile",
            f"explode(sequence(0L, {other_side}_tiles - 1)) AS {other_side}_tile",
        )
        # Both sides may come from the same table, so re-alias the columns to avoid ambiguous references in the cogroup.
        return (
            tiled.toDF(*tiled.columns)
            .repartition(get_shuffle_partitions(spark), *tile_key)
            .groupBy(*tile_key)
        )

    def search_tile(tile_queries: pa.Table, tile_words: pa.Table) -> pa.Table:
        if not len(tile_queries) or not len(tile_words):
            return pa.table({})
        return _top_k_cosine_pairs(tile_queries.select(query_columns), tile_words, k)

    tiles = group_by_tile(queries, "query", "word").cogroup(
        group_by_tile(words, "word", "query")
    )
    return tiles.applyInArrow(search_tile, _pair_schema(queries.drop("cell")))


def nearest_words(
    queries: DataFrame, words: DataFrame, k: int, near_ties: bool = False
) -> DataFrame:
    """Return each query's `k` nearest other words as (rank, neighbour, cosine), breaking ties by code point order.

    Both tables must hold valid (word, vector) rows. `queries` should be materialized and distinct; its other
    columns are passed through. A small query table is broadcast to avoid shuffling `words`; a large one is tiled.
    With `near_ties`, the final ranking also treats cosines that agree to nine decimal places as equal.
    """
    if fits_broadcast(queries):
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            queries.toArrow().combine_chunks()
        )

        def search_batches(batches):
            for batch in batches:
                if len(batch) and len(broadcast_queries.value):
                    yield from _top_k_cosine_pairs(
                        broadcast_queries.value, pa.table(batch), k
                    ).to_batches()

        pairs = words.select("word", "vector").mapInArrow(
            search_batches, _pair_schema(queries)
        )
    else:
        single_cell = prevent_inlining(lit(0))
        pairs = search_cells(
            queries.withColumn("cell", single_cell),
            words.withColumn("cell", single_cell),
            k,
        )
    return top_k_neighbours(
        pairs, k, [name for name in queries.columns if name != "vector"], near_ties
    )


def top_k_neighbours(
    pairs: DataFrame, k: int, by: list[str], near_ties: bool = False
) -> DataFrame:
    """Return the top `k` pairs by cosine similarity for each query, ranked as in `nearest_words`."""
    score = rint(col("cosine") * _TIE_SCALE) if near_ties else col("cosine")
    return top_k_per_group(pairs, k, [score.desc(), "neighbour"], by)
