"""Approximate search for similar articles by the Jaccard similarity of their terms, using a MinHash LSH forest.

Each tree hashes the terms with a different hash function and sorts the articles by their lowest hash, then by their
second lowest and so on. Similar articles sort close together, and exact similarities are computed within
segments of that order (after Bawa, Condie and Ganesan, 2005). The later hashes subdivide the articles that share
a very common term, so every segment takes the same amount of work.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    xxhash64,
)

from litlode.functions.arrays import get_segment_ids, pop_top_k
from litlode.functions.columns import prevent_inlining
from litlode.operators.approximate import search_deduplicated
from litlode.operators.joins import (
    broadcast_if_small,
    materialize_lookup_table,
    table_bytes,
)
from litlode.operators.ordering import top_k_per_group
from litlode.session import estimate_partitions_for_rows
from litlode.storage.scratch import checkpoint, materialize

_PAIR_SCHEMA = "item bigint, neighbour bigint, similarity double"
_SEGMENT_SIZE = 256
# Acceptable probability that a pair at the similarity threshold has no MinHash collision in any tree.
_MISS_PROBABILITY = 1e-5


def _top_k_similar(
    queries: pa.RecordBatch, targets: pa.RecordBatch, k: int, threshold: float
) -> pa.RecordBatch:
    """Return each query's `k` most similar targets at or above `threshold`. `queries` must be a subset of `targets`."""
    is_all_pairs = len(queries) == len(targets)
    profiles = (
        targets["terms"]
        if is_all_pairs
        else pa.concat_arrays([queries["terms"], targets["terms"]])
    )
    sizes = pc.list_value_length(profiles).to_numpy()
    # Only terms that occur more than once can contribute to an intersection, so only those get a matrix column.
    _, term_ids, term_counts = np.unique(
        profiles.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    term_columns = np.cumsum(term_counts > 1) - 1
    is_shared = term_counts[term_ids] > 1
    term_matrix = np.zeros((len(sizes), term_columns[-1] + 1), np.float32)
    term_matrix[
        get_segment_ids(sizes)[is_shared], term_columns[term_ids[is_shared]]
    ] = 1

    intersection = term_matrix[: len(queries)] @ term_matrix[-len(targets) :].T
    union = (
        np.add.outer(sizes[: len(queries)], sizes[-len(targets) :], dtype=np.float32)
        - intersection
    )
    query_ids = queries["item"].to_numpy()
    target_ids = targets["item"].to_numpy()
    intersection[query_ids[:, None] == target_ids] = 0
    rows, columns = pop_top_k(intersection / union, k)
    similarity = intersection[rows, columns].astype(np.float64) / union[rows, columns]
    pairs = pa.record_batch(
        {
            "item": query_ids[rows],
            "neighbour": target_ids[columns],
            "similarity": similarity,
        }
    )
    return pairs.filter(pa.array(similarity >= threshold))


def _search_trees(
    profiles: DataFrame, trees: range, k: int, threshold: float
) -> DataFrame:
    """For each query profile (flagged by `asks`), return the top `k` matches within its segment of each tree."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in (
                batch.slice(offset, _SEGMENT_SIZE)
                for offset in range(0, len(batch), _SEGMENT_SIZE)
            ):
                if len(queries := segment.filter(segment["asks"])):
                    yield _top_k_similar(queries, segment, k, threshold)

    hashes = expr("sort_array(transform(terms, term -> xxhash64(term, tree)))")
    replicated = profiles.selectExpr(
        "*", f"explode(sequence({trees[0]}, {trees[-1]})) AS tree"
    )
    hashed = replicated.select(
        *profiles.columns, prevent_inlining(hashes).alias("hashes")
    )
    hashed = hashed.withColumn("branch", get("hashes", 0))
    if trees.start:
        hashed = hashed.join(
            materialize_lookup_table(hashed.filter("asks").select("branch").distinct()),
            "branch",
            "semi",
        )
    num_partitions = estimate_partitions_for_rows(
        profiles.sparkSession, len(trees), table_bytes(profiles)
    )
    partitioned = hashed.repartitionByRange(num_partitions, "branch", "hashes")
    return (
        partitioned.sortWithinPartitions("branch", "hashes")
        .select(*profiles.columns)
        .mapInArrow(search_batches, _PAIR_SCHEMA)
    )


def _search_until_converged(
    k: int, threshold: float, trees: int, profiles: DataFrame
) -> DataFrame:
    """Search `trees` more trees per round until convergence, querying only articles whose neighbours just improved.

    Articles with fewer than `k` neighbours, or none, are also queried until enough trees satisfy `_MISS_PROBABILITY`.
    """
    flagged_profiles = profiles.withColumn("asks", lit(True))
    neighbours = None
    for first_tree in itertools.count(0, trees):
        pairs = _search_trees(
            flagged_profiles, range(first_tree, first_tree + trees), k, threshold
        ).withColumn("tree", lit(first_tree))
        pairs = (
            pairs if neighbours is None else pairs.unionByName(neighbours.drop("rank"))
        )
        deduplicated = (
            pairs.repartition("item")
            .groupBy("item", "neighbour", "similarity")
            .agg(F.min("tree").alias("tree"))
        )
        neighbours = checkpoint(
            top_k_per_group(
                deduplicated, k, [desc("similarity"), "tree", "neighbour"], ["item"]
            )
        )
        pending = neighbours.filter(col("tree") == first_tree).select("item")
        if (1 - threshold) ** (first_tree + trees) > _MISS_PROBABILITY:
            pending = pending.union(
                profiles.select("item").join(
                    neighbours.filter(col("rank") == k), "item", "anti"
                )
            )
        pending = pending.selectExpr("item", "true AS asks").distinct()
        if pending.isEmpty():
            return neighbours
        flagged_profiles = materialize(
            profiles.join(pending, "item", "left").fillna(False)
        )


def related_articles(
    mentions: DataFrame,
    k: int = 5,
    threshold: float = 0.25,
    min_terms: int = 3,
    trees: int = 16,
) -> DataFrame:
    """For each article with at least `min_terms` distinct terms, return up to `k` others with `similarity` >= `threshold`."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], not {threshold}")
    profiles = mentions.groupBy("path").agg(
        sort_array(collect_set(xxhash64("term"))).alias("terms")
    )
    indexed = checkpoint(
        profiles.filter(size("terms") >= min_terms).withColumn(
            "item", monotonically_increasing_id()
        )
    )
    search = functools.partial(_search_until_converged, k, threshold, trees)
    neighbours = search_deduplicated(
        indexed.select("item", "terms"), col("terms"), k, search
    )
    paths = broadcast_if_small(indexed.select("item", "path"))
    with_paths = neighbours.join(paths, "item").join(
        paths.toDF("neighbour", "related_path"), "neighbour"
    )
    return with_paths.select("path", "rank", "related_path", "similarity")
