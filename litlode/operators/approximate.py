"""Shared helpers for approximate top-k searches over (item, neighbour, similarity) rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from litlode.operators.joins import materialize_lookup_table
from litlode.operators.ordering import top_k_per_group
from litlode.session import get_shuffle_partitions
from litlode.storage.scratch import checkpoint


def search_deduplicated(
    items: DataFrame,
    dedup_key: Column,
    k: int,
    search_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return (item, rank, neighbour, similarity) for up to `k` neighbours of each `item`.

    `search_fn` must return those columns. Items with the same `dedup_key` have a similarity of 1, so only the
    first k + 1 per key are needed as candidates, and k of those are exact neighbours for the remaining duplicates.
    This avoids an all-pairs comparison within large groups of duplicates.
    """
    hashed = checkpoint(items.withColumn("content", xxhash64(dedup_key)))
    first_per_key = top_k_per_group(hashed, k + 1, ["item"], ["content"])
    candidates = checkpoint(
        first_per_key.repartition(get_shuffle_partitions(items.sparkSession), "item")
    )
    full_groups = (
        candidates.groupBy("content")
        .agg(sort_array(collect_list("item")).alias("kept"))
        .filter(size("kept") > k)
    )
    duplicates = hashed.join(materialize_lookup_table(full_groups), "content").filter(
        col("item") > array_max("kept")
    )
    duplicate_neighbours = duplicates.select(
        "item", posexplode(F.slice("kept", 1, k)).alias("at", "neighbour")
    )
    search_results = search_fn(candidates.select(*items.columns)).select(
        "item", "rank", "neighbour", "similarity"
    )
    return search_results.union(
        duplicate_neighbours.selectExpr("item", "at + 1", "neighbour", "1D")
    )
