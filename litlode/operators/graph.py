"""Graph algorithms on edge tables (src, dst), implemented as iterative joins and aggregations.

Each iteration reads the previous state exactly once, so several iterations can be chained into one query plan
between checkpoints. High-degree nodes do not cause skew, because their messages are aggregated before any shuffle.
"""

from __future__ import annotations

import functools
import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    xxhash64,
)

from litlode.operators.joins import fits_broadcast, materialize_lookup_table
from litlode.session import get_shuffle_partitions
from litlode.storage.scratch import checkpoint, materialize

_HOPS_PER_CHECKPOINT = 4
_RANK_STEPS_PER_CHECKPOINT = 8
_LABEL_BITS = 32


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge together with its reverse."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))",
        *other_columns,
    )


def _expand_frontier(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance the BFS frontier by one hop, keeping the nodes already visited.

    The hop count and label are packed into one integer, `best`, so that its minimum can use a hash aggregate.
    """
    candidates = state.withColumn(
        "moves", expr("explode(IF(is_new, array(false, true), array(false)))")
    )
    messages = candidates.join(edges, expr("moves AND node = src"), "left").filter(
        "NOT moves OR dst IS NOT NULL"
    )
    return messages.groupBy("origin", coalesce("dst", "node").alias("node")).agg(
        expr(f"min(best + shiftleft(bigint(moves), {_LABEL_BITS})) AS best"),
        expr("bool_and(moves) AS is_new"),
    )


def breadth_first_search(
    seeds: DataFrame, edges: DataFrame, symmetric: bool, few_origins: bool = False
) -> DataFrame:
    """Run a multi-source BFS with no depth limit and return (origin, node, hops, label) per reachable node.

    `seeds` (origin, node, label) are at 0 hops. Every other node inherits the lowest label, a non-negative
    integer, among its nearest seeds. `edges` should be materialized. If they can be broadcast, the state is
    partitioned by origin so that hops need no shuffle, unless `few_origins` is set, in which case it is always
    partitioned by node as well. With `symmetric` edges a search can revisit only its last two levels, so
    earlier levels are removed from the iteration state.
    """
    can_broadcast = fits_broadcast(edges)
    edges = broadcast(edges) if can_broadcast else edges.hint("merge")
    hops = shiftright("best", _LABEL_BITS)
    state = seeds.selectExpr(
        "origin", "node", "bigint(label) AS best", "true AS is_new"
    )
    finished_levels = []
    for depth in itertools.count(_HOPS_PER_CHECKPOINT, _HOPS_PER_CHECKPOINT):
        if can_broadcast and not few_origins:
            state = state.repartition(
                get_shuffle_partitions(seeds.sparkSession), "origin"
            )
        for _ in range(_HOPS_PER_CHECKPOINT):
            state = _expand_frontier(state, edges)
        state = checkpoint(state)
        if state.filter("is_new").count() == 0:
            break
        if symmetric:
            finished_levels.append(state.filter(hops < depth - 1))
            state = state.filter(hops >= depth - 1)
    label = col("best") % (1 << _LABEL_BITS)
    visited = functools.reduce(DataFrame.union, finished_levels, state)
    return visited.select(
        "origin", "node", hops.cast("int").alias("hops"), label.alias("label")
    )


def _min_label_in_neighbourhood(edges: DataFrame, label: Column) -> DataFrame:
    """Return each node as `component`, with the minimum `label` of any node within a few hops as `group`."""
    self_loops = edges.select("src", "src").distinct()
    adjacency = materialize_lookup_table(edges.select("src", "dst").union(self_loops))
    groups = (
        edges.selectExpr("bigint(src) AS component")
        .distinct()
        .withColumn("group", label)
    )
    for _ in range(_HOPS_PER_CHECKPOINT):
        messages = groups.join(adjacency, expr("component = src"))
        groups = messages.groupBy(col("dst").alias("component")).agg(
            F.min("group").alias("group")
        )
    return groups


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for materialized symmetric edges with any integer node IDs. Component IDs are arbitrary.

    Each node takes the minimum random label within a few hops, and nodes with the same label are contracted
    until no edges remain. This takes a logarithmic number of iterations, even on a long
    path graph (Bögeholz, Brand and Todor, 2020).
    """
    # XXH64 is a bijection on 64-bit integers, so the labels of distinct groups never collide.
    random_label = xxhash64("component")
    components = edges.selectExpr("src AS node", "bigint(src) AS component").distinct()
    while not edges.isEmpty():
        groups = materialize_lookup_table(
            _min_label_in_neighbourhood(edges, random_label)
        )
        components = components.join(groups, "component", "left").select(
            "node", coalesce("group", random_label).alias("component")
        )
        labelled = edges.join(groups.toDF("src", "src_group"), "src").join(
            groups.toDF("dst", "dst_group"), "dst"
        )
        # Write a table, because a checkpoint would keep Spark's size estimate, which these joins square each iteration.
        edges = materialize(
            labelled.selectExpr("src_group AS src", "dst_group AS dst")
            .filter("src != dst")
            .distinct()
        )
    return components


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute weighted PageRank as (node, degree, score) from materialized symmetric edges (src, dst, weight).

    Symmetric edges give real eigenvalues, so the iteration can use momentum (second-order Richardson):
    at a damping of 0.85 the error shrinks by a factor of 0.56 per step instead of 0.85. Iteration stops when
    no score has a relative change greater than `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must lie in [0, 1), not {damping}")
    nodes = checkpoint(
        edges.groupBy("src").agg(
            count("*").alias("degree"), F.sum("weight").alias("total")
        )
    )
    prior = 1 / max(1, nodes.count())
    omega = 2 / (1 + math.sqrt(1 - damping**2))
    # A self-loop on each node passes its last two scores to the next iteration.
    transitions = edges.join(nodes, "src").selectExpr(
        "src", "dst", "weight / total AS flow", "0D AS own"
    )
    transitions = materialize_lookup_table(
        transitions.union(nodes.selectExpr("src", "src", "0D", "1D"))
    )
    join_condition = expr("node = src")
    dst_node = col("dst").alias("node")
    inflow = F.sum(
        omega * damping * col("flow") * col("score")
        + (1 - omega) * col("own") * col("previous")
    )
    updates = (inflow + omega * (1 - damping) * prior).alias("score"), expr(
        "sum(own * score) AS previous"
    )

    state = nodes.select(
        col("src").alias("node"),
        lit(prior).alias("score"),
        lit(prior).alias("previous"),
    )
    while True:
        for _ in range(_RANK_STEPS_PER_CHECKPOINT):
            state = (
                state.join(transitions, join_condition).groupBy(dst_node).agg(*updates)
            )
        state = checkpoint(state)
        if state.filter(f"abs(score - previous) > {tolerance} * score").isEmpty():
            return state.join(nodes, join_condition).select("node", "degree", "score")
