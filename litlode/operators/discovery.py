"""Term graph analytics: indirect links, triangles, connected components, PageRank and shortest paths."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, pmod, shiftleft

from litlode.operators.cooccurrence import links_between
from litlode.operators.graph import (
    symmetrize_edges,
    breadth_first_search,
    connected_components,
    pagerank,
)
from litlode.operators.joins import fan_out_join, materialize_lookup_table
from litlode.operators.ordering import number_rows
from litlode.operators.vocabulary import KINDS
from litlode.storage.scratch import checkpoint

_NODE_BITS = 31


class TermGraph(NamedTuple):
    """A graph of `nodes` (node, kind, term) and `links` whose terms are encoded as integer node IDs.

    IDs are assigned in code point order of `kind:term`. They keep join keys small, and the lexicographically
    first term is simply the minimum ID.
    """

    nodes: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, links: DataFrame) -> TermGraph:
        links = checkpoint(links)
        endpoints = links.selectExpr(
            "stack(2, kind_a, term_a, kind_b, term_b) AS (kind, term)"
        ).distinct()
        nodes = materialize_lookup_table(
            number_rows(endpoints, "node", ["kind", "term"]).selectExpr(
                "int(node)", "kind", "term"
            )
        )
        for kind_col, term_col in (("kind_a", "term_a"), ("kind_b", "term_b")):
            links = (
                links.join(nodes.toDF("node", kind_col, term_col), [kind_col, term_col])
                .drop(term_col)
                .withColumnRenamed("node", term_col)
            )
        return cls(nodes, checkpoint(links))

    def edges(self) -> DataFrame:
        return symmetrize_edges(
            self.links.selectExpr(
                "term_a AS src", "term_b AS dst", "articles AS weight"
            )
        )

    def spell(self, df: DataFrame, *columns: str, with_kind: bool = False) -> DataFrame:
        """Decode the node IDs in `columns` to terms, or to `kind:term` if `with_kind` is set."""
        nodes = self.nodes.toDF("spelled_node", "spelled_kind", "spelled_term")
        name = (
            concat_ws(":", "spelled_kind", "spelled_term")
            if with_kind
            else col("spelled_term")
        )
        for column in columns:
            df = (
                df.join(nodes, col(column) == col("spelled_node"))
                .withColumn(column, name)
                .drop(*nodes.columns)
            )
        return df


def protein_bridges(links: DataFrame) -> DataFrame:
    """Return (chemical, protein, disease, strength) for each two-hop path from a chemical to a disease via a protein.

    `strength` is the smaller of the two links' article counts. The result is partitioned by chemical, so grouping
    by chemical and disease needs no further shuffle.
    """
    to_protein = links_between(links, "chemical", "protein", "articles AS first_leg")
    to_disease = links_between(links, "protein", "disease", "articles AS second_leg")
    bridges = fan_out_join(to_protein, to_disease, "protein", spread_by="chemical")
    return bridges.selectExpr(*KINDS, "least(first_leg, second_leg) AS strength")


def hidden_links(graph: TermGraph) -> DataFrame:
    """Find unlinked chemical-disease pairs that share a protein, with `bridges`, total `strength` and `best_protein`."""
    # Pack both values into one sort key: highest strength first, with ties broken by lowest protein ID.
    sort_key = col("protein") - shiftleft("strength", _NODE_BITS)
    candidate_pairs = (
        protein_bridges(graph.links)
        .groupBy("chemical", "disease")
        .agg(
            count("*").alias("bridges"),
            F.sum("strength").alias("strength"),
            pmod(F.min(sort_key), lit(1 << _NODE_BITS))
            .cast("int")
            .alias("best_protein"),
        )
    )
    unlinked_pairs = candidate_pairs.join(
        links_between(graph.links, "chemical", "disease"),
        ["chemical", "disease"],
        "anti",
    )
    return graph.spell(unlinked_pairs, "chemical", "disease", "best_protein")


def term_triangles(strong_links: DataFrame) -> DataFrame:
    """Find (chemical, protein, disease) triangles in materialized strong links, with each link's article count.

    A strong link covers a minimum fraction of both terms' articles, so no high-degree term can skew these joins.
    """
    kind_pairs = [
        ("chemical", "protein"),
        ("protein", "disease"),
        ("chemical", "disease"),
    ]
    chemical_protein, protein_disease, chemical_disease = (
        links_between(strong_links, a, b, f"articles AS {a}_{b}") for a, b in kind_pairs
    )
    return (
        chemical_protein.join(protein_disease, "protein")
        .join(chemical_disease, ["chemical", "disease"])
        .select(*KINDS, *map("_".join, kind_pairs))
    )


def term_components(graph: TermGraph) -> DataFrame:
    """Return each term's connected `component` (named after its lowest-ID member), `component_size` and `degree`."""
    degrees = (
        graph.edges().groupBy(col("src").alias("node")).agg(count("*").alias("degree"))
    )
    members = checkpoint(connected_components(graph.edges()).join(degrees, "node"))
    components = members.groupBy("component").agg(
        F.min("node").alias("first"), count("*").alias("component_size")
    )
    enriched_members = members.join(components, "component").join(graph.nodes, "node")
    assignments = enriched_members.selectExpr(
        "kind", "term", "first AS component", "component_size", "degree"
    )
    return graph.spell(assignments, "component", with_kind=True)


def term_pagerank(graph: TermGraph, damping: float = 0.85) -> DataFrame:
    """Compute each linked term's `degree` and PageRank `score`, weighting links by article count."""
    return (
        pagerank(graph.edges(), damping)
        .join(graph.nodes, "node")
        .select("kind", "term", "degree", "score")
    )


def discovery_paths(graph: TermGraph) -> DataFrame:
    """Return the shortest path length (`hops`) and first hop (`via`) for each connected chemical-disease pair."""
    initial_frontier = graph.links.filter("kind_a = 'chemical'").selectExpr(
        "term_a AS origin", "term_b AS node", "term_b AS label"
    )
    reachable = breadth_first_search(
        initial_frontier, graph.edges().drop("weight"), symmetric=True
    )
    diseases = reachable.join(graph.nodes.filter("kind = 'disease'"), "node")
    paths = diseases.selectExpr(
        "origin AS chemical", "term AS disease", "hops + 1 AS hops", "int(label) AS via"
    )
    return graph.spell(graph.spell(paths, "chemical"), "via", with_kind=True)
