"""Vocabulary expansion using each term's nearest neighbours in a word embedding model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lower, when

from litlode.functions.text import is_lower_case_word
from litlode.operators.graph import breadth_first_search
from litlode.operators.joins import broadcast_if_small, materialize_lookup_table
from litlode.operators.neighbours import (
    is_valid_vector,
    nearest_words,
    filter_valid_vectors,
)
from litlode.operators.ordering import number_rows
from litlode.operators.vocabulary import append_terms
from litlode.session import SEARCH_TILE_ROWS
from litlode.storage.scratch import checkpoint


@dataclass(frozen=True)
class SynonymRule:
    """Filter for a term's `k` nearest neighbours: cosine similarity 'below' `threshold`, or at or 'above' it.

    The default keeps distant neighbours and so rarely adds a word; `keep="above"` keeps the close ones.
    """

    k: int = 3
    threshold: float = 0.15
    keep: str = "below"

    def __post_init__(self):
        if self.keep not in ("below", "above") or self.k < 1:
            raise ValueError(
                f"keep must be 'below' or 'above' and k at least 1: {self}"
            )


def embeddable_terms(vocabulary: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return each kind and single-word term that has a valid embedding, with its lowest `term_ord` and `vector`."""
    single_words = vocabulary.filter(~col("term").contains(" "))
    terms = materialize_lookup_table(
        single_words.groupBy("kind", "term").agg(F.min("term_ord").alias("term_ord"))
    )
    return (
        filter_valid_vectors(vectors)
        .join(terms, col("word") == col("term"))
        .select(*terms.columns, "vector")
    )


def nearest_terms(vocabulary: DataFrame, vectors: DataFrame, k: int = 3) -> DataFrame:
    """Return (kind, term, term_ord, rank, synonym, cosine) for the `k` nearest neighbours of each embeddable term."""
    queries = checkpoint(
        embeddable_terms(vocabulary, vectors).withColumnRenamed("term", "word")
    )
    neighbours = nearest_words(
        queries, filter_valid_vectors(vectors), k, near_ties=True
    )
    return neighbours.selectExpr(
        "kind", "word AS term", "term_ord", "rank", "neighbour AS synonym", "cosine"
    )


def filter_synonyms(
    neighbours: DataFrame, rule: SynonymRule = SynonymRule()
) -> DataFrame:
    """Keep neighbours that are plain lowercase words and pass the rule's threshold. Rejected ones are not replaced."""
    is_below = col("cosine") < rule.threshold
    return neighbours.filter(
        (is_below if rule.keep == "below" else ~is_below)
        & is_lower_case_word("synonym")
    )


def dedupe_synonyms(neighbours: DataFrame) -> DataFrame:
    """Deduplicate synonyms per kind, returning each as a `term` with its earliest source term and rank."""
    source = expr(
        "named_struct('source_ord', term_ord, 'source_rank', rank, 'source_term', term, 'cosine', cosine)"
    )
    deduped = neighbours.groupBy("kind", "synonym").agg(F.min(source).alias("source"))
    return deduped.selectExpr("kind", "synonym AS term", "source.*")


def expand_vocabulary(
    vocabulary: DataFrame, vectors: DataFrame, rule: SynonymRule = SynonymRule()
) -> DataFrame:
    """Append accepted neighbours to a vocabulary with contiguous ordinals. Added rows have a non-null `source_term`.

    An added term may duplicate an existing one, and is not expanded recursively.
    """
    additions = dedupe_synonyms(
        filter_synonyms(nearest_terms(vocabulary, vectors, rule.k), rule)
    )
    return append_terms(vocabulary, additions, ["source_ord", "source_rank"]).drop(
        "source_ord"
    )


def model_coverage(vocabulary: DataFrame, vectors: DataFrame) -> DataFrame:
    """Report each kind and term's embedding `status` and number of case variants with a valid vector (`spellings`)."""
    terms = checkpoint(vocabulary.select("kind", "term").distinct())
    words = vectors.withColumn("term", lower("word")).join(
        broadcast_if_small(terms.select("term")), "term", "semi"
    )
    coverage = (
        words.withColumn("usable", is_valid_vector())
        .groupBy("term")
        .agg(
            count_if("usable").cast("int").alias("spellings"),
            bool_or(when(col("word") == col("term"), col("usable"))).alias(
                "usable_as_is"
            ),
        )
    )
    status = (
        when(col("term").contains(" "), "has_space")
        .when(col("usable_as_is"), "embeddable")
        .when(~col("usable_as_is"), "bad_vector")
        .when(col("spellings") > 0, "other_case")
        .otherwise("unknown")
    )
    return (
        terms.join(coverage, "term", "left")
        .select("kind", "term", status.alias("status"), "spellings")
        .fillna(0)
    )


def _reachable_synonym_edges(
    seeds: DataFrame, vectors: DataFrame, rule: SynonymRule
) -> DataFrame:
    """Return accepted (src, dst) synonym edges, covering at least the words reachable from `seeds`."""

    def find_edges(queries: DataFrame) -> DataFrame:
        neighbours = nearest_words(
            queries, vectors, rule.k, near_ties=True
        ).withColumnRenamed("neighbour", "synonym")
        return checkpoint(
            filter_synonyms(neighbours, rule).selectExpr(
                "word AS src", "synonym AS dst"
            )
        )

    # Search a model that fits in one tile in a single pass. For a larger model, query only the reachable words.
    if vectors.count() <= SEARCH_TILE_ROWS.of(vectors.sparkSession):
        return find_edges(vectors)
    visited = frontier = checkpoint(seeds.dropDuplicates(["word"]))
    edges = new_edges = find_edges(frontier)
    while True:
        unvisited = new_edges.selectExpr("dst AS word").join(
            visited.select("word"), "word", "anti"
        )
        frontier = checkpoint(
            vectors.join(materialize_lookup_table(unvisited), "word", "semi")
        )
        if frontier.isEmpty():
            return checkpoint(edges)
        new_edges = find_edges(frontier)
        visited = visited.union(frontier)
        edges = edges.union(new_edges)


def synonym_closure(
    vocabulary: DataFrame,
    vectors: DataFrame,
    rule: SynonymRule = SynonymRule(keep="above"),
) -> DataFrame:
    """Compute the transitive closure of synonym expansion for each kind.

    Each word has its minimum `hops` and its nearest `seed_term`, with ties broken by the seed terms' sort order.
    """
    terms = embeddable_terms(vocabulary, vectors).select("kind", "term", "vector")
    seeds = checkpoint(number_rows(terms, "label", ["term"], by=["kind"]))
    edges = _reachable_synonym_edges(
        seeds.selectExpr("term AS word", "vector"),
        checkpoint(filter_valid_vectors(vectors)),
        rule,
    )
    start_nodes = seeds.selectExpr("kind AS origin", "term AS node", "label")
    reachable = breadth_first_search(
        start_nodes, edges, symmetric=False, few_origins=True
    )
    with_seed_terms = reachable.join(
        seeds.selectExpr("kind AS origin", "label", "term"), ["origin", "label"]
    )
    return with_seed_terms.selectExpr(
        "origin AS kind", "node AS word", "hops", "term AS seed_term"
    )
