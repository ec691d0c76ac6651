"""Paragraph-level term co-occurrence: links between two kinds, and triples of all three.

A long paragraph can produce a very large number of combinations. To avoid skew, rows are repartitioned by
article and first term before the remaining terms are exploded. The same shuffle lets each task count
distinct articles locally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    when,
)

from litlode.operators.joins import broadcast_if_small, materialize_lookup_table
from litlode.operators.text import PARAGRAPH_KEY, SENTENCE_KEY
from litlode.operators.vocabulary import KINDS
from litlode.session import estimate_partitions

LINK_KEY = ("kind_a", "term_a", "kind_b", "term_b")

# A strong link's article count must reach both the minimum and the sum of its terms' article counts over the divisor.
STRONG_LINK_MIN_ARTICLES = 2
STRONG_LINK_SUPPORT_DIVISOR = 50


def _collect_term_sets() -> list[Column]:
    return [
        collect_set(when(col("kind") == kind, col("term"))).alias(kind)
        for kind in KINDS
    ]


def _explode_complete_term_sets(term_sets: DataFrame) -> DataFrame:
    """Filter to rows with all three kinds, explode their chemicals, and repartition by article and chemical."""
    complete_sets = term_sets.filter(
        " AND ".join(f"size({kind}) > 0" for kind in KINDS)
    )
    by_chemical = complete_sets.withColumn("chemical", explode("chemical"))
    return by_chemical.repartition(estimate_partitions(term_sets), "path", "chemical")


def term_links(mentions: DataFrame, *by: str) -> DataFrame:
    """Count `paragraphs` and `articles` for each pair of terms of different kinds that co-occur in a paragraph.

    Kinds within a pair follow the order of `KINDS`. `by` names additional article-level columns to group by.
    """
    paragraphs = mentions.groupBy(*PARAGRAPH_KEY, *by).agg(*_collect_term_sets())
    kind_pairs = ", ".join(
        f"'{a}', {a}, '{b}', {b}" for i, a in enumerate(KINDS) for b in KINDS[i + 1 :]
    )
    term_set_pairs = paragraphs.selectExpr(
        "path", *by, f"stack(3, {kind_pairs}) AS ({', '.join(LINK_KEY)})"
    )
    pairs = (
        term_set_pairs.filter("size(term_b) > 0")
        .withColumn("term_a", explode("term_a"))
        .repartition(estimate_partitions(mentions), "path", "term_a")
        .withColumn("term_b", explode("term_b"))
    )
    per_article = pairs.groupBy("path", *by, *LINK_KEY).count()
    return per_article.groupBy(*by, *LINK_KEY).agg(
        F.sum("count").alias("paragraphs"), count("*").alias("articles")
    )


def with_strength(links: DataFrame, mentions: DataFrame) -> DataFrame:
    """Add each term's article count (`articles_a`, `articles_b`) and a `strong` flag to each link."""
    article_counts = materialize_lookup_table(
        mentions.groupBy("kind", "term").agg(count_distinct("path").alias("articles"))
    )
    for side in "ab":
        links = links.join(
            article_counts.toDF(f"kind_{side}", f"term_{side}", f"articles_{side}"),
            [f"kind_{side}", f"term_{side}"],
        )
    is_strong = f"articles >= {STRONG_LINK_MIN_ARTICLES} AND {STRONG_LINK_SUPPORT_DIVISOR} * articles >= articles_a + articles_b"
    return links.selectExpr(
        *LINK_KEY,
        "paragraphs",
        "articles",
        "articles_a",
        "articles_b",
        f"{is_strong} AS strong",
    )


def links_between(links: DataFrame, kind_a: str, kind_b: str, *exprs: str) -> DataFrame:
    """Select links between two kinds, naming each term column after its kind and adding the SQL expressions `exprs`."""
    matching_links = links.filter((col("kind_a") == kind_a) & (col("kind_b") == kind_b))
    return matching_links.selectExpr(
        f"term_a AS {kind_a}", f"term_b AS {kind_b}", *exprs
    )


def all_term_triples(mentions: DataFrame) -> DataFrame:
    """Count `paragraphs`, `articles` and `sentences` per (chemical, protein, disease) co-occurring in a paragraph."""
    term_sets = mentions.groupingSets(
        [list(PARAGRAPH_KEY), list(SENTENCE_KEY)], *SENTENCE_KEY
    ).agg(*_collect_term_sets())
    triples = (
        _explode_complete_term_sets(term_sets)
        .withColumn("protein", explode("protein"))
        .withColumn("disease", explode("disease"))
    )
    per_article = triples.groupBy("path", *KINDS).agg(
        count_if(isnull("sent_idx")).alias("paragraphs"),
        count("sent_idx").alias("sentences"),
    )
    return per_article.groupBy(*KINDS).agg(
        F.sum("paragraphs").alias("paragraphs"),
        count("*").alias("articles"),
        F.sum("sentences").alias("sentences"),
    )


def with_article_support(
    triples: DataFrame, mentions: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, the number of articles in which all three terms of a triple co-occur in a paragraph.

    `triples` should be materialized. A semi join against it after each explode prunes non-matching combinations early.
    """
    triple_keys = broadcast_if_small(triples.select(*KINDS))
    matches = (
        _explode_complete_term_sets(
            mentions.groupBy(*PARAGRAPH_KEY).agg(*_collect_term_sets())
        )
        .withColumn("protein", explode("protein"))
        .join(triple_keys, ["chemical", "protein"], "semi")
        .withColumn("disease", explode("disease"))
        .join(triple_keys, list(KINDS), "semi")
    )
    support = matches.groupBy(*KINDS).agg(count_distinct("path").alias(output_col))
    return triples.join(support, list(KINDS), "left").fillna({output_col: 0})
