"""Summaries of mentions and triples by relationship, term, year, journal, branch and article.

Each is pre-aggregated per article, so a heavily skewed term or journal shuffles few rows.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    lit,
    log,
    rint,
    size,
    split,
    struct,
    when,
)

from litlode.operators.joins import broadcast_if_small, materialize_lookup_table
from litlode.operators.matching import MentionIndex
from litlode.operators.ordering import top_k_per_group
from litlode.operators.text import PARAGRAPH_KEY, SENTENCE_KEY
from litlode.operators.triples import find_triples
from litlode.operators.vocabulary import KINDS


def stage_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named DataFrame as (stage, n)."""
    counts = [
        df.agg(lit(stage).alias("stage"), count("*").alias("n"))
        for stage, df in stages.items()
    ]
    return functools.reduce(DataFrame.union, counts)


def build_knowledge_base(triples: DataFrame) -> DataFrame:
    """Aggregate triples that have a journal and year into each relationship's support, year range and first source."""
    return (
        triples.groupBy(*KINDS, "journal", "path")
        .agg(
            count("*").alias("paragraphs"),
            F.min("para_idx").alias("para_idx"),
            F.min("pub_year").alias("year"),
        )
        .groupBy(*KINDS)
        .agg(
            F.sum("paragraphs").alias("paragraphs"),
            count("*").alias("articles"),
            count_distinct("journal").alias("journals"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            *[
                F.min(struct(*PARAGRAPH_KEY))[name].alias(f"example_{name}")
                for name in PARAGRAPH_KEY
            ],
        )
    )


def build_literature_knowledge_base(triples: DataFrame) -> DataFrame:
    """Count the `abstracts` and `articles` supporting each relationship, from triples with a `citation_id` or `path`.

    Journals and years cover both sources. Evidence comes from the lowest `citation_id`, or is null if there is none.
    """
    evidence = struct("citation_id", *(f"{kind}_evidence" for kind in KINDS))
    per_source = triples.groupBy(*KINDS, "journal", "path").agg(
        count("citation_id").alias("abstracts"),
        F.min("pub_year").alias("year"),
        F.min(when(isnotnull("citation_id"), evidence)).alias("example"),
    )
    totals = per_source.groupBy(*KINDS).agg(
        F.sum("abstracts").alias("abstracts"),
        count("path").alias("articles"),
        count_distinct("journal").alias("journals"),
        F.min("year").alias("first_year"),
        F.min("example").alias("example"),
    )
    return totals.select("*", "example.*").drop("example")


def top_chemicals_per_disease(triples: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` chemicals per disease by support, each with its most frequently co-occurring protein."""
    pair_key = ["disease", "chemical"]
    counts = triples.groupingSets(
        [[*pair_key, "path"], [*pair_key, "protein"]], *pair_key, "path", "protein"
    ).count()
    support = counts.groupBy(*pair_key).agg(
        count("path").alias("articles"),
        expr("sum(count) FILTER (WHERE path IS NOT NULL) AS paragraphs"),
        count("protein").alias("proteins"),
        expr(
            "min_by(protein, struct(-count, protein)) FILTER (WHERE protein IS NOT NULL) AS top_protein"
        ),
    )
    top_chemicals = top_k_per_group(
        support, k, [desc("articles"), desc("paragraphs"), "chemical"], ["disease"]
    )
    return top_chemicals.select(
        "disease",
        "rank",
        "chemical",
        "articles",
        "paragraphs",
        "proteins",
        "top_protein",
    )


def term_frequencies(mentions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count `occurrences`, `paragraphs`, `articles` and `journals` per distinct kind and term; 0 if never mentioned."""
    counts = (
        mentions.groupBy("kind", "term", "journal", "path")
        .agg(
            count("*").alias("occurrences"),
            size(collect_set("para_idx")).alias("paragraphs"),
        )
        .groupBy("kind", "term")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("paragraphs").alias("paragraphs"),
            count("*").alias("articles"),
            count_distinct("journal").alias("journals"),
        )
    )
    return (
        vocabulary.select("kind", "term")
        .distinct()
        .join(counts, ["kind", "term"], "left")
        .fillna(0)
    )


def term_trends(index: MentionIndex) -> DataFrame:
    """Count articles per term and `pub_year`, with their share of the year, prior-year count and running total."""
    year_totals = materialize_lookup_table(
        index.articles.groupBy("pub_year").agg(count("*").alias("published"))
    )
    term_counts = index.mentions.groupBy("kind", "term", "pub_year").agg(
        count_distinct("path").alias("articles")
    )
    window = Window.partitionBy("kind", "term").orderBy("pub_year")
    return term_counts.join(year_totals, "pub_year").select(
        *term_counts.columns,
        (col("articles") / col("published")).alias("share"),
        coalesce(F.sum("articles").over(window.rangeBetween(-1, -1)), lit(0)).alias(
            "previous_articles"
        ),
        F.sum("articles").over(window).alias("articles_to_date"),
    )


def journal_yield(index: MentionIndex) -> DataFrame:
    """Summarize extraction counts per journal, from an index with `journal`, `readable` and `n_paragraphs`.

    A relationship is `exclusive` if it appears in only one journal. A null journal is treated as its own group.
    """
    triple_counts = (
        find_triples(index.mentions, [*PARAGRAPH_KEY, "journal"])
        .groupBy("journal", *KINDS)
        .count()
    )
    journal_counts = triple_counts.groupBy(*KINDS).agg(
        count("*").alias("journals"), F.max("journal").alias("journal")
    )
    metric_dfs = [
        index.articles.selectExpr(
            "journal",
            "1 AS articles",
            "int(NOT readable) AS unreadable",
            "n_paragraphs AS paragraphs",
        ),
        triple_counts.selectExpr("journal", "count AS triples", "1 AS relationships"),
        journal_counts.filter("journals = 1").selectExpr("journal", "1 AS exclusive"),
    ]
    metrics = functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return (
        metrics.groupBy("journal")
        .agg(*[F.sum(name).alias(name) for name in metrics.columns[1:]])
        .fillna(0)
    )


def branch_rollup(mentions: DataFrame, branches: DataFrame) -> DataFrame:
    """Count terms, articles, triples and chemicals per branch, from materialized mentions and (term, branch) rows."""
    branch_lookup = broadcast_if_small(branches)
    term_counts = branches.groupBy("branch").agg(count("*").alias("terms"))
    disease_mentions = mentions.filter("kind = 'disease'").join(branch_lookup, "term")
    article_counts = disease_mentions.groupBy("branch").agg(
        count_distinct("path").alias("articles")
    )
    pairs = (
        find_triples(mentions)
        .groupBy(col("disease").alias("term"), "chemical")
        .count()
        .join(branch_lookup, "term")
    )
    triple_counts = pairs.groupBy("branch").agg(
        F.sum("count").alias("triples"), count_distinct("chemical").alias("chemicals")
    )
    counts = (
        term_counts.join(article_counts, "branch", "left")
        .join(triple_counts, "branch", "left")
        .fillna(0)
    )
    return counts.select(
        "branch", size(split("branch", "[.]")).alias("depth"), *counts.columns[1:]
    )


def key_terms(index: MentionIndex, k: int = 5) -> DataFrame:
    """Return the top `k` terms per article by TF-IDF `score`, from an index that ignores kinds."""
    counts = index.mentions.groupBy("path", "term").agg(count("*").alias("occurrences"))
    idf = materialize_lookup_table(
        counts.groupBy("term").agg(
            log(index.articles.count() / count("*")).alias("rarity")
        )
    )
    scored = counts.join(idf, "term").withColumn(
        "score", col("occurrences") * col("rarity")
    )
    top_terms = top_k_per_group(
        scored, k, [rint(col("score") * 1e9).desc(), "term"], ["path"]
    )
    return top_terms.select("path", "rank", "term", "occurrences", "score")


def matching_mode_audit(
    substring_mentions: DataFrame, phrase_mentions: DataFrame
) -> DataFrame:
    """Count sentences per term under token, substring and case-insensitive phrase matching, and where modes differ.

    An exact token match is a phrase mention whose first token is the whole term, so it needs no separate pass.
    """
    key = [*SENTENCE_KEY, "kind", "term"]
    hits = phrase_mentions.selectExpr(
        *key, "token = term AS by_token", "false AS by_substring", "true AS by_phrase"
    ).union(substring_mentions.selectExpr(*key, "false", "true", "false"))
    sentences = hits.groupBy(*key).agg(
        *[bool_or(mode).alias(mode) for mode in hits.columns[len(key) :]]
    )
    conditions = {
        "token_sentences": "by_token",
        "substring_sentences": "by_substring",
        "phrase_sentences": "by_phrase",
        "only_substring": "by_substring AND NOT by_phrase",
        "only_phrase": "by_phrase AND NOT by_substring",
    }
    return sentences.groupBy("kind", "term").agg(
        *[
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ]
    )
