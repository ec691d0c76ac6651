"""Jobs on the term graph, which links terms of different kinds that co-occur in a paragraph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from litlode.models import link_prediction
from litlode.operators import discovery
from litlode.operators.cooccurrence import (
    term_links,
    with_article_support,
    with_strength,
)
from litlode.operators.discovery import TermGraph
from litlode.plans.inputs import Inputs
from litlode.storage.scratch import checkpoint
from litlode.storage.workspace import Workspace


def _strong_links(mentions: DataFrame) -> DataFrame:
    return with_strength(term_links(mentions), mentions).filter("strong")


def term_pair_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term graph's edge list, with each link's support, lift and `strong` flag."""
    index = Inputs(spark, data_dir).mention_index()
    links = with_strength(term_links(index.mentions), index.mentions)
    lift = (
        col("articles") / col("articles_a") * index.articles.count() / col("articles_b")
    )
    return links.select(*links.drop("strong").columns, lift.alias("lift"), "strong")


def hidden_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chemical-disease pairs that never co-occur in a paragraph but are linked to the same protein."""
    return discovery.hidden_links(
        TermGraph.of(term_links(Inputs(spark, data_dir).mentions()))
    )


def term_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chemical-protein-disease triangles of strong links, with their joint article support in `together`."""
    mentions = Inputs(spark, data_dir).mention_index().mentions
    triangles = discovery.term_triangles(checkpoint(_strong_links(mentions)))
    return with_article_support(checkpoint(triangles), mentions, "together")


def term_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group terms into research areas by computing connected components over the strong links."""
    return discovery.term_components(
        TermGraph.of(_strong_links(Inputs(spark, data_dir).mention_index().mentions))
    )


def term_pagerank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Rank terms by PageRank over all links."""
    return discovery.term_pagerank(
        TermGraph.of(term_links(Inputs(spark, data_dir).mentions())), damping
    )


def discovery_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path length and first hop for each chemical-disease pair connected by strong links."""
    return discovery.discovery_paths(
        TermGraph.of(_strong_links(Inputs(spark, data_dir).mention_index().mentions))
    )


def predict_future_links(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff_year: int = 2011,
) -> DataFrame:
    """Rank the hidden links in older articles, and evaluate the ranking against later publications."""
    workspace = Workspace(spark, work_dir)
    mentions = Inputs(spark, data_dir).mentions("pub_year")
    predictions = workspace.save(
        "predicted_links", link_prediction.predict_future_links(mentions, cutoff_year)
    )
    workspace.report("ranking_quality", link_prediction.ranking_quality(predictions))
    return predictions.drop("is_learned")
