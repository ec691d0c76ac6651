"""Streaming jobs that process incoming Parquet files against the static tables in a data directory.

Each job processes the files added to `source_dir` since its last run in `work_dir`, then stops and
returns its output table. With `follow`, it runs continuously instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litlode.plans.inputs import Inputs
from litlode.streaming.articles import DailyMentions, TripleStream
from litlode.streaming.relationships import NewTripleAlerts, TripleSupport
from litlode.streaming.terms import TermAdditions
from litlode.streaming.wiki import WikiLabels


def _load_terms_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.terms, inputs.table("article_files", spread=True)


def stream_triples(
    spark: SparkSession,
    data_dir: str,
    source_dir: str,
    work_dir: str,
    follow: bool = False,
) -> DataFrame:
    """Extract triples from incoming article files, with exactly-once writes across restarts."""
    return TripleStream(spark, source_dir, work_dir, Inputs(spark, data_dir).terms).run(
        follow
    )


def stream_daily_mentions(
    spark: SparkSession,
    data_dir: str,
    source_dir: str,
    work_dir: str,
    follow: bool = False,
) -> DataFrame:
    """Count term mentions in the change feed by change date, handling late and duplicate messages."""
    return DailyMentions(
        spark, source_dir, work_dir, Inputs(spark, data_dir).terms
    ).run(follow)


def stream_triple_support(
    spark: SparkSession,
    data_dir: str,
    source_dir: str,
    work_dir: str,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update each relationship's support from the change feed."""
    return TripleSupport(
        spark, source_dir, work_dir, *_load_terms_and_files(spark, data_dir)
    ).run(follow)


def stream_new_triple_alerts(
    spark: SparkSession,
    data_dir: str,
    source_dir: str,
    work_dir: str,
    follow: bool = False,
) -> DataFrame:
    """Emit one alert for each relationship that appears in the change feed but not in the mirrored articles."""
    return NewTripleAlerts(
        spark, source_dir, work_dir, *_load_terms_and_files(spark, data_dir)
    ).run(follow)


def stream_term_additions(
    spark: SparkSession,
    data_dir: str,
    source_dir: str,
    work_dir: str,
    follow: bool = False,
) -> DataFrame:
    """Search the mirrored articles for each term that curators add."""
    return TermAdditions(
        spark, source_dir, work_dir, *_load_terms_and_files(spark, data_dir)
    ).run(follow)


def stream_wiki_labels(
    spark: SparkSession,
    data_dir: str,
    source_dir: str,
    work_dir: str,
    follow: bool = False,
) -> DataFrame:
    """Score incoming wiki pages with the saved chain model."""
    return WikiLabels(
        spark, source_dir, work_dir, Inputs(spark, data_dir).table("chain_weights")
    ).run(follow)
