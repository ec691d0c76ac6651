"""Streaming jobs over article files and the archive's change feed. `terms` comes from `build_term_lookup`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, concat_ws, count, explode, to_date

from litlode.functions.columns import prevent_inlining
from litlode.functions.paths import is_article
from litlode.functions.text import remove_non_ascii, tokens_of
from litlode.operators.articles import (
    extract_paragraphs,
    failure_reason,
    parse_articles,
)
from litlode.operators.matching import term_mentions
from litlode.operators.triples import mine_paragraphs
from litlode.operators.updates import article_versions
from litlode.operators.vocabulary import KINDS
from litlode.storage.batch_tables import AppendTable, ChangeLog
from litlode.storage.scratch import checkpoint
from litlode.streaming.job import StreamJob

TRIPLES_SCHEMA = "path string, para_idx int, chemical string, protein string, disease string, modified_at timestamp_ntz"
QUARANTINE_SCHEMA = "path string, reason string, error string, content binary"
DAILY_SCHEMA = "day date, kind string, term string, versions bigint, occurrences bigint"


class TripleStream(StreamJob):
    """Mines article files as they arrive, appending each triple once and quarantining unreadable articles."""

    layout = "article_files"

    def __init__(
        self, spark: SparkSession, source_dir: str, work_dir: str, terms: DataFrame
    ):
        super().__init__(spark, source_dir, work_dir)
        self.terms = terms
        self.triples = AppendTable(spark, f"{work_dir}/triples", TRIPLES_SCHEMA)
        self.quarantine = AppendTable(
            spark, f"{work_dir}/quarantine", QUARANTINE_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_articles(stream.filter(is_article()).drop("journal"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        articles = batch.persist()
        try:
            paragraphs = extract_paragraphs(
                articles.select("path", "modified_at", "paragraphs")
            )
            triples = mine_paragraphs(paragraphs, self.terms).select(
                "path", "para_idx", *KINDS, "modified_at"
            )
            failures = articles.filter("error IS NOT NULL").select(
                "path", failure_reason().alias("reason"), "error", "content"
            )
            self.triples.write(batch_id, lambda: triples)
            self.quarantine.write(batch_id, lambda: failures)
        finally:
            articles.unpersist()

    def result(self) -> DataFrame:
        return self.triples.read()


class DailyMentions(StreamJob):
    """Counts matching article versions and total occurrences per modification date and term.

    Messages are reduced to term counts on the map side, so deduplication does not shuffle article content.
    The state store holds the deduplication keys and running totals, and each batch writes only the updated totals.
    """

    layout = "article_updates"

    def __init__(
        self, spark: SparkSession, source_dir: str, work_dir: str, terms: DataFrame
    ):
        super().__init__(spark, source_dir, work_dir)
        self.terms = terms
        self.counts = ChangeLog(
            spark, f"{work_dir}/daily_mentions", DAILY_SCHEMA, ["day", "kind", "term"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        versions = article_versions(stream).select(
            "update_id", to_date("modified_at").alias("day"), "content"
        )
        words = prevent_inlining(
            tokens_of(remove_non_ascii(concat_ws(" ", "paragraphs")))
        )
        tokenized = parse_articles(versions).select(
            "update_id", "day", words.alias("words")
        )
        mentions = term_mentions(
            tokenized.withColumn("token", explode(array_distinct("words"))), self.terms
        )
        count_expr = "size(words) - size(array_remove(words, term)) AS uses"
        deduplicated = mentions.selectExpr(
            "update_id", *self.counts.key, count_expr
        ).dropDuplicates(["update_id", "kind", "term"])
        return deduplicated.groupBy(*self.counts.key).agg(
            count("*").alias("versions"), F.sum("uses").alias("occurrences")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        updated_counts = checkpoint(batch)
        self.counts.write(batch_id, lambda: updated_counts)

    def result(self) -> DataFrame:
        return self.counts.current()
