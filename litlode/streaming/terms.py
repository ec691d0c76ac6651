"""Streaming job for curators' requests to add vocabulary terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, struct, when

from litlode.functions.paths import is_article
from litlode.operators.articles import parse_articles
from litlode.operators.corpus import token_index
from litlode.operators.joins import broadcast_if_small
from litlode.operators.vocabulary import validate_additions, normalize_vocabulary
from litlode.sources.tables import SCHEMAS
from litlode.storage.batch_tables import INITIAL_BATCH, AppendTable, ChangeLog
from litlode.storage.scratch import checkpoint
from litlode.streaming.job import StreamJob

NEW_TERMS_SCHEMA = "kind string, term string, requests bigint, first_added_at timestamp_ntz, paragraphs bigint, articles bigint"


class TermAdditions(StreamJob):
    """Counts the requests for each term missing from `terms` and looks up its frequency in the article `files`.

    A token index is built once up front, so batches never scan article text. The state store holds the requests
    seen so far and the totals per term.
    """

    layout = "term_additions"

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        work_dir: str,
        terms: DataFrame,
        files: DataFrame,
    ):
        super().__init__(spark, source_dir, work_dir)
        self.terms, self.files = terms, files
        self.index = AppendTable(
            spark,
            f"{work_dir}/token_index",
            "term string, paragraphs bigint, articles bigint",
        )
        self.quarantine = AppendTable(
            spark, f"{work_dir}/quarantine", f"{SCHEMAS[self.layout]}, error string"
        )
        self.new_terms = ChangeLog(
            spark, f"{work_dir}/new_terms", NEW_TERMS_SCHEMA, ["kind", "term"]
        )

    def prepare(self) -> None:
        articles = self.files.filter(is_article()).select("content")
        self.index.write(INITIAL_BATCH, lambda: token_index(parse_articles(articles)))

    def transform(self, stream: DataFrame) -> DataFrame:
        """Aggregate requests per new (kind, term). Invalid requests are grouped separately by the `rejected` struct."""
        validated = validate_additions(stream).withColumn(
            "rejected", when(isnotnull("error"), struct("*"))
        )
        new_term_requests = normalize_vocabulary(validated).join(
            self.terms, ["kind", "term"], "anti"
        )
        return new_term_requests.groupBy("kind", "term", "rejected").agg(
            count("*").alias("requests"), F.min("added_at").alias("first_added_at")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        updated_counts = checkpoint(batch)

        def join_token_index() -> DataFrame:
            totals = updated_counts.filter("rejected IS NULL").drop("rejected")
            index_matches = self.index.read().join(
                broadcast_if_small(totals.select("term")), "term", "semi"
            )
            return totals.join(index_matches, "term", "left").fillna(0)

        self.quarantine.write(
            batch_id,
            lambda: updated_counts.filter("rejected IS NOT NULL").select("rejected.*"),
        )
        self.new_terms.write(batch_id, join_token_index)

    def result(self) -> DataFrame:
        return self.new_terms.current()
