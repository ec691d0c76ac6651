"""Streaming job that scores exported wiki pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litlode.models.chain import chain_summaries
from litlode.models.wiki_chains import WIKI_CHAIN_SPEC, wiki_chains
from litlode.sources.wiki import wiki_texts
from litlode.storage.batch_tables import AppendTable
from litlode.streaming.job import StreamJob


class WikiLabels(StreamJob):
    """Scores each incoming text with a saved chain model and appends one row per text."""

    layout = "wiki_pages"

    def __init__(
        self, spark: SparkSession, source_dir: str, work_dir: str, weights: DataFrame
    ):
        super().__init__(spark, source_dir, work_dir)
        self.weights = weights
        schema = "entry_id bigint, rev_idx int, n_tokens int, log_z double, first_prob_a double, expected_b double"
        self.scores = AppendTable(spark, f"{work_dir}/scores", schema)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        def compute_scores() -> DataFrame:
            summaries = chain_summaries(
                wiki_chains(wiki_texts(batch)), self.weights, WIKI_CHAIN_SPEC
            )
            return summaries.selectExpr(
                *WIKI_CHAIN_SPEC.keys,
                "n_tokens",
                "log_z",
                "first_probs[0] AS first_prob_a",
                "expected[1] AS expected_b",
            )

        self.scores.write(batch_id, compute_scores)

    def result(self) -> DataFrame:
        return self.scores.read()
