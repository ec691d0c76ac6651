"""Two chained streams that update relationships from the archive's change feed. `terms` comes from `build_term_lookup`.

The first stream mines each message independently and appends its triples to a plain Parquet table. The second reads
that table and keeps everything that depends on earlier messages in its state store. Neither reads its own past
output, so the cost of a batch is independent of the archive size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
)

from litlode.operators.updates import Mirror, validate_updates
from litlode.operators.vocabulary import KINDS
from litlode.storage.batch_tables import INITIAL_BATCH, AppendTable, ChangeLog
from litlode.storage.quarantine import split_failures
from litlode.storage.scratch import materialized
from litlode.streaming.job import StreamJob
from litlode.streaming.state import to_microseconds, track_min_rank_changes
from litlode.streaming.triple_store import (
    SCHEMA,
    mine_versions,
    nullify_non_put_content,
    explode_triples,
)

_TERMS_SCHEMA = "chemical string, protein string, disease string"
SUPPORT_SCHEMA = (
    f"{_TERMS_SCHEMA}, paragraphs_before bigint, paragraphs bigint, articles bigint"
)
ALERTS_SCHEMA = f"{_TERMS_SCHEMA}, received_at timestamp_ntz, update_id bigint, path string, para_idx int"


class MinedFeed(StreamJob):
    """Loads the triples of the mirrored `files`, then appends those of every valid message, including stale ones.

    Mirrored files have a null `update_id`. Deletes and unreadable files are stored as versions with no triples.
    """

    layout = "article_updates"

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        work_dir: str,
        terms: DataFrame,
        files: DataFrame,
    ):
        super().__init__(spark, source_dir, work_dir)
        self.terms = terms
        self.files = files
        self.folder = f"{work_dir}/versions"
        self.versions = AppendTable(
            spark, self.folder, f"{SCHEMA}, received_at timestamp_ntz"
        )

    def prepare(self) -> None:
        self.versions.write(
            INITIAL_BATCH,
            lambda: mine_versions(Mirror.of(self.files).files, self.terms),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        valid_updates = nullify_non_put_content(
            split_failures(validate_updates(batch)).accepted
        )
        self.versions.write(
            batch_id, lambda: mine_versions(valid_updates, self.terms, "received_at")
        )

    def result(self) -> DataFrame:
        return self.versions.read()


class FeedConsumer(StreamJob):
    """Consumes a `MinedFeed`. `run` runs both streams; `start` starts only the consumer, so call `feed.start` first.

    If the feed stops before committing a batch and rewrites it on restart, the consumer receives duplicate rows.
    """

    layout = MinedFeed.layout

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        work_dir: str,
        terms: DataFrame,
        files: DataFrame,
    ):
        self.feed = MinedFeed(spark, source_dir, f"{work_dir}/mined", terms, files)
        super().__init__(spark, self.feed.folder, work_dir)

    @property
    def source_schema(self) -> str:
        return self.feed.versions.schema

    def run(
        self, follow: bool = False, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Run both streams. Only the feed is rate-limited, so the consumer's first batch includes the whole mirror."""
        if not follow:
            self.feed.run(max_files_per_batch=max_files_per_batch)
            return super().run()
        queries = [self.feed.start(max_files_per_batch)]
        try:
            queries.append(self.start())
            while not any(query.awaitTermination(1) for query in queries):
                continue
        finally:
            for query in queries:
                query.stop()
        return self.result()


def _compute_support_deltas(articles: DataFrame, sign: int = 1) -> DataFrame:
    """Compute each mined version's contribution to relationship support. Use `sign=-1` for retractions."""
    counts = explode_triples(articles).groupBy("path", *KINDS).count()
    return counts.selectExpr(
        *KINDS,
        "0L AS paragraphs_before",
        f"{sign} * count AS paragraphs",
        f"{sign}L AS articles",
    )


def _totals(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*KINDS).sum().toDF(*deltas.columns)


class TripleSupport(FeedConsumer):
    """Maintains support counts per relationship, retracting the old counts of updated or deleted articles.

    The state store holds the latest version of each path. The support table is an append-only log of per-batch deltas.
    """

    @property
    def support(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.work_dir}/support", SUPPORT_SCHEMA)

    def prepare(self) -> None:
        def compute_initial_support() -> DataFrame:
            mirror_counts = (
                explode_triples(self.feed.result().filter("update_id IS NULL"))
                .groupBy(*KINDS)
                .count()
            )
            return mirror_counts.selectExpr(
                *KINDS,
                "count AS paragraphs_before",
                "0L AS paragraphs",
                "0L AS articles",
            )

        self.support.write(INITIAL_BATCH, compute_initial_support)

    def transform(self, stream: DataFrame) -> DataFrame:
        update_id = coalesce("update_id", lit(0))
        latest_first = [
            -to_microseconds("modified_at"),
            isnull("update_id").cast("int"),
            bitwise_not(update_id),
        ]
        return track_min_rank_changes(
            stream.drop("received_at"), ["path"], latest_first
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with materialized(batch) as changes:
            additions = _compute_support_deltas(changes.select("new.*"))
            retractions = _compute_support_deltas(changes.select("old.*"), sign=-1)
            self.support.write(batch_id, lambda: _totals(additions.union(retractions)))

    def result(self) -> DataFrame:
        return _totals(self.support.read()).filter(
            "paragraphs_before > 0 OR paragraphs > 0"
        )


class NewTripleAlerts(FeedConsumer):
    """Maintains one alert with the first occurrence of each relationship that is not in the mirrored `files`.

    The state store holds each relationship's first occurrence, with mirrored rows ranked first. An out-of-order
    message with an earlier `received_at` replaces the alert; other subsequent occurrences produce no output.
    """

    @property
    def alerts(self) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.work_dir}/alerts", ALERTS_SCHEMA, KINDS)

    def transform(self, stream: DataFrame) -> DataFrame:
        occurrences = stream.select(
            "received_at", "update_id", "path", inline("triples")
        )
        arrival_order = [
            coalesce(column, lit(0))
            for column in (to_microseconds("received_at"), "update_id")
        ]
        return track_min_rank_changes(
            occurrences,
            KINDS,
            [isnotnull("update_id").cast("int"), *arrival_order, col("para_idx")],
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with materialized(
            batch.select("new.*").filter("update_id IS NOT NULL")
        ) as alerts:
            self.alerts.write(batch_id, lambda: alerts)

    def result(self) -> DataFrame:
        return self.alerts.current()
