"""A persistent table of triples, updated incrementally from the archive's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, sort_array, struct, when

from litlode.functions.paths import is_article
from litlode.operators.triples import mine_files
from litlode.operators.updates import (
    VERSION_COLUMNS,
    Mirror,
    validate_updates,
    select_latest_updates,
)
from litlode.operators.vocabulary import KINDS
from litlode.storage.batch_tables import INITIAL_BATCH, ChangeLog
from litlode.storage.quarantine import split_failures

SCHEMA = (
    "path string, modified_at timestamp_ntz, update_id bigint,"
    " triples array<struct<para_idx: int, chemical: string, protein: string, disease: string>>"
)


def explode_triples(articles: DataFrame) -> DataFrame:
    """Explode each article's `triples` array into one row per triple."""
    return articles.select("path", inline("triples"), "update_id")


def nullify_non_put_content(updates: DataFrame) -> DataFrame:
    """Set `content` to null for every update that is not a put."""
    return updates.withColumn(
        "content", when(col("change_type") == "put", col("content"))
    )


def mine_versions(files: DataFrame, terms: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per file version, with `extra_cols` and a possibly empty array of its `triples`."""
    version_cols = [*VERSION_COLUMNS, *extra_cols]
    triples = mine_files(
        files.filter(is_article()).select(*version_cols, "content"), terms
    )
    triple_structs = triples.select(
        *version_cols, struct("para_idx", *KINDS).alias("triple")
    )
    all_versions = triple_structs.unionByName(
        files.select(*version_cols), allowMissingColumns=True
    )
    return all_versions.groupBy(*version_cols).agg(
        sort_array(collect_list("triple")).alias("triples")
    )


class TripleStore:
    """Stores one row per path with its current version and all its triples, so an upsert replaces the whole article.

    Files that are deleted, unreadable or have no matches keep a row with no triples, so stale updates can be detected.
    """

    def __init__(self, spark: SparkSession, table_dir: str, terms: DataFrame):
        self.table = ChangeLog(spark, table_dir, SCHEMA, ["path"])
        self.terms = terms

    def load(self, files: DataFrame) -> None:
        """Run the initial load from the mirrored files. No-op if the store is already loaded."""
        self.table.write(
            INITIAL_BATCH, lambda: mine_versions(Mirror.of(files).files, self.terms)
        )

    def apply(self, updates: DataFrame, batch_id: int | None = None) -> None:
        """Mine and upsert only the files changed by a batch of updates. Stale and duplicate updates are ignored."""
        batch_id = self.table.next_batch_id() if batch_id is None else batch_id

        def mine_changed_files() -> DataFrame:
            valid_updates = split_failures(validate_updates(updates)).accepted
            latest_updates = select_latest_updates(
                valid_updates, self.table.history(batch_id).select(*VERSION_COLUMNS)
            )
            return mine_versions(nullify_non_put_content(latest_updates), self.terms)

        self.table.write(batch_id, mine_changed_files)

    def triples(self) -> DataFrame:
        """Return the current triples, each with its article's `update_id` (null for mirrored files)."""
        return explode_triples(self.table.current())
