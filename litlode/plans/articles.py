"""Jobs that list, validate, catalogue and update an article archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, octet_length, sha2, size

from litlode.functions.paths import is_article
from litlode.operators import articles, updates
from litlode.operators.text import strip_non_ascii
from litlode.plans.inputs import Inputs
from litlode.sources.archive import MANIFEST_SCHEMA, open_archive
from litlode.storage.quarantine import split_failures
from litlode.storage.workspace import Workspace
from litlode.streaming.triple_store import TripleStore


def list_articles(
    spark: SparkSession,
    archive: str,
    work_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Save a manifest of the archive's article files. Reruns reuse it unless `refresh` is set."""
    source = open_archive(spark, archive)
    stage = Workspace(spark, work_dir, refresh).snapshot(
        "manifest", source.list_articles, [source.version()]
    )
    return spark.read.schema(MANIFEST_SCHEMA).parquet(stage.path)


def ingest_articles(
    spark: SparkSession, archive: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest an archive into a paragraph table, quarantining articles that fail to parse."""
    source = open_archive(spark, archive)
    parsed = articles.paragraphs_and_failures(
        source.read_articles(source.list_articles(), lit(True))
    )
    split = Workspace(spark, work_dir).sift("paragraphs", strip_non_ascii(parsed))
    return split.accepted.select("path", "para_idx", "text", "ascii_text")


def extract_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and ASCII-only text of each paragraph in the mirrored articles, without saving it."""
    return Inputs(spark, data_dir).paragraphs()


def sample_articles(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Sample articles deterministically by path, without reading their content."""
    files = Inputs(spark, data_dir).table("article_files").filter(is_article())
    return articles.sample_articles(files, fraction, seed).select("path", "journal")


def article_failures(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List unparseable articles with their failure reasons, and quarantine them with their content."""
    failed = split_failures(
        articles.parse_articles(Inputs(spark, data_dir).article_files("journal"))
    ).quarantined
    failure_details = failed.select(
        "path",
        "journal",
        articles.failure_reason().alias("reason"),
        octet_length("content").cast("bigint").alias("size_bytes"),
        col("error").alias("detail"),
        "content",
    )
    return (
        Workspace(spark, work_dir)
        .save("quarantined_articles", failure_details)
        .drop("content")
    )


def article_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, year and paragraph count of each parseable article, for citing findings."""
    parsed = Inputs(spark, data_dir).articles("journal", "title", "pub_year")
    return parsed.withColumn("paragraphs", size("paragraphs"))


def strip_char_refs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save each article with numeric character references removed, and return its cleaned size and SHA-256 hash."""
    cleaned = articles.strip_char_refs(
        Inputs(spark, data_dir).article_files()
    ).withColumns(
        {
            "cleaned_bytes": octet_length("content").cast("bigint"),
            "cleaned_sha256": sha2("content", 256),
        }
    )
    return Workspace(spark, work_dir).save("cleaned_articles", cleaned).drop("content")


def merge_article_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the mirror, save the merged files and list them with their content hashes.

    If `work_dir` contains the result of a previous merge, that result is used as the merge target.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    mirror = updates.Mirror.of(inputs.table("article_files"))

    def read_mirror(path: str) -> updates.Mirror:
        tables = mirror._asdict().items()
        return updates.Mirror(
            *(
                spark.read.schema(df.schema).parquet(f"{path}/{name}")
                for name, df in tables
            )
        )

    def write_mirror(path: str) -> None:
        prev_path = workspace.latest("mirror")
        for name, df in (
            updates.merge_updates(
                read_mirror(prev_path) if prev_path else mirror, valid
            )
            ._asdict()
            .items()
        ):
            df.write.parquet(f"{path}/{name}")

    valid, invalid = split_failures(
        updates.validate_updates(inputs.table("article_updates"))
    )
    workspace.save("quarantined_updates", invalid.dropDuplicates(["update_id"]))
    files = read_mirror(workspace.stage("mirror", write_mirror).path).files
    return files.select(
        "path",
        "journal",
        "modified_at",
        "update_id",
        sha2("content", 256).alias("content_sha256"),
    )


def upsert_triples(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Load the mirror's triples into the store, then apply the change feed, mining only changed articles.

    The feed is applied in arrival order, split into `batches` equal time windows. A rerun in the same
    `work_dir` skips previously applied updates as stale and mines only the new ones.
    """
    inputs = Inputs(spark, data_dir)
    store = TripleStore(
        spark, f"{Workspace(spark, work_dir).folder}/current_triples", inputs.terms
    )
    store.load(inputs.table("article_files", spread=True))
    change_feed = inputs.table("article_updates")
    min_ts, max_ts = change_feed.agg(F.min("received_at"), F.max("received_at")).first()
    if min_ts is not None:
        elapsed_seconds = expr(
            f"timestampdiff(SECOND, TIMESTAMP_NTZ '{min_ts}', received_at)"
        )
        batch_col = floor(
            elapsed_seconds * batches / ((max_ts - min_ts).total_seconds() + 1)
        )
        for batch_id in range(batches):
            store.apply(change_feed.filter(batch_col == batch_id))
    return store.triples()
