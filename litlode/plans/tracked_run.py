"""An incremental mining run: each refresh detects the changed files in the archive and reprocesses only those.

Paragraphs and triples are plain Parquet tables, both partitioned by `part`. The manifest records each article's
digest and partition. A refresh is copy-on-write: it rewrites partitions containing stale articles under new names,
then commits a new manifest. Until that commit, readers and later runs see the previous snapshot. Nothing is
overwritten or deleted, so the owner must clean up partitions that the latest manifest no longer references.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from litlode.operators.articles import extract_paragraphs, in_sample, parse_articles
from litlode.operators.joins import materialize_lookup_table
from litlode.operators.manifests import compare_manifests, digest_files, support_changes
from litlode.operators.matching import build_term_lookup
from litlode.operators.triples import mine_paragraphs
from litlode.operators.vocabulary import KINDS
from litlode.sources.archive import FolderArchive, open_archive
from litlode.sources.vocabulary import read_vocabulary
from litlode.storage import filesystem
from litlode.storage.quarantine import QuarantineSplit, split_failures
from litlode.storage.scratch import materialize
from litlode.storage.workspace import Workspace, get_input_version, report_quarantined

MANIFEST = "tracked_manifest"
PARAGRAPHS = "tracked_paragraphs"
TRIPLES = "tracked_triples"
DIGESTS = "tracked_digests"

# With coarse timestamps or clock skew, a file modified this close to a listing could change again undetected.
SETTLING_SECONDS = 60

# An article's paragraphs are stored in one row, so it cannot span two partitions. For files read only at parse time,
# the row also carries the size and digest, which are later copied to the manifest.
_SCHEMAS = {
    DIGESTS: "root string, path string, size_bytes bigint, changed_micros bigint, digest binary",
    MANIFEST: "path string, size_bytes bigint, digest binary, vocabulary string, part string",
    PARAGRAPHS: (
        "path string, paragraphs array<string>, error string, content binary,"
        " size_bytes bigint, digest binary, part string"
    ),
    TRIPLES: (
        "path string, para_idx int, chemical string, protein string, disease string,"
        " chemical_sent int, protein_sent int, disease_sent int, part string"
    ),
}

log = logging.getLogger(__name__)


def _collect_partitions(articles: DataFrame) -> list[str]:
    return [row.part for row in articles.select("part").dropna().distinct().collect()]


def _partition_filter(partitions: Sequence[str]) -> Column:
    return expr(f"part IN ({', '.join(map(repr, ['', *partitions]))})")


class TrackedRun:
    """The stored paragraphs and triples of an archive, as of its last refresh."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.spark = workspace.spark

    def manifest(self) -> DataFrame:
        """Return the latest manifest, which is empty before the first refresh."""
        return self._scan(MANIFEST, self.workspace.latest(MANIFEST))

    def articles(self) -> QuarantineSplit:
        """Return parsed articles with their `paragraphs`, and quarantined ones with their `error` and `content`."""
        return split_failures(
            self._read(PARAGRAPHS, _collect_partitions(self.manifest())).drop(
                "size_bytes", "digest", "part"
            )
        )

    def triples(self) -> DataFrame:
        return self._read(TRIPLES, _collect_partitions(self.manifest())).drop("part")

    def relationship_changes(self, since: str | None) -> DataFrame:
        """Return `support_changes` for all relationships since the manifest at path `since`, or from the start if None.

        Partitions are immutable, so only those referenced by exactly one of the two manifests are read.
        """
        before, after = (
            set(_collect_partitions(manifest))
            for manifest in (self._scan(MANIFEST, since), self.manifest())
        )
        old, new = (
            self._read(TRIPLES, sorted(partitions))
            for partitions in (before - after, after - before)
        )
        return support_changes(old, new, KINDS)

    def refresh(
        self,
        archive: str,
        thesaurus: str | None,
        fraction: float = 1.0,
        seed: int = 42,
        trust_times: bool = False,
    ) -> DataFrame:
        """Update the stored tables to match a full recompute, and return each article's (path, status).

        Every sampled file is hashed, but only new or changed files are parsed. A new file in a folder archive is
        hashed and parsed in a single read. If the thesaurus has changed, all articles are mined again from their
        stored paragraphs; without a thesaurus there are no triples. If nothing has changed, nothing is written.

        With `trust_times`, a file in a folder archive is skipped if its size and modification time are unchanged since
        the last such refresh. Timestamps in a table archive are ordinary column values, so its rows are always read.
        """
        source = open_archive(self.spark, archive)
        vocab_version = get_input_version(self.spark, thesaurus) if thesaurus else ""
        if is_folder := isinstance(source, FolderArchive):
            listing = self._listing(source, in_sample(fraction, seed), trust_times)
            hashed_files = digest_files(source.read_listed(listing.filter("in_doubt")))
            source_files = hashed_files.unionByName(
                listing.filter("NOT in_doubt"), allowMissingColumns=True
            )
        else:
            source_files = digest_files(
                source.read_articles(source.list_articles(), in_sample(fraction, seed))
            )
        changes = materialize(
            compare_manifests(
                self.manifest(), source_files.select("path", "size_bytes", "digest")
            )
        )
        log.info("articles: %s", dict(changes.groupBy("status").count().collect()))
        stale_articles = changes.filter(
            (col("status") != "unchanged") | (col("vocabulary") != vocab_version)
        )

        def write_snapshot(manifest_path: str) -> None:
            # An interrupted refresh may have left orphaned partitions, so each attempt uses a unique prefix.
            stale_partitions = _collect_partitions(stale_articles)
            attempt_id = uuid.uuid4().hex
            upserts = changes.filter("status IN ('added', 'changed')")
            files_to_parse = source.read_listed(upserts.filter("digest IS NOT NULL"))
            if is_folder:
                newly_hashed_files = digest_files(
                    source.read_listed(upserts.filter("digest IS NULL"))
                )
                files_to_parse = files_to_parse.unionByName(
                    newly_hashed_files, allowMissingColumns=True
                )
            rebuilt = self._rebuild_paragraphs(
                stale_partitions,
                changes.filter("status != 'unchanged'"),
                files_to_parse,
                attempt_id,
            )
            if thesaurus:
                self._rebuild_triples(
                    stale_partitions,
                    stale_articles,
                    rebuilt,
                    build_term_lookup(read_vocabulary(self.spark, thesaurus)),
                )
            metadata_cols = ["size_bytes", "digest", "part"]
            manifest_updates = rebuilt.select(
                "path", struct(*metadata_cols).alias("stored")
            )
            joined = changes.filter("status != 'removed'").join(
                manifest_updates, "path", "left"
            )
            manifest = joined.withColumns(
                {name: coalesce(f"stored.{name}", name) for name in metadata_cols}
            )
            manifest.withColumn("vocabulary", lit(vocab_version)).drop(
                "status", "stored"
            ).write.parquet(manifest_path)

        if not stale_articles.isEmpty():
            self.workspace.stage(MANIFEST, write_snapshot)
        if is_folder and trust_times:
            self._remember_digests(source, listing)
        report_quarantined(
            "articles", self.articles().quarantined, self._folder(PARAGRAPHS)
        )
        return changes.select("path", "status")

    def _listing(
        self, archive: FolderArchive, sample_filter: Column, trust_times: bool
    ) -> DataFrame:
        """List the sampled files with their modification times and any cached `digest` for the same size and time.

        Modification times within the last `SETTLING_SECONDS` are set to null. A file is `in_doubt` if it must be
        hashed to check whether it still matches the manifest.
        """
        is_mtime_reliable = col("changed_micros") < int(
            (time.time() - SETTLING_SECONDS) * 1e6
        )
        digests = self._scan(
            DIGESTS, self.workspace.latest(DIGESTS) if trust_times else None
        )
        cached_digests = digests.filter(col("root") == archive.version()).drop("root")
        files = (
            archive.list_articles_with_times()
            .filter(sample_filter)
            .join(cached_digests, ["path", "size_bytes", "changed_micros"], "left")
            .join(
                self.manifest().select("path", lit(True).alias("is_known")),
                "path",
                "left",
            )
            .withColumn(
                "changed_micros", when(is_mtime_reliable, col("changed_micros"))
            )
            .withColumn("in_doubt", isnotnull("is_known") & isnull("digest"))
        )
        return materialize(files.drop("is_known"))

    def _remember_digests(self, archive: FolderArchive, listing: DataFrame) -> None:
        """Cache the manifest's digests with the listed sizes and modification times, unless all are already cached.

        The cache is separate from the manifest, so a timestamp-only change does not invalidate downstream stages.
        """
        if cache_misses := listing.filter("digest IS NULL").count():
            file_stats = listing.select("path", "size_bytes", "changed_micros")
            digests = (
                self.manifest()
                .select("path", "size_bytes", "digest")
                .join(file_stats, ["path", "size_bytes"], "left")
            )
            self.workspace.save(
                DIGESTS, digests.withColumn("root", lit(archive.version()))
            )
        log.info("articles: read %d for their digests", cache_misses)

    def _rebuild_paragraphs(
        self,
        stale_partitions: list[str],
        changes: DataFrame,
        files: DataFrame,
        attempt_id: str,
    ) -> DataFrame:
        """Write the unchanged articles from the stale partitions together with the newly parsed files.

        Each task writes its own partition to avoid shuffling the text.
        """
        unchanged = (
            self._read(PARAGRAPHS, stale_partitions)
            .drop("part")
            .join(materialize_lookup_table(changes.select("path")), "path", "anti")
        )
        partition_name = concat(lit(f"{attempt_id}-"), spark_partition_id())
        articles = unchanged.unionByName(
            parse_articles(files), allowMissingColumns=True
        )
        self._append(PARAGRAPHS, articles.withColumn("part", partition_name))
        return self._scan(PARAGRAPHS, self._folder(PARAGRAPHS)).filter(
            col("part").startswith(attempt_id)
        )

    def _rebuild_triples(
        self,
        stale_partitions: list[str],
        stale_articles: DataFrame,
        rebuilt: DataFrame,
        terms: DataFrame,
    ) -> None:
        """Write triples for the `rebuilt` partitions, recomputing them for stale articles and copying the rest."""
        stale_paths = materialize_lookup_table(stale_articles.select("path"))
        unchanged = (
            self._read(TRIPLES, stale_partitions)
            .drop("part")
            .join(stale_paths, "path", "anti")
        )
        paragraphs = extract_paragraphs(
            rebuilt.join(stale_paths, "path", "semi").select(
                "path", "part", "paragraphs"
            )
        )
        triples = unchanged.join(rebuilt.select("path", "part"), "path").unionByName(
            mine_paragraphs(paragraphs, terms)
        )
        self._append(TRIPLES, triples.repartition("part"))

    def _folder(self, table: str) -> str:
        return f"{self.workspace.folder}/{table}"

    def _scan(self, table: str, path: str | None) -> DataFrame:
        schema = _SCHEMAS[table]
        return (
            self.spark.read.schema(schema).parquet(path)
            if path
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def _read(self, table: str, partitions: list[str]) -> DataFrame:
        has_data = partitions and filesystem.exists(self.spark, self._folder(table))
        return self._scan(table, self._folder(table) if has_data else None).filter(
            _partition_filter(partitions)
        )

    def _append(self, table: str, rows: DataFrame) -> None:
        rows.write.partitionBy("part").mode("append").parquet(self._folder(table))
