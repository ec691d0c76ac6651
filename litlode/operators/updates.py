"""Merging of the archive's change feed, with last-write-wins semantics per path regardless of arrival order.

On equal timestamps, an update supersedes the mirrored file, and a higher `update_id` supersedes a lower one.
Deleted paths are retained as tombstones, so that an older, late-arriving put cannot restore them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, struct, when

from litlode.functions.paths import is_article
from litlode.operators.joins import broadcast_if_small, materialize_lookup_table
from litlode.operators.ordering import top_k_per_group
from litlode.storage.scratch import checkpoint

VERSION_COLUMNS = ("path", "modified_at", "update_id")
FILE_COLUMNS = ("path", "journal", "modified_at", "content", "update_id")

MERGED_FILES_SQL = """
WITH versions AS (
    SELECT path, journal, modified_at, NULL::BIGINT AS update_id, content, 'put' AS change_type FROM article_files
    UNION ALL
    SELECT path, journal, modified_at, update_id, content, change_type
    FROM article_updates
    WHERE change_type IN ('put', 'delete') AND modified_at IS NOT NULL
)
SELECT path, journal, modified_at, update_id, sha256(content) AS content_sha256
FROM versions
QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, update_id DESC NULLS LAST) = 1
    AND change_type = 'put'
"""


class Mirror(NamedTuple):
    """Archive state: live `files`, each with its source `update_id` or null, and `tombstones` for deleted paths."""

    files: DataFrame
    tombstones: DataFrame

    @classmethod
    def of(cls, files: DataFrame) -> Mirror:
        """Create an initial mirror with no updates applied."""
        files = files.withColumn("update_id", lit(None).cast("bigint"))
        return cls(files, files.select(*VERSION_COLUMNS).limit(0))


def validate_updates(updates: DataFrame) -> DataFrame:
    """Add an `error` column flagging updates that are neither a put nor a delete, or have no timestamp."""
    is_valid_type = coalesce(col("change_type").isin("put", "delete"), lit(False))
    error = when(~is_valid_type, "unknown change type").when(
        isnull("modified_at"), "no time of change"
    )
    return updates.withColumn("error", error)


def article_versions(updates: DataFrame) -> DataFrame:
    """Return all valid article puts, including stale and superseded ones."""
    return updates.filter("change_type = 'put' AND modified_at IS NOT NULL").filter(
        is_article()
    )


def select_latest_updates(valid_updates: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the latest update per path, if it is newer than all existing versions (path, modified_at, update_id).

    The updated paths are broadcast if small enough, to avoid shuffling `versions`, which is usually much larger.
    """
    latest = checkpoint(
        top_k_per_group(
            valid_updates, 1, [desc("modified_at"), desc("update_id")], ["path"]
        ).drop("rank")
    )
    version = struct("modified_at", "update_id")
    affected_versions = versions.join(
        broadcast_if_small(latest.select("path")), "path", "semi"
    )
    current_versions = materialize_lookup_table(
        affected_versions.groupBy("path").agg(F.max(version).alias("known"))
    )
    return (
        latest.join(current_versions, "path", "left")
        .filter(isnull("known") | (version > col("known")))
        .drop("known")
    )


def merge_updates(mirror: Mirror, valid_updates: DataFrame) -> Mirror:
    """Return the mirror with upserts and deletes applied. Idempotent, and independent of batching and order."""
    latest_updates = select_latest_updates(
        valid_updates,
        mirror.files.select(*VERSION_COLUMNS).unionByName(mirror.tombstones),
    )
    updated_paths = materialize_lookup_table(latest_updates.select("path"))
    upserts = latest_updates.filter("change_type = 'put'")
    deletes = latest_updates.filter("change_type = 'delete'")
    return Mirror(
        mirror.files.join(updated_paths, "path", "anti").unionByName(
            upserts.select(*FILE_COLUMNS)
        ),
        mirror.tombstones.join(updated_paths, "path", "anti").unionByName(
            deletes.select(*VERSION_COLUMNS)
        ),
    )
