"""Change detection for archives without a change feed, based on comparing two manifests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)


def digest_files(files: DataFrame) -> DataFrame:
    """Add each file's `size_bytes` and SHA-256 `digest`, treating null `content` as empty.

    Only content is reliable: a correction can preserve size and timestamp, and copying a mirror changes timestamps.
    """
    content = coalesce("content", lit(b""))
    size = octet_length(content).cast("bigint")
    return files.withColumns({"size_bytes": size, "digest": unhex(sha2(content, 256))})


def compare_manifests(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per path in either manifest, with a `status` of 'added', 'removed', 'changed' or 'unchanged'.

    The result has the columns of `after` (null for removed paths) and those only in `before` (null for added paths).
    Paths missing from `before` do not need a digest in `after`.
    """
    before_only_columns = [name for name in before.columns if name not in after.columns]
    joined = after.join(
        before.select("path", col("digest").alias("old_digest"), *before_only_columns),
        "path",
        "full",
    )
    status = (
        when(isnull("old_digest"), "added")
        .when(isnull("digest"), "removed")
        .when(col("digest") != col("old_digest"), "changed")
        .otherwise("unchanged")
    )
    return joined.withColumn("status", status).drop("old_digest")


def support_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Summarize each key whose support differs between two tables that have a `path` column.

    `articles_gained` and `articles_lost` count the articles that gained or lost the key, and `net_paragraphs` is the net
    change in its row count. Moves within an article are ignored. `first_gained` is the minimum path that gained the key.
    """
    combined = before.selectExpr(*keys, "path", "false AS is_new").union(
        after.selectExpr(*keys, "path", "true")
    )
    counts_by_article = combined.groupBy(*keys, "path").agg(
        expr("count_if(NOT is_new) AS old"), expr("count_if(is_new) AS new")
    )
    return (
        counts_by_article.filter("old != new")
        .groupBy(*keys)
        .agg(
            expr("count_if(old = 0) AS articles_gained"),
            expr("count_if(new = 0) AS articles_lost"),
            expr("sum(new - old) AS net_paragraphs"),
            expr("min(path) FILTER (WHERE old = 0) AS first_gained"),
        )
    )
