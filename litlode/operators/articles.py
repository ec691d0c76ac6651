"""Sample article files and parse them into paragraphs."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    conv,
    isnotnull,
    isnull,
    lit,
    md5,
    octet_length,
    posexplode,
    posexplode_outer,
    substring,
    when,
)

from litlode.functions.markup import ParseFailureCounter, parse_xml, text_of
from litlode.functions.text import WHITE_SPACE, count_char_refs, remove_char_refs

ARTICLE_SAMPLE_SQL = r"""
SELECT path, journal
FROM article_files
WHERE regexp_matches(path, '(^|/)[^./][^/]*\.nxml$')
  AND ('0x' || md5('42:' || path)[:8])::BIGINT < 0.01 * 4294967296
"""

_TITLE_XPATH = "front/article-meta/title-group/article-title"
_YEAR_XPATH = "front/article-meta/pub-date/year"


def in_sample(fraction: float, seed: int) -> Column:
    """Return a deterministic sampling predicate on a seeded hash of `path`; a larger fraction selects a superset."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    if fraction == 1:
        return lit(True)
    digest = md5(concat(lit(f"{seed}:"), "path"))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") < fraction * 2**32


def sample_articles(
    articles: DataFrame, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Sample about `fraction` of the articles without replacement; see `in_sample`."""
    return articles.filter(in_sample(fraction, seed))


def strip_char_refs(files: DataFrame) -> DataFrame:
    """Remove numeric character references from the raw `content` and record their count in `removed`."""
    return files.withColumns(
        {"removed": count_char_refs("content"), "content": remove_char_refs("content")}
    )


def _parse_paragraphs(article) -> dict:
    return {
        "paragraphs": [
            text_of(paragraph)
            for paragraph in article.iter("p")
            if paragraph is not article
        ]
    }


def _parse_paragraphs_and_metadata(article) -> dict:
    years = [
        int(year)
        for year in map(text_of, article.iterfind(_YEAR_XPATH))
        if re.fullmatch("[0-9]{4}", year)
    ]
    title = re.sub(
        f"[{WHITE_SPACE}]+", " ", text_of(article.find(_TITLE_XPATH)) or ""
    ).strip(" ")
    return {
        **_parse_paragraphs(article),
        "title": title or None,
        "pub_year": min(years, default=None),
    }


def parse_articles(
    files: DataFrame,
    metadata: bool = False,
    failures: ParseFailureCounter | None = None,
) -> DataFrame:
    """Parse each article into `paragraphs` or an `error`. If `metadata` is set, also add `title` and `pub_year`.

    Paragraphs are the flattened text of `p` elements in document order, so a nested paragraph appears both
    within its parent and on its own. `content` is retained only for articles that fail to parse.
    """
    if metadata:
        schema = "paragraphs array<string>, title string, pub_year int"
        return parse_xml(
            files, "content", schema, _parse_paragraphs_and_metadata, failures
        )
    return parse_xml(
        files, "content", "paragraphs array<string>", _parse_paragraphs, failures
    )


def failure_reason() -> Column:
    """Classify a parse failure as 'missing', 'empty' or 'malformed'. Null if the article parsed successfully."""
    reason = (
        when(isnull("content"), "missing")
        .when(octet_length("content") == 0, "empty")
        .otherwise("malformed")
    )
    return when(isnotnull("error"), reason)


def extract_paragraphs(articles: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode `paragraphs` into (para_idx, text) rows. With `keep_empty`, articles without any get a row of nulls."""
    explode = posexplode_outer if keep_empty else posexplode
    return articles.select("*", explode("paragraphs").alias("para_idx", "text")).drop(
        "paragraphs"
    )


def paragraphs_and_failures(files: DataFrame) -> DataFrame:
    """Return one row per parsed paragraph, plus one row with `reason`, `error` and `content` per parse failure."""
    paragraphs = extract_paragraphs(parse_articles(files), keep_empty=True)
    return paragraphs.filter("para_idx IS NOT NULL OR error IS NOT NULL").withColumn(
        "reason", failure_reason()
    )
