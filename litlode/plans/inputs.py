"""Views over a data directory that most jobs use as input."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from litlode.functions.paths import is_article
from litlode.operators.articles import extract_paragraphs, parse_articles
from litlode.operators.matching import (
    MentionIndex,
    index_mentions,
    term_mentions,
    build_term_lookup,
)
from litlode.operators.tagging import build_tag_dictionary
from litlode.operators.text import split_sentences, strip_non_ascii, tokenize
from litlode.operators.triples import mine_paragraphs
from litlode.operators.vocabulary import classify_descriptors, normalize_vocabulary
from litlode.sources.tables import read_table, table_path
from litlode.sources.thesaurus import read_descriptors

_METADATA_COLUMNS = ("title", "pub_year")


class Inputs:
    """Accessors for the tables under `data_dir`. `keep` names the article columns to retain in addition to `path`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def table(self, name: str, spread: bool = False) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, spread)

    def vocabulary(self) -> DataFrame:
        """Return the lowercased thesaurus terms. `term_ord` defines their order but is not contiguous."""
        return normalize_vocabulary(
            classify_descriptors(
                read_descriptors(self.spark, self.path("descriptor_records"))
            )
        )

    @cached_property
    def terms(self) -> DataFrame:
        return build_term_lookup(self.vocabulary())

    @cached_property
    def tags(self) -> DataFrame:
        return build_tag_dictionary(self.table("tag_lexicon"))

    def article_files(self, *keep: str) -> DataFrame:
        return (
            self.table("article_files", spread=True)
            .filter(is_article())
            .select("path", *keep, "content")
        )

    def articles(self, *keep: str) -> DataFrame:
        """Return the successfully parsed articles with their `paragraphs`."""
        source_cols = [name for name in keep if name not in _METADATA_COLUMNS]
        parsed = parse_articles(
            self.article_files(*source_cols), metadata=len(source_cols) < len(keep)
        )
        return parsed.filter("error IS NULL").select("path", *keep, "paragraphs")

    def paragraphs(self, *keep: str) -> DataFrame:
        return strip_non_ascii(extract_paragraphs(self.articles(*keep)))

    def sentences(self, *keep: str) -> DataFrame:
        return split_sentences(self.paragraphs(*keep))

    def tokens(self, *keep: str) -> DataFrame:
        return tokenize(self.sentences(*keep))

    def mentions(self, *keep: str) -> DataFrame:
        return term_mentions(self.tokens(*keep), self.terms)

    def mention_index(self, *keep: str) -> MentionIndex:
        return index_mentions(self.articles(*keep), self.terms)

    def triples(self, *keep: str, sentences: bool = False) -> DataFrame:
        return mine_paragraphs(
            extract_paragraphs(self.articles(*keep)), self.terms, sentences
        )
