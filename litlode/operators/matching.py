"""Vocabulary term matching. Matching is an equi-join on tokens, so its cost depends only on the size of the text."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    lit,
    lower,
    shiftleft,
    size,
    sort_array,
)

from litlode.functions.text import tokens_of
from litlode.operators.articles import extract_paragraphs
from litlode.operators.joins import materialize_lookup_table
from litlode.operators.text import (
    SENTENCE_KEY,
    split_sentences,
    strip_non_ascii,
    tokenize,
    tokenize_in_context,
)
from litlode.storage.scratch import materialize


def dedupe_terms(vocabulary: DataFrame) -> DataFrame:
    """Deduplicate the vocabulary by kind and term, keeping the highest `term_ord`."""
    return vocabulary.groupBy("kind", "term").agg(F.max("term_ord").alias("term_ord"))


def build_term_lookup(vocabulary: DataFrame) -> DataFrame:
    """Build the deduplicated lookup table for `term_mentions`."""
    return materialize_lookup_table(dedupe_terms(vocabulary))


def build_term_kinds_lookup(vocabulary: DataFrame) -> DataFrame:
    """Like `build_term_lookup`, but with one row per term and a `kinds` array, so that a token matches at most once."""
    return materialize_lookup_table(
        vocabulary.groupBy("term").agg(sort_array(collect_set("kind")).alias("kinds"))
    )


def term_mentions(
    tokens: DataFrame, terms: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Join tokens to terms, returning one row per matching token and kind.

    Terms are lowercase and tokens keep their case, so capitalised mentions match only with `ignore_case`.
    """
    return tokens.join(
        terms, (lower("token") if ignore_case else col("token")) == col("term")
    )


def match_terms(
    tokens: DataFrame, terms: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Count `occurrences` per sentence, kind and term. See `term_mentions` for the matching rules."""
    mentions = term_mentions(tokens, terms, ignore_case)
    return mentions.groupBy(*SENTENCE_KEY, "kind", "term", "term_ord").agg(
        count("*").cast("int").alias("occurrences")
    )


def build_phrase_lookup(vocabulary: DataFrame, decimals: bool = False) -> DataFrame:
    """Build the lookup table for `phrase_mentions`, with each term's tokens in `phrase`."""
    phrases = dedupe_terms(vocabulary).withColumn("phrase", tokens_of("term", decimals))
    return materialize_lookup_table(
        phrases.withColumns(
            {"first_token": get("phrase", 0), "n_tokens": size("phrase")}
        )
    )


def phrase_mentions(
    sentences: DataFrame, phrases: DataFrame, ignore_case: bool = True
) -> DataFrame:
    """Return one row per kind, term and `tok_idx` at which the term's tokens appear consecutively in a sentence.

    Overlapping and nested matches are included. Each row keeps the sentence's `tokens`.
    """
    return match_phrases_in_tokens(tokenize_in_context(sentences), phrases, ignore_case)


def match_phrases_in_tokens(
    tokens: DataFrame, phrases: DataFrame, ignore_case: bool = True
) -> DataFrame:
    """Like `phrase_mentions`, but for already tokenized rows (tokens, tok_idx, token)."""
    token = col("token")
    span = concat_ws(" ", F.slice("tokens", col("tok_idx") + 1, col("n_tokens")))
    if ignore_case:
        token, span = lower(token), lower(span)
    candidates = tokens.join(phrases, token == col("first_token")).filter(
        "tok_idx + n_tokens <= size(tokens)"
    )
    return candidates.filter(
        (col("n_tokens") == 1) | (span == concat_ws(" ", "phrase"))
    ).drop("first_token")


def drop_nested_mentions(
    mentions: DataFrame, sentence_key: Sequence[str] = SENTENCE_KEY
) -> DataFrame:
    """The phrase mentions that do not lie inside a longer one of their kind, as "failure" does in "heart failure"."""
    start_then_longest = shiftleft(col("tok_idx").cast("bigint"), 32) - col("n_tokens")
    window = Window.partitionBy(*sentence_key, "kind").orderBy(start_then_longest)
    max_preceding_end = expr("max(tok_idx + n_tokens)").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        mentions.withColumn("reached", max_preceding_end)
        .filter("coalesce(reached, 0) < tok_idx + n_tokens")
        .drop("reached")
    )


class MentionIndex(NamedTuple):
    """`articles` has one row per article, matched or not, and `mentions` holds the output of `term_mentions`."""

    articles: DataFrame
    mentions: DataFrame


def index_mentions(articles: DataFrame, terms: DataFrame) -> MentionIndex:
    """Materialize all mentions in parsed articles, for jobs that read them more than once.

    Each article's first token is kept even if it matches no term, so a single pass over the text also
    yields the full list of articles, used as the denominator for proportions and rates.
    """
    article_columns = [name for name in articles.columns if name != "paragraphs"]
    paragraphs = strip_non_ascii(extract_paragraphs(articles, keep_empty=True))
    tokens = tokenize(split_sentences(paragraphs, keep_empty=True), keep_empty=True)
    is_first_token = coalesce(greatest("para_idx", "sent_idx", "tok_idx"), lit(0)) == 0
    materialized = materialize(
        tokens.withColumn("opens_article", is_first_token)
        .join(terms, col("token") == col("term"), "left")
        .filter("opens_article OR term IS NOT NULL")
        .select(
            *article_columns, "para_idx", "sent_idx", *terms.columns, "opens_article"
        )
    )
    return MentionIndex(
        articles=materialized.filter("opens_article")
        .select(*article_columns)
        .distinct(),
        mentions=materialized.filter("term IS NOT NULL").drop("opens_article"),
    )
