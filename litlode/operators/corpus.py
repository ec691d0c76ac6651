"""Build the training corpus for word models and compute word frequencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    desc,
    flatten,
    lit,
    size,
    transform,
)

from litlode.functions.columns import prevent_inlining
from litlode.functions.text import remove_non_ascii, tokens_of
from litlode.operators.ordering import running_totals
from litlode.storage.scratch import checkpoint


def build_corpus(paragraphs: DataFrame, decimals: bool = False) -> DataFrame:
    """Tokenize each paragraph's `ascii_text` into `words`, including punctuation. Drop paragraphs with no tokens."""
    words = prevent_inlining(tokens_of("ascii_text", decimals))
    return paragraphs.select(words.alias("words")).filter(size("words") > 0)


def explode_tokens_with_distinct(
    df: DataFrame, tokens: Column, *passthrough_cols: str
) -> DataFrame:
    """Explode each array into one row per `token`, plus one row flagged `once` per distinct token in the array.

    This lets `token_frequency_aggregates` compute both term and document frequency as plain sums. A distinct
    count would shuffle a row for every (document, token) pair.
    """
    token_arrays = df.select(*passthrough_cols, tokens.alias("tokens")).selectExpr(
        "*", "explode(array(false, true)) AS once"
    )
    return token_arrays.selectExpr(
        *passthrough_cols,
        "once",
        "explode(IF(once, array_distinct(tokens), tokens)) AS token",
    )


def token_frequency_aggregates(term_freq_col: str, doc_freq_col: str) -> list[Column]:
    """Return term and document frequency aggregates over `explode_tokens_with_distinct`, with the given aliases."""
    return [
        count_if(~col("once")).alias(term_freq_col),
        count_if("once").alias(doc_freq_col),
    ]


def word_counts(corpus: DataFrame, min_count: int = 5) -> DataFrame:
    """Compute each word's `occurrences`, `lines`, `word_rank`, cumulative `coverage` and whether it meets `min_count`."""
    words = explode_tokens_with_distinct(corpus, col("words")).withColumnRenamed(
        "token", "word"
    )
    counts = checkpoint(
        words.groupBy("word").agg(*token_frequency_aggregates("occurrences", "lines"))
    )
    total_occurrences = counts.agg(F.sum("occurrences")).first()[0] or 1
    increments = {"word_rank": lit(1), "covered": col("occurrences")}
    return running_totals(counts, increments, [desc("occurrences"), "word"]).select(
        *counts.columns,
        "word_rank",
        (col("occurrences") >= min_count).alias("in_model"),
        (col("covered") / total_occurrences).alias("coverage"),
    )


def token_index(articles: DataFrame) -> DataFrame:
    """Count the `paragraphs` and `articles` containing each token (`term`) in the parsed articles."""
    token_sets = transform(
        "paragraphs", lambda text: array_distinct(tokens_of(remove_non_ascii(text)))
    )
    tokens = explode_tokens_with_distinct(
        articles, flatten(token_sets)
    ).withColumnRenamed("token", "term")
    return tokens.groupBy("term").agg(
        *token_frequency_aggregates("paragraphs", "articles")
    )
