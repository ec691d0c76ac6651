"""Sentence splitting and tokenization. These transformations do not shuffle, and pass other columns through."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode, posexplode_outer

from litlode.functions.text import remove_non_ascii, sentences_of, tokens_of

PARAGRAPH_KEY = ("path", "para_idx")
SENTENCE_KEY = (*PARAGRAPH_KEY, "sent_idx")
TOKEN_KEY = (*SENTENCE_KEY, "tok_idx")


def strip_non_ascii(paragraphs: DataFrame) -> DataFrame:
    """Add `ascii_text`, the ASCII-only version of `text` used for mining."""
    return paragraphs.withColumn("ascii_text", remove_non_ascii("text"))


def split_sentences(
    paragraphs: DataFrame, abbreviations: Sequence[str] = (), keep_empty: bool = False
) -> DataFrame:
    """Explode `ascii_text` into (sent_idx, sentence) rows. With `keep_empty`, blank text still produces a row."""
    explode = posexplode_outer if keep_empty else posexplode
    sentences = explode(sentences_of("ascii_text", abbreviations)).alias(
        "sent_idx", "sentence"
    )
    return paragraphs.select("*", sentences).drop("text", "ascii_text")


def tokenize(
    sentences: DataFrame, keep_empty: bool = False, decimals: bool = False
) -> DataFrame:
    """Explode `sentence` into (tok_idx, token) rows. With `keep_empty`, a null sentence still produces a row."""
    explode = posexplode_outer if keep_empty else posexplode
    return sentences.select(
        "*", explode(tokens_of("sentence", decimals)).alias("tok_idx", "token")
    )


def tokenize_in_context(sentences: DataFrame, decimals: bool = False) -> DataFrame:
    """Like `tokenize`, but include the sentence's full `tokens` array on each row."""
    # A non-outer explode of a column makes Spark infer a filter that would run the tokenizer two more times.
    with_tokens = sentences.withColumn("tokens", tokens_of("sentence", decimals))
    return with_tokens.select("*", posexplode_outer("tokens").alias("tok_idx", "token"))
