"""Dictionary-based part-of-speech tagging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from litlode.functions.text import is_capitalized
from litlode.operators.joins import materialize_lookup_table


def build_tag_dictionary(lexicon: DataFrame) -> DataFrame:
    """Build a lookup table of each word's most frequent tag. Ties go to the first tag in code point order."""
    # Bitwise NOT reverses the sort order of the counts and, unlike negation, cannot overflow.
    sort_key = struct(bitwise_not(coalesce("seen", lit(0))), "tag")
    return materialize_lookup_table(
        lexicon.groupBy("word").agg(min_by("tag", sort_key).alias("tag"))
    )


def _tag_by_shape(token: Column) -> Column:
    return (
        when(token.rlike(r"\A\p{Nd}+\z"), "CD")
        .when(~token.rlike(r"[\p{L}\p{Nd}]"), "SYM")
        .when(is_capitalized(token), "NNP")
        .otherwise("NN")
    )


def tag_tokens(tokens: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """Add a `tag` to each `token` by exact lookup, falling back to lowercase lookup and then a word-shape heuristic.

    `dictionary` comes from `build_tag_dictionary`, and `in_lexicon` indicates whether the tag was found in it.
    """
    fallback_tag = _tag_by_shape(col("token"))
    if dictionary is None:
        return tokens.withColumns({"tag": fallback_tag, "in_lexicon": lit(False)})
    exact_lookup = dictionary.toDF("exact_word", "exact_tag")
    lower_lookup = dictionary.toDF("lower_word", "lower_tag")
    lexicon_tag = coalesce("exact_tag", "lower_tag")
    return (
        tokens.join(exact_lookup, col("token") == col("exact_word"), "left")
        .join(lower_lookup, lower("token") == col("lower_word"), "left")
        .select(
            *tokens.columns,
            coalesce(lexicon_tag, fallback_tag).alias("tag"),
            lexicon_tag.isNotNull().alias("in_lexicon"),
        )
    )
