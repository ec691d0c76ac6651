"""Spelling variants of terms, found by an edit-distance join on deletion neighbourhoods (Mor and Fraenkel, 1982).

Two strings within k edits can be made equal by deleting at most k characters from each, and so can their prefixes.
Both sides therefore use the deletion variants of their prefixes as keys in an equi-join, which has no false negatives.
The edit distance is computed only for the resulting candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    flatten,
    left,
    length,
    lit,
    lower,
    transform,
)

from litlode.functions.text import remove_non_ascii, tokens_of
from litlode.operators.corpus import (
    explode_tokens_with_distinct,
    token_frequency_aggregates,
)
from litlode.operators.joins import materialize_lookup_table
from litlode.session import estimate_partitions_for_rows
from litlode.storage.scratch import checkpoint, materialize

# The prefix length bounds the number of join keys per string, however long the string is: 137 for two edits.
_PREFIX_LENGTH = 16
_KEY_BYTES_PER_WORD = 4096


def _explode_prefix_deletions(
    df: DataFrame, text_column: str, max_edits: int
) -> DataFrame:
    """Return one row per `key` formed by deleting up to the row's `edits` characters from the prefix of `text_column`."""
    keys = df.withColumn("key", left(text_column, lit(_PREFIX_LENGTH))).withColumn(
        "at", length("key") + 1
    )
    for edit_idx in range(max_edits):
        # Delete from right to left, so that each set of positions is generated once. Position 0 deletes nothing.
        keys = keys.withColumn(
            "at",
            expr(
                f"explode(sequence(0, IF(edits > {edit_idx}, greatest(at - 1, 0), 0)))"
            ),
        )
        keys = keys.withColumn("key", expr("left(key, at - 1) || substr(key, at + 1)"))
    return keys.drop("at")


def edit_distance_join(terms: DataFrame, spellings: DataFrame) -> DataFrame:
    """Join `terms` (term, edits) to materialized `spellings` within `edits`, returning distinct (term, spelling, distance).

    The Levenshtein distance counts insertions, deletions and substitutions of code points. Nulls never match.
    """
    terms = checkpoint(terms.select("term", "edits").dropna().distinct())
    max_edits = terms.agg(F.max("edits")).first()[0] or 0
    lengths = terms.selectExpr(
        "explode(sequence(length(term) - edits, length(term) + edits)) AS length",
        "edits",
    )
    edits_by_length = materialize_lookup_table(
        lengths.groupBy("length").agg(F.max("edits").alias("edits"))
    )

    num_partitions = estimate_partitions_for_rows(
        spellings.sparkSession, spellings.count(), _KEY_BYTES_PER_WORD
    )
    eligible = spellings.selectExpr("spelling", "length(spelling) AS length").join(
        edits_by_length, "length"
    )
    spelling_keys = _explode_prefix_deletions(
        eligible.repartition(num_partitions, "spelling"), "spelling", max_edits
    )
    candidates = spelling_keys.drop("edits").join(
        materialize_lookup_table(_explode_prefix_deletions(terms, "term", max_edits)),
        "key",
    )
    distances = candidates.selectExpr(
        "term", "spelling", "levenshtein(term, spelling, edits) AS distance"
    )
    return distances.filter("distance >= 0").distinct()


def spelling_counts(articles: DataFrame) -> DataFrame:
    """Count `occurrences` and `articles` for each lowercased token (`spelling`) in the parsed articles."""
    tokens = flatten(
        transform("paragraphs", lambda text: tokens_of(lower(remove_non_ascii(text))))
    )
    spellings = explode_tokens_with_distinct(articles, tokens).withColumnRenamed(
        "token", "spelling"
    )
    return spellings.groupBy("spelling").agg(
        *token_frequency_aggregates("occurrences", "articles")
    )


def find_spelling_variants(
    vocabulary: DataFrame,
    counts: DataFrame,
    one_edit_min_len: int = 5,
    two_edit_min_len: int = 9,
) -> DataFrame:
    """Return one row per kind, term and variant from `spelling_counts`; `is_term` flags variants in the vocabulary.

    Only single-token terms are matched. One edit is allowed from length `one_edit_min_len`, and two from `two_edit_min_len`.
    """
    terms = checkpoint(vocabulary.select("kind", "term").distinct())
    counts = materialize(counts)
    eligible = terms.filter(
        (tokens_of("term") == array("term")) & (length("term") >= one_edit_min_len)
    )
    pairs = edit_distance_join(
        eligible.withColumn(
            "edits", expr(f"IF(length(term) < {two_edit_min_len:d}, 1, 2)")
        ),
        counts,
    )
    known_terms = materialize_lookup_table(
        terms.selectExpr("term AS spelling", "true AS is_term").distinct()
    )
    variants = (
        pairs.filter("distance > 0")
        .join(materialize_lookup_table(terms), "term")
        .join(counts, "spelling")
    )
    flagged = variants.join(known_terms, "spelling", "left").fillna(False)
    return flagged.select(
        "kind", "term", "spelling", "distance", "occurrences", "articles", "is_term"
    )
