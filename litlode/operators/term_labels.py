"""Vocabulary matching on `tokens` sequences, to generate training labels and evaluate against gold annotations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    posexplode_outer,
    sort_array,
)

from litlode.operators.matching import (
    drop_nested_mentions,
    build_phrase_lookup,
    match_phrases_in_tokens,
    term_mentions,
    build_term_lookup,
)
from litlode.operators.vocabulary import KINDS
from litlode.session import estimate_partitions

MATCHING_MODES = ("token", "phrase")

# Scan the sorted spans and greedily keep each one that starts at or after the end of the last kept span.
_NON_OVERLAPPING_SPANS_SQL = """aggregate(spans, slice(spans, 1, 0), (taken, span) ->
    IF(span.start < try_element_at(taken, -1).stop, taken, array_append(taken, span)))"""
_BIO_LABELS_SQL = """flatten(transform(spans, (span, at) ->
        array_repeat('O', span.start - coalesce(get(spans, at - 1).stop, 0))
        || array('B-' || span.kind) || array_repeat('I-' || span.kind, span.stop - span.start - 1)))
    || array_repeat('O', size(tokens) - coalesce(try_element_at(spans, -1).stop, 0))"""


def _explode_tokens(sequences: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sequences.select(
        *keys, "tokens", posexplode_outer("tokens").alias("tok_idx", "token")
    )


def label_terms(
    sequences: DataFrame, keys: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Set a BIO `label` array on each materialized sequence: `B-kind` and `I-kind` on terms, and `O` elsewhere.

    Matching is case-insensitive. Overlaps resolve to the leftmost, then longest match, then alphabetically by kind.
    """
    span = expr(
        "struct(tok_idx AS start, -n_tokens AS shortness, kind, tok_idx + n_tokens AS stop)"
    )
    mentions = match_phrases_in_tokens(
        _explode_tokens(sequences, keys), build_phrase_lookup(vocabulary)
    )
    spans = mentions.groupBy(*keys).agg(sort_array(collect_list(span)).alias("spans"))
    non_overlapping = spans.withColumn("spans", expr(_NON_OVERLAPPING_SPANS_SQL))
    joined = sequences.repartition(estimate_partitions(sequences), *keys).join(
        non_overlapping, list(keys), "left"
    )
    return joined.withColumn(
        "label", expr(f"coalesce({_BIO_LABELS_SQL}, array_repeat('O', size(tokens)))")
    ).drop("spans")


def evaluate_matching_modes(
    sentences: DataFrame, gold_mentions: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Compute precision and recall of vocabulary matches against `gold_mentions`, per matching mode and kind.

    `sentences` holds materialized (sentence_id, tokens) rows. Mentions are (sentence_id, kind, start, length), with a
    one-based `start`. 'token' mode is the exact matching used by the mining pipeline; 'phrase' mode is
    case-insensitive and prefers multi-word terms over the terms nested in them.
    """
    tokens = _explode_tokens(sentences, ["sentence_id"])
    mention_key = ["sentence_id", "kind", "start", "length"]
    token_matches = term_mentions(tokens, build_term_lookup(vocabulary))
    phrase_matches = drop_nested_mentions(
        match_phrases_in_tokens(tokens, build_phrase_lookup(vocabulary)),
        ["sentence_id"],
    )
    all_mentions = (
        gold_mentions.selectExpr(*mention_key, "'given' AS source")
        .union(
            token_matches.selectExpr(
                "sentence_id", "kind", "tok_idx + 1", "1", "'token'"
            )
        )
        .union(
            phrase_matches.selectExpr(
                "sentence_id", "kind", "tok_idx + 1", "n_tokens", "'phrase'"
            )
        )
    )
    source_flags = [
        bool_or(col("source") == name).alias(name)
        for name in ("given", *MATCHING_MODES)
    ]
    flagged = all_mentions.groupBy(*mention_key).agg(*source_flags)
    all_kinds = gold_mentions.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(KINDS))).alias("kind")
    )
    padded = flagged.filter(col("kind").isin(*KINDS)).unionByName(
        all_kinds, allowMissingColumns=True
    )
    counts = (
        padded.unpivot(["kind", "given"], list(MATCHING_MODES), "mode", "found")
        .groupBy("mode", "kind")
        .agg(
            count_if("given").alias("given_mentions"),
            count_if("found").alias("found_mentions"),
            count_if(col("given") & col("found")).alias("correct_mentions"),
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(correct_mentions, found_mentions) AS precision",
        "try_divide(correct_mentions, given_mentions) AS recall",
    )
