"""Analyze the context of term mentions: concordances, abbreviations, relation verbs and phrase merging."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lower,
    regexp_extract,
    sort_array,
    struct,
    transform,
)

from litlode.functions.text import tokens_of
from litlode.operators.joins import fits_broadcast
from litlode.operators.matching import phrase_mentions, term_mentions
from litlode.operators.ordering import number_rows
from litlode.operators.tagging import tag_tokens
from litlode.operators.text import (
    PARAGRAPH_KEY,
    SENTENCE_KEY,
    TOKEN_KEY,
    tokenize,
    tokenize_in_context,
)
from litlode.session import limit_arrow_batch_size
from litlode.storage.scratch import checkpoint, materialize

PAIR_KEY = ("left_kind", "left_term", "right_kind", "right_term")


def concordance(sentences: DataFrame, terms: DataFrame, width: int = 5) -> DataFrame:
    """Return each mention with up to `width` context tokens on each side, numbered from 1 per kind and term."""
    mentions = term_mentions(tokenize_in_context(sentences), terms).selectExpr(
        "kind",
        "term",
        *TOKEN_KEY,
        f"concat_ws(' ', slice(tokens, greatest(tok_idx - {width}, 0) + 1, least(tok_idx, {width}))) AS left_context",
        f"concat_ws(' ', slice(tokens, tok_idx + 2, {width})) AS right_context",
    )
    numbered = number_rows(
        mentions, "mention_no", TOKEN_KEY, by=["term", "kind"], start=1
    )
    return numbered.select("kind", "term", "mention_no", *mentions.columns[2:])


def abbreviations(sentences: DataFrame, phrases: DataFrame) -> DataFrame:
    """Abbreviations that follow a term in brackets, as in `heart failure (HF)`, and how many `meanings` each has.

    Of the terms that end at the bracket, only the longest introduce it.
    """
    candidates = sentences.filter(col("sentence").rlike(r"\(\s*[A-Z]{2,}\s*\)"))
    following_text = expr("concat_ws(' ', slice(tokens, tok_idx + n_tokens + 1, 3))")
    matches = (
        phrase_mentions(candidates, phrases)
        .withColumn(
            "abbreviation", regexp_extract(following_text, r"\A\( ([A-Z]{2,}) \)\z", 1)
        )
        .filter("abbreviation != ''")
    )
    max_length = F.max("n_tokens").over(
        Window.partitionBy(*SENTENCE_KEY, col("tok_idx") + col("n_tokens"))
    )
    definitions = checkpoint(
        matches.withColumn("longest", max_length)
        .filter("n_tokens = longest")
        .groupBy("kind", "term", "abbreviation")
        .agg(count("*").alias("definitions"), count_distinct("path").alias("articles"))
    )
    meaning_counts = definitions.groupBy("abbreviation").agg(
        count_distinct("term").alias("meanings")
    )
    return definitions.join(meaning_counts, "abbreviation").select(
        *definitions.columns, "meanings"
    )


def adjacent_mentions(sentences: DataFrame, terms: DataFrame) -> DataFrame:
    """Pair consecutive mentions in a sentence, with the tokens `between` them, for each combination of differing kinds.

    `terms` must have one row per term, with its `kinds`. `tok_idx` is the position of the left mention.
    """
    per_sentence = (
        term_mentions(tokenize(sentences), terms)
        .groupBy(*SENTENCE_KEY)
        .agg(
            sort_array(collect_list(struct("tok_idx", "term", "kinds"))).alias(
                "mentions"
            ),
            any_value("sentence").alias("sentence"),
        )
        .filter("size(mentions) > 1")
    )
    pairs = (
        per_sentence.withColumn("tokens", tokens_of("sentence"))
        .selectExpr(
            "*", "posexplode(slice(mentions, 2, size(mentions))) AS (at, second)"
        )
        .withColumn("first", expr("mentions[at]"))
        .selectExpr(
            *SENTENCE_KEY,
            "first.tok_idx",
            "explode(first.kinds) AS left_kind",
            "first.term AS left_term",
            "explode(second.kinds) AS right_kind",
            "second.term AS right_term",
            "slice(tokens, first.tok_idx + 2, second.tok_idx - first.tok_idx - 1) AS between",
        )
    )
    return pairs.filter("left_kind != right_kind")


def count_relation_verbs(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the `sentences` and `articles` in which each verb occurs between two adjacent mentions."""
    tagged = tag_tokens(
        pairs.select(*SENTENCE_KEY, *PAIR_KEY, explode("between").alias("token")),
        dictionary,
    )
    relation_key = ["left_kind", "left_term", "verb", "right_kind", "right_term"]
    verbs = tagged.filter(col("tag").startswith("VB")).withColumn(
        "verb", lower("token")
    )
    deduplicated = verbs.select(*SENTENCE_KEY, *relation_key).distinct()
    return deduplicated.groupBy(*relation_key).agg(
        count("*").alias("sentences"), count_distinct("path").alias("articles")
    )


def _lower_tokens(texts: Column) -> Column:
    return transform(texts["sentence"], lambda text: tokens_of(lower(text)))


def _longest_match_lengths(
    tokens: pa.Array, sentence_ends: np.ndarray, prefixes: pa.Table
) -> np.ndarray:
    """Return the length of the longest term starting at each token within its sentence, or 1 if none matches."""
    full_terms, proper_prefixes = (
        prefixes["text"].filter(pc.equal(prefixes["is_whole"], value))
        for value in (True, False)
    )
    match_lengths = np.ones(len(tokens), int)
    starts = np.arange(len(tokens))
    ngrams = tokens
    length = 1
    while len(starts):
        can_extend = np.asarray(pc.is_in(ngrams, proper_prefixes)) & (
            starts + length < sentence_ends[starts]
        )
        starts = starts[can_extend]
        ngrams = pc.binary_join_element_wise(
            ngrams.filter(can_extend), tokens.take(starts + length), " "
        )
        length += 1
        match_lengths[starts[np.asarray(pc.is_in(ngrams, full_terms))]] = length
    return match_lengths


def _merge_paragraph_phrases(
    paragraphs: pa.ListArray, prefixes: pa.Table
) -> pa.ListArray:
    """Flatten each paragraph's tokenized sentences into one list, merging multi-token terms into single tokens."""

    def get_offsets(lists: pa.ListArray) -> np.ndarray:
        return np.append(
            0, np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())
        )

    sentences = paragraphs.flatten()
    tokens = sentences.flatten().cast(pa.string())
    sentence_offsets = get_offsets(sentences)
    match_lengths = _longest_match_lengths(
        tokens, np.repeat(sentence_offsets[1:], np.diff(sentence_offsets)), prefixes
    )
    is_boundary = np.ones(len(tokens) + 1, bool)
    for start in np.flatnonzero(match_lengths > 1).tolist():
        if is_boundary[start]:
            is_boundary[start + 1 : start + match_lengths[start]] = False
    merged_offsets = np.flatnonzero(is_boundary)
    merged_tokens = pc.binary_join(
        pa.ListArray.from_arrays(merged_offsets, tokens), " "
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(merged_offsets, sentence_offsets[get_offsets(paragraphs)]),
        merged_tokens,
    )


def merge_phrase_tokens(sentences: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each paragraph's lowercased `words`, with every multi-token term merged into a single word.

    Uses leftmost-longest matching. If the terms are small enough to broadcast, the text is read and tokenized once.
    Otherwise it is materialized and joined with the terms.
    """
    spark = sentences.sparkSession
    multi_token_phrases = phrases.filter("n_tokens > 1")
    prefixes = multi_token_phrases.selectExpr(
        "*", "explode(sequence(1, n_tokens)) AS length"
    ).selectExpr(
        "concat_ws(' ', slice(phrase, 1, length)) AS text",
        "length = n_tokens AS is_whole",
    )
    if not fits_broadcast(prefixes):
        return _merge_phrase_tokens_by_join(materialize(sentences), multi_token_phrases)
    broadcast_prefixes = spark.sparkContext.broadcast(
        prefixes.toArrow().combine_chunks()
    )

    def merge_phrases(batches):
        return (
            pa.record_batch(
                {
                    "words": _merge_paragraph_phrases(
                        batch["sentences"], broadcast_prefixes.value
                    )
                }
            )
            for batch in batches
        )

    limit_arrow_batch_size(spark)
    sorted_sentences = sort_array(collect_list(struct("sent_idx", "sentence")))
    paragraphs = sentences.groupBy(*PARAGRAPH_KEY).agg(
        _lower_tokens(sorted_sentences).alias("sentences")
    )
    return paragraphs.select("sentences").mapInArrow(
        merge_phrases, "words array<string>"
    )


def _merge_phrase_tokens_by_join(sentences: DataFrame, phrases: DataFrame) -> DataFrame:
    spans = phrase_mentions(sentences, phrases).select(
        *SENTENCE_KEY,
        expr("struct(sent_idx, tok_idx AS start, -n_tokens AS shortness) AS span"),
    )
    paragraphs = (
        sentences.unionByName(spans, allowMissingColumns=True)
        .groupBy(*PARAGRAPH_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(sent_idx, sentence)) FILTER (WHERE span IS NULL)) AS texts"
            ),
            expr("sort_array(collect_set(span)) AS spans"),
        )
        .withColumn("sentences", _lower_tokens(col("texts")))
    )
    # Fold over each sentence's sorted spans, skipping any that start before `next`, the first unconsumed token.
    merge_expr = """flatten(transform(sentences, (tokens, sent_idx) -> aggregate(
        filter(spans, span -> span.sent_idx = sent_idx),
        named_struct('units', slice(tokens, 1, 0), 'next', 0),
        (done, span) -> IF(span.start < done.next, done, named_struct(
            'units', done.units || slice(tokens, done.next + 1, span.start - done.next)
                || array(concat_ws(' ', slice(tokens, span.start + 1, -span.shortness))),
            'next', span.start - span.shortness
        )),
        done -> done.units || slice(tokens, done.next + 1, size(tokens))
    )))"""
    return paragraphs.select(expr(merge_expr).alias("words"))
