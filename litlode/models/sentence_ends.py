"""Unsupervised sentence boundary detection using likelihood ratios (after Kiss and Strunk, 2006).

A word is an abbreviation if it passes two tests: it rarely occurs without a trailing period, and the text after the
period rarely looks like the start of a sentence. The second test excludes words such as "respectively", which are
just often sentence-final. Each test compares two fixed rates, so more text adds confidence without shifting the
decision boundary.

A period after an abbreviation still ends a sentence if a frequent sentence starter (an "opener") follows.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    length,
    lit,
    ln,
    nullif,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    xxhash64,
)

from litlode.functions.columns import prevent_inlining
from litlode.functions.text import WHITE_SPACE, is_capitalized
from litlode.operators.joins import fits_in_bytes, materialize_lookup_table
from litlode.session import BROADCAST_BYTES
from litlode.storage.scratch import checkpoint, materialize

SENTENCE_MODEL_SCHEMA = "role string, word string, uses bigint, evidence double"

_WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.[\p{L}\p{N}]++)*+"

# Rates assumed by the tests: how often an abbreviation has a trailing period and how often it ends a sentence, and
# how often a capitalised word is sentence-initial if it is capitalised by position, or if it is a proper noun.
_ABBREVIATION_HAS_DOT = 0.99
_ABBREVIATION_IS_LAST = 0.2
_OPENER_IS_FIRST, _NAME_IS_FIRST = 0.95, 0.3
# An opener must start at least this fraction of the sentences.
_BASELINE_OPENER_RATE = 0.001
# Words inlined as literals in a query plan take about this many times the memory that they would in a broadcast.
_PLAN_SIZE_FACTOR = 256


def _first_word(text: Column | str) -> Column:
    return regexp_extract(text, _WORD_PATTERN, 0)


def _last_word(text: Column | str, reversed_suffix: str) -> Column:
    """Extract the word before the given suffix, or ''. Matching in reverse keeps match time independent of the rest."""
    return reverse(
        regexp_extract(reverse(text), rf"\A{reversed_suffix}({_WORD_PATTERN})", 1)
    )


def _log_likelihood_ratio(
    successes_col: str, trials_col: str, rate: float, baseline_rate: float
) -> Column:
    """Return the binomial log-likelihood ratio of `rate` against `baseline_rate`, in nats."""
    failures = col(trials_col) - col(successes_col)
    return col(successes_col) * ln(lit(rate / baseline_rate)) + failures * ln(
        lit((1 - rate) / (1 - baseline_rate))
    )


def _sum_uses_if(condition: str, alias: str) -> Column:
    return expr(f"coalesce(sum(uses) FILTER (WHERE {condition}), 0) AS {alias}")


def _count_word_contexts(paragraphs: DataFrame) -> DataFrame:
    """Count each whitespace-delimited token in each context. This is the only pass over the text.

    `opening` and `word` are a token's first and last words, usually the same. `cut_word` is the preceding word if it
    ends in a period. Tokens are aggregated before regex extraction, so each is parsed only once per context.
    """
    token_arrays = paragraphs.select(
        split(btrim("ascii_text", lit(WHITE_SPACE)), f"[{WHITE_SPACE}]+").alias("all")
    )
    tokens = token_arrays.selectExpr(
        "all", "posexplode_outer(all) AS (at, stretch)"
    ).selectExpr(
        "stretch",
        "coalesce(right(get(all, at - 1), 1) IN ('.', '!', '?'), true) AS is_first",
        "IF(endswith(get(all, at - 1), '.'), get(all, at - 1), NULL) AS before_cut",
    )
    return (
        tokens.groupBy(*tokens.columns)
        .agg(count("*").alias("uses"))
        .select(
            _first_word("stretch").alias("opening"),
            _last_word("stretch", r"[^\p{L}\p{N}]*+").alias("word"),
            (_last_word("stretch", r"[^\p{L}\p{N}]*\.") != "").alias("has_dot"),
            "is_first",
            _last_word("before_cut", r"\.").alias("cut_word"),
            "uses",
        )
    )


def _score_capitalized_words(context_counts: DataFrame) -> DataFrame:
    """Return each capitalised word's sentence-initial count (`first`) and `evidence` of positional capitalisation."""
    by_word = context_counts.filter(is_capitalized("opening")).groupBy("opening")
    word_counts = by_word.agg(
        _sum_uses_if("is_first", "first"), F.sum("uses").alias("uses")
    )
    return word_counts.withColumn(
        "evidence",
        _log_likelihood_ratio("first", "uses", _OPENER_IS_FIRST, _NAME_IS_FIRST),
    )


def _detect_abbreviations(context_counts: DataFrame, min_evidence: float) -> DataFrame:
    openers = materialize_lookup_table(
        _score_capitalized_words(context_counts)
        .filter("evidence > 0")
        .selectExpr("opening", "true AS opens")
    )
    after_period = context_counts.filter("cut_word IS NOT NULL").join(
        openers, "opening", "left"
    )
    boundary_counts = after_period.groupBy(col("cut_word").alias("word")).agg(
        F.sum("uses").alias("cuts"), _sum_uses_if("opens IS NULL", "continued")
    )
    period_counts = context_counts.groupBy("word").agg(
        F.sum("uses").alias("uses"), _sum_uses_if("has_dot", "dotted")
    )
    word_stats = materialize(period_counts.join(boundary_counts, "word", "full"))
    period_rate, continuation_rate = word_stats.selectExpr(
        "(coalesce(sum(dotted), 0) + 1) / (coalesce(sum(uses), 0) + 2)",
        "(coalesce(sum(continued), 0) + 1) / (coalesce(sum(cuts), 0) + 2)",
    ).first()

    period_llr = _log_likelihood_ratio(
        "dotted", "uses", _ABBREVIATION_HAS_DOT, period_rate
    )
    continuation_llr = _log_likelihood_ratio(
        "continued",
        "cuts",
        1 - _ABBREVIATION_IS_LAST * (1 - continuation_rate),
        continuation_rate,
    )
    # Abbreviations are short, so apply a penalty of one nat per letter of the average period-separated segment.
    length_penalty = length("word") / size(split("word", r"\."))
    candidates = word_stats.filter(
        (period_llr > 0) & (continuation_llr > 0) & col("word").rlike(r"\A[\p{L}.]+\z")
    )
    scored = candidates.select(
        "word",
        "uses",
        (period_llr + continuation_llr - length_penalty).alias("evidence"),
    )
    return scored.filter(col("evidence") >= min_evidence)


def fit_sentence_model(paragraphs: DataFrame, min_evidence: float = 5.0) -> DataFrame:
    """Fit on all `ascii_text` and return (role, word, uses, evidence) rows, where role is 'abbreviation' or 'opener'.

    Words keep their case and internal periods, as in `e.g`. `evidence` is a log-likelihood ratio in nats, at least
    `min_evidence`. Too little text gives an empty model, which accepts every candidate boundary.
    """
    context_counts = materialize(_count_word_contexts(paragraphs))
    abbreviations = checkpoint(_detect_abbreviations(context_counts, min_evidence))
    # Exclude positions after an abbreviation, since it is unknown whether a sentence starts there.
    unambiguous_counts = context_counts.join(
        materialize_lookup_table(abbreviations.selectExpr("word AS cut_word")),
        "cut_word",
        "anti",
    )
    capitalized_words = checkpoint(_score_capitalized_words(unambiguous_counts))
    is_frequent = col("first") >= _BASELINE_OPENER_RATE * (
        capitalized_words.agg(F.sum("first")).first()[0] or 0
    )
    openers = capitalized_words.filter(
        is_frequent & (col("evidence") >= min_evidence)
    ).drop("first")
    return abbreviations.selectExpr("'abbreviation' AS role", "*").union(
        openers.selectExpr("'opener'", "*")
    )


def _make_isin_predicate(words: Sequence[str]) -> Callable[[Column], Column]:
    return lambda word: word.isin(*words) if words else lit(False)


def split_learned_sentences(paragraphs: DataFrame, model: DataFrame) -> DataFrame:
    """Split like `split_sentences`, but only at boundaries that a materialised model accepts.

    Whitespace at rejected boundaries is preserved. A small model is inlined in the query plan, which avoids a
    shuffle. A large one is joined to attach to each paragraph the abbreviations that it contains. Openers are always
    inlined, since their minimum frequency limits them to 1,000.
    """
    trimmed = nullif(btrim("ascii_text", lit(WHITE_SPACE)), lit(""))
    segments = split(trimmed, f"(?=[{WHITE_SPACE}])(?<=[.!?])")
    segmented = paragraphs.select("*", prevent_inlining(segments).alias("pieces")).drop(
        "text", "ascii_text"
    )
    passthrough_columns = segmented.columns[:-1]

    abbreviations, openers = (
        model.filter(col("role") == role).select("word")
        for role in ("abbreviation", "opener")
    )
    is_opener = _make_isin_predicate([row.word for row in openers.collect()])
    if fits_in_bytes(
        abbreviations, BROADCAST_BYTES.of(model.sparkSession) // _PLAN_SIZE_FACTOR
    ):
        is_abbreviation = _make_isin_predicate(
            [row.word for row in abbreviations.collect()]
        )
    else:
        segmented = segmented.withColumn("text_key", xxhash64("pieces"))
        exploded = segmented.select("text_key", explode("pieces").alias("piece"))
        matched = exploded.join(
            abbreviations.hint("merge"), _last_word("piece", r"\.") == col("word")
        )
        paragraph_abbreviations = matched.groupBy("text_key").agg(
            collect_set("word").alias("abbreviations")
        )
        segmented = segmented.join(
            paragraph_abbreviations.hint("merge"), "text_key", "left"
        )
        is_abbreviation = functools.partial(array_contains, "abbreviations")

    def is_boundary(index: Column) -> Column:
        previous_word = _last_word(get("pieces", index - 1), r"\.")
        next_word = _first_word(get("pieces", index))
        return (
            (index == 0)
            | (index == size("pieces"))
            | ~is_abbreviation(previous_word).eqNullSafe(True)
            | is_opener(next_word)
        )

    boundaries = F.filter(sequence(lit(0), array_size("pieces")), is_boundary)
    sentence_spans = segmented.select(
        *passthrough_columns, "pieces", prevent_inlining(boundaries).alias("bounds")
    ).select(
        "*", expr("posexplode(slice(bounds, 2, size(bounds))) AS (sent_idx, stop)")
    )
    sentence_text = expr(
        "concat_ws('', slice(pieces, bounds[sent_idx] + 1, stop - bounds[sent_idx]))"
    )
    return sentence_spans.select(
        *passthrough_columns,
        "sent_idx",
        btrim(sentence_text, lit(WHITE_SPACE)).alias("sentence"),
    )
