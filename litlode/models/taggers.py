"""Part-of-speech and entity taggers: linear-chain models with suffix, word shape and context features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    try_divide,
    zeroifnull,
    zip_with,
)

from litlode.functions.columns import prevent_inlining
from litlode.functions.text import tokens_of
from litlode.models.chain import (
    ChainSpec,
    IterativeScaling,
    Template,
    chain_best_labels,
    chain_spans,
    fit_chain_model,
    occurring_labels,
)
from litlode.models.quasi_newton import QuasiNewtonSettings
from litlode.operators.text import PARAGRAPH_KEY, SENTENCE_KEY
from litlode.operators.triples import evidence_sentences
from litlode.operators.vocabulary import KINDS

# Order matters: the first matching pattern determines a token's shape.
_SHAPE_PATTERNS = {
    "lower": r"^\p{Ll}+$",
    "digits": r"^\p{Nd}+$",
    "upper": r"^\p{Lu}{2}",
    "capitalized": r"^\p{Lu}",
    "mixed": r"^[\p{L}\p{N}]",
    "symbol": "",
}
_FORBIDDEN_TRANSITION_WEIGHT = -1e4


def _word_feature(tokens: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise("W", pc.utf8_lower(tokens), "=")


def _suffix_feature(length: int, tokens: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        f"S{length}", pc.utf8_slice_codeunits(pc.utf8_lower(tokens), -length), "="
    )


def _shape_feature(tokens: pa.Array) -> pa.Array:
    matches = pc.make_struct(
        *(
            pc.match_substring_regex(tokens, pattern)
            for pattern in _SHAPE_PATTERNS.values()
        )
    )
    return pc.case_when(matches, *(f"Shape={name}" for name in _SHAPE_PATTERNS))


# Suffix and shape features let the tagger generalize to out-of-vocabulary words.
TEMPLATES = (
    *(
        Template("tokens", offset, feature_fn)
        for feature_fn in (_word_feature, partial(_suffix_feature, 3))
        for offset in (-1, 0, 1)
    ),
    Template("tokens", 0, partial(_suffix_feature, 2)),
    Template("tokens", 0, _shape_feature),
)


class Tagger(NamedTuple):
    """A trained tagger. Only `weights` needs to be persisted; see `load_tagger`."""

    labels: tuple[str, ...]
    weights: DataFrame


def fit_tagger(
    sentences: DataFrame,
    optimizer: IterativeScaling | QuasiNewtonSettings = IterativeScaling(),
    keys: Sequence[str] = ("sentence_id",),
) -> Tagger:
    """Train a tagger on a materialized DataFrame with `keys`, `tokens` and a `label` array."""
    spec = ChainSpec(tuple(keys), occurring_labels(sentences), TEMPLATES)
    return Tagger(spec.labels, fit_chain_model(sentences, spec, optimizer))


def load_tagger(weights: DataFrame) -> Tagger:
    """Restore a tagger from its saved weights."""
    return Tagger(
        occurring_labels(weights.select(array("label").alias("label"))), weights
    )


def with_bio_constraints(tagger: Tagger) -> Tagger:
    """Return a tagger that only allows `I-kind` directly after `B-kind` or `I-kind`."""
    labels = tuple(sorted({"O", *tagger.labels}))
    sentence_start = Template("tokens", -1).prefix
    constraints = [
        {
            "factor": factor,
            "feature": feature,
            "label": label,
            "weight": _FORBIDDEN_TRANSITION_WEIGHT,
        }
        for label in labels
        if label.startswith("I-")
        for factor, feature in [
            ("emit", sentence_start),
            *(("trans", prev_label) for prev_label in labels),
        ]
        if feature not in (label, "B" + label[1:])
    ]
    if not constraints:
        return Tagger(labels, tagger.weights)
    constraint_weights = tagger.weights.sparkSession.createDataFrame(
        pa.Table.from_pylist(constraints)
    )
    weights = (
        tagger.weights.unionByName(constraint_weights)
        .groupBy("factor", "feature", "label")
        .agg(F.min("weight").alias("weight"))
    )
    return Tagger(labels, weights)


def apply_tagger(sentences: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a `predicted` label array for each row's non-empty `tokens`, filled with nulls if the tagger has no labels."""
    if not tagger.labels:
        return sentences.withColumn(
            "predicted", expr("array_repeat(string(NULL), size(tokens))")
        )
    spec = ChainSpec(tuple(sentences.columns), tagger.labels, TEMPLATES)
    predictions = chain_best_labels(sentences, tagger.weights, spec)
    return predictions.withColumnRenamed("best_label", "predicted").drop("best_score")


def tag_evidence(
    triples: DataFrame, tagger: Tagger, decimals: bool = False
) -> DataFrame:
    """Tag the evidence sentences selected by `find_triples(..., sentences=True)`.

    Returns three rows per triple, each with its sentence's `tokens` and `tags`. A sentence is tagged only once,
    even if it is selected for several kinds. `tags` is null if the tagger has no labels.
    """
    sentences = (
        evidence_sentences(triples)
        .withColumn("tokens", tokens_of("sentence", decimals))
        .drop("sentence")
    )
    by_kind = apply_tagger(sentences, tagger).unpivot(
        [*SENTENCE_KEY, "tokens", "predicted"], KINDS, "kind", "term"
    )
    tags_expr = "IF(predicted[0] IS NULL, NULL, predicted) AS tags"
    return by_kind.dropna(subset="term").selectExpr(
        *PARAGRAPH_KEY, "kind", "term", "sent_idx", "tokens", tags_expr
    )


def decode_bio_spans(df: DataFrame) -> DataFrame:
    """Decode `labels` into one (kind, start, length) row per `B-kind` and its trailing `I-kind`s; start is 1-based."""
    is_continuation = "labels[at] = 'I-' || substr(get(labels, at - 1), 3) AND left(get(labels, at - 1), 2) IN ('B-', 'I-')"
    run_starts = f"array_compact(transform(labels, (label, at) -> IF({is_continuation}, NULL, at))) || array(size(labels))"
    runs = df.select(
        "*", prevent_inlining(expr(run_starts)).alias("starts")
    ).selectExpr(
        *df.columns,
        "inline(arrays_zip(starts, slice(starts, 2, size(starts)))) AS (at, stop)",
    )
    return runs.filter("startswith(get(labels, at), 'B-')").selectExpr(
        *df.columns,
        "substr(get(labels, at), 3) AS kind",
        "at + 1 AS start",
        "stop - at AS length",
    )


def extract_mention_names(tagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one (kind, name) row per predicted mention, where name is its lowercased tokens joined by spaces."""
    mentions = decode_bio_spans(
        tagged.select(*keys, "tokens", col("predicted").alias("labels"))
    )
    return mentions.select(
        *keys,
        "kind",
        expr("lower(concat_ws(' ', slice(tokens, start, length))) AS name"),
    )


def predict_scored_mentions(
    sentences: DataFrame, tagger: Tagger, keys: Sequence[str]
) -> DataFrame:
    """Return (kind, start, length, name, probability) per mention in the best label sequence for each row's `tokens`.

    `tagger` must come from `with_bio_constraints`. The probability is for the exact span boundaries and kind.
    """
    spec = ChainSpec((*keys, "tokens"), tagger.labels, TEMPLATES)
    spans = chain_spans(sentences, tagger.weights, spec, outside="O").selectExpr(
        "*", "inline(spans)"
    )
    return spans.filter("startswith(label, 'B-')").selectExpr(
        *keys,
        "substr(label, 3) AS kind",
        "start_pos + 1 AS start",
        "n_tokens AS length",
        "lower(concat_ws(' ', slice(tokens, start_pos + 1, n_tokens))) AS name",
        "prob_span AS probability",
    )


def mention_calibration(
    sentences: DataFrame, tagger: Tagger, keys: Sequence[str] = ("sentence_id",)
) -> DataFrame:
    """Compute mention precision against the gold `label` arrays in ten equal-width probability bins."""
    gold_spans = decode_bio_spans(
        sentences.selectExpr(*keys, "label AS labels")
    ).withColumn("confirmed", lit(1))
    predictions = predict_scored_mentions(sentences, tagger, keys).join(
        gold_spans, [*keys, "kind", "start", "length"], "left"
    )
    return predictions.groupBy(expr("least(int(10 * probability), 9) AS tenth")).agg(
        count("*").alias("mentions"),
        avg("probability").alias("mean_probability"),
        avg(zeroifnull("confirmed")).alias("share_right"),
    )


def token_accuracy(tagged: DataFrame) -> DataFrame:
    """Return a single row with the token count and the accuracy of `predicted` against the gold labels."""
    num_correct = size(
        F.filter(
            zip_with("label", "predicted", lambda a, b: a == b),
            lambda is_correct: is_correct,
        )
    )
    num_tokens = F.sum(size("tokens"))
    return tagged.agg(
        num_tokens.alias("tokens"),
        try_divide(F.sum(num_correct), num_tokens).alias("accuracy"),
    )


def evaluate_mentions(
    tagged: DataFrame, keys: Sequence[str] = ("sentence_id",)
) -> DataFrame:
    """Compute exact-match mention precision, recall and F1 per kind, plus a micro-average row with a null kind."""
    sources = ["given", "predicted"]
    labels_by_source = tagged.withColumnRenamed("label", "given").unpivot(
        list(keys), sources, "source", "labels"
    )
    return (
        decode_bio_spans(labels_by_source)
        .groupBy(*keys, "kind", "start", "length")
        .agg(*[bool_or(col("source") == source).alias(source) for source in sources])
        .withColumn("correct", col("given") & col("predicted"))
        .rollup("kind")
        .agg(*[count_if(name).alias(name) for name in (*sources, "correct")])
        .selectExpr(
            "*",
            "try_divide(correct, predicted) AS precision",
            "try_divide(correct, given) AS recall",
            "try_divide(2 * correct, given + predicted) AS f1",
        )
    )
