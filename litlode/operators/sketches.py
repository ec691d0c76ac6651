"""Approximate counts with bounded error, for sets that are too large to shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    col,
    collect_set,
    count_if,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    when,
)

from litlode.functions.text import tokens_of
from litlode.operators.text import SENTENCE_KEY
from litlode.storage.scratch import checkpoint

# 2^13 registers give a standard error of about 1.2%, and small sets are counted almost exactly.
_SKETCH_BITS = 13

# Matches two whole tokens of four or more letters. Only the first is consumed, so overlapping pairs are all found.
_BIGRAM_PATTERN = (
    r"(?<![a-z0-9])(?<![a-z0-9]-)(?=([a-z]{4,} [a-z]{4,}+)(?!-?[a-z0-9]))[a-z]+ "
)


def term_reach(mentions: DataFrame) -> DataFrame:
    """Count `sentences` exactly and estimate their distinct articles and words, per kind and term and per kind (null term).

    Tasks shuffle one HyperLogLog sketch per term instead of every co-occurring (term, word) pair.
    """
    sentences = mentions.groupBy(*SENTENCE_KEY, "kind").agg(
        collect_set("term").alias("terms"), any_value("sentence").alias("sentence")
    )
    words = (
        sentences.select(
            "kind",
            "path",
            "terms",
            array_distinct(tokens_of(lower("sentence"))).alias("words"),
        )
        .select("*", posexplode("terms").alias("term_no", "term"))
        .select(
            "kind",
            "term",
            "term_no",
            "path",
            posexplode_outer("words").alias("word_no", "word"),
        )
    )
    is_first_word = col("word_no") == 0
    term_sketches = (
        words.withColumn("path", when(is_first_word, col("path")))
        .groupBy("term", "kind")
        .agg(
            count_if(is_first_word).alias("sentences"),
            count_if(is_first_word & (col("term_no") == 0)).alias("share_of_kind"),
            hll_sketch_agg("path", _SKETCH_BITS).alias("articles"),
            hll_sketch_agg("word", _SKETCH_BITS).alias("words"),
        )
    )
    return term_sketches.groupingSets([["kind", "term"], ["kind"]], "kind", "term").agg(
        when(grouping("term") == 0, F.sum("sentences"))
        .otherwise(F.sum("share_of_kind"))
        .alias("sentences"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_estimate")
            for name in ("articles", "words")
        ],
    )


def extract_bigrams(paragraphs: DataFrame) -> DataFrame:
    """Return one lowercase `phrase` for each pair of adjacent tokens of four or more letters in `ascii_text`."""
    single_spaced = regexp_replace(
        lower("ascii_text"), r" [ \t\r\n]+|[\t\r\n][ \t\r\n]*", " "
    )
    return paragraphs.select(
        explode(regexp_extract_all(single_spaced, lit(_BIGRAM_PATTERN), 1)).alias(
            "phrase"
        )
    )


def frequent_values(df: DataFrame, column: str, inverse_support: int) -> DataFrame:
    """Return the heavy hitters that make up at least 1 / `inverse_support` of the rows, with a `count_estimate`.

    Each task keeps a Misra-Gries summary of 2 * `inverse_support` counters, and the summaries are summed. An
    estimate never overcounts, and undercounts by less than half the threshold, so the result includes every
    frequent value and none whose frequency is below half the threshold.
    """
    num_counters = 2 * inverse_support

    def summarize_partition(batches):
        summary = pa.table(
            {"value": pa.array([], pa.string()), "n": pa.array([], pa.int64())}
        )
        row_count = 0

        def compact_summary(table: pa.Table) -> pa.Table:
            table = table.group_by("value", use_threads=False).aggregate([("n", "sum")])
            counts = table["n_sum"].to_numpy()
            decrement = (
                np.partition(counts, -num_counters - 1)[-num_counters - 1]
                if len(counts) > num_counters
                else 0
            )
            return pa.table({"value": table["value"], "n": counts - decrement}).filter(
                pa.array(counts > decrement)
            )

        for batch in batches:
            values, counts = pc.value_counts(batch[0].cast(pa.string())).flatten()
            summary = pa.concat_tables(
                [summary, pa.table({"value": values, "n": counts})]
            )
            row_count = row_count + len(batch)
            if len(summary) > 16 * num_counters:
                summary = compact_summary(summary)
        yield from compact_summary(summary).to_batches()
        yield pa.record_batch(
            {"value": pa.array([None], pa.string()), "n": [row_count]}
        )

    summaries = (
        df.select(column)
        .dropna()
        .mapInArrow(summarize_partition, "value string, n bigint")
    )
    totals = checkpoint(
        summaries.groupBy("value").agg(F.sum("n").alias("count_estimate"))
    )
    total_rows = (
        totals.filter("value IS NULL").agg(F.sum("count_estimate")).first()[0] or 0
    )
    return (
        totals.dropna()
        .filter(col("count_estimate") >= total_rows / num_counters)
        .withColumnRenamed("value", column)
    )
