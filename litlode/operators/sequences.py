"""Operators on token sequences (chains): one row per text, with tokens, features and labels as parallel arrays."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    exists,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from litlode.functions.columns import prevent_inlining
from litlode.functions.text import is_capitalized, tokens_of
from litlode.operators.ordering import number_rows


def with_token_features(chains: DataFrame) -> DataFrame:
    """Add `word_feature` (the lowercased token) and `case_feature` as arrays parallel to `tokens`."""

    def case_feature(token: Column) -> Column:
        return when(is_capitalized(token), "IsCapitalized=true").otherwise(
            "IsCapitalized=false"
        )

    word_features = transform("tokens", lambda token: concat(lit("W="), lower(token)))
    return chains.withColumns(
        {
            "word_feature": word_features,
            "case_feature": transform("tokens", case_feature),
        }
    )


def label_sequences(texts: DataFrame, label: str = "A") -> DataFrame:
    """Replace `text` with its `tokens`, across sentences and lines, all labelled `label`. Drop rows with no tokens."""
    chains = texts.select(
        "*", prevent_inlining(tokens_of("text")).alias("tokens")
    ).drop("text")
    return chains.where(size("tokens") > 0).withColumn(
        "label", array_repeat(lit(label), size("tokens"))
    )


def validate_annotations(sentences: DataFrame, label_column: str) -> DataFrame:
    """Deduplicate hand-labelled sentences, alias `label_column` as `label` and set `error` on invalid rows."""
    deduplicated = sentences.select(
        "sentence_id", "fold", "tokens", col(label_column).alias("label")
    ).distinct()
    error = (
        when(coalesce(array_size("tokens"), lit(0)) == 0, "no tokens")
        .when(
            ~array_size("label").eqNullSafe(array_size("tokens")),
            "not one label per token",
        )
        .when(
            exists(
                concat("tokens", "label"), lambda value: value.isNull() | (value == "")
            ),
            "empty element",
        )
    )
    return deduplicated.withColumn("error", error)


def explode_chain_tokens(
    chains: DataFrame, keys: Sequence[str], array_columns: Sequence[str]
) -> DataFrame:
    """Return one row per token, with its 0-based `pos` and the corresponding element of each of `array_columns`."""
    zipped = arrays_zip(col("tokens").alias("token"), *array_columns)
    return chains.select(*keys, posexplode(zipped).alias("pos", "step")).select(
        *keys, "pos", "step.*"
    )


def index_categories(
    occurrences: DataFrame,
    order_by: Sequence[str],
    declared: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return each distinct (domain, category) with its `occurrences` count and a dense `idx` within the domain.

    A domain's `declared` categories come first, even if unused. All others follow in order of first appearance.
    """
    declared_pdf = pd.DataFrame(
        [
            (domain, name, position)
            for domain, names in declared.items()
            for position, name in enumerate(names)
        ],
        columns=["domain", "category", "listed_at"],
    )
    declared_df = occurrences.sparkSession.createDataFrame(
        pa.table(declared_pdf), "domain string, category string, listed_at bigint"
    )
    combined = occurrences.select(
        "domain", "category", struct(*order_by).alias("place")
    ).unionByName(declared_df, allowMissingColumns=True)
    categories = combined.groupBy("category", "domain").agg(
        F.min("listed_at").alias("listed_at"),
        F.min("place").alias("first"),
        count("place").alias("occurrences"),
    )
    indexed = number_rows(
        categories,
        "idx",
        [asc_nulls_last("listed_at"), "first", "category"],
        by=["domain"],
    )
    return indexed.select("domain", "category", "idx", "occurrences")
