"""Plain-text corpora with one paragraph per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, split


def write_corpus(corpus: DataFrame, path: str) -> None:
    """Write each row's `words` as one line, joined by single spaces."""
    corpus.select(concat_ws(" ", "words")).write.text(path)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as (line, words), splitting each line on single spaces and keeping empty tokens."""
    return spark.read.text(path).select(
        col("value").alias("line"), split("value", " ").alias("words")
    )
