"""Fold assignment and sampling of labelled documents for classifier training."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from litlode.llm.batches import sanitize_text
from litlode.operators.joins import materialize_lookup_table


class TrainingExamples(NamedTuple):
    """Training rows (doc_id, text, label), and the document counts for labels 0 and 1 before sampling."""

    rows: DataFrame
    totals: tuple[int, int]

    @property
    def base_rate(self) -> float:
        """The Laplace-smoothed fraction of positive labels, or 0.5 if there are no labels."""
        return (self.totals[1] + 1) / (sum(self.totals) + 2)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` is in `fold`, based on the CRC-32 of its decimal string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    per_class: int,
    text_col: str = "text",
) -> TrainingExamples:
    """Sample up to `per_class` documents for each label, using a hash of their ids.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are excluded. The ids are sampled
    first to avoid shuffling text outside the sample.
    """
    keyed_labels = labels.filter(col("doc_id").isNotNull()).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    label_ranges = (
        keyed_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label"), F.max("label"))
    )
    valid_labels = (
        label_ranges.toDF("doc_id", "label", "highest")
        .filter("label = highest")
        .drop("highest")
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5

    def sample_class(label: int) -> DataFrame:
        # Prefilter so the rows collected in a single task stay on the order of `per_class`, regardless of input size.
        candidates = valid_labels.filter(
            (col("label") == label)
            & (sample_key * class_counts.get(label, 0) <= 2 * per_class + 100)
        )
        return candidates.orderBy(sample_key, "doc_id").limit(per_class)

    sampled_labels = materialize_lookup_table(sample_class(0).union(sample_class(1)))
    examples = docs.select("doc_id", sanitize_text(text_col).alias("text")).join(
        sampled_labels, "doc_id"
    )
    return TrainingExamples(examples, (class_counts.get(0, 0), class_counts.get(1, 0)))
