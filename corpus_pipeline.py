"""Turn raw documents into packed training sequences: filter by quality and toxicity, deduplicate, tokenize and pack.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory with the labelled documents used to
train the classifiers. Filter stages preserve all input columns. The first stage drops null and blank texts, the
third drops duplicate rows, and empty input produces empty output. No stage truncates long texts, and extra
input columns never collide with internal column names.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from litlode.llm import jobs
from litlode.llm.packing import pack_chunks
from litlode.llm.quality import score_quality
from litlode.llm.simhash import drop_near_duplicates
from litlode.llm.toxicity import score_toxicity
from litlode.storage.scratch import materialize, materialized

_SCORE_COLUMN = f"score_{uuid.uuid4().hex}"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and blank texts. Duplicate rows get the same result."""
    scored = score_quality(
        docs, jobs.train_quality_model(spark, sf_dir), score=_SCORE_COLUMN
    )
    return scored.filter(col(_SCORE_COLUMN) >= jobs.QUALITY_THRESHOLD).drop(
        _SCORE_COLUMN
    )


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and blank texts are kept, and duplicate rows get the same result."""
    scored = score_toxicity(
        docs, jobs.train_toxicity_model(spark, sf_dir), score=_SCORE_COLUMN
    )
    return scored.filter(col(_SCORE_COLUMN) < jobs.TOXICITY_THRESHOLD).drop(
        _SCORE_COLUMN
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Null and blank texts form one group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with token ids and sequence position. Null or blank text yields only the end token."""
    return pack_chunks(jobs.build_training_chunks(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_one_per_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each filter's output as Parquet.

    Each intermediate output is deleted once the next is written. The last is kept because the result may read it.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    *filters, (_, last_filter), (_, final_stage) = STAGES
    with contextlib.ExitStack() as stack:
        for _, stage in filters:
            with stack.pop_all():
                docs = stack.enter_context(materialized(stage(spark, docs, sf_dir)))
        docs = materialize(last_filter(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
