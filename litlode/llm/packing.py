"""Pack document chunks into training sequences to reduce padding.

Chunks of equal length are interchangeable, so a single plan for the whole corpus is computed from the length
histogram; see `packing_plan`. Spark ranks the chunks within each length, and the rank determines the placement.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from litlode.llm.packing_plan import Placement, plan_packing
from litlode.operators.joins import broadcast_if_small
from litlode.storage.scratch import materialize

CAPACITY = 2048
_MIN_SALT_BUCKETS = 256
_ROWS_PER_SALT_BUCKET = 8192


def _rank_within_length(
    chunks: DataFrame, keys: Sequence[str], max_rows_per_length: int
) -> DataFrame:
    """Return (row, length, rank) with a zero-based rank per length, salting to avoid skew from common lengths."""
    num_buckets = max(
        _MIN_SALT_BUCKETS, math.ceil(max_rows_per_length / _ROWS_PER_SALT_BUCKET)
    )
    salted_df = chunks.select(
        struct("*").alias("row"),
        "length",
        pmod(xxhash64(*keys), lit(num_buckets)).alias("lane"),
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    offsets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", bucket_offset.alias("shift"))
    )
    bucket_rank = row_number().over(
        Window.partitionBy("length", "lane").orderBy(*[col("row")[key] for key in keys])
    )
    ranked_df = salted_df.withColumn("place", bucket_rank).join(
        offsets_df.hint("merge"), ["length", "lane"]
    )
    return ranked_df.selectExpr("row", "length", "shift + place - 1 AS rank")


def pack_chunks(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    num_groups: int = 256,
    small_fraction: float = 1 / 4,
    keys: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each chunk a `sequence_id` (consecutive from 0) and an `offset` within that sequence.

    `length` must be between 1 and `capacity`; other values and nulls raise ValueError. Lengths above
    `small_fraction * capacity` are rounded up into at most `num_groups` groups. Chunks of equal length are
    distinguished by `keys`, so the result does not depend on partitioning. Duplicate rows are placed separately.
    """
    materialized_df = materialize(chunks.drop("sequence_id", "offset"))
    counts = dict(
        materialized_df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    placements = np.array(
        plan_packing(counts, capacity, num_groups, small_fraction), np.int64
    )
    columns = list(placements.reshape(-1, len(Placement._fields)).T)
    plan_df = chunks.sparkSession.createDataFrame(
        pa.table(columns, ["planned_length", *Placement._fields[1:]])
    )
    in_range = expr(
        "length = planned_length AND rank >= first_rank AND rank < first_rank + pieces"
    )
    joined_df = _rank_within_length(
        materialized_df, keys, max(counts.values(), default=0)
    ).join(broadcast_if_small(plan_df), in_range)
    return joined_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one unpadded row (sequence_id, ids, pieces) per sequence.

    `pieces` holds the chunk boundaries for attention masks. If any chunk has null `ids`, the sequence's `ids`
    is null. Other columns are ignored, and empty input produces no rows.
    """
    chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return packed_df.groupBy("sequence_id").agg(
        aggregate(chunks, lit(b""), lambda acc, chunk: concat(acc, chunk.ids)).alias(
            "ids"
        ),
        transform(chunks, lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )
