"""Row numbering and ranking that avoid sorting a large group in a single task.

Input larger than `spark.litlode.sortSliceRows` is range-partitioned and aggregated per partition. Each partition
is then offset by the totals of the preceding ones, so a group can span any number of tasks. `order_by` must be
unique within a group, and the `by` columns must not contain nulls.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from litlode.operators.joins import materialize_lookup_table
from litlode.session import SORT_SLICE_ROWS, get_parallelism
from litlode.storage.scratch import checkpoint

SortOrder = Sequence[Column | str]

_MAX_PARTITIONS_PER_CORE = 64


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame | None:
    """Range-partition and sort materialized rows, adding `slice` and a consecutive `row_id`; None if one partition suffices."""
    spark = df.sparkSession
    num_partitions = math.ceil(df.count() / SORT_SLICE_ROWS.of(spark))
    if num_partitions <= 1:
        return None
    num_partitions = min(
        max(num_partitions, get_parallelism(spark)),
        _MAX_PARTITIONS_PER_CORE * get_parallelism(spark),
    )
    partitioned = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    # Range boundaries are sampled, so checkpoint the result to give every consumer the same partitions.
    return checkpoint(
        partitioned.withColumns(
            {"slice": spark_partition_id(), "row_id": monotonically_increasing_id()}
        )
    )


def _preceding_partitions_total(column: str, by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(window), lit(0))


def number_rows(
    df: DataFrame,
    output_column: str,
    order_by: SortOrder,
    by: Sequence[str] = (),
    start: Column | int = 0,
) -> DataFrame:
    """Number the rows of each `by` group consecutively from `start`."""
    checkpointed = checkpoint(df)
    partitioned = _range_partition(checkpointed, [*by, *order_by])
    if partitioned is None:
        position = (
            row_number().over(Window.partitionBy(*by).orderBy(*order_by)).cast("bigint")
            - 1
        )
        return checkpointed.withColumn(output_column, position + start)
    stats = partitioned.groupBy(*by, "slice").agg(
        count("*").alias("length"), F.min("row_id").alias("first_id")
    )
    offsets = stats.select(
        *by,
        "slice",
        (_preceding_partitions_total("length", by) - col("first_id")).alias("shift"),
    )
    joined = partitioned.join(materialize_lookup_table(offsets), [*by, "slice"])
    return joined.withColumn(
        output_column, col("row_id") + col("shift") + start
    ).select(*dict.fromkeys([*df.columns, output_column]))


def running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order_by: SortOrder,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry in `totals`, holding its inclusive cumulative sum within each `by` group."""

    def with_cumulative_sums(input_df: DataFrame, *keys: str) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return input_df.withColumns({name: F.sum(name).over(window) for name in totals})

    checkpointed = checkpoint(df.withColumns(dict(totals)))
    partitioned = _range_partition(checkpointed, [*by, *order_by])
    if partitioned is None:
        return with_cumulative_sums(checkpointed, *by)
    subtotals = partitioned.groupBy(*by, "slice").agg(
        *[F.sum(name).alias(name) for name in totals]
    )
    offsets = subtotals.select(
        *by,
        "slice",
        *[
            _preceding_partitions_total(name, by).alias(f"{name}_carried")
            for name in totals
        ],
    )
    joined = with_cumulative_sums(partitioned, *by, "slice").join(
        materialize_lookup_table(offsets), [*by, "slice"]
    )
    return joined.withColumns(
        {name: col(name) + col(f"{name}_carried") for name in totals}
    ).select(*checkpointed.columns)


def top_k_per_group(
    df: DataFrame, k: int, order_by: SortOrder, by: Sequence[str]
) -> DataFrame:
    """Return the first `k` rows of each group with a 1-based `rank`. Tasks keep a local top `k` before the shuffle."""
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= k)
