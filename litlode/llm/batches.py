"""Run NumPy and Arrow code over DataFrame rows in size-limited batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SLICE_BYTES = 2 << 20
_MAX_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 140
_SUM_CHUNK_VALUES = 256
_SUM_FAN_IN = 1024

Kernel = Callable[..., Sequence]


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def slice_batches(batches: Iterable, limit_bytes: int = _SLICE_BYTES) -> Iterator:
    """Split Arrow batches into slices of at most `limit_bytes`. An oversized row gets its own slice."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > limit_bytes:
            half = len(batch) // 2
            yield from slice_batches(
                [batch.slice(0, half), batch.slice(half)], limit_bytes
            )
        elif len(batch):
            yield batch


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    make_kernel: Callable[[], Kernel],
) -> DataFrame:
    """Add the columns in `schema` using an Arrow UDF, without a shuffle. Only `inputs` are sent to Python.

    Each task calls `make_kernel` once. The kernel takes one Arrow array per input and returns one array
    or list of the same length per output column.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in slice_batches(batches):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(kernel(*batch.flatten()), fields)
            ]
            yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF as nondeterministic so Spark does not inline it into a later filter and evaluate it twice.
    udf = arrow_udf(apply_kernel, output_schema).asNondeterministic()
    arguments = struct(*[value.alias(f"input_{i}") for i, value in enumerate(inputs)])
    temp_col = f"computed_{uuid.uuid4().hex}"
    return (
        df.withColumn(temp_col, udf(arguments))
        .drop(*output_schema.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def tree_sum(
    df: DataFrame,
    size: int,
    compute_terms: Callable[[Iterator[pa.RecordBatch]], Iterable],
) -> np.ndarray:
    """Return the element-wise sum of the `size`-element arrays that `compute_terms` yields from each task's batches.

    Partial sums are split into chunks and aggregated separately in two stages to limit the work per task.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (np.ravel(term) for term in compute_terms(slice_batches(batches))),
            np.zeros(size),
        )
        starts = [
            i
            for i in range(0, size, _SUM_CHUNK_VALUES)
            if total[i : i + _SUM_CHUNK_VALUES].any()
        ]
        if starts:
            yield pa.record_batch(
                {
                    "start": starts,
                    "chunk": [total[i : i + _SUM_CHUNK_VALUES] for i in starts],
                }
            )

    chunks = df.mapInArrow(sum_partition, "start bigint, chunk array<double>").select(
        "start",
        floor(spark_partition_id() / _SUM_FAN_IN).alias("tasks"),
        array_to_vector("chunk").alias("chunk"),
    )
    chunk_sum = Summarizer.sum(col("chunk")).alias("chunk")
    result = np.zeros(size)
    for start, chunk in (
        chunks.groupBy("start", "tasks")
        .agg(chunk_sum)
        .groupBy("start")
        .agg(chunk_sum)
        .collect()
    ):
        result[start : start + len(chunk)] = chunk.toArray()
    return result


class BoundedCache(dict):
    """Memoizes `compute` for string keys, clearing all entries when their estimated size exceeds the memory limit."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute, self._bytes = compute, 0

    def __missing__(self, key):
        if self._bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._bytes = 0
        self._bytes += _CACHE_ENTRY_BYTES + 3 * len(key)
        value = self[key] = self._compute(key)
        return value
