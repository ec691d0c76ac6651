"""Join helpers that measure a table before broadcasting it and fall back to a shuffle join if it is too large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit, pmod, sequence
from pyspark.sql.types import ArrayType, NumericType, StructField

from litlode.session import BROADCAST_BYTES, estimate_partitions
from litlode.storage.scratch import checkpoint

_ROW_OVERHEAD_BYTES = 32
_NUM_SALT_BUCKETS = 32


def _field_bytes(field: StructField) -> str:
    name = f"`{field.name}`"
    data_type = field.dataType
    if isinstance(data_type, NumericType):
        return "8"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"8 * (1 + coalesce(array_size({name}), 0))"
    return f"8 + coalesce(octet_length(string({name})), 0)"


def row_bytes(df: DataFrame) -> Column:
    """Return an expression for the estimated in-memory size of each row, in bytes."""
    return expr(" + ".join([f"{_ROW_OVERHEAD_BYTES}L", *map(_field_bytes, df.schema)]))


def table_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a materialized DataFrame, in bytes. Triggers a Spark job."""
    return df.select(F.sum(row_bytes(df))).first()[0] or 0


def fits_in_bytes(df: DataFrame, limit_bytes: int) -> bool:
    return table_bytes(df) <= limit_bytes


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame fits within `spark.litlode.broadcastBytes`."""
    return fits_in_bytes(df, BROADCAST_BYTES.of(df.sparkSession))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized DataFrame fits, or else a sort-merge join, where Spark handles skew."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint the small side of a join and mark it for broadcast if it is within the size limit."""
    return broadcast_if_small(checkpoint(df))


def fan_out_join(
    left: DataFrame, right: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Perform a many-to-many inner join, distributing the output across tasks by the `spread_by` column of `left`.

    Spark's skew handling is based on input sizes, so it misses keys with few input rows but very
    many output rows. `right` should be materialized.
    """
    num_partitions = estimate_partitions(left)
    if fits_broadcast(right):
        return left.repartition(num_partitions, spread_by).join(
            broadcast(right), join_key
        )
    salted = left.withColumn("salt", pmod(F.hash(spread_by), lit(_NUM_SALT_BUCKETS)))
    replicated = right.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    return (
        salted.repartition(num_partitions, join_key, "salt")
        .join(replicated.hint("merge"), [join_key, "salt"])
        .drop("salt")
    )
