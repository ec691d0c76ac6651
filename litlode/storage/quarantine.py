"""Quarantine invalid rows. Readers and validators never raise on a bad row; they set its `error` column."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType


class QuarantineSplit(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def split_failures(df: DataFrame) -> QuarantineSplit:
    """Split `df` into accepted rows (null `error`) and quarantined rows (non-null `error`)."""
    return QuarantineSplit(
        df.filter("error IS NULL").drop("error"), df.filter("error IS NOT NULL")
    )


def write_quarantine_split(df: DataFrame, path: str) -> None:
    """Write `df` to the `status=accepted` and `status=quarantined` partitions under `path` in a single pass."""
    status = when(col("error").isNull(), "accepted").otherwise("quarantined")
    df.withColumn("status", status).write.partitionBy("status").parquet(path)


def read_quarantine_split(
    spark: SparkSession, path: str, schema: StructType | str
) -> QuarantineSplit:
    """Read the output of `write_quarantine_split`. Either partition may be empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = spark.read.schema(
        StructType(list(struct_type)).add("status", "string")
    ).parquet(path)
    return QuarantineSplit(
        df.filter("status = 'accepted'").drop("status", "error"),
        df.filter("status = 'quarantined'").drop("status"),
    )
