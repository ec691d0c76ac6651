"""Append-only Parquet tables written one batch at a time.

Each batch is a workspace stage named after its ID. Writes are atomic and idempotent, which gives
exactly-once output when a stream replays batches after a failure.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from litlode.operators.joins import broadcast_if_small
from litlode.operators.ordering import top_k_per_group
from litlode.storage import filesystem
from litlode.storage.workspace import ATTEMPT_GLOB, COMPLETION_MARKER, Workspace

# Batch ID of the initial load, which precedes a stream's batch 0.
INITIAL_BATCH = -1


class AppendTable:
    """A table to which each batch appends rows."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.schema = spark, schema
        self._stages = Workspace(spark, folder)

    def batches(self, before: int | None = None) -> dict[int, str]:
        """Return the paths of committed batches, keyed and ordered by batch ID."""
        markers = filesystem.glob(
            self.spark,
            f"{self._stages.folder}/batch-*/{ATTEMPT_GLOB}/{COMPLETION_MARKER}",
        )
        paths = {
            int(marker.split("/")[-3].removeprefix("batch-")) + INITIAL_BATCH: marker
            for marker in markers
        }
        return {
            batch_id: posixpath.dirname(path)
            for batch_id, path in paths.items()
            if before is None or batch_id < before
        }

    def write(self, batch_id: int, build_df: Callable[[], DataFrame]) -> None:
        """Write the result of `build_df()` as this batch, unless the batch is already committed."""
        self._stages.snapshot(
            f"batch-{batch_id - INITIAL_BATCH:010d}", build_df, inputs=[]
        )

    def read(self) -> DataFrame:
        return self.scan(list(self.batches().values()))

    def scan(self, paths: Sequence[str]) -> DataFrame:
        """Read a subset, possibly empty, of the paths returned by `batches`."""
        return self.spark.read.schema(self.schema).parquet(*paths)


class ChangeLog:
    """An `AppendTable` of the rows changed by each batch, as emitted by a stream in update mode.

    The latest row for each key is its current state. Keys must not be null.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ):
        self.table = AppendTable(spark, folder, f"{schema}, batch_id bigint")
        self.key = list(key)

    def next_batch_id(self) -> int:
        return max(self.table.batches(), default=INITIAL_BATCH) + 1

    def write(self, batch_id: int, build_df: Callable[[], DataFrame]) -> None:
        """Write the result of `build_df()`, which must have unique keys, unless the batch is already committed."""
        self.table.write(
            batch_id,
            lambda: build_df().withColumn("batch_id", lit(batch_id).cast("bigint")),
        )

    def history(self, before: int | None = None) -> DataFrame:
        """Return all rows, including superseded ones, optionally limited to batch IDs below `before`."""
        return self.table.scan(list(self.table.batches(before).values()))

    def current(
        self, keys: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to materialized `keys` and to batch IDs below `before`."""
        changes = self.history(before)
        if keys is not None:
            changes = changes.join(
                broadcast_if_small(keys.select(*self.key)), self.key, "semi"
            )
        return top_k_per_group(changes, 1, [desc("batch_id")], self.key).drop(
            "rank", "batch_id"
        )

    def written_by(self, batch_id: int) -> DataFrame:
        return self.table.scan([self.table.batches()[batch_id]]).drop("batch_id")
