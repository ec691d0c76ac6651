"""Spark session defaults, and the size thresholds that operators use to choose an execution strategy."""

from __future__ import annotations

import contextlib
import os
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# These settings only tune performance and resource usage; they do not affect job results.
DEFAULTS = {
    "spark.buffer.pageSize": "4m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    _ARROW_BATCH_BYTES: str(4 << 20),
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


class ConfigurableLimit(NamedTuple):
    """A size limit that can be overridden in the session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = ConfigurableLimit("spark.litlode.broadcastBytes", 128 << 20)
SORT_SLICE_ROWS = ConfigurableLimit("spark.litlode.sortSliceRows", 250_000)
SEARCH_TILE_ROWS = ConfigurableLimit("spark.litlode.searchTileRows", 20_000)
MATRIX_TILE_ENTRIES = ConfigurableLimit("spark.litlode.matrixTileEntries", 1 << 20)
TASK_INPUT_BYTES = ConfigurableLimit("spark.litlode.taskInputBytes", 64 << 20)
REPLICA_WORDS = ConfigurableLimit("spark.litlode.replicaWords", 1_000_000)
PAIRWISE_WORDS = ConfigurableLimit("spark.litlode.pairwiseWords", 8_000_000)

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with `DEFAULTS`; `settings` and options given to spark-submit take precedence."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        # Launched by spark-submit, whose options are only visible after attaching to its JVM.
        SparkContext._ensure_initialized()
    conf = SparkConf().setAll(list((settings or {}).items()))
    for key, value in {"spark.app.name": "litlode", **DEFAULTS}.items():
        conf.setIfMissing(key, value)
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the byte size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default allows 10,000 whole documents per batch, and a worker retains the memory of its largest batch.
    The setting is read at query execution rather than construction, so it is left set on the session.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, DEFAULTS[_ARROW_BATCH_BYTES])


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot size because rows are small but expensive to process.

    Uses `spark.sql.shuffle.partitions` if explicitly set, with a minimum of one partition per core. Spark's
    default of 200 is ignored because it reflects neither the cluster nor the data.
    """
    return max(
        get_parallelism(spark), int(spark.conf.get(_SHUFFLE_PARTITIONS, None) or 0)
    )


def estimate_partitions(df: DataFrame) -> int:
    """Like `get_shuffle_partitions`, with at least one partition per `spark.litlode.taskInputBytes` of input files."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    input_bytes = sum(scan.relation().sizeInBytes() for scan in scans)
    return estimate_partitions_for_rows(df.sparkSession, input_bytes, 1)


def estimate_partitions_for_rows(
    spark: SparkSession, num_rows: int, bytes_per_row: int
) -> int:
    """Like `estimate_partitions`, but based on a known row count and the bytes produced per row."""
    return max(
        get_shuffle_partitions(spark),
        -(-num_rows * bytes_per_row // TASK_INPUT_BYTES.of(spark)),
    )


@contextlib.contextmanager
def state_sized_to_cluster(spark: SparkSession) -> Iterator[None]:
    """Default the state store partition count to `get_shuffle_partitions` for streams started in this block."""
    if spark.conf.get(_SHUFFLE_PARTITIONS, None):
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS, get_shuffle_partitions(spark))
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS)
