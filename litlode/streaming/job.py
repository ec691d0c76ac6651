"""Base class for streaming jobs with a Parquet file source, a checkpoint and output tables."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from litlode.session import state_sized_to_cluster
from litlode.sources.tables import SCHEMAS


class StreamJob(ABC):
    """Streams files from `source_dir` and stores its output tables and checkpoint under `work_dir`.

    A job recreated with the same directories resumes from the checkpoint. Results never depend on
    batch sizes or arrival order, so there are no watermarks and late data is never dropped.
    """

    layout: str

    def __init__(self, spark: SparkSession, source_dir: str, work_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.work_dir = work_dir

    @property
    def source_schema(self) -> str:
        return SCHEMAS[self.layout]

    def prepare(self) -> None:
        """Write any data needed before the first batch. The data is reused on restart."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the output tables. Must be idempotent.

        If `transform` is stateful, even an already committed batch must be evaluated to update the state store.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last committed batch."""

    def start(
        self, max_files_per_batch: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the streaming query; `trigger` is passed to `DataStreamWriter.trigger`."""
        self.prepare()
        reader = self.spark.readStream.schema(self.source_schema).option(
            "recursiveFileLookup", True
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        writer = self.transform(reader.parquet(self.source_dir)).writeStream.outputMode(
            "update"
        )
        writer = writer.foreachBatch(self.write_batch).option(
            "checkpointLocation", f"{self.work_dir}/progress"
        )
        with state_sized_to_cluster(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def run(
        self, follow: bool = False, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all available input and return the result; with `follow`, keep running until stopped."""
        trigger = {} if follow else {"availableNow": True}
        self.start(max_files_per_batch, **trigger).awaitTermination()
        return self.result()
