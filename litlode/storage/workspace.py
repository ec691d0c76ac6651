"""A job's output folder, organized into stages that later runs can reuse.

A stage is written to `<name>/<attempt>-<fingerprint of its inputs>` and is committed by writing a
completion marker. Nothing is renamed, overwritten or deleted, so the layout is as safe on an object
store as on HDFS, and incomplete attempts are ignored.
"""

from __future__ import annotations

import hashlib
import logging
import posixpath
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from litlode.storage import filesystem
from litlode.storage.quarantine import (
    QuarantineSplit,
    read_quarantine_split,
    write_quarantine_split,
)
from litlode.storage.scratch import new_scratch_path

COMPLETION_MARKER = "_COMPLETE"
ATTEMPT_GLOB = "[0-9]*-*"

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    path: str
    reused: bool


class Workspace:
    """Manages the stages under `folder`, or under a new scratch path if none is given.

    With `refresh`, stages are rebuilt even if their input fingerprint is unchanged.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, refresh: bool = False
    ):
        self.spark = spark
        self.folder = filesystem.qualify(
            spark, folder or new_scratch_path(spark, "work")
        )
        self.refresh = refresh

    def latest(self, name: str) -> str | None:
        """Return the path of the stage's latest completed attempt, or None if there is none."""
        markers = filesystem.glob(
            self.spark, f"{self.folder}/{name}/{ATTEMPT_GLOB}/{COMPLETION_MARKER}"
        )
        return posixpath.dirname(markers[-1]) if markers else None

    def stage(
        self, name: str, write: Callable[[str], None], inputs: Sequence | None = None
    ) -> Stage:
        """Call `write(path)`, unless the stage's latest completed attempt had the same `inputs`.

        `inputs` holds the parameters, file versions and upstream stage paths that determine the
        stage's content. If omitted, the stage is always written.
        """
        fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()[:12]
        if inputs is not None and not self.refresh:
            latest_path = self.latest(name)
            if latest_path and latest_path.endswith(fingerprint):
                log.info("%s: reusing %s", name, latest_path)
                return Stage(latest_path, reused=True)
        attempts = filesystem.glob(self.spark, f"{self.folder}/{name}/{ATTEMPT_GLOB}")
        attempt_no = (
            int(posixpath.basename(attempts[-1]).split("-")[0]) + 1 if attempts else 1
        )
        path = f"{self.folder}/{name}/{attempt_no:06d}-{fingerprint}"
        write(path)
        filesystem.touch(self.spark, f"{path}/{COMPLETION_MARKER}")
        log.info("%s: wrote %s", name, path)
        return Stage(path, reused=False)

    def snapshot(
        self, name: str, build_df: Callable[[], DataFrame], inputs: Sequence
    ) -> Stage:
        """Write a stage containing one Parquet table. `build_df` is not called if the stage can be reused."""
        return self.stage(name, lambda path: build_df().write.parquet(path), inputs)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as a Parquet table and read it back."""
        return self.spark.read.schema(df.schema).parquet(
            self.stage(name, df.write.parquet).path
        )

    def sift(self, name: str, df: DataFrame) -> QuarantineSplit:
        """Write accepted and quarantined rows to separate partitions, report the latter and read both back."""
        stage = self.stage(name, lambda path: write_quarantine_split(df, path))
        split = read_quarantine_split(self.spark, stage.path, df.schema)
        report_quarantined(name, split.quarantined, stage.path)
        return split

    def report(self, name: str, metrics: DataFrame) -> None:
        """Save and log a job's summary metrics, which should have only a few rows."""
        for row in self.save(name, metrics).collect():
            log.info("%s: %s", name, row.asDict())

    def read(self, name: str) -> DataFrame:
        """Read the Parquet table from the stage's latest completed attempt."""
        latest_path = self.latest(name)
        if latest_path is None:
            raise FileNotFoundError(f"No complete stage '{name}' in {self.folder}")
        return self.spark.read.parquet(latest_path)


def get_input_version(spark: SparkSession, path: str) -> str:
    """Return the version of a stage input. Completed stages are immutable, so only their marker is hashed."""
    marker = f"{path}/{COMPLETION_MARKER}"
    is_stage = filesystem.is_folder(spark, path) and filesystem.exists(spark, marker)
    return filesystem.version(spark, marker if is_stage else path)


def report_quarantined(name: str, quarantined: DataFrame, path: str) -> None:
    """Log a warning with the count and location of any quarantined rows."""
    if count := quarantined.count():
        log.warning("%s: set %d aside in %s", name, count, path)
