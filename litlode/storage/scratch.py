"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import contextlib
import re
import tempfile
import uuid
import warnings
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from litlode.storage import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a one-machine session may do without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    is_local = re.fullmatch(r"local(\[.*])?", sc.master)
    if not is_local and (configured_dir or "").startswith("file:"):
        warnings.warn(
            f"{SHARED_FOLDER_SETTING} is a local path; it must be mounted on every executor",
            stacklevel=1,
        )
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local:
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            configured_dir or "file:" + tempfile.mkdtemp(prefix="litlode-")
        )
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for use when the caller gives no output path."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and truncate their lineage. Use for lookup tables and iteration state."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _materialize_to_folder(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(f"{folder}/table")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/table")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a temporary Parquet table. Use for large results that several steps read subsets of."""
    return _materialize_to_folder(
        filesystem.make_temporary_folder(
            rows.sparkSession, get_shared_folder(rows.sparkSession)
        ),
        rows,
    )


@contextlib.contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but the table is deleted when the `with` block exits. Use for state in long loops."""
    with filesystem.temporary_folder(
        rows.sparkSession, get_shared_folder(rows.sparkSession)
    ) as folder:
        yield _materialize_to_folder(folder, rows)
