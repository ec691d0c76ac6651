"""File and directory operations on the Hadoop file systems that Spark reads and writes."""

from __future__ import annotations

import contextlib
import hashlib
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, qualified paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def version(spark: SparkSession, path: str) -> str:
    """Hash the path, size and mtime of every file at or under `path`. Directory mtimes are unreliable and ignored."""
    fs, hadoop_path = _resolve(spark, path)
    digest, pending = 0, [hadoop_path]
    while pending:
        for status in fs.listStatus(pending.pop()):
            if status.isDirectory():
                pending.append(status.getPath())
            else:
                metadata = f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
                digest ^= int.from_bytes(hashlib.sha256(metadata.encode()).digest())
    return f"{digest:064x}"


def rename(spark: SparkSession, path: str, target: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    if not fs.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"Cannot rename {path} to {target}")


def concatenate(spark: SparkSession, part_files: Iterable[str], target: str) -> None:
    """Stream `part_files` into a temporary file, then rename it to `target` once it is complete."""
    temp_path = f"{target}.{uuid.uuid4().hex}.partial"
    fs, hadoop_path = _resolve(spark, temp_path)
    with contextlib.closing(fs.create(hadoop_path, False)) as output:
        for part_file in part_files:
            part_fs, part_path = _resolve(spark, part_file)
            with contextlib.closing(part_fs.open(part_path)) as source:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    source, output, 1 << 20
                )
    rename(spark, temp_path, target)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    path = qualify(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextlib.contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Like `make_temporary_folder`, but the folder is deleted when the `with` block exits."""
    path = make_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve(spark, path)
        fs.delete(hadoop_path, True)
