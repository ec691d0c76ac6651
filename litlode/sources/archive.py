"""Article archives, stored as a directory tree or as a Parquet table with one row per file.

Directory trees are listed and read on the executors. Spark's `binaryFile` source would hold the full listing
in one process, open files excluded by sampling, and skip empty files and names starting with `_`.
"""

from __future__ import annotations

import contextlib
import functools
import itertools
import math
import os
import posixpath
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from litlode.functions.paths import get_parent_dir, is_article
from litlode.operators.joins import materialize_lookup_table
from litlode.session import get_parallelism
from litlode.sources.tables import scan
from litlode.storage import filesystem
from litlode.storage.scratch import checkpoint

MANIFEST_SCHEMA = "path string, folder string, size_bytes bigint"

# Maximum directory listings per input folder. Remaining subfolders are repartitioned for the next iteration.
_LISTINGS_PER_FOLDER = 16
_TASK_BYTES = 128 << 20
# Keep batches small: each is held as Python objects, Arrow arrays and output, and workers retain their peak memory.
_BATCH_ENTRIES = 5_000
_BATCH_BYTES = 1 << 20
_FILES_READ_AHEAD = 64
_FILE_OPEN_COST_BYTES = 32 << 10


def open_filesystem(root: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and the path within it."""
    scheme, _, location = root.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), location
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _list_children(
    fs: pyarrow.fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield the name, size and change time of each file, and the name of each subfolder.

    Local and mounted folders are listed lazily. Their change times include ctime, which copy tools cannot backdate.
    """
    if isinstance(fs, pyarrow.fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            for entry in entries:
                if entry.is_file():
                    status = entry.stat()
                    yield entry.name, status.st_size, max(
                        status.st_mtime_ns, status.st_ctime_ns
                    ) // 1000
                elif entry.is_dir(follow_symlinks=False):
                    yield entry.name, None, None
    else:
        for info in fs.get_file_info(pyarrow.fs.FileSelector(folder)):
            yield info.base_name, info.size, info.mtime_ns and info.mtime_ns // 1000


def _walk(fs: pyarrow.fs.FileSystem, base: str, top: str) -> Iterator[dict]:
    """Walk `top` breadth-first up to the listing limit. Yield the files, then the unvisited folders without a size."""
    pending = deque([top])
    for _ in range(_LISTINGS_PER_FOLDER):
        if not pending:
            break
        folder = pending.popleft()
        for name, size, changed_micros in _list_children(
            fs, posixpath.join(base, folder)
        ):
            if size is None:
                pending.append(posixpath.join(folder, name))
            else:
                yield {
                    "path": posixpath.join(folder, name),
                    "size_bytes": size,
                    "changed_micros": changed_micros,
                }
    yield from ({"path": folder} for folder in pending)


def _list_folders(root: str, batches):
    fs, base = open_filesystem(root)
    entries = (
        entry
        for batch in batches
        for top in batch["path"].to_pylist()
        for entry in _walk(fs, base, top)
    )
    schema = pa.schema(
        {"path": pa.string(), "size_bytes": pa.int64(), "changed_micros": pa.int64()}
    )
    while chunk := list(itertools.islice(entries, _BATCH_ENTRIES)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under `root` as (path, size_bytes), with paths relative to the root."""
    return list_files_with_times(spark, root).drop("changed_micros")


def list_files_with_times(spark: SparkSession, root: str) -> DataFrame:
    """Like `list_files`, plus `changed_micros`: the last change time in epoch microseconds, or null if unknown."""
    lister = functools.partial(_list_folders, filesystem.qualify(spark, root))
    folders = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    file_dfs = []
    while True:
        entries = checkpoint(
            folders.mapInArrow(
                lister, "path string, size_bytes bigint, changed_micros bigint"
            )
        )
        file_dfs.append(entries.filter("size_bytes IS NOT NULL"))
        pending_folders = entries.filter("size_bytes IS NULL").select("path")
        if pending_folders.isEmpty():
            return functools.reduce(DataFrame.union, file_dfs)
        folders = pending_folders.repartition(get_parallelism(spark), "path")


def _read_local_files(paths: list[str]) -> Iterator[bytes | None]:
    """Read local files, prefetching them in groups so that the task does not block on disk I/O for every file."""
    for start in range(0, len(paths), _FILES_READ_AHEAD):
        with contextlib.ExitStack() as stack:
            streams = []
            for path in paths[start : start + _FILES_READ_AHEAD]:
                try:
                    streams.append(stack.enter_context(open(path, "rb", buffering=0)))
                except FileNotFoundError:
                    streams.append(None)
                if streams[-1] and hasattr(os, "posix_fadvise"):
                    os.posix_fadvise(streams[-1].fileno(), 0, 0, os.POSIX_FADV_WILLNEED)
            yield from (stream and stream.readall() for stream in streams)


def _iter_file_contents(
    fs: pyarrow.fs.FileSystem, paths: list[str]
) -> Iterator[bytes | None]:
    """Yield each file's bytes in order, or None if the file is missing."""
    if isinstance(fs, pyarrow.fs.LocalFileSystem):
        yield from _read_local_files(paths)
        return
    for path in paths:
        try:
            with fs.open_input_file(path) as stream:
                yield stream.read()
        except FileNotFoundError:
            yield None


def _read_contents(root: str, batches):
    fs, base = open_filesystem(root)
    schema = pa.schema({"path": pa.string(), "content": pa.binary()})
    for batch in batches:
        rows, buffered_bytes, paths = [], 0, batch["path"].to_pylist()
        for path, content in zip(
            paths,
            _iter_file_contents(fs, [posixpath.join(base, path) for path in paths]),
            strict=True,
        ):
            rows.append({"path": path, "content": content})
            buffered_bytes += len(content or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_files(root: str, listing: DataFrame) -> DataFrame:
    """Read only the files in `listing` as (path, content). Files deleted since listing have null content.

    Each task reads a sorted range of paths for disk locality. A large folder is split across tasks.
    """
    spark = listing.sparkSession
    total_cost_bytes = (
        listing.agg(F.sum(col("size_bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        get_parallelism(spark), math.ceil(total_cost_bytes / _TASK_BYTES)
    )
    paths = (
        listing.select("path")
        .repartitionByRange(num_partitions, "path")
        .sortWithinPartitions("path")
    )
    reader = functools.partial(_read_contents, filesystem.qualify(spark, root))
    return paths.mapInArrow(reader, "path string, content binary")


def _build_manifest(listing: DataFrame) -> DataFrame:
    return listing.filter(is_article()).select(
        "path", get_parent_dir().alias("folder"), "size_bytes"
    )


@dataclass(frozen=True)
class FolderArchive:
    """Articles stored as files in a directory tree."""

    spark: SparkSession
    root: str

    def version(self) -> str:
        """Return only the qualified root path, since detecting changes would require listing the tree again."""
        return filesystem.qualify(self.spark, self.root)

    def list_articles(self) -> DataFrame:
        return _build_manifest(list_files(self.spark, self.root))

    def list_articles_with_times(self) -> DataFrame:
        return list_files_with_times(self.spark, self.root).filter(is_article())

    def read_articles(self, manifest: DataFrame, path_filter: Column) -> DataFrame:
        """Read (path, content) for the manifest's articles that match `path_filter`, a predicate on `path`."""
        return self.read_listed(manifest.filter(path_filter))

    def read_listed(self, listing: DataFrame) -> DataFrame:
        """Read (path, content) for any subset of the manifest."""
        return read_files(self.root, listing)


@dataclass(frozen=True)
class TableArchive:
    """Articles stored as rows of a table with the `article_files` schema."""

    spark: SparkSession
    path: str

    def version(self) -> str:
        return filesystem.version(self.spark, self.path)

    def list_articles(self) -> DataFrame:
        size = coalesce(octet_length("content"), lit(0)).cast("bigint")
        return _build_manifest(
            scan(self.spark, self.path, "article_files").withColumn("size_bytes", size)
        )

    def read_articles(self, manifest: DataFrame, path_filter: Column) -> DataFrame:
        """Read the articles that match `path_filter`. The table always matches its manifest, so no join is needed."""
        files = scan(self.spark, self.path, "article_files", spread=True)
        return files.filter(is_article() & path_filter).select("path", "content")

    def read_listed(self, listing: DataFrame) -> DataFrame:
        return self.read_articles(listing, lit(True)).join(
            materialize_lookup_table(listing.select("path")), "path", "semi"
        )


def open_archive(spark: SparkSession, path: str) -> FolderArchive | TableArchive:
    """Return a `TableArchive` if the path ends in `.parquet`, otherwise a `FolderArchive`."""
    return (
        TableArchive(spark, path)
        if str(path).endswith(".parquet")
        else FolderArchive(spark, path)
    )
