"""Read XML files as fragments that each begin at a record's start tag.

Spark's text source splits and decompresses the files, using that tag as the line separator. Files that it would
skip or misread because of their name or encoding are instead streamed, each by a single task.
"""

from __future__ import annotations

import codecs
import functools
import io
import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    instr,
    lit,
    monotonically_increasing_id,
    substr,
)

from litlode.functions.markup import detect_encoding
from litlode.functions.xml_pieces import PREFIX
from litlode.operators.joins import materialize_lookup_table
from litlode.session import get_parallelism
from litlode.sources.archive import list_files, open_filesystem
from litlode.storage import filesystem
from litlode.storage.scratch import checkpoint, materialize

# Magic bytes of each compression format.
_SIGNATURES = {"gzip": b"\x1f\x8b", "bz2": b"BZh", "zstd": b"\x28\xb5\x2f\xfd"}
_CHECKSUM_FILE_SIGNATURE = b"crc\0"
# File extensions from which Spark infers the codec, and paths that it skips or cannot address.
_SPARK_CODEC_EXTENSIONS = {".gz": "gzip", ".bz2": "bz2"}
_SPARK_UNSUPPORTED_PATH_PATTERN = re.compile(
    r"(\A|/)[_.][^/]*\Z|:|\.(_COPYING_|deflate|gzip|lz4|snappy|zst|zstd)\Z"
)
_HEAD_BYTES = 1024
_CHUNK_CHARACTERS = 4 << 20
_FORMATS_SCHEMA = "path string, compression string, encoding string, separator string, suits_spark boolean"
_LINES_SCHEMA = "path string, block bigint, id bigint, separator string, line string"


def _open(root: str, path: str, compression: str | None = None) -> pa.NativeFile:
    fs, base = open_filesystem(root)
    return fs.open_input_stream(posixpath.join(base, path), compression)


def _detect_formats(
    root: str, container: str, record: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Detect each file's format from its header. Assumes that records use their container's namespace prefix."""
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open(root, path) as stream:
            header = stream.read(_HEAD_BYTES)
        if header.startswith(_CHECKSUM_FILE_SIGNATURE):
            continue
        if compression := next(
            (name for name, magic in _SIGNATURES.items() if header.startswith(magic)),
            "",
        ):
            with _open(root, path, compression) as stream:
                header = stream.read(_HEAD_BYTES)
        try:
            encoding = codecs.lookup(detect_encoding(header)).name
        except LookupError:
            encoding = "ascii"
        tag_match = re.search(
            rf"<({PREFIX}){container}\b", header.decode(encoding, "ignore")
        )
        extension_matches = compression == _SPARK_CODEC_EXTENSIONS.get(
            posixpath.splitext(path)[1], ""
        )
        spark_readable = (
            extension_matches
            and encoding == "utf-8"
            and not _SPARK_UNSUPPORTED_PATH_PATTERN.search(path)
        )
        values = (
            path,
            compression,
            encoding,
            f"<{tag_match[1] if tag_match else ''}{record}",
            spark_readable,
        )
        yield pa.record_batch(
            [[value] for value in values], names=_FORMATS_SCHEMA.split()[::2]
        )


def _stream_lines(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codecs.register_error("litlode.nul", lambda error: ("\0", error.end))
    for file in (file for batch in batches for file in batch.to_pylist()):
        stream, lines, next_id = (
            _open(root, file["path"], file["compression"] or None),
            [""],
            0,
        )
        with io.TextIOWrapper(
            stream, file["encoding"], "litlode.nul", newline=""
        ) as reader:
            while lines:
                chunk = reader.read(_CHUNK_CHARACTERS)
                lines = (lines[0] + chunk).split(file["separator"])
                complete_lines, lines = (
                    (lines[:-1], lines[-1:]) if chunk else (lines, [])
                )
                rows = [
                    {
                        "path": file["path"],
                        "block": 0,
                        "id": line_id,
                        "separator": file["separator"],
                        "line": line,
                    }
                    for line_id, line in enumerate(complete_lines, next_id)
                ]
                next_id += len(rows)
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)


def _read_lines_with_spark(
    spark: SparkSession, root: str, separator: str, paths: list[str]
) -> DataFrame:
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{root}/{path}") for path in paths
    ]
    full_path = expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    root_prefix = root.partition(":")[2].lstrip("/") + "/"
    return spark.read.text(
        escaped_paths, lineSep=separator, recursiveFileLookup=True
    ).select(
        substr(full_path, instr(full_path, root_prefix) + len(root_prefix)).alias(
            "path"
        ),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("id"),
        lit(separator).alias("separator"),
        expr(
            r"coalesce(try_validate_utf8(value), replace(make_valid_utf8(value), '�', '\0')) AS line"
        ),
    )


def read_fragments(
    spark: SparkSession, path: str, container: str, record: str
) -> DataFrame:
    """Read a file or folder as materialized (path, number, xml) rows that concatenate in order to each file's text.

    Invalid bytes are replaced with NUL, which is illegal in XML, so the record is rejected rather than misread.
    """
    root = filesystem.qualify(spark, path)
    if filesystem.is_folder(spark, root):
        files = list_files(spark, root).repartition(get_parallelism(spark), "path")
    else:
        root, file_name = posixpath.split(root)
        files = spark.sql("SELECT ? AS path", [file_name])
    formats = checkpoint(
        files.mapInArrow(
            functools.partial(_detect_formats, root, container, record), _FORMATS_SCHEMA
        )
    )
    lines = formats.filter("NOT suits_spark").mapInArrow(
        functools.partial(_stream_lines, root), _LINES_SCHEMA
    )
    for separator, paths in (
        formats.filter("suits_spark")
        .groupBy("separator")
        .agg(collect_list("path"))
        .collect()
    ):
        lines = lines.union(_read_lines_with_spark(spark, root, separator, paths))

    # IDs are consecutive only within a file split, so offset each split by the line count of the preceding splits.
    materialized_lines = materialize(lines)
    block_stats = materialized_lines.groupBy("path", "block").agg(
        count("*").alias("lines"), F.min("id").alias("first_id")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("path").orderBy("block")
    ) - col("lines")
    offsets = materialize_lookup_table(
        block_stats.select(
            "path", "block", (lines_before - col("first_id")).alias("shift")
        )
    )
    numbered_lines = materialized_lines.join(offsets, ["path", "block"]).withColumn(
        "number", col("id") + col("shift")
    )
    return numbered_lines.selectExpr(
        "path", "number", "IF(number = 0, line, separator || line) AS xml"
    )
