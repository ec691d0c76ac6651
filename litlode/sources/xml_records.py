"""Split very large XML files into records in parallel.

Spark's XML source reads each file in a single task and merges a truncated record with the next. Files are therefore
read as text, in fragments from one start tag to the next. Nearly all fragments are one complete record and need no
shuffle. The rest, such as those of a record that nests or quotes another, are grouped based on their markup; only
these are shuffled, concatenated and split again.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    col,
    collect_list,
    concat_ws,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
)

from litlode.functions.columns import prevent_inlining
from litlode.functions.text import WHITE_SPACE
from litlode.functions.xml_pieces import (
    PREFIX,
    UNPARSED_SECTION,
    UNPARSED_SECTION_DELIMITER,
    TAG,
    RecordScanner,
    find_spanned_ranges,
)
from litlode.operators.joins import materialize_lookup_table
from litlode.sources.fragments import read_fragments
from litlode.storage.scratch import checkpoint


def _is_single_record(masked_xml: Column, record: str) -> Column:
    last_tag = substring_index(btrim(masked_xml, lit(WHITE_SPACE)), "<", -1)
    has_enclosing_tags = masked_xml.rlike(
        rf"\A<{PREFIX}{record}[\s>]"
    ) & last_tag.rlike(rf"\A/{PREFIX}{record}>\z")
    return has_enclosing_tags & (
        regexp_count(
            masked_xml, lit(rf"{UNPARSED_SECTION_DELIMITER}|</?{PREFIX}{record}[\s/>]")
        )
        == 2
    )


def _group_irregular_fragments(
    fragments: DataFrame, container: str, record: str
) -> DataFrame:
    """Return (path, number, first), mapping each fragment that is not a single record to the first in its group."""

    def find_group_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, file_rows in itertools.groupby(rows, lambda row: row["path"]):
            if ranges := find_spanned_ranges(
                ((row["number"], row["marks"]) for row in file_rows), container
            ):
                yield pa.record_batch(
                    [[path] * len(ranges), *zip(*ranges)],
                    names=["path", "first", "last"],
                )

    masked = fragments.select(
        "path",
        "number",
        prevent_inlining(regexp_replace("xml", UNPARSED_SECTION, "_")).alias("xml"),
    )
    tokens = regexp_extract_all(
        "xml", lit(f"{UNPARSED_SECTION_DELIMITER}|{TAG}"), 0
    ).alias("marks")
    markup = checkpoint(
        masked.filter(~_is_single_record(col("xml"), record)).select(
            "path", "number", tokens
        )
    )
    sorted_markup = markup.repartition("path").sortWithinPartitions("path", "number")
    ranges = sorted_markup.mapInArrow(
        find_group_ranges, "path string, first bigint, last bigint"
    )
    exploded_ranges = ranges.selectExpr(
        "path", "explode(sequence(first, last)) AS number", "first"
    )
    group_members = exploded_ranges.union(markup.select("path", "number", "number"))
    return group_members.groupBy("path", "number").agg(F.min("first").alias("first"))


def read_xml_records(
    spark: SparkSession, path: str, container: str, record: str
) -> DataFrame:
    """Read an XML file or folder as one (file_name, position, xml) row per child of the `container` element.

    Tags in comments and CDATA are ignored, and nested records stay in their parent. Truncated records, records
    with bytes that are invalid in the file's encoding, and any other content between records become separate
    rows for the parser to reject. `position` is unique and sorts rows by file, then in document order.

    Spark splits uncompressed and `.bz2` UTF-8 files across tasks according to `spark.sql.files.maxPartitionBytes`.
    """
    scanner = RecordScanner(container, record)

    @arrow_udf("array<string>")
    def split_records(merged_xml: pa.Array) -> pa.Array:
        return pa.array(
            [list(scanner.pieces(xml)) for xml in merged_xml.to_pylist()],
            pa.list_(pa.string()),
        )

    fragments = read_fragments(spark, path, container, record)
    groups = materialize_lookup_table(
        _group_irregular_fragments(fragments, container, record)
    )
    single_records = fragments.join(groups, ["path", "number"], "anti").selectExpr(
        "path", "number", "0 AS piece", "xml"
    )
    merged_fragments = (
        fragments.join(groups, ["path", "number"])
        .groupBy("path", "first")
        .agg(
            concat_ws(
                "", sort_array(collect_list(struct("number", "xml")))["xml"]
            ).alias("xml")
        )
    )
    records = single_records.union(
        merged_fragments.select("path", "first", posexplode(split_records("xml")))
    )
    return records.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "struct(path, number, piece) AS position",
        "xml",
    )
