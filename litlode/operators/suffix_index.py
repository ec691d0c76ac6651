"""A persisted suffix index for substring search over sentences without scanning their text.

Sentences are split into words that retain their leading and trailing spaces. Each task builds posting lists for its
own words, which avoids skew on frequent words. Only distinct words are shuffled, and only their suffixes are sorted.
Suffixes with the same first `depth` characters (the `head`) share a row. Both postings tables are stored as sorted
Parquet, partitioned by a bucket of the first character, so searches can prune partitions and skip pages.

A search term is also split on spaces, so that each part falls within one word. A part of up to `depth` characters is a
prefix range scan on `head`. A longer one is split into pieces of that length: the rarest gives candidate positions in
words, and all others must match at the expected offsets. The parts' sentence positions are then intersected likewise.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    ltrim,
    monotonically_increasing_id,
    size,
)

from litlode.functions.arrays import rebatch_by_size
from litlode.functions.suffixes import SortedSuffixes, group_words, sort_suffixes
from litlode.operators.joins import broadcast_if_small, materialize_lookup_table
from litlode.operators.text import SENTENCE_KEY
from litlode.storage.scratch import checkpoint, materialize

# Identifies the storage format, so that an index saved in another format is rebuilt rather than misread.
INDEX_LAYOUT = "suffixes of words"

_POSTINGS_SCHEMA = "head string, text_ids array<bigint>, offsets array<int>"
_SUFFIX_SEGMENT_BYTES = 1 << 20
_WORD_SEGMENT_BYTES = 4 << 20
_NUM_BUCKETS = 16
_PARQUET_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": 1000,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
}
# Maximum number of prefix ranges pushed down to Parquet. Beyond this, shorter prefixes (wider ranges) are used.
_MAX_RANGES = 128
# With many prefixes this short, too few pages are skipped to justify evaluating each predicate on every row.
_WIDE_RANGE_LENGTH = 2


def _write_postings(
    texts: DataFrame,
    path: str,
    group_fn: Callable[[pa.Array], SortedSuffixes],
    segment_bytes: int,
) -> None:
    """Write the posting lists that `group_fn` builds for each segment of (text_id, text) rows, sorted by head."""

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in rebatch_by_size(batches, segment_bytes):
            grouped = group_fn(segment["text"])
            positions = segment["text_id"].take(grouped.texts), grouped.offsets.astype(
                np.int32
            )
            text_ids, offsets = (
                pa.ListArray.from_arrays(grouped.run_bounds, values)
                for values in positions
            )
            yield pa.record_batch(
                {"head": grouped.heads, "text_ids": text_ids, "offsets": offsets}
            )

    bucketed = texts.mapInArrow(build_postings, _POSTINGS_SCHEMA).withColumn(
        "shelf", F.ascii(ltrim("head")) % _NUM_BUCKETS
    )
    bucketed.sortWithinPartitions("shelf", "head").write.options(
        **_PARQUET_WRITE_OPTIONS
    ).partitionBy("shelf").parquet(path)


def write_suffix_index(
    sentences: DataFrame, path: str, depth: int = 8, key: Sequence[str] = SENTENCE_KEY
) -> None:
    """Write an index of `sentence` to `path`. A greater `depth` gives a larger index but faster long-term lookups."""
    if depth < 1:
        raise ValueError(f"depth must be at least 1, not {depth}")
    spark = sentences.sparkSession
    non_empty = sentences.filter("sentence != ''")
    with_ids = materialize(
        non_empty.select(
            monotonically_increasing_id().alias("sentence_id"), *key, "sentence"
        )
    )
    with_ids.drop("sentence").write.parquet(f"{path}/sentences")
    texts = with_ids.selectExpr("sentence_id AS text_id", "sentence AS text")
    _write_postings(texts, f"{path}/places", group_words, _WORD_SEGMENT_BYTES)

    distinct_words = (
        spark.read.schema(_POSTINGS_SCHEMA)
        .parquet(f"{path}/places")
        .selectExpr("head AS text")
        .distinct()
    )
    distinct_words.withColumn("text_id", monotonically_increasing_id()).write.parquet(
        f"{path}/words"
    )
    group_by_head = functools.partial(sort_suffixes, depth=depth)
    _write_postings(
        spark.read.parquet(f"{path}/words"),
        f"{path}/suffixes",
        group_by_head,
        _SUFFIX_SEGMENT_BYTES,
    )
    spark.range(1, numPartitions=1).select(lit(depth).alias("depth")).write.parquet(
        f"{path}/settings"
    )


def _split_terms(terms: DataFrame, shifts_sql: str, length_sql: str) -> DataFrame:
    """Split each distinct term into (term, pieces, shift, piece) rows, given SQL for the piece offsets and lengths."""
    with_shifts = (
        terms.select("term")
        .filter("term != ''")
        .distinct()
        .withColumn("shifts", expr(shifts_sql))
    )
    exploded = with_shifts.selectExpr(
        "*", "size(shifts) AS pieces", "posexplode(shifts) AS (at, shift)"
    )
    return checkpoint(
        exploded.selectExpr(
            "term", "pieces", "shift", f"substr(term, shift + 1, {length_sql}) AS piece"
        )
    )


def _intersect_postings(pieces: DataFrame, postings: DataFrame) -> DataFrame:
    """Return (term, text_id, start) for each position where all of a term's pieces match.

    `postings` has columns (piece, text_ids, offsets, skip). A piece starts `skip` characters after each offset.
    """
    exploded = postings.selectExpr(
        "piece", "skip", "inline(arrays_zip(text_ids, offsets)) AS (text_id, offset)"
    )
    positions = exploded.selectExpr("piece", "text_id", "offset + skip AS offset")
    piece_counts = postings.groupBy("piece").agg(F.sum(size("offsets")).alias("uses"))
    rarest = (
        pieces.join(piece_counts, "piece", "left")
        .groupBy("term", "pieces")
        .agg(expr("min(struct(coalesce(uses, 0) AS uses, shift, piece)) AS rarest"))
    )
    anchors = materialize_lookup_table(
        rarest.filter("rarest.uses > 0").select(
            "term", "pieces", "rarest.shift", "rarest.piece"
        )
    )

    def find_candidates(condition: str) -> DataFrame:
        selected_anchors = anchors.filter(condition)
        return positions.join(selected_anchors, "piece").selectExpr(
            "term", "text_id", "offset - shift AS start", "pieces"
        )

    other_pieces = checkpoint(
        pieces.drop("pieces")
        .join(anchors, "term", "semi")
        .join(anchors, ["term", "shift"], "anti")
    )
    required_pieces = find_candidates("pieces > 1").join(
        broadcast_if_small(other_pieces), "term"
    )
    expected_positions = required_pieces.withColumn(
        "offset", col("start") + col("shift")
    )
    actual_positions = positions.join(
        materialize_lookup_table(other_pieces.select("piece").distinct()),
        "piece",
        "semi",
    )
    matched = expected_positions.join(
        actual_positions.hint("merge"), ["text_id", "offset", "piece"], "semi"
    )
    full_matches = (
        matched.groupBy("term", "text_id", "start", "pieces")
        .count()
        .filter("count = pieces - 1")
        .drop("count")
    )
    return find_candidates("pieces = 1").union(full_matches).drop("pieces")


class SuffixIndex:
    """Reader for an index written to `path` by `write_suffix_index`."""

    def __init__(self, spark: SparkSession, path: str):
        self.depth = (
            spark.read.schema("depth int").parquet(f"{path}/settings").first().depth
        )
        self.sentences = spark.read.parquet(f"{path}/sentences")
        self.words = spark.read.schema("text_id bigint, text string").parquet(
            f"{path}/words"
        )
        self.places = spark.read.schema(f"{_POSTINGS_SCHEMA}, shelf int").parquet(
            f"{path}/places"
        )
        self.suffixes = spark.read.schema(f"{_POSTINGS_SCHEMA}, shelf int").parquet(
            f"{path}/suffixes"
        )

    def _may_hold(self, pieces: DataFrame) -> Column:
        """Build a predicate for partition pruning and page skipping that keeps every row matching one of the pieces."""
        lengths = range(self.depth, 0, -1)
        with_lengths = pieces.selectExpr(
            f"explode(sequence(1, {self.depth})) AS length", "piece"
        )
        ranges = checkpoint(
            with_lengths.selectExpr("length", "left(piece, length) AS start").distinct()
        )
        range_counts = dict(ranges.groupBy("length").count().collect())
        length = next(
            (
                length
                for length in lengths
                if range_counts.get(length, 0) <= _MAX_RANGES
            ),
            None,
        )
        if length is None:
            return lit(True)
        prefixes = [
            row.start for row in ranges.filter(col("length") == length).collect()
        ]
        prefix_filter = functools.reduce(
            operator.or_, map(col("head").startswith, prefixes), lit(False)
        )
        if length <= _WIDE_RANGE_LENGTH and len(prefixes) > _NUM_BUCKETS:
            prefix_filter = lit(True)
        first_chars = {prefix.lstrip(" ")[:1] for prefix in prefixes}
        if "" in first_chars:
            return prefix_filter
        return (
            col("shelf").isin(
                sorted({ord(char) % _NUM_BUCKETS for char in first_chars})
            )
            & prefix_filter
        )

    def runs_of(self, pieces: DataFrame) -> DataFrame:
        """Return posting lists (piece, text_ids, offsets) for the word suffixes that start with each `piece`.

        `pieces` must be materialized, and each piece must be at most `depth` characters long.
        """
        lengths_sql = "explode(sequence(1, length(head))) AS length"
        with_lengths = self.suffixes.filter(self._may_hold(pieces)).selectExpr(
            "*", lengths_sql
        )
        piece_lookup = materialize_lookup_table(pieces.select("piece").distinct())
        return with_lengths.selectExpr(
            "left(head, length) AS piece", "text_ids", "offsets"
        ).join(piece_lookup, "piece")

    def _words_with(self, parts: DataFrame) -> DataFrame:
        """Return (piece, head, skip) for each occurrence of a `piece` of any length in word `head` at offset `skip`."""
        last_shift_sql = f"greatest(length(term) - {self.depth}, 0)"
        shifts_sql = f"transform(sequence(0, length(term) - 1, {self.depth}), at -> least(at, {last_shift_sql}))"
        pieces = _split_terms(
            parts.selectExpr("piece AS term"), shifts_sql, str(self.depth)
        )
        matches = _intersect_postings(
            pieces, materialize(self.runs_of(pieces)).withColumn("skip", lit(0))
        )
        matched_words = matches.join(self.words, "text_id")
        return checkpoint(
            matched_words.selectExpr("term AS piece", "text AS head", "start AS skip")
        )

    def occurrences(self, terms: DataFrame) -> DataFrame:
        """Return (term, sentence_id, start) for each occurrence of a distinct `term`, ignoring null and empty terms."""
        shifts_sql = "filter(sequence(0, greatest(length(term) - 2, 0)), at -> at = 0 OR substr(term, at + 1, 1) = ' ')"
        parts = _split_terms(
            terms, shifts_sql, "coalesce(get(shifts, at + 1) + 1, length(term)) - shift"
        )
        words = self._words_with(parts)
        pruned_postings = self.places.filter(
            self._may_hold(words.selectExpr("head AS piece"))
        )
        postings = materialize(
            pruned_postings.join(broadcast_if_small(words), "head").drop(
                "head", "shelf"
            )
        )
        matches = _intersect_postings(parts, postings).withColumnRenamed(
            "text_id", "sentence_id"
        )
        if parts.filter("term = ' '").isEmpty():
            return matches
        # Adjacent words overlap only in the space between them, so only single-space matches need deduplicating.
        return matches.filter("term != ' '").union(
            matches.filter("term = ' '").distinct()
        )

    def search(self, terms: DataFrame) -> DataFrame:
        """Return `first_offset` and `occurrences` for each term and sentence that contains it as a literal substring.

        Offsets are zero-based code point positions, and overlapping occurrences are all counted.
        """
        hits = (
            self.occurrences(terms)
            .repartition("sentence_id")
            .groupBy("term", "sentence_id")
            .agg(
                F.min("start").alias("first_offset"),
                count("*").cast("int").alias("occurrences"),
            )
        )
        with_keys = self.sentences.join(hits, "sentence_id")
        return with_keys.select(
            "term", *self.sentences.columns[1:], "first_offset", "occurrences"
        )
