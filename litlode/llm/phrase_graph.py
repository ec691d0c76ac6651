"""Exact phrase counts from a weighted, word-level de Bruijn graph.

Texts are read once, extracting only the longest n-grams. Each is an edge from its prefix node to its suffix node,
weighted by its count. Every occurrence of a node either starts an outgoing edge or ends a text segment, so its
count is its outgoing weight plus its segment-end count. The nodes are in turn the edges of the next lower-order
graph, and so on down to unigrams and the total word count. Counts are always propagated before pruning.

N-grams are hash-partitioned into buckets on all their words and pre-aggregated before every shuffle, so neither a
frequent phrase nor a high-degree word causes skew. Most n-grams occur once, and as rows would take several times
the size of their text, so those for the same bucket are shuffled as one compressed block. As in a tree aggregation,
a very large number of buckets takes several shuffle stages, which keeps the blocks large.
"""

from __future__ import annotations

import functools
import itertools
import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    url_encode,
)

from litlode.functions.arrays import get_segment_positions
from litlode.llm.batches import slice_batches, sanitize_text
from litlode.llm.words import to_bytes_and_offsets
from litlode.session import get_parallelism
from litlode.storage.scratch import checkpoint, materialize

# Segment delimiters, and the whitespace that separates words within a segment.
_PIECE_ENDS, _BLANKS = b".,;:!?\n\v\f\r", b" \t"
_WORD, _BLANK, _PIECE_END = 0, 1, 2
_KIND_OF_BYTE = bytes(
    _PIECE_END if byte in _PIECE_ENDS else _BLANK * (byte in _BLANKS)
    for byte in range(256)
)

_BUCKETS_PER_TASK = 16
_MOST_PARCELS = 1024
_UNSUMMED_GRAMS = 500_000
_SHUFFLE_BLOCK_SCHEMA = "bucket bigint, grams binary, counts binary"

NgramCountFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Table]]


class PhraseGraph(NamedTuple):
    """The subgraph of phrases that meet a minimum count, with exact counts per `scope`.

    `paths` (scope, words, uses) holds the edges, merged into one row wherever a single incoming and a single outgoing
    edge each account for a node's full count, so a long path is a passage that only occurs in full. `nodes` (scope,
    size, phrase, uses) holds the shorter phrases, except interior path nodes. The phrase of size 0 counts all words.
    """

    paths: DataFrame
    nodes: DataFrame
    longest: int

    def counts(self) -> DataFrame:
        """Return every phrase as (scope, size, phrase, uses), plus `path_words`, the length of its path."""
        edges, inner_nodes = (
            self.paths.filter(f"size(words) >= {size + 2 * margin}")
            .selectExpr(
                "*",
                f"explode(sequence({1 + margin}, size(words) - {size - 1 + margin})) AS at",
            )
            .selectExpr(
                "scope",
                f"{size} AS size",
                f"concat_ws(' ', slice(words, at, {size})) AS phrase",
                "uses",
                "size(words) AS path_words",
            )
            for size, margin in ((self.longest, 0), (self.longest - 1, 1))
        )
        return edges.union(inner_nodes).unionByName(
            self.nodes, allowMissingColumns=True
        )


def _make_count_table(gram: pa.Array, uses: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Build an n-gram count table.

    `gram` is the URL-encoded scope and the words, joined by spaces. `ends` counts the occurrences that end a segment.
    """
    return pa.table(
        {
            "gram": gram,
            "uses": pa.array(uses, pa.int64()),
            "ends": pa.array(ends, pa.int64()),
        }
    )


def _sum_counts(tallies: Iterable[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tallies)
        .group_by("gram", use_threads=False)
        .aggregate([("uses", "sum"), ("ends", "sum")])
    )
    return sums.rename_columns({"uses_sum": "uses", "ends_sum": "ends"})


def _extract_edges(batch: pa.RecordBatch, longest: int) -> pa.Table:
    """Count the n-grams of `longest` words. A shorter segment is counted as a single n-gram."""
    data, text_offsets = to_bytes_and_offsets(pc.ascii_lower(batch["text"]))
    byte_classes = np.frombuffer(data.tobytes().translate(_KIND_OF_BYTE), np.uint8)
    starts, stops = (
        np.flatnonzero(np.diff(byte_classes == _WORD, prepend=False)).reshape(-1, 2).T
    )
    offsets = np.append(0, np.cumsum(stops - starts)).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data[byte_classes == _WORD])
    )

    segment_offsets = np.unique(
        np.append(
            0, np.searchsorted(starts, np.flatnonzero(byte_classes == _PIECE_END))
        )
    )
    segment_starts = segment_offsets[:-1]
    segment_lengths = np.diff(segment_offsets)
    count_tables = []
    for size in range(1, longest + 1):
        num_ngrams = np.where(
            segment_lengths.clip(max=longest) == size, segment_lengths - size + 1, 0
        )
        positions = np.repeat(segment_starts, num_ngrams) + get_segment_positions(
            num_ngrams
        )
        scopes = batch["scope"].take(
            np.searchsorted(text_offsets, starts[positions], "right") - 1
        )
        ngrams = pc.binary_join_element_wise(
            scopes, *(words.take(positions + i) for i in range(size)), " "
        )
        is_last = positions + size == np.repeat(
            segment_starts + segment_lengths, num_ngrams
        )
        count_tables.append(
            _make_count_table(ngrams, np.ones_like(positions), is_last.astype(np.int64))
        )
    return _sum_counts(count_tables)


def _propagate_counts(counts: pa.Table, size: int, min_count: int) -> pa.Table:
    """Propagate the final counts of `size`-word edges to their nodes, then prune edges below `min_count`."""
    is_edge = pc.count_substring(counts["gram"], " ").to_numpy() == size
    edges = counts.filter(is_edge)
    sources = pc.list_element(
        pc.split_pattern(edges["gram"], " ", max_splits=1, reverse=True), 0
    )
    node_counts = [
        _make_count_table(
            sources, edges["uses"].to_numpy(), np.zeros(len(edges), np.int64)
        )
    ]
    if size > 1:
        terminal_edges = edges.filter(pc.field("ends") > 0)
        parts = pc.split_pattern(terminal_edges["gram"], " ", max_splits=2)
        ends = terminal_edges["ends"].to_numpy()
        targets = pc.binary_join_element_wise(
            pc.list_element(parts, 0), pc.list_element(parts, 2), " "
        )
        node_counts.append(_make_count_table(targets, ends, ends))
    return _sum_counts(
        [
            counts.filter(~is_edge | (counts["uses"].to_numpy() >= min_count)),
            *node_counts,
        ]
    )


def _build_shuffle_blocks(
    tallies: NgramCountFunction,
    buckets: int,
    span: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash-partition n-gram counts into compressed shuffle blocks.

    Each n-gram is routed to the range of `span` buckets that contains its final bucket. The source partition id
    acts as a salt that selects a bucket within that range.
    """
    for table in filter(len, tallies(batches)):
        hashes = np.fromiter(
            map(zlib.crc32, table["gram"].cast(pa.binary()).to_numpy()),
            np.int64,
            len(table),
        )
        bucket_ids = (
            hashes % buckets // span * span + TaskContext.get().partitionId() % span
        )
        order = np.argsort(bucket_ids)
        target_buckets, starts = np.unique(bucket_ids[order], return_index=True)
        offsets = np.append(starts, len(order))
        sorted_table = table.take(order)
        lines = pc.binary_join(
            pa.ListArray.from_arrays(offsets, sorted_table["gram"].combine_chunks()),
            "\n",
        )
        # Store counts as byte planes, least significant first, so the many zero bytes form long, compressible runs.
        count_bytes = np.column_stack(
            [sorted_table["uses"], sorted_table["ends"]]
        ).view(np.uint8)
        planes = (part.T.tobytes() for part in np.split(count_bytes, starts[1:]))
        compress = zstandard.ZstdCompressor(level=1).compress
        ngrams = list(map(compress, lines.cast(pa.binary()).to_pylist()))
        counts = list(map(compress, planes))
        yield pa.record_batch(
            {"bucket": target_buckets, "grams": ngrams, "counts": counts}
        )


def _aggregate_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield each bucket's summed n-gram counts, merging incrementally. Input blocks must be sorted by bucket."""
    decompress = zstandard.ZstdDecompressor().decompress
    runs = (
        batch.slice(start, length)
        for batch in slice_batches(batches)
        for _, start, length in zip(
            *np.unique(batch["bucket"], return_index=True, return_counts=True)
        )
    )
    for _, bucket_runs in itertools.groupby(runs, lambda run: run["bucket"][0]):
        partial_counts = []
        for run in bucket_runs:
            ngrams = pc.split_pattern(
                pa.array(map(decompress, run["grams"].to_pylist()), pa.string()), "\n"
            )
            planes = [
                np.frombuffer(decompress(blob), np.uint8).reshape(16, -1)
                for blob in run["counts"].to_pylist()
            ]
            partial_counts.append(
                _make_count_table(
                    ngrams.flatten(), *np.hstack(planes).T.copy().view(np.int64).T
                )
            )
            if sum(map(len, partial_counts[1:])) > _UNSUMMED_GRAMS:
                partial_counts = [_sum_counts(partial_counts)]
        yield _sum_counts(partial_counts)


def _shuffle_counts(
    rows: DataFrame, tallies: NgramCountFunction, buckets: int
) -> DataFrame:
    """Apply `tallies` to `rows` and shuffle each n-gram's counts into one bucket, ready for `_aggregate_buckets`."""
    num_stages = math.ceil(math.log(buckets, _MOST_PARCELS))
    fan_out = math.ceil(buckets ** (1 / num_stages))
    for stage in reversed(range(num_stages)):
        blocks = rows.mapInArrow(
            functools.partial(
                _build_shuffle_blocks, tallies, fan_out**num_stages, fan_out**stage
            ),
            _SHUFFLE_BLOCK_SCHEMA,
        )
        rows = blocks.repartition(
            buckets // _BUCKETS_PER_TASK, "bucket"
        ).sortWithinPartitions("bucket")
        tallies = _aggregate_buckets
    return rows


def _find_frequent_phrases(
    texts: DataFrame, longest: int, min_count: int, bucket_bytes: int
) -> DataFrame:
    """Return frequent phrases as (scope, size, phrase, uses) for every size from `longest` down to 0."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        _BUCKETS_PER_TASK * get_parallelism(texts.sparkSession),
        math.ceil(text_bytes / bucket_bytes),
    )

    def make_propagator(size: int) -> NgramCountFunction:
        return lambda batches: (
            _propagate_counts(counts, size, min_count)
            for counts in _aggregate_buckets(batches)
        )

    blocks = _shuffle_counts(
        texts,
        lambda rows: (
            _extract_edges(batch, longest)
            for batch in slice_batches(rows, bucket_bytes)
        ),
        buckets,
    )
    for size in range(longest, 0, -1):
        blocks = _shuffle_counts(blocks, make_propagator(size), buckets)
    totals = blocks.mapInArrow(
        lambda rows: (
            batch
            for counts in _aggregate_buckets(rows)
            for batch in counts.to_batches()
        ),
        "gram string, uses bigint, ends bigint",
    )
    return totals.selectExpr("split(gram, ' ') AS parts", "uses").selectExpr(
        "url_decode(parts[0]) AS scope",
        "size(parts) - 1 AS size",
        f"concat_ws(' ', slice(parts, 2, {longest})) AS phrase",
        "uses",
    )


def _compact_graph(phrases: DataFrame, longest: int) -> PhraseGraph:
    """Merge edges across unary nodes into paths by pointer jumping, doubling the distance on each iteration.

    A node is unary if one incoming and one outgoing edge each account for its full count. A path therefore always
    occurs in full, so it cannot be a cycle or be longer than one text segment.
    """
    edges = phrases.filter(f"size = {longest}").drop("size")
    nodes = phrases.filter(f"size < {longest}")
    join_keys = ["scope", "phrase", "uses"]
    incoming, outgoing = (
        edges.selectExpr(
            "scope",
            f"substring_index(phrase, ' ', {num_words}) AS phrase",
            "uses",
            f"phrase AS {alias}",
        )
        for num_words, alias in ((1 - longest, "head"), (longest - 1, "edge"))
    )
    unary_nodes = checkpoint(
        nodes.filter(f"size = {longest - 1}")
        .join(incoming, join_keys)
        .join(outgoing, join_keys)
    )

    # Each edge that continues a path points `steps` edges back, and is `settled` once it points to the first edge.
    pointers = unary_nodes.selectExpr(
        "scope", "edge", "head", "1 AS steps", "false AS settled"
    )
    while not pointers.filter("NOT settled").isEmpty():
        next_pointers = pointers.toDF(
            "scope", "head", "next_head", "next_steps", "next_settled"
        )
        updated_pointers = (
            pointers.filter("NOT settled")
            .join(next_pointers, ["scope", "head"], "left")
            .selectExpr(
                "scope",
                "edge",
                "coalesce(next_head, head) AS head",
                "steps + coalesce(next_steps, 0) AS steps",
                "coalesce(next_settled, true) AS settled",
            )
        )
        pointers = materialize(updated_pointers.union(pointers.filter("settled")))

    last_words = expr(
        "sort_array(collect_list(struct(steps, substring_index(edge, ' ', -1) AS word))).word AS rest"
    )
    tails = pointers.groupBy("scope", col("head").alias("phrase")).agg(last_words)
    heads = edges.join(
        unary_nodes.selectExpr("scope", "edge AS phrase"), ["scope", "phrase"], "anti"
    )
    paths = heads.join(tails, ["scope", "phrase"], "left").selectExpr(
        "scope", "split(phrase, ' ') || coalesce(rest, array()) AS words", "uses"
    )
    return PhraseGraph(
        materialize(paths),
        nodes.join(unary_nodes, ["scope", "phrase"], "anti"),
        longest,
    )


def build_phrase_graph(
    docs: DataFrame,
    longest: int = 4,
    min_count: int = 30,
    scope: str = "lang",
    unknown_scope: str = "und",
    text: str = "text",
    bucket_bytes: int = 2 << 20,
) -> PhraseGraph:
    """Count phrases of up to `longest` words over the full texts, grouped by the `scope` column.

    Only ASCII letters are lowercased. Line breaks and `.,;:!?` end a segment, spaces and tabs separate words, and
    phrases never cross a segment boundary. Overlapping occurrences and duplicate rows are all counted. Null text is
    treated as empty, a null scope becomes `unknown_scope`, and other columns are ignored. `bucket_bytes` is the
    amount of text per bucket; it bounds task memory and does not affect the counts.
    """
    if longest < 2 or min_count < 1:
        raise ValueError(
            "A phrase graph needs edges of at least two words, and a min_count of at least 1"
        )
    scope_col = make_valid_utf8(coalesce(col(scope).cast("string"), lit(unknown_scope)))
    texts = docs.select(
        url_encode(scope_col).alias("scope"),
        concat(sanitize_text(text), lit("\n")).alias("text"),
    )
    return _compact_graph(
        materialize(_find_frequent_phrases(texts, longest, min_count, bucket_bytes)),
        longest,
    )
