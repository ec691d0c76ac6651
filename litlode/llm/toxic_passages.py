"""Extract toxic passages from labelled documents by contrasting toxic and non-toxic examples.

Abuse usually spans only a few words, and a document-level label does not locate them. A marker is a word prefix, word
or n-gram that occurs in far more toxic than non-toxic documents. A passage consists of the whole words it covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, ln, zeroifnull

from litlode.functions.arrays import (
    get_segment_ids,
    get_segment_positions,
    get_segment_offsets,
    to_list_array,
)
from litlode.llm.batches import slice_batches, with_arrow_columns
from litlode.llm.words import Words, hash_words, split_words
from litlode.operators.joins import materialize_lookup_table

_STEM_BYTES = (5, 7)
_MAX_MARKER_WORDS = 4
# Minimum toxic share of the documents that contain a marker, and minimum log-likelihood ratio.
_MARKER_SHARE, _MARKER_EVIDENCE = 0.75, 12.0
# Texts with fewer words are never deduplicated: a short insult that many people write is common abuse, not a copy.
_MIN_DUPLICATE_LENGTH = 12
_SKETCH_BANDS = 4
_COUNTS_SCHEMA = "marker bigint, documents bigint"
_POSITIONS_SCHEMA = "doc_id bigint, at int, words tinyint, marker bigint"


def split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize into lower-case words without punctuation. In scripts without spaces, each character is a word."""
    return split_words(pc.utf8_lower(texts), ideographs=True)


def _generate_marker_candidates(
    words: Words,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (word count, start indices, hashes) for each prefix length and n-gram size. N-grams never span texts."""
    words_remaining = np.repeat(words.per_text, words.per_text) - get_segment_positions(
        words.per_text
    )
    for size in _STEM_BYTES:
        yield 1, np.arange(len(words_remaining)), (
            hash_words(pc.binary_slice(words.values, 0, size)) + size
        ).view(np.int64)
    word_hashes = hash_words(words.values)
    ngram_hashes = np.zeros_like(word_hashes)
    for size in range(1, _MAX_MARKER_WORDS + 1):
        ngram_hashes = ngram_hashes * np.uint64(0x9E3779B97F4A7C15) + np.roll(
            word_hashes, 1 - size
        )
        yield size, np.flatnonzero(words_remaining >= size), ngram_hashes[
            words_remaining >= size
        ].view(np.int64)


def _compute_minhash_bands(texts: pa.Array) -> list[pa.Array]:
    """Compute each text's LSH bands. A band is the sum of two MinHash values over the text's longest n-grams."""
    words = split_normalized_words(texts)
    *_, (_, starts, ngram_hashes) = _generate_marker_candidates(words)
    minhashes = np.full((2 * _SKETCH_BANDS, len(texts)), np.iinfo(np.int64).max)
    for minhash, multiplier in zip(
        minhashes, np.random.default_rng(0).integers(2**63, size=len(minhashes)) | 1
    ):
        np.minimum.at(
            minhash, get_segment_ids(words.per_text)[starts], ngram_hashes * multiplier
        )
    return [
        pc.if_else(
            words.per_text >= _MIN_DUPLICATE_LENGTH,
            to_list_array((minhashes[::2] + minhashes[1::2]).T),
            None,
        )
    ]


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label from materialized examples (doc_id, text, label), keeping the lowest id.

    Otherwise every phrase of a heavily duplicated toxic document would look like abuse.
    """
    sketches = with_arrow_columns(
        examples, [col("text")], "sketch array<bigint>", lambda: _compute_minhash_bands
    )
    bands = sketches.select("doc_id", "label", explode("sketch").alias("band"))
    with_min_id = bands.withColumn(
        "first", F.min("doc_id").over(Window.partitionBy("label", "band"))
    )
    return examples.join(
        materialize_lookup_table(with_min_id.filter("first < doc_id").select("doc_id")),
        "doc_id",
        "anti",
    )


def _count_marker_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts per marker. A document counts once per distinct matching word or n-gram."""
    for batch in slice_batches(batches):
        words = split_normalized_words(batch["text"])
        word_hashes = hash_words(words.values).view(np.int64)
        for size, starts, markers in _generate_marker_candidates(words):
            ngram_hashes = markers if size > 1 else word_hashes
            order = np.argsort(ngram_hashes, kind="stable")
            markers = markers[order]
            text_indices = get_segment_ids(words.per_text)[starts[order]]
            is_first = (np.diff(ngram_hashes[order], prepend=0) != 0) | (
                np.diff(text_indices, prepend=-1) != 0
            )
            yield pa.record_batch(
                list(np.unique(markers[is_first], return_counts=True)),
                names=["marker", "documents"],
            )


def _find_marker_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_normalized_words(batch["text"])
        doc_ids = batch["doc_id"].take(get_segment_ids(words.per_text))
        positions = get_segment_positions(words.per_text)
        for size, starts, markers in _generate_marker_candidates(words):
            position_columns = {
                "doc_id": doc_ids.take(starts),
                "at": positions[starts].astype(np.int32),
            }
            yield pa.record_batch(
                position_columns
                | {"words": np.full(len(starts), size, np.int8), "marker": markers}
            )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield matched n-grams that account for most uses of any marker in them, to exclude incidental adjacent words."""
    for batch in slice_batches(batches):
        words, (positions, sizes, counts) = split_normalized_words(batch["text"]), map(
            np.asarray, batch["hits"].flatten().flatten()
        )
        starts = (
            get_segment_offsets(words.per_text)[
                batch["hits"].value_parent_indices().to_numpy()
            ]
            + positions
        )
        max_counts = np.zeros(len(words.values), np.int64)
        text_indices = get_segment_ids(words.per_text)
        for size in range(1, _MAX_MARKER_WORDS + 1):
            spans = starts[sizes == size, None] + np.arange(size)
            span_counts = counts[sizes == size]
            selected_spans = spans[
                span_counts >= _MARKER_SHARE * max_counts[spans].max(axis=1)
            ]
            np.maximum.at(max_counts, spans, span_counts[:, None])
            texts = pc.binary_join_element_wise(
                *map(words.values.take, selected_spans.T), b" "
            ).cast(pa.string())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_indices[selected_spans[:, 0]]),
                    "text": texts,
                }
            )


def find_toxic_passages(examples: DataFrame) -> DataFrame:
    """Return each distinct toxic passage as `text`, with `recurs` set if it occurs in more than one toxic document.

    Expects materialized examples (doc_id, text, label). The number of markers is not capped. Only candidates shared
    by toxic documents are counted in the non-toxic ones.
    """
    toxic = examples.filter("label = 1")
    non_toxic = examples.filter("label = 0")
    expected_share_sql = "(coalesce(sum(label * length(text)), 0) + 1) / (coalesce(sum(length(text)), 0) + 2)"
    expected_share = examples.selectExpr(expected_share_sql).first()[0]

    toxic_partials, non_toxic_partials = (
        df.mapInArrow(_count_marker_documents, _COUNTS_SCHEMA)
        for df in (toxic, non_toxic)
    )
    candidates = materialize_lookup_table(
        toxic_partials.groupBy("marker")
        .agg(F.sum("documents").alias("toxic"))
        .filter("toxic > 1")
    )
    non_toxic_counts = (
        non_toxic_partials.join(candidates, "marker", "semi")
        .groupBy("marker")
        .agg(F.sum("documents").alias("others"))
    )
    counts = (
        candidates.unionByName(non_toxic_counts, allowMissingColumns=True)
        .groupBy("marker")
        .agg(F.sum("toxic").alias("toxic"), zeroifnull(F.sum("others")).alias("others"))
    )
    toxic_share = expr("toxic / (toxic + others)")
    non_toxic_term = zeroifnull(
        col("others") * ln((1 - toxic_share) / (1 - expected_share))
    )
    log_likelihood_ratio = (
        col("toxic") * ln(toxic_share / expected_share) + non_toxic_term
    )
    markers = counts.filter(
        (toxic_share >= max(_MARKER_SHARE, expected_share))
        & (log_likelihood_ratio >= _MARKER_EVIDENCE)
    )

    hits = toxic.mapInArrow(_find_marker_positions, _POSITIONS_SCHEMA).join(
        materialize_lookup_table(markers.select("marker", "toxic")), "marker"
    )
    docs_with_hits = toxic.join(
        hits.groupBy("doc_id").agg(
            expr("collect_list(struct(at, words, toxic)) AS hits")
        ),
        "doc_id",
    )
    grouped_passages = docs_with_hits.mapInArrow(
        _extract_passages, "doc_id bigint, text string"
    ).groupBy("text")
    return grouped_passages.agg(expr("min(doc_id) < max(doc_id) AS recurs"))
