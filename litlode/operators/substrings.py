"""Substring search for terms, including inside longer words, without comparing every term to every sentence."""

from __future__ import annotations

import functools
import math

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from litlode.operators.joins import row_bytes, table_bytes
from litlode.operators.matching import dedupe_terms
from litlode.operators.ordering import running_totals
from litlode.operators.text import SENTENCE_KEY
from litlode.session import BROADCAST_BYTES
from litlode.storage.scratch import checkpoint, materialize

# Approximate ratio of an automaton's memory usage to the size of its term table.
_AUTOMATON_SIZE_FACTOR = 8
_MIN_SHARD_BYTES = 1024


def _scan(sentences: DataFrame, terms: DataFrame) -> DataFrame:
    """Find a shard's terms in one pass per sentence (Aho and Corasick, 1975). Spark has no built-in equivalent."""
    automaton = ahocorasick.Automaton()
    for term in terms.select("term").toArrow()["term"].to_pylist():
        automaton.add_word(term, term)
    automaton.make_automaton()
    broadcast_automaton = sentences.sparkSession.sparkContext.broadcast(automaton)

    def search_batches(batches):
        for batch in batches:
            first_offsets = {}
            for row_idx, sentence in enumerate(
                batch["sentence"].to_pylist() if len(broadcast_automaton.value) else ()
            ):
                for end, term in broadcast_automaton.value.iter(sentence):
                    first_offsets.setdefault((row_idx, term), end + 1 - len(term))
            if first_offsets:
                row_indices, matched_terms = zip(*first_offsets)
                hits = (
                    batch.drop_columns("sentence")
                    .take(list(row_indices))
                    .append_column("term", pa.array(matched_terms))
                )
                yield hits.append_column(
                    "first_offset", pa.array(first_offsets.values(), pa.int32())
                )

    schema = f"{sentences.select(*SENTENCE_KEY).schema.toDDL()}, term string, first_offset int"
    return sentences.mapInArrow(search_batches, schema).join(broadcast(terms), "term")


def substring_hits(sentences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per sentence, kind and term that occurs as an exact substring, with its 0-based `first_offset`.

    A vocabulary too large to broadcast is split into broadcastable shards, and the sentences are materialized and
    scanned once per shard. The text is never shuffled in either case.
    """
    terms = checkpoint(dedupe_terms(vocabulary.filter("term != ''")))
    shard_bytes = max(
        _MIN_SHARD_BYTES,
        BROADCAST_BYTES.of(terms.sparkSession) // _AUTOMATON_SIZE_FACTOR,
    )
    sentences, shards = sentences.select(*SENTENCE_KEY, "sentence"), [terms]
    if (num_shards := math.ceil(table_bytes(terms) / shard_bytes)) > 1:
        cumulative_sizes = checkpoint(
            running_totals(terms, {"bytes": row_bytes(terms)}, ["term", "kind"])
        )
        shards = [
            cumulative_sizes.filter(f"(bytes - 1) div {shard_bytes} = {shard}")
            for shard in range(num_shards)
        ]
        sentences = materialize(sentences)
    hits = functools.reduce(
        DataFrame.union, (_scan(sentences, shard) for shard in shards)
    )
    return hits.select(*SENTENCE_KEY, "kind", "term", "term_ord", "first_offset")
