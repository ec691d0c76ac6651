"""Near-duplicate detection with SimHash (Charikar, 2002). The search shuffles only ids and fingerprints."""

from __future__ import annotations

import itertools
import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    struct,
    xxhash64,
)

from litlode.llm.batches import sanitize_text, with_arrow_columns
from litlode.llm.groups import find_connected_components
from litlode.llm.hamming import BITS, find_spanning_edges
from litlode.operators.joins import materialize_lookup_table
from litlode.storage.scratch import checkpoint, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        itertools.islice(words, shift, None)
        for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), itertools.repeat(_HASH_SEED)
    )
    bit_votes = np.zeros(BITS, np.int64)
    while digests := b"".join(itertools.islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def simhash(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text"
) -> DataFrame:
    """Add `fingerprint`, a bigint with the bits that are set in more than half of a text's XXH64 shingle hashes.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Every occurrence of a shingle counts. Text
    shorter than `shingle_words` words is treated as one shingle, and text without words gets fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _compute_fingerprint(value, shingle_words)
                for value in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return with_arrow_columns(
        docs, [sanitize_text(text)], "fingerprint bigint", lambda: compute_fingerprints
    )


def _with_group_representative(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add `first`, the smallest `member` of the near-duplicate group, to each (member, fingerprint) row.

    Rows are deduplicated by fingerprint before the search, so exact duplicates do not add to its cost.
    """
    fingerprints = materialize(fingerprints)
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min("member").alias("first"), count("*").alias("rows")
        )
    )
    edges = find_spanning_edges(distinct.select("fingerprint"), max_distance)
    components = materialize_lookup_table(
        find_connected_components(edges).toDF("fingerprint", "component")
    )
    duplicates = checkpoint(
        distinct.join(components, "fingerprint", "left").filter(
            "rows > 1 OR component IS NOT NULL"
        )
    )
    representatives = (
        duplicates.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("first").alias("linked_first"))
    )
    near_matches = duplicates.join(
        materialize_lookup_table(representatives), "component"
    ).select("fingerprint", "linked_first")
    exact_matches = duplicates.filter("component IS NULL").select(
        "fingerprint", "first"
    )
    joined = fingerprints.join(
        materialize_lookup_table(exact_matches.union(near_matches)),
        "fingerprint",
        "left",
    )
    return joined.withColumn("first", coalesce("first", "member"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: str = "text",
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per row, labelling each connected component with its smallest id.

    Fingerprints are connected if their Hamming distance is at most `max_distance`; no match is missed. Texts without
    words are matched like any others. Duplicate rows are preserved. A row with a null id can connect other rows but
    never supplies the component id.
    """
    fingerprints = simhash(
        docs.select(col("doc_id").alias("member"), col(text).alias("text")),
        shingle_words,
    )
    grouped = _with_group_representative(fingerprints.drop("text"), max_distance)
    return grouped.selectExpr(
        "member AS doc_id", "fingerprint", "first AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by `group_near_duplicates`.

    The row with the smallest id is kept, with nulls last. Ties on both id and text are broken arbitrarily.
    """
    member = struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64(text).alias("digest")
    )
    fingerprints = simhash(
        docs.select(member.alias("member"), col(text).alias("text")), shingle_words
    )
    drop_flags = (
        _with_group_representative(fingerprints.drop("text"), max_distance)
        .groupBy("member")
        .agg(
            bool_or(col("member") != col("first")).alias("goes"),
            count("*").alias("rows"),
        )
    )
    join_key = f"member_{uuid.uuid4().hex}"
    duplicates = checkpoint(
        drop_flags.filter("goes OR rows > 1").withColumnRenamed("member", join_key)
    )
    keyed_docs = docs.withColumn(join_key, member)
    tied_keys = duplicates.filter("NOT goes").select(join_key)
    deduplicated = keyed_docs.join(
        materialize_lookup_table(duplicates.select(join_key)), join_key, "left_anti"
    )
    if not tied_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(
                materialize_lookup_table(tied_keys), join_key, "left_semi"
            ).dropDuplicates([join_key])
        )
    return deduplicated.drop(join_key)
