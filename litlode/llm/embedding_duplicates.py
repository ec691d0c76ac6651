"""Detect near-duplicate embeddings: generate and filter candidate pairs with binary codes, then verify with exact cosines.

Each unit vector is encoded as the direction and radius of its offset from the centroid, so the more similar the vectors
are, the tighter the error bounds. Candidates are generated in the buckets of a `DirectionIndex`, which hold only the
codes. A pair is verified against the full vectors if its estimate plus the confidence margin reaches the threshold.

Tasks return edge counts and star edges, never the full pair list. Skewed buckets are split into tiles, and comparisons
within a clique are skipped: vectors within half the threshold angle of the same leader are guaranteed to match.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from litlode.functions.arrays import to_list_array, to_matrix
from litlode.llm.batches import slice_batches, tree_sum, with_arrow_columns
from litlode.llm.binary_codes import Quantizer
from litlode.llm.direction_index import DirectionIndex
from litlode.llm.groups import find_connected_components, reduce_to_star_edges
from litlode.llm.words import to_bytes_and_offsets
from litlode.operators.joins import broadcast_if_small, materialize_lookup_table
from litlode.session import estimate_partitions_for_rows
from litlode.storage.scratch import checkpoint, materialize

_BUCKET_KEYS = ["dimensions", "band", "key"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]
_ROUNDING_TOLERANCE = 1e-9
_ENTRY_BYTES = 160
_RADIUS_STEPS = 256
_CODES_SCHEMA = "vec_id bigint, dimensions int, code binary, factors array<float>, radius double, keys binary"
_CORE_BAND = -1

log = logging.getLogger(__name__)


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors, rescaling them first to avoid overflow and underflow."""
    matrix = to_matrix(vectors)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    lengths = vectors.value_lengths().to_numpy()
    return (
        (int(length), np.flatnonzero(lengths == length))
        for length in np.unique(lengths)
    )


def _compute_centroid_offsets(
    vectors: pa.Array, centroid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's direction and radius from the centroid, or from the origin if their dimensions differ."""
    unit_vectors = _normalize_vectors(vectors)
    offsets = (
        unit_vectors - centroid
        if unit_vectors.shape[1] == len(centroid)
        else unit_vectors
    )
    radii = np.linalg.norm(offsets, axis=1, keepdims=True).clip(_ROUNDING_TOLERANCE)
    return (
        np.where(radii > _ROUNDING_TOLERANCE, offsets / radii, unit_vectors),
        radii[:, 0],
    )


def _compute_centroid_and_radii(
    vectors_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the centroid of the unit vectors with the most common dimension, and a histogram (radii, counts) of all offsets."""
    size_counts_df = vectors_df.groupBy(F.size("vector").alias("size")).count()
    total, most_common = size_counts_df.agg(
        F.sum("count"), F.max(struct("count", "size"))
    ).first()
    if not total:
        return np.zeros(0), np.zeros(0), np.zeros(0)
    count, size = most_common
    common_size_df = vectors_df.filter(F.size("vector") == size).select("vector")
    num_bins = 2 * _RADIUS_STEPS + 1
    centroid = (
        tree_sum(
            common_size_df,
            size,
            lambda batches: (
                _normalize_vectors(batch["vector"]).sum(axis=0) for batch in batches
            ),
        )
        / count
    )

    def compute_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        bin_indices = (
            np.rint(
                _compute_centroid_offsets(batch["vector"], centroid)[1] * _RADIUS_STEPS
            )
            for batch in batches
        )
        return (
            np.bincount(indices.astype(np.int64), minlength=num_bins)
            for indices in bin_indices
        )

    counts = tree_sum(common_size_df, num_bins, compute_histograms)
    counts[_RADIUS_STEPS] += total - count
    return centroid, np.flatnonzero(counts) / _RADIUS_STEPS, counts[counts > 0]


class _SimilaritySearch:
    """The executor-side steps of the similarity search."""

    def __init__(
        self,
        index: DirectionIndex,
        centroid: np.ndarray,
        threshold: float,
        confidence: float,
    ):
        self.index = index
        self.centre = centroid
        self.threshold = threshold
        self.confidence = confidence
        self.quantizers: dict[int, Quantizer] = {}

    def quantizer(self, dimensions: int) -> Quantizer:
        if dimensions not in self.quantizers:
            self.quantizers[dimensions] = Quantizer(dimensions, self.index.seed)
        return self.quantizers[dimensions]

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for dimensions, indices in _group_by_dimension(batch["vector"]):
                rows = batch.take(indices)
                directions, radii = _compute_centroid_offsets(
                    rows["vector"], self.centre
                )
                codes, factors = self.quantizer(dimensions).encode(directions)
                id_columns = {
                    "vec_id": rows["vec_id"],
                    "dimensions": np.full(len(rows), dimensions, np.int32),
                }
                code_columns = {
                    "code": list(map(bytes, codes)),
                    "factors": to_list_array(factors),
                    "radius": radii,
                }
                yield pa.record_batch(
                    id_columns
                    | code_columns
                    | {"keys": self.index.keys(directions, radii)}
                )

    def open_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a tile's candidate pairs: those not ruled out by their codes or covered by a clique or an earlier band."""
        dimensions, band, _, low, high = (tile[name][0].as_py() for name in _TILE_KEYS)
        rows, columns = (
            np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
        )
        if len(tile) < 2 or not (len(rows) and len(columns)):
            return rows[:0], rows[:0]
        codes = to_bytes_and_offsets(tile["code"].combine_chunks())[0].reshape(
            len(tile), -1
        )
        factors = to_matrix(tile["factors"]).astype(np.float32)
        estimates, errors = self.quantizer(dimensions).estimate(
            codes, factors, rows, columns
        )
        # By the law of cosines, similarity is 1 - (r^2 + s^2) / 2 + r * s * c for offsets with radii r and s and cosine c.
        radii = tile["radius"].to_numpy()
        row_radii = radii[rows, None].astype(np.float32)
        column_radii = radii[columns].astype(np.float32)
        upper_bounds = (
            estimates + self.confidence * errors
        ) * row_radii * column_radii - column_radii**2 / 2
        row_indices, column_indices = np.nonzero(
            upper_bounds >= self.threshold - 1 + row_radii**2 / 2
        )
        left = rows[row_indices]
        right = columns[column_indices]

        in_clique = tile["leader"].is_valid().to_numpy()
        leaders = tile["leader"].fill_null(0).to_numpy()
        same_clique = (
            in_clique[left] & in_clique[right] & (leaders[left] == leaders[right])
        )
        covered_by_core = self.index.in_core(np.maximum(radii[left], radii[right])) & (
            band != _CORE_BAND
        )
        is_candidate = (
            ~same_clique & ~covered_by_core & ((left < right) | (low != high))
        )
        left = left[is_candidate]
        right = right[is_candidate]
        if band > 0 and len(left):
            earlier_keys = np.frombuffer(
                b"".join(tile["earlier_keys"].to_pylist()), self.index.key_type
            )
            for keys in earlier_keys.reshape(len(tile), band).T:
                is_candidate = keys[left] != keys[right]
                left = left[is_candidate]
                right = right[is_candidate]
        return left, right

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows that appear in a candidate pair and therefore need their full vectors."""
        return tile.take(np.union1d(*self.open_pairs(tile)))

    def recompute(self, tile: pa.Table) -> pa.Table:
        """Verify a screened tile's candidate pairs with exact cosines and return each vector's edge count and star root."""
        left, right = self.open_pairs(tile)
        unit_vectors = _normalize_vectors(tile["vector"])
        sources, offsets = np.unique(left, return_index=True)
        cosines = [
            unit_vectors[targets] @ unit_vectors[source]
            for source, targets in zip(sources, np.split(right, offsets[1:]))
        ]
        is_match = np.concatenate([[], *cosines]) >= self.threshold
        rows, roots = reduce_to_star_edges(left[is_match], right[is_match])
        ids = tile["vec_id"].to_numpy()
        degrees = np.bincount(np.concatenate([left[is_match], right[is_match]]))
        return pa.table({"src": ids[rows], "dst": ids[roots], "links": degrees[rows]})


def _compute_cosine_similarities(first: pa.Array, second: pa.Array) -> list[np.ndarray]:
    cosines = np.zeros(len(first))
    for _, indices in _group_by_dimension(first):
        cosines[indices] = (
            _normalize_vectors(first.take(indices))
            * _normalize_vectors(second.take(indices))
        ).sum(axis=1)
    return [cosines]


def _find_cliques(
    skewed_entries_df: DataFrame, vectors_df: DataFrame, threshold: float
) -> DataFrame:
    """Return (vec_id, leader) for vectors within half the threshold angle of the leader of one of their buckets."""
    candidates_df = checkpoint(skewed_entries_df.select("vec_id", "leader").distinct())
    leaders_df = vectors_df.toDF("leader", "centre").join(
        materialize_lookup_table(candidates_df.select("leader").distinct()), "leader"
    )
    pairs_df = candidates_df.join(vectors_df, "vec_id").join(
        materialize_lookup_table(leaders_df), "leader"
    )
    scored_df = with_arrow_columns(
        pairs_df,
        [col("vector"), col("centre")],
        "cosine double",
        lambda: _compute_cosine_similarities,
    )
    matches_df = scored_df.filter(
        col("cosine") >= math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    )
    return matches_df.groupBy("vec_id").agg(
        min_by("leader", xxhash64("leader")).alias("leader")
    )


def _explode_to_buckets(codes_df: DataFrame, index: DirectionIndex) -> DataFrame:
    """Explode each code into one row per bucket, carrying its earlier band keys to deduplicate pairs across bands."""
    key_width = index.key_type.itemsize
    first_band = when(index.in_core(col("radius")), _CORE_BAND).otherwise(0)
    banded_df = codes_df.withColumn(
        "band",
        explode(sequence(first_band, expr(f"int(length(keys) div {key_width}) - 1"))),
    )
    key_expr = f"substr(keys, {key_width} * band + 1, if(band = {_CORE_BAND}, 0, {key_width})) AS key"
    return banded_df.selectExpr(
        "*", key_expr, f"substr(keys, 1, {key_width} * band) AS earlier_keys"
    ).drop("keys")


def _replicate_to_tiles(
    entries_df: DataFrame, skewed_buckets_df: DataFrame, tile_rows: int
) -> DataFrame:
    """Replicate each entry to the tiles (low, high) that pair its block with the other blocks of its bucket.

    Only skewed buckets have multiple blocks. Each clique gets its own blocks, which are not paired with each other.
    """
    bucket_window = Window.partitionBy(*_BUCKET_KEYS)
    sizes_df = (
        entries_df.join(skewed_buckets_df, _BUCKET_KEYS, "left_semi")
        .groupBy(*_BUCKET_KEYS, struct("leader").alias("clique"))
        .count()
    )
    block_ranges_df = sizes_df.withColumn(
        "own", ceil(col("count") / tile_rows)
    ).withColumns(
        {
            "first": F.sum("own").over(bucket_window.orderBy("clique")) - col("own"),
            "blocks": F.sum("own").over(bucket_window),
        }
    )
    with_ranges_df = entries_df.withColumn("clique", struct("leader")).join(
        materialize_lookup_table(block_ranges_df), [*_BUCKET_KEYS, "clique"], "left"
    )
    block_id = expr("coalesce(first + pmod(xxhash64(vec_id), own), 0)")
    other_blocks = expr("""explode(CASE
        WHEN blocks IS NULL THEN array(0L)
        WHEN leader IS NULL THEN sequence(0, blocks - 1)
        WHEN own < blocks THEN transform(sequence(first + own, first + blocks - 1), other -> other % blocks)
        END)""")
    paired_df = with_ranges_df.withColumn("block", block_id).withColumn(
        "other", other_blocks
    )
    tile_cols = least("block", "other").alias("low"), greatest("block", "other").alias(
        "high"
    )
    return paired_df.select(
        *_BUCKET_KEYS,
        *tile_cols,
        "block",
        "vec_id",
        "leader",
        "code",
        "factors",
        "radius",
        "earlier_keys",
    )


def _apply_per_tile(
    df: DataFrame,
    num_partitions: int,
    tile_fn: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    grouped_tiles = df.repartition(num_partitions, *_TILE_KEYS).groupBy(*_TILE_KEYS)
    return grouped_tiles.applyInArrow(lambda tile: tile_fn(tile), schema)


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return all_finite & exists(vector, lambda value: value != 0)


def group_duplicate_embeddings(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    confidence: float = 3.5,
    bucket_rows: int = 256,
    tile_rows: int = 1024,
    seed: int = 42,
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors with cosine similarity of at least `threshold` and return (vec_id, n_links, component_id, kept) per ID.

    Pairs below the threshold are never linked. The index misses a pair exactly at the threshold with probability
    at most about `miss_rate`, and closer pairs far less often. Index size scales with the logarithm of that rate, and
    the fraction of all pairs that fall in its buckets is logged. `confidence` is the margin in standard errors.
    `component_id` is the minimum ID in the connected component, and that vector is marked `kept`.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked, nor are pairs
    with different dimensions. Rows are deduplicated by ID, keeping the minimum valid vector. A null ID has
    no links and no component, and is kept. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")
    min_valid_vector = F.min(
        when(_is_valid_vector(col(vector_col)), col(vector_col))
    ).alias("vector")
    deduplicated_df = materialize(
        embeddings_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
            min_valid_vector
        )
    )
    vectors_df = deduplicated_df.dropna()
    centroid, radii, counts = _compute_centroid_and_radii(vectors_df)
    index = DirectionIndex.planned(
        radii,
        counts,
        1 - np.linalg.norm(centroid),
        threshold,
        miss_rate,
        bucket_rows,
        seed,
    )
    search = _SimilaritySearch(index, centroid, threshold, confidence)
    codes_df = materialize(vectors_df.mapInArrow(search.encode, _CODES_SCHEMA))
    entries_df = _explode_to_buckets(codes_df, index)

    leader = min_by("vec_id", xxhash64("vec_id")).alias("leader")
    pair_metrics = Observation()
    buckets_df = entries_df.groupBy(*_BUCKET_KEYS).agg(
        F.count("*").alias("rows"), leader
    )
    observed_df = buckets_df.observe(
        pair_metrics, expr("coalesce(sum(rows * (rows - 1D)), 0) AS pairs")
    )
    skewed_buckets_df = broadcast_if_small(
        materialize(observed_df.filter(col("rows") > tile_rows).drop("rows"))
    )
    log.info(
        "embedding index: its buckets hold %.3g of all pairs",
        pair_metrics.get["pairs"] / max(counts.sum(), 1) ** 2,
    )
    cliques_df = materialize_lookup_table(
        _find_cliques(
            entries_df.join(skewed_buckets_df, _BUCKET_KEYS), vectors_df, threshold
        )
    )
    tiles_df = _replicate_to_tiles(
        _explode_to_buckets(codes_df.join(cliques_df, "vec_id", "left"), index),
        skewed_buckets_df.drop("leader"),
        tile_rows,
    )
    band_counts = index.bands(radii)
    total_entry_bytes = counts @ (
        band_counts * (_ENTRY_BYTES + band_counts * index.key_type.itemsize / 2)
    )
    num_partitions = estimate_partitions_for_rows(
        embeddings_df.sparkSession, int(total_entry_bytes), 1
    )
    candidates_df = _apply_per_tile(
        tiles_df, num_partitions, search.screen, tiles_df.schema
    ).join(vectors_df.hint("merge"), "vec_id")
    verified_edges_df = _apply_per_tile(
        candidates_df,
        num_partitions,
        search.recompute,
        "src bigint, dst bigint, links bigint",
    )
    clique_sizes_df = materialize_lookup_table(cliques_df.groupBy("leader").count())
    clique_edges_df = cliques_df.join(clique_sizes_df, "leader").selectExpr(
        "vec_id", "leader", "count - 1"
    )

    edges_df = materialize(verified_edges_df.union(clique_edges_df))
    components_df = checkpoint(find_connected_components(edges_df.drop("links")))
    component_ids_df = materialize_lookup_table(
        components_df.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    degrees_df = edges_df.groupBy(col("src").alias("node")).agg(
        F.sum("links").alias("n_links")
    )
    linked_df = (
        components_df.join(component_ids_df, "component")
        .join(degrees_df, "node", "left")
        .withColumnRenamed("node", "vec_id")
    )
    result_df = deduplicated_df.join(linked_df, "vec_id", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return result_df.withColumn("kept", expr("vec_id <=> component_id"))
