"""Randomised singular value decomposition (Halko, Martinsson and Tropp, 2011) of a large sparse square matrix.

The matrix is a DataFrame of tiles, and each tall factor is a DataFrame of row blocks. Multiplication joins every tile
with its matching block and sums the partial products by block. A task holds one tile and one block at a time, and
only the factors' small Gram matrices are collected to the driver.

Indexes are assigned to blocks round-robin. If they are ranks by weight, this spreads the heavy rows and columns, and
therefore the entries, evenly and avoids skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from litlode.functions.arrays import iter_single_row_batches, to_list_array, to_matrix
from litlode.operators.sums import sum_arrays
from litlode.session import MATRIX_TILE_ENTRIES, get_parallelism
from litlode.storage.scratch import checkpoint

# A block has one row per this many entries of a full tile, so blocks and tiles are about the same size.
_ENTRIES_PER_BLOCK_ROW = 32
# Factors are stored in single precision, so Gram eigenvalues below this fraction of the largest are noise.
_RANK_TOLERANCE = 1e-10
_ENTRY_DTYPE = np.dtype([("row", "<i4"), ("column", "<i4"), ("value", "<f4")])
_TILE_KEY = ("row_block", "column_block")


class Factor(NamedTuple):
    """A tall matrix: materialised `blocks` (block, columns) times the small matrix `mix`. Missing blocks are zero."""

    blocks: DataFrame
    mix: np.ndarray


def _unpack_columns(row: pa.RecordBatch, mix: np.ndarray) -> np.ndarray:
    """Deserialise one factor block and apply `mix`. The result is transposed so that each column is contiguous."""
    return mix.T @ np.frombuffer(row["columns"][0].as_buffer(), "<f4").reshape(
        len(mix), -1
    )


def _pack_columns(columns: np.ndarray) -> list[bytes]:
    return [columns.astype("<f4").tobytes()]


def _random_values(indexes: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Generate a column of pseudorandom values in [-1, 1) for each index, independent of the block layout."""
    keys = np.random.default_rng(seed).integers(
        0, 2**64, (3, width, 1), np.uint64
    ) | np.uint64(1)
    hashes = indexes.astype(np.uint64) + np.uint64(1)
    for key in keys:
        hashes = (hashes ^ hashes >> np.uint64(31)) * key
    return hashes.view(np.int64) / 2.0**63


@dataclass(frozen=True)
class TiledMatrix:
    """A square matrix of `size` rows, partitioned into a `blocks` by `blocks` grid of tiles."""

    tiles: DataFrame
    size: int
    blocks: int

    @classmethod
    def of(cls, entries: DataFrame, size: int) -> TiledMatrix:
        """Build from materialised (row, column, value) entries, about `spark.litlode.matrixTileEntries` per tile."""
        spark = entries.sparkSession
        entries_per_tile = MATRIX_TILE_ENTRIES.of(spark)
        num_tiles = max(get_parallelism(spark), entries.count() / entries_per_tile)
        num_blocks = math.ceil(
            max(math.sqrt(num_tiles), size * _ENTRIES_PER_BLOCK_ROW / entries_per_tile)
        )

        def pack_tile(tile: pa.Table) -> pa.Table:
            fields = (
                tile["row"].to_numpy() // num_blocks,
                tile["column"].to_numpy() // num_blocks,
                tile["value"].to_numpy(),
            )
            packed = pa.array([np.rec.fromarrays(fields, _ENTRY_DTYPE).tobytes()])
            row_block, column_block = divmod(tile["tile"][0].as_py(), num_blocks)
            return pa.table(
                {
                    "row_block": [row_block],
                    "column_block": [column_block],
                    "entries": packed,
                }
            )

        # Spark sorts by a single numeric key much faster than by a composite key.
        keyed_entries = entries.selectExpr(
            "*", f"row % {num_blocks}L * {num_blocks} + column % {num_blocks}L AS tile"
        )
        grouped = keyed_entries.repartition(
            _choose_partition_count(num_blocks, entries), "tile"
        ).groupBy("tile")
        schema = "row_block bigint, column_block bigint, entries binary"
        return cls(
            checkpoint(grouped.applyInArrow(pack_tile, schema)), size, num_blocks
        )

    @property
    def height(self) -> int:
        """The number of rows per block."""
        return -(-self.size // self.blocks)

    def random_factor(self, width: int, seed: int) -> Factor:
        row_offsets = np.arange(self.height) * self.blocks
        spark = self.tiles.sparkSession

        def generate_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_single_row_batches(batches):
                values = _random_values(row_offsets + row["id"][0].as_py(), width, seed)
                yield pa.record_batch(
                    {"block": row["id"], "columns": _pack_columns(values)}
                )

        return Factor(
            spark.range(self.blocks).mapInArrow(
                generate_blocks, "block bigint, columns binary"
            ),
            np.eye(width),
        )

    def factor_of(self, vectors: DataFrame, width: int) -> Factor:
        """Build a factor from (index, vector) rows with vectors of length `width`. Missing rows are zero."""
        num_blocks, height = self.blocks, self.height

        def pack_block(block: pa.Table) -> pa.Table:
            columns = np.zeros((width, height))
            columns[:, block["index"].to_numpy() // num_blocks] = to_matrix(
                block["vector"]
            ).T
            return pa.table(
                {"block": block["block"][:1], "columns": _pack_columns(columns)}
            )

        partitioned = vectors.selectExpr(
            f"index % {num_blocks}L AS block", "index", "vector"
        ).repartition(num_blocks, "block")
        return Factor(
            partitioned.groupBy("block").applyInArrow(
                pack_block, "block bigint, columns binary"
            ),
            np.eye(width),
        )

    def times(
        self, factor: Factor, transposed: bool = False
    ) -> tuple[Factor, np.ndarray, np.ndarray]:
        """Multiply by a factor and return the product's SVD, `U @ diag(s) @ V.T`, as (U, s, V) with `s` descending.

        U is orthonormal, and has fewer columns than the factor if the product is rank-deficient.
        """
        source, target = ("row", "column") if transposed else ("column", "row")
        mix = factor.mix
        height = self.height
        width = factor.mix.shape[1]

        def multiply_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_single_row_batches(batches):
                entries = np.frombuffer(row["entries"][0].as_buffer(), _ENTRY_DTYPE)
                sources, targets = entries[source].astype(np.intp), entries[
                    target
                ].astype(np.intp)
                values = entries["value"].astype(np.float64)
                product = [
                    np.bincount(targets, values * column[sources], height)
                    for column in _unpack_columns(row, mix)
                ]
                yield pa.record_batch(
                    {
                        "block": row[f"{target}_block"],
                        "columns": _pack_columns(np.stack(product)),
                    }
                )

        def sum_partial_products(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width, height))
            for row in iter_single_row_batches(batches):
                total += np.frombuffer(row["columns"][0].as_buffer(), "<f4").reshape(
                    total.shape
                )
            gram = to_list_array((total @ total.T).reshape(1, -1))
            yield pa.record_batch(
                {
                    "block": [key[0].as_py()],
                    "columns": _pack_columns(total),
                    "gram": gram,
                }
            )

        replicated_blocks = factor.blocks.selectExpr(
            f"block AS {source}_block",
            f"explode(sequence(0L, {self.blocks - 1})) AS {target}_block",
            "columns",
        )
        tiles, replicated_blocks = (
            df.repartition(_choose_partition_count(self.blocks, df), *_TILE_KEY)
            for df in (self.tiles, replicated_blocks)
        )
        partial_products = tiles.join(
            replicated_blocks.hint("merge"), list(_TILE_KEY)
        ).mapInArrow(multiply_tiles, "block bigint, columns binary")
        by_block = partial_products.repartition(self.blocks, "block").groupBy("block")
        product = checkpoint(
            by_block.applyInArrow(
                sum_partial_products, "block bigint, columns binary, gram array<double>"
            )
        )

        eigenvalues, eigenvectors = np.linalg.eigh(
            sum_arrays(product, "gram", width**2).reshape(width, width)
        )
        significant_indexes = np.flatnonzero(
            eigenvalues > _RANK_TOLERANCE * eigenvalues[-1]
        )[::-1]
        singular_values = np.sqrt(eigenvalues[significant_indexes])
        return (
            Factor(
                product.drop("gram"),
                eigenvectors[:, significant_indexes] / singular_values,
            ),
            singular_values,
            eigenvectors[:, significant_indexes],
        )

    def rows_of(self, factor: Factor) -> DataFrame:
        """Convert a factor to (index, vector) rows. The all-zero rows of missing blocks are omitted."""
        mix = factor.mix
        size = self.size
        num_blocks = self.blocks

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_single_row_batches(batches):
                indexes = np.arange(row["block"][0].as_py(), size, num_blocks)
                vectors = _unpack_columns(row, mix).T[: len(indexes)].astype(np.float32)
                yield pa.record_batch(
                    {"index": indexes, "vector": to_list_array(vectors)}
                )

        return factor.blocks.mapInArrow(
            unpack_blocks, "index bigint, vector array<float>"
        )


def _choose_partition_count(num_blocks: int, df: DataFrame) -> int:
    """Target about four tiles per partition, with the session's parallelism as the minimum partition count."""
    return max(get_parallelism(df.sparkSession), num_blocks**2 // 4)


def randomized_svd(
    matrix: TiledMatrix,
    rank: int,
    oversampling: int = 20,
    power_steps: int = 2,
    seed: int = 42,
) -> tuple[Factor, np.ndarray]:
    """Return the top `rank` left singular vectors and singular values, or all of them if the matrix has fewer.

    Each power iteration (`power_steps`) costs two more passes over the tiles, and helps if the values decay slowly.
    """
    right = matrix.random_factor(rank + oversampling, seed)
    for _ in range(1 + power_steps):
        left, singular_values, _ = matrix.times(right)
        if not len(singular_values):
            return left, singular_values
        right, singular_values, rotation = matrix.times(left, transposed=True)
    return left._replace(mix=left.mix @ rotation[:, :rank]), singular_values[:rank]
