"""Encode chains into blocks and supply each block with the weights it references.

A block contains many complete chains, with features dictionary-encoded against a block-local parameter list.
Training therefore reads integers, and a frequent word emits one row of counts per block instead of one per token.

A parameter is named `<factor>:<feature>` and has one weight per label. A block lists the bias first,
then the transitions out of each label, then its emission features.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from litlode.functions.arrays import get_segment_positions, get_segment_offsets
from litlode.operators.joins import fits_broadcast
from litlode.session import limit_arrow_batch_size
from litlode.storage.scratch import checkpoint

_BLOCK_TOKENS = 100_000
# Maximum scores per block, which reduces the block size when there are many labels.
_BLOCK_SCORES = 4_000_000


class Template(NamedTuple):
    """Feature template that reads the array `column` at `offset` positions from each token.

    The optional `derive` function maps these values to features. It receives each distinct value once per block.
    """

    column: str
    offset: int = 0
    derive: Callable[[pa.Array], pa.Array] | None = None

    @property
    def prefix(self) -> str:
        """Feature name prefix. The bare prefix is the padding feature for positions outside the chain."""
        return f"{self.offset:+d}:" if self.offset else ""


@dataclass(frozen=True)
class ChainSpec:
    """Key columns, labels (in order of preference) and feature templates of a chain model."""

    keys: tuple[str, ...]
    labels: tuple[str, ...] = ("A", "B")
    templates: tuple[Template, ...] = (
        Template("word_feature"),
        Template("case_feature"),
    )

    @property
    def shared_parameters(self) -> list[str]:
        """The bias and transition parameters, listed first in every block."""
        return ["bias:", *(f"trans:{label}" for label in self.labels)]


class Block(NamedTuple):
    """Encoded chains identified by `keys`. `slots[template, token]` indexes `parameters`; `given` holds label IDs."""

    keys: pa.StructArray
    lengths: np.ndarray
    parameters: pa.Array
    slots: np.ndarray
    given: np.ndarray

    def lattice(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the arguments for `litlode.functions.lattice` from weights[parameter, label]."""
        bias = weights[0][:, None]
        transitions = weights[1 : 1 + weights.shape[1], :, None]
        return (
            emission_scores(self.slots, weights.T.copy()) + bias,
            transitions,
            self.lengths,
        )


def emission_scores(slots: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute emission scores[label, token] from weights[label, parameter]."""
    return np.stack(
        [sum(row[template_slots] for template_slots in slots) for row in weights]
    )


def emission_counts(
    slots: np.ndarray, probs: np.ndarray, n_parameters: int
) -> np.ndarray:
    """Compute emission counts[label, parameter] from probs[label, token]."""
    return np.stack(
        [
            sum(
                np.bincount(template_slots, row, n_parameters)
                for template_slots in slots
            )
            for row in probs
        ]
    )


def build_keyed_batch(keys: pa.StructArray, **columns) -> pa.RecordBatch:
    """Build a record batch from the fields of `keys`, followed by `columns`."""
    return pa.record_batch(dict(zip(keys.type.names, keys.flatten())) | columns)


def _build_block(chains: pa.RecordBatch, spec: ChainSpec) -> Block:
    lengths = (
        pc.list_value_length(chains[spec.templates[0].column])
        .to_numpy()
        .astype(np.intp)
    )
    position = get_segment_positions(lengths)
    chain_length = np.repeat(lengths, lengths)

    # Keep both functions non-recursive: the reference cycle would retain every batch until a full garbage collection.
    @functools.cache
    def encode_column(column: str) -> tuple[pa.Array, np.ndarray]:
        elements = chains[column].flatten().cast(pa.string()).dictionary_encode()
        return elements.dictionary, elements.indices.to_numpy().astype(np.intp)

    @functools.cache
    def encode_features(
        column: str, derive: Callable | None
    ) -> tuple[pa.Array, np.ndarray]:
        elements, codes = encode_column(column)
        if derive is None:
            return elements, codes
        features = derive(elements).dictionary_encode()
        return features.dictionary, features.indices.to_numpy().astype(np.intp)[codes]

    names = [pa.array(spec.shared_parameters)]
    slots = []
    for template in spec.templates:
        values, codes = encode_features(template.column, template.derive)
        if template.offset:
            in_bounds = (position + template.offset >= 0) & (
                position + template.offset < chain_length
            )
            codes = np.where(in_bounds, np.roll(codes, -template.offset), len(values))
            values = pa.concat_arrays([values, pa.array([""])])
        slots.append(codes + sum(map(len, names)))
        names.append(pc.binary_join_element_wise(f"emit:{template.prefix}", values, ""))
    gold_labels = pc.index_in(
        chains["given"].flatten(), pa.array(spec.labels)
    ).to_numpy()
    keys = chains.select(list(spec.keys)).to_struct_array()
    return Block(keys, lengths, pa.concat_arrays(names), np.stack(slots), gold_labels)


def _serialize_block(block: Block) -> pa.RecordBatch:
    def serialize_field(values: pa.Array | np.ndarray) -> pa.Array:
        if isinstance(values, np.ndarray):
            return pa.array([values.astype("<i4").tobytes()])
        return pa.ListArray.from_arrays([0, len(values)], values)

    return pa.record_batch(
        {name: serialize_field(values) for name, values in block._asdict().items()}
    )


def _deserialize_block(row: pa.RecordBatch) -> Block:
    lengths, slots, gold_labels = (
        np.frombuffer(row[name][0].as_buffer(), "<i4").astype(np.intp)
        for name in ("lengths", "slots", "given")
    )
    return Block(
        row["keys"].flatten(),
        lengths,
        row["parameters"].flatten(),
        slots.reshape(-1, lengths.sum()),
        gold_labels,
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], spec: ChainSpec, is_stored: bool
) -> Iterator[Block]:
    block_tokens = min(_BLOCK_TOKENS, 1 + _BLOCK_SCORES // (1 + len(spec.labels)))
    for batch in batches:
        if is_stored:
            yield from (
                _deserialize_block(batch.slice(i, 1)) for i in range(len(batch))
            )
            continue
        block_ids = (
            get_segment_offsets(
                pc.list_value_length(batch[spec.templates[0].column]).to_numpy()
            )
            // block_tokens
        )
        for _, start, count in zip(
            *np.unique(block_ids, return_index=True, return_counts=True)
        ):
            yield _build_block(batch.slice(start, count), spec)


def _make_weight_lookup(
    weights: pa.Table | pa.RecordBatch, n_labels: int
) -> Callable[[Block], np.ndarray]:
    """Index a model once, so looking up `weights[parameter, label]` scales only with the block's parameter count."""
    parameter_index = pd.Index(np.asarray(weights["parameter"]), dtype=object)
    matrix = np.append(
        np.asarray(pc.list_flatten(weights["weight"])), np.zeros(n_labels)
    ).reshape(-1, n_labels)
    return lambda block: matrix[
        parameter_index.get_indexer(
            pd.Index(np.asarray(block.parameters), dtype=object)
        )
    ]


def broadcast_weights(weights: DataFrame) -> Broadcast:
    """Send a model that was measured and found small to every executor."""
    return weights.sparkSession.sparkContext.broadcast(
        weights.select("parameter", "weight").toArrow().combine_chunks()
    )


@dataclass(frozen=True)
class Blocks:
    """Non-empty chains processed as blocks, either encoded on the fly in each partition or `stored` one per row."""

    rows: DataFrame
    spec: ChainSpec
    key_schema: str
    is_stored: bool = False

    @classmethod
    def of(
        cls, chains: DataFrame | Blocks, spec: ChainSpec, labelled: bool = False
    ) -> Blocks:
        """Wrap chains as blocks, reading the `label` column only if `labelled`. Return `Blocks` input unchanged."""
        if isinstance(chains, Blocks):
            return chains
        limit_arrow_batch_size(chains.sparkSession)
        columns = dict.fromkeys(
            [*spec.keys, *(template.column for template in spec.templates)]
        )
        gold_labels = col("label") if labelled else array().cast("array<string>")
        key_schema = ", ".join(
            f"{key} {chains.schema[key].dataType.simpleString()}" for key in spec.keys
        )
        return cls(
            chains.select(*columns, gold_labels.alias("given")), spec, key_schema
        )

    def stored(self) -> Blocks:
        """Serialize and checkpoint the blocks for reuse across passes."""
        if self.is_stored:
            return self
        payload_schema = (
            "lengths binary, parameters array<string>, slots binary, given binary"
        )
        rows = self.map(
            _serialize_block, f"keys array<struct<{self.key_schema}>>, {payload_schema}"
        )
        rows_with_id = rows.withColumn("block_id", monotonically_increasing_id())
        return replace(self, rows=checkpoint(rows_with_id), is_stored=True)

    def map(self, func: Callable[[Block], pa.RecordBatch], schema: str) -> DataFrame:
        """Apply `func` to each block and return the resulting rows."""
        spec, is_stored = self.spec, self.is_stored
        return self.rows.mapInArrow(
            lambda batches: map(func, _iter_blocks(batches, spec, is_stored)), schema
        )

    def apply(
        self,
        model: DataFrame,
        func: Callable[[Block, np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Call `map_with_weights` with a model in long format (factor, feature, label, weight)."""
        label_weights = [
            F.max(when(col("label") == label, col("weight")))
            for label in self.spec.labels
        ]
        by_parameter = model.groupBy(
            concat_ws(":", "factor", "feature").alias("parameter")
        )
        weights = checkpoint(
            by_parameter.agg(array(*map(zeroifnull, label_weights)).alias("weight"))
        )
        return self.map_with_weights(
            func,
            schema,
            broadcast_weights(weights) if fits_broadcast(weights) else weights,
        )

    def map_with_weights(
        self,
        func: Callable[[Block, np.ndarray], pa.RecordBatch],
        schema: str,
        weights: DataFrame | Broadcast,
    ) -> DataFrame:
        """Apply `func` to each block and its `weights[parameter, label]`. Missing weights default to 0.

        Unless they come from `broadcast_weights`, weights are joined so each block receives only its own parameters.
        """
        spec, is_stored = self.spec, self.is_stored

        def map_with_broadcast(batches):
            get_lookup = functools.cache(
                lambda: _make_weight_lookup(weights.value, len(spec.labels))
            )
            return (
                func(block, get_lookup()(block))
                for block in _iter_blocks(batches, spec, is_stored)
            )

        def map_joined_blocks(batches):
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                block = _deserialize_block(row)
                block_weights = pa.RecordBatch.from_struct_array(
                    row["weights"].flatten()
                )
                yield func(
                    block, _make_weight_lookup(block_weights, len(spec.labels))(block)
                )

        if isinstance(weights, Broadcast):
            return self.rows.mapInArrow(map_with_broadcast, schema)
        rows = self.stored().rows
        matched_weights = rows.selectExpr(
            "block_id", "explode(parameters) AS parameter"
        ).join(weights.hint("merge"), "parameter")
        weights_by_block = matched_weights.groupBy("block_id").agg(
            collect_list(struct("parameter", "weight")).alias("weights")
        )
        return rows.join(weights_by_block.hint("merge"), "block_id", "left").mapInArrow(
            map_joined_blocks, schema
        )
