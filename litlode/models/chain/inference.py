"""Chain model inference. The chains are not shuffled when the model is small enough to broadcast."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from litlode.functions.arrays import (
    get_segment_ids,
    get_segment_positions,
    get_segment_offsets,
    to_list_array,
)
from litlode.functions.lattice import (
    viterbi_decode,
    forward_backward,
    compute_span_probabilities,
)
from litlode.models.chain.blocks import Block, Blocks, ChainSpec, build_keyed_batch


def chain_marginals(
    chains: DataFrame, weights: DataFrame, spec: ChainSpec
) -> DataFrame:
    """Return one row per token with its `pos`, exact marginal `probs` in label order, and its chain's `log_z`."""

    def compute_marginals(block: Block, block_weights: np.ndarray) -> pa.RecordBatch:
        posterior = forward_backward(*block.lattice(block_weights))
        chain_ids = get_segment_ids(block.lengths)
        return build_keyed_batch(
            block.keys.take(chain_ids),
            pos=get_segment_positions(block.lengths).astype(np.int32),
            probs=to_list_array(posterior.probs.T),
            log_z=posterior.log_z[chain_ids],
        )

    blocks = Blocks.of(chains, spec)
    return blocks.apply(
        weights,
        compute_marginals,
        f"{blocks.key_schema}, pos int, probs array<double>, log_z double",
    )


def chain_summaries(
    chains: DataFrame | Blocks, weights: DataFrame, spec: ChainSpec
) -> DataFrame:
    """Return each chain's `n_tokens`, `log_z`, first-token marginals (`first_probs`) and `expected` label counts."""

    def summarize(block: Block, block_weights: np.ndarray) -> pa.RecordBatch:
        posterior = forward_backward(*block.lattice(block_weights))
        starts = get_segment_offsets(block.lengths)
        return build_keyed_batch(
            block.keys,
            n_tokens=block.lengths.astype(np.int32),
            log_z=posterior.log_z,
            first_probs=to_list_array(posterior.probs[:, starts].T),
            expected=to_list_array(np.add.reduceat(posterior.probs, starts, axis=1).T),
        )

    blocks = Blocks.of(chains, spec)
    summary_schema = (
        "n_tokens int, log_z double, first_probs array<double>, expected array<double>"
    )
    return blocks.apply(weights, summarize, f"{blocks.key_schema}, {summary_schema}")


def chain_best_labels(
    chains: DataFrame, weights: DataFrame, spec: ChainSpec
) -> DataFrame:
    """Return one row per chain with its Viterbi label sequence (`best_label`) and that sequence's `best_score`."""

    def decode(block: Block, block_weights: np.ndarray) -> pa.RecordBatch:
        path, scores = viterbi_decode(*block.lattice(block_weights))
        labels = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(block.lengths)), pa.array(spec.labels).take(path)
        )
        return build_keyed_batch(block.keys, best_label=labels, best_score=scores)

    blocks = Blocks.of(chains, spec)
    return blocks.apply(
        weights,
        decode,
        f"{blocks.key_schema}, best_label array<string>, best_score double",
    )


def chain_spans(
    chains: DataFrame, weights: DataFrame, spec: ChainSpec, outside: str
) -> DataFrame:
    """Return one row per chain with the `spans` in its Viterbi path, excluding those labelled `outside`.

    A span is a maximal run of one label, or a `B-kind` followed by its `I-kind` labels. Each has its first `label`,
    a zero-based `start_pos` and `n_tokens`. `prob_covered` is the exact probability that all its tokens have the
    predicted labels, and `prob_span` additionally requires the span boundaries to match.
    """
    continuation_labels = [re.sub(r"\AB-", "I-", label) for label in spec.labels]
    is_continuation = np.equal.outer(continuation_labels, spec.labels)
    is_inside = np.not_equal(spec.labels, outside)

    def extract_spans(block: Block, block_weights: np.ndarray) -> pa.RecordBatch:
        lattice = block.lattice(block_weights)
        path, _ = viterbi_decode(*lattice)
        spans = compute_span_probabilities(*lattice, path, is_continuation)
        starts, lengths, prob_covered, prob_span = (
            values[is_inside[path[spans.starts]]] for values in spans
        )
        fields = {
            "label": pa.array(spec.labels).take(path[starts]),
            "start_pos": get_segment_positions(block.lengths)[starts].astype(np.int32),
            "n_tokens": lengths.astype(np.int32),
            "prob_covered": prob_covered,
            "prob_span": prob_span,
        }
        offsets = np.searchsorted(starts, np.append(0, np.cumsum(block.lengths)))
        return build_keyed_batch(
            block.keys,
            spans=pa.ListArray.from_arrays(
                offsets, pa.record_batch(fields).to_struct_array()
            ),
        )

    blocks = Blocks.of(chains, spec)
    span_schema = "label string, start_pos int, n_tokens int, prob_covered double, prob_span double"
    return blocks.apply(
        weights,
        extract_spans,
        f"{blocks.key_schema}, spans array<struct<{span_schema}>>",
    )
