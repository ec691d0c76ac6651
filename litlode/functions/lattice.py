"""Exact log-space inference on a block of linear chains within one task.

The chains in a block are concatenated. Inputs are `scores[label, token]`, the chain `lengths`, and
`trans[prev_label, next_label, model]`, with either one shared model or one per chain. Chains are split into
chunks that are processed in lockstep, so a text of n tokens takes about sqrt(n) vectorized steps instead of n,
and one very long text does not turn its task into a straggler.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from litlode.functions.arrays import (
    get_segment_ids,
    get_segment_positions,
    get_segment_offsets,
)

_MIN_CHUNK_LENGTH = 48
_CACHED_TOKENS = 4096
# Transition weights up to this magnitude can be exponentiated without losing any path to underflow.
_MAX_SAFE_WEIGHT = 100


def _logsumexp(values: np.ndarray) -> np.ndarray:
    max_score = values.max(axis=0)
    return max_score + np.log(np.exp(values - max_score).sum(axis=0))


def _is_single_bounded_model(trans: np.ndarray) -> bool:
    return trans.shape[-1] == 1 and np.abs(trans).max() <= _MAX_SAFE_WEIGHT


def _forward_step(values: np.ndarray, trans: np.ndarray) -> np.ndarray:
    """Return the log-sum-exp of the path scores into each next label, given `values[prev_label, ..., chain]`."""
    if not _is_single_bounded_model(trans):
        return _logsumexp(values[:, None] + trans)
    max_score = values.max(axis=0)
    factors = np.exp(trans).reshape(len(trans), -1).T
    return max_score + np.log(
        factors @ np.exp(values - max_score).reshape(len(values), -1)
    ).reshape(values.shape)


def _viterbi_step(values: np.ndarray, trans: np.ndarray) -> np.ndarray:
    """Return the best path score into each next label, given `values[prev_label, ..., chain]`."""
    best = values[0] + trans[0]
    for prev_label in range(1, len(values)):
        np.maximum(best, values[prev_label] + trans[prev_label], out=best)
    return best


def _select_transitions(trans: np.ndarray, chain_ids: np.ndarray) -> np.ndarray:
    return trans if trans.shape[-1] == 1 else trans.take(chain_ids, axis=-1)


def _forward_pass(
    scores: np.ndarray, trans: np.ndarray, lengths: np.ndarray, step_fn
) -> np.ndarray:
    """Return the incoming message per label and token: the combined score of all labellings of preceding tokens."""
    chunk_size = max(_MIN_CHUNK_LENGTH, math.isqrt(lengths.max()))
    chunk_counts = -(-lengths // chunk_size)
    chain_ids = get_segment_ids(chunk_counts)
    chunk_idx = get_segment_positions(chunk_counts)
    starts = get_segment_offsets(lengths)[chain_ids] + chunk_idx * chunk_size
    chunk_lengths = np.minimum(chunk_size, lengths[chain_ids] - chunk_idx * chunk_size)

    # Reduce each non-final chunk to a matrix `transfer[exit label, entry label]`, then compose the matrices
    # to get every chunk's initial message.
    initial = np.zeros((len(scores), len(chain_ids)))
    non_final = np.flatnonzero(chunk_idx < chunk_counts[chain_ids] - 1)
    if len(non_final):
        chunk_trans = _select_transitions(trans, chain_ids[non_final])
        offsets = starts[non_final]
        transfer = np.ascontiguousarray(
            (scores.take(offsets, axis=1)[:, None] + chunk_trans).swapaxes(0, 1)
        )
        for step in range(1, chunk_size):
            transfer = step_fn(
                transfer + scores.take(offsets + step, axis=1)[:, None],
                chunk_trans[:, :, None],
            )
        for i in range(chunk_counts.max() - 1):
            idx = np.flatnonzero(chunk_idx[non_final] == i)
            initial[:, non_final[idx] + 1] = step_fn(
                initial[:, non_final[idx]], transfer[:, :, idx].swapaxes(0, 1)
            )

    # Sort chunks by descending length so that the active chunks always form a prefix.
    order = np.argsort(-chunk_lengths, kind="stable")
    starts = starts[order]
    message = initial.take(order, axis=1)
    chunk_trans = _select_transitions(trans, chain_ids[order])
    incoming = np.empty(scores.shape)
    for step in range(chunk_lengths.max()):
        num_active = np.count_nonzero(chunk_lengths > step)
        idx = starts[:num_active] + step
        message = message[:, :num_active]
        for row, values in zip(incoming, message):
            row[idx] = values
        message = step_fn(
            message + scores.take(idx, axis=1), chunk_trans[:, :, :num_active]
        )
    return incoming


def _backward_pass(
    scores: np.ndarray, trans: np.ndarray, lengths: np.ndarray, step_fn
) -> np.ndarray:
    return _forward_pass(
        scores[:, ::-1].copy(), trans.swapaxes(0, 1)[:, :, ::-1], lengths[::-1], step_fn
    )[:, ::-1]


def _compute_expected_transitions(
    forward: np.ndarray,
    incoming: np.ndarray,
    probs: np.ndarray,
    trans: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Compute expected transition counts by distributing each token's marginals over the possible previous labels."""
    starts = get_segment_offsets(lengths)
    prev_forward = np.roll(forward, 1, axis=1)
    if _is_single_bounded_model(trans):
        max_score = prev_forward.max(axis=0)
        outgoing = np.exp(prev_forward - max_score)
        max_score[starts] = -np.inf
        return (
            np.exp(trans)
            * (outgoing @ (probs * np.exp(max_score - incoming)).T)[:, :, None]
        )
    prev_forward[:, starts] = -np.inf
    chain_ids = get_segment_ids(lengths)
    model_starts = starts[: trans.shape[-1]]
    cond_probs = (
        np.exp(alpha + _select_transitions(moves, chain_ids) - incoming)
        for alpha, moves in zip(prev_forward, trans)
    )
    return np.stack(
        [
            np.add.reduceat(probs * cond_prob, model_starts, axis=1)
            for cond_prob in cond_probs
        ]
    )


class Posterior(NamedTuple):
    """Forward-backward results.

    Holds the log partition function `log_z[chain]`, the marginals `probs[label, token]` and, if requested,
    the expected transition counts `pairs[prev_label, next_label, model]`.
    """

    log_z: np.ndarray
    probs: np.ndarray
    pairs: np.ndarray | None


def forward_backward(
    scores: np.ndarray, trans: np.ndarray, lengths: np.ndarray, pairs: bool = False
) -> Posterior:
    """Run the forward-backward algorithm."""
    incoming = _forward_pass(scores, trans, lengths, _forward_step)
    forward = incoming + scores
    logits = forward + _backward_pass(scores, trans, lengths, _forward_step)
    probs = np.exp(logits - logits.max(axis=0))
    probs /= probs.sum(axis=0)
    log_z = _logsumexp(forward[:, np.cumsum(lengths) - 1])
    return Posterior(
        log_z,
        probs,
        (
            _compute_expected_transitions(forward, incoming, probs, trans, lengths)
            if pairs
            else None
        ),
    )


def _first_best(onward: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Return, for each token, the lowest label that maximizes `onward + moves` within floating-point tolerance."""
    candidates = onward + moves
    tolerance = 1e-11 + 16 * np.spacing(np.abs(onward.max(axis=0)))
    return (candidates >= candidates.max(axis=0) - tolerance).argmax(axis=0)


def _decode_sequentially(
    onward: np.ndarray, trans: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode in one vectorized step per position of the longest chain, evaluating only the chosen previous label."""
    starts = get_segment_offsets(lengths)
    labels = np.empty(onward.shape[1], dtype=np.intp)
    for step in range(lengths.max()):
        active_chains = np.flatnonzero(lengths > step)
        idx = starts[active_chains] + step
        moves = (
            trans[labels[idx - 1], :, active_chains % trans.shape[-1]].T
            if step
            else 0.0
        )
        labels[idx] = _first_best(onward.take(idx, axis=1), moves)
    return labels


def _decode_by_doubling(
    onward: np.ndarray, trans: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode by pointer doubling, which takes few vectorized steps on long chains but evaluates all previous labels."""
    starts = get_segment_offsets(lengths)
    chain_ids = get_segment_ids(lengths)
    pointers = np.empty(onward.shape, dtype=np.intp)
    for offset in range(0, len(chain_ids), _CACHED_TOKENS):
        chunk = slice(offset, offset + _CACHED_TOKENS)
        has_previous = starts[chain_ids[chunk]] != np.arange(
            offset, offset + len(chain_ids[chunk])
        )
        for prev_label, moves in enumerate(
            _select_transitions(trans, chain_ids[chunk])
        ):
            pointers[prev_label, chunk] = _first_best(
                onward[:, chunk], moves * has_previous
            )

    # Each column maps the label `stride` tokens back to this token's label, and is resolved once that mapping
    # is constant. A chain's first column starts out resolved, so doubling the stride resolves every column.
    unresolved, stride = np.arange(len(chain_ids)), 1
    while len(
        unresolved := unresolved[np.ptp(pointers.take(unresolved, axis=1), axis=0) > 0]
    ):
        pointers[:, unresolved] = pointers[
            pointers.take(unresolved - stride, axis=1), unresolved
        ]
        stride *= 2
    return pointers[0]


def viterbi_decode(
    scores: np.ndarray, trans: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's label on the Viterbi path and each chain's best score.

    Ties go to the lexicographically smallest label sequence. Scores count as tied if they differ by no
    more than the floating-point error of summing the same weights in a different order.
    """
    onward = scores + _backward_pass(scores, trans, lengths, _viterbi_step)
    path = np.empty(scores.shape[1], dtype=np.intp)
    is_short = lengths <= math.isqrt(scores.shape[1])
    for chain_mask, decode_fn in (
        (is_short, _decode_sequentially),
        (~is_short, _decode_by_doubling),
    ):
        if chain_mask.any():
            token_mask = np.repeat(chain_mask, lengths)
            moves = _select_transitions(trans, np.flatnonzero(chain_mask))
            path[token_mask] = decode_fn(
                onward.compress(token_mask, axis=1), moves, lengths[chain_mask]
            )
    return path, onward[:, get_segment_offsets(lengths)].max(axis=0)


class LabelSpans(NamedTuple):
    """Maximal spans in which each label continues the previous one, identified by their start offset in the block.

    `covering` is the probability that all tokens in a span have their assigned labels. `exact` also requires
    the span boundaries to match.
    """

    starts: np.ndarray
    lengths: np.ndarray
    covering: np.ndarray
    exact: np.ndarray


def compute_span_probabilities(
    scores: np.ndarray,
    trans: np.ndarray,
    lengths: np.ndarray,
    path: np.ndarray,
    same_span: np.ndarray,
) -> LabelSpans:
    """Run constrained forward-backward (Culotta and McCallum, 2004) for each span of `path`, using a single model.

    `same_span[prev_label, next_label]` marks adjacent labels that belong to one span. Labels are fixed inside a span
    and unconstrained outside it, so one pass covers all spans. Each factor is a locally normalized probability
    conditioned on the adjacent label, which avoids the rounding error in a long chain's partition function.
    """
    forward = scores + _forward_pass(scores, trans, lengths, _forward_step)
    backward = _backward_pass(scores, trans, lengths, _forward_step)
    moves = trans[:, :, 0]
    is_first = get_segment_positions(lengths) == 0
    starts = np.flatnonzero(is_first | ~same_span[np.roll(path, 1), path])
    next_starts = np.roll(starts, -1)

    def log_softmax(logits: np.ndarray) -> np.ndarray:
        logits = logits - logits.max(axis=0)
        return logits - _logsumexp(logits)

    given_previous = log_softmax(moves[np.roll(path, 1)].T + scores + backward)
    given_start = log_softmax(forward[:, starts - 1] + moves[:, path[starts]])
    start_probs = (
        (np.exp(given_start) * ~same_span[:, path[starts]]).sum(axis=0).clip(max=1)
    )
    end_probs = (
        (np.exp(given_previous[:, next_starts]) * ~same_span[path[next_starts - 1]].T)
        .sum(axis=0)
        .clip(max=1)
    )
    start_probs[is_first[starts]] = end_probs[is_first[next_starts]] = 1
    given_previous[:, starts] = log_softmax((forward + backward)[:, starts])
    covering = np.exp(
        np.add.reduceat(given_previous[path, np.arange(len(path))], starts)
    )
    return LabelSpans(
        starts,
        np.diff(starts, append=len(path)),
        covering,
        covering * start_probs * end_probs,
    )
